"""Secret scans that read assignments.

Fixed patterns find keys by their shape.  Beyond them the scan reads source
and configuration text as name-literal pairs (``name = "value"``,
``name: value``, ``"name": "value"``, ``<name>value</name>``), follows names
that are assigned from other names, and scores each literal by how sensitive
the names are that it reaches and how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.llm.frames import add_columns

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

#: A name and what is assigned to it: a quoted literal, or a bare word that may be another name.
PAIR = re.compile(
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]++)["']?[ \t]*+(?::=|=>|[:=])[ \t]*+(?:"(?P<double>(?:[^"\n\\]|\\.)++)"|'(?P<single>(?:[^'\n\\]|\\.)++)'|(?P<bare>[\w+/.~-]{2,}=*))"""
    r"""|<(?P<tag>[A-Za-z_][\w.-]++)>(?P<body>[^<\n]++)</(?P=tag)>""",
    re.A,
)
#: Parts of names and how surely they name a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "private": 0.7, "auth": 0.6, "signature": 0.5, "key": 0.5, "salt": 0.5, "access": 0.4, "cert": 0.4,
}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Shaped secrets as (kind, start, end): assigned values of 6, access ids of 20 and hex runs of 24 characters or more."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def name_score(name: str) -> float:
    parts = [w.lower() for w in WORD.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE.get(w, 0.0) for w in parts + joined), default=0.0)


def randomness(literal: str) -> float:
    """Bits per character, of at most 4, as a share: ordinary words score low, keys high."""
    n = len(literal)
    return min(1.0, -sum(c / n * math.log2(c / n) for c in Counter(literal).values()) / 4)


def assignments(text: str) -> Iterator[re.Match]:
    """Every name with its literal, also those written inside a quoted literal or a tag."""
    ranges = [(0, len(text))]
    while ranges:
        for m in PAIR.finditer(text, *ranges.pop()):
            yield m
            if m["bare"] is None:
                ranges.append(m.span(m.lastgroup if m.lastgroup != "tag" else "body"))


def best_scores(names: set[str], sources: dict[str, set[str]]) -> dict[str, float]:
    """The highest score among the names that each name reaches, itself included; names that reach no sensitive one are left out.

    Scores spread backwards from the most sensitive names (``sources`` holds, for each name, those it is assigned from), so each name is met once.
    """
    best: dict[str, float] = {}
    for score, name in sorted(((name_score(name), name) for name in names), reverse=True):
        todo = [name] if score else []
        while todo:
            name = todo.pop()
            if name not in best:
                best[name] = score
                todo.extend(sources.get(name, ()))
    return best


def literal_spans(text: str, threshold: float) -> Iterator[tuple[str, int, int]]:
    """Literals whose best target name, directly or through other names, makes them likely secrets."""
    literals: list[tuple[str, int, int]] = []
    sources: dict[str, set[str]] = {}
    found = list(assignments(text))
    names = {m["name"] or m["tag"] for m in found}
    for m in found:
        name, group = m["name"] or m["tag"], m.lastgroup if m.lastgroup != "tag" else "body"
        if group == "bare" and (m["bare"] in names or not re.search(r"[0-9+/=]", m["bare"])):
            sources.setdefault(name, set()).add(m["bare"])
        else:
            literals.append((name, *m.span(group)))
    scores = best_scores(names, sources)
    for name, start, end in literals:
        if end - start >= 6 and name in scores and scores[name] * randomness(text[start:end]) >= threshold:
            yield "literal", start, end


def scan(text: str, threshold: float = 0.5) -> list[tuple[str, int, int]]:
    """All spans by start, then kind."""
    found = base_spans(text)
    if "=" in text or ":" in text or "</" in text:
        found += literal_spans(text, threshold)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: (kind, start, end) of every span, in characters, the end exclusive.

    Kinds are ``assign``, ``access`` and ``hex`` for shaped secrets and ``literal``
    for assigned literals that score at least ``threshold``.  A null or empty
    text has none.  A column named ``secrets`` is replaced.
    """

    def step(texts: pa.Array) -> list[list]:
        return [[[{"kind": k, "start": a, "end": b} for k, a, b in scan(t or "", threshold)] for t in texts.to_pylist()]]

    return add_columns(docs.withColumn(text, F.col(text).cast("string")), [text], "secrets array<struct<kind: string, start: long, end: long>>", step)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each shape in every document, and all spans as text."""
    docs = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind != "literal")
    return docs.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
