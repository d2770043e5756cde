"""Shaped secrets against a scan by character, and names against a walk from each; every credential here is made up."""

import hashlib
import random
import time

from kursbook.llm import secrets

WORDS = ["password", "passwd", "secret", "token", "api_key", "apikey"]
VALUE = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
UPPER = set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
LOW_HEX = set("0123456789abcdef")


def run_end(text, at, allowed):
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def assigned(text, at):
    """(end, length of the value) of an assignment that starts at ``at``, or None."""
    for word in WORDS:
        if text[at : at + len(word)].translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) == word:
            i = at + len(word)
            i += text[i : i + 1] in ("'", '"')
            i = run_end(text, i, {" "})
            if text[i : i + 1] not in (":", "="):
                return None
            i = run_end(text, i + 1, {" "})
            i += text[i : i + 1] in ("'", '"')
            end = run_end(text, i, VALUE)
            return (end, end - i) if end > i else None
    return None


def expected(text):
    spans, at = [], 0
    while at < len(text):
        hit = assigned(text, at)
        if hit and hit[1] >= 6:
            spans.append(("assign", at, hit[0]))
        at = hit[0] if hit else at + 1
    at = 0
    while at < len(text):
        end = run_end(text, at + 4, UPPER) if text.startswith("AKIA", at) else at
        if end - at >= 20:
            spans.append(("access", at, end))
        at = end if end > at + 4 else at + 1
    at = 0
    while at < len(text):
        end = run_end(text, at, LOW_HEX)
        if end - at >= 24:
            spans.append(("hex", at, end))
        at = max(end, at + 1)
    return sorted(spans, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def made_texts(n):
    r = random.Random(5)
    pieces = [*WORDS, "PassWord", "API_KEY", "toKen", "ſecret", "toKen", "AKIA", "AKIAAKIA", "ABCDEFGH", "0123456789ab", "deadbeef", "é", "\n", " ", "  ", ":", "=", "=", '"', "'", "_", "x", "7"]
    return ["".join(r.choices(pieces, k=r.randint(1, 40))) for _ in range(n)]


def test_shaped_secrets_equal_a_scan_by_character():
    texts = made_texts(5_000)
    want = [expected(t) for t in texts]
    assert [sorted(secrets.base_spans(t), key=lambda s: (s[1], secrets.KINDS.index(s[0]))) for t in texts] == want
    assert {kind for spans in want for kind, *_ in spans} == {"assign", "access", "hex"}


def test_report_lists_every_span(spark, tmp_path):
    texts = dict(enumerate([*made_texts(300), None, ""]))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in secrets.secret_report(spark, str(tmp_path)).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        spans = expected(text or "")
        listed = [f"{kind}:{a}:{b}" for kind, a, b in spans]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [rows[i][f"n_{kind}"] for kind in ("assign", "access", "hex")] == [sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert [s for s in rows[i].spans.split(",") if s and not s.startswith("literal")] == listed


def test_scores_equal_a_walk_from_each_name():
    r = random.Random(8)
    for _ in range(200):
        names = [r.choice(["a", "b", "user_key", "auth", "db_password", "salt"]) + str(i) for i in range(12)]
        sources = {name: set(r.sample(names, r.randint(0, 2))) for name in names}
        want = {}
        for name in names:
            reached = {name}
            while more := {t for t, s in sources.items() if s & reached} - reached:
                reached |= more
            if score := max(map(secrets.name_score, reached)):
                want[name] = score
        assert secrets.best_scores(set(names), sources) == want


def test_long_chains_of_names_are_followed_once():
    chain = "n0 = 'q8Zr71kVx0Lp'\n" + "".join(f"n{i + 1} = n{i}\nm{i} = 'w5Ty82jHc4Nd'\n" for i in range(50_000)) + "db_password = n50000\n"
    began = time.monotonic()
    assert [chain[a:b] for kind, a, b in secrets.scan(chain) if kind == "literal"] == ["q8Zr71kVx0Lp"]
    assert time.monotonic() - began < 30
