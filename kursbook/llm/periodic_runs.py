"""Stretches of text that repeat themselves: maximal periodic runs of words.

Two positions that are ``q`` words apart lie on diagonal ``q``.  A run with
period ``q`` is a row of matches on that diagonal, at least ``q`` long.  Only
few diagonals matter at a word, so the table of match lengths stays sparse: a
diagonal becomes active where a window of words occurred before at that lag.
Its match length is then summed up from windows of 1, 2, 4 ... words, and a
diagonal that ends with sufficient length gives a run.

Windows need to be looked up at few places only.  A run with a period from
``2 * k`` up to ``4 * k`` words holds a whole window that begins at a multiple of
``k`` after its first period, so each word is compared with the two such
windows at those lags.  The work for a text of n words grows with n log n,
however often its words repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursbook.llm import blocks
from kursbook.llm.frames import add_columns
from kursbook.llm.repeated_windows import mixed, word_hashes

ADDED = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def window_names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Names of all windows of 1, 2, 4 ... words, up to ``longest``."""
    names = [words]
    while 1 << len(names) <= min(longest, len(words)):
        half = 1 << (len(names) - 1)
        names.append(mixed(names[-1][:-half] * np.uint64(0xA24BAED4963EE407) + names[-1][half:]))
    return names


def match_lengths(names: list[np.ndarray], x: np.ndarray, y: np.ndarray, back: bool) -> np.ndarray:
    """How many words match in a row from ``x`` and ``y`` on, or before them; ``x`` is smaller than ``y``."""
    total = np.zeros(len(x), np.int64)
    for power in range(len(names) - 1, -1, -1):
        span, name = 1 << power, names[power]
        a, b = (x - total - span, y - total - span) if back else (x + total, y + total)
        inside = np.flatnonzero((a >= 0) & (b < len(name)))
        total[inside[name[a[inside]] == name[b[inside]]]] += span
    return total


def periodic_runs(words: np.ndarray, longest: int, least: int = 12) -> np.ndarray:
    """(start, length, period) of every run of at least ``least`` words and two periods, by start, then period.

    ``words`` are hashed words, and ``longest`` is the length of the longest
    text among them; texts are parted by a word of its own.  ``least`` is 10 or more.
    """
    names = window_names(words, longest)
    found = [np.zeros((3, 0), np.int64)]
    for power in range(1, len(names)):
        span, name = 1 << power, names[power]
        low = 2 * span if power > 1 else 1
        if 2 * low > longest:
            break
        at = np.arange(len(name))
        later = -(-(at + low) // span) * span
        for _ in range(2 if power > 1 else 4):
            x = np.flatnonzero((later < len(name)) & (later - at < 4 * span))
            x = x[name[x] == name[later[x]]]
            y = later[x]
            start = x - match_lengths(names, x, y, back=True)
            end = y + match_lengths(names, x, y, back=False)
            long = end - start >= np.maximum(least, 2 * (y - x))
            found.append(np.stack([start, end - start, y - x])[:, long])
            later = later + span
    # A stretch also matches at multiples of its period, so the smallest lag of each stretch is the period.
    start, length, period = np.concatenate(found, axis=1)
    by = np.lexsort((period, length, start))
    runs = np.stack([start, length, period])[:, by]
    runs = runs[:, np.any(np.diff(runs[:2], axis=1, prepend=-1) != 0, axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapse(texts: pa.Array, least: int) -> list[pa.Array]:
    n_words, counts, runs, kept = [], [], [], []
    for _, data, offsets in blocks.chunks(pa.chunked_array([texts])):
        words, firsts = word_hashes(data, offsets)
        size = np.diff(firsts)
        # A word that occurs nowhere else closes each text.
        marks = mixed(np.arange(1, len(firsts), dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        start, length, period = periodic_runs(np.insert(words, firsts[1:], marks), int(size.max()), least)
        text = np.searchsorted(firsts[1:] + np.arange(1, len(firsts)), start, side="right")
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period - text, 1)
        np.add.at(change, start + length - text, -1)
        dropped = np.cumsum(change[:-1]) > 0
        whole = data.tobytes()
        for a, b, first, end in zip(offsets[:-1], offsets[1:], firsts[:-1], firsts[1:]):
            own = whole[a:b].split()
            gone = dropped[first:end]
            kept.append(b" ".join([w for w, g in zip(own, gone.tolist()) if not g] if gone.any() else own))
        n_words.append(size)
        counts.append(np.bincount(text, minlength=len(size)))
        runs.append(np.stack([start - text - firsts[text], length, period]))
    ends = np.cumsum(np.concatenate(counts))
    fields = [pa.array(x) for x in np.concatenate(runs, axis=1)]
    listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.StructArray.from_arrays(fields, fields=list(RUN)))
    return [pa.array(np.concatenate(n_words)), listed, pa.array(kept, pa.binary()).cast(pa.string())]


def collapse_runs(docs: DataFrame, least: int = 12, text: str = "text") -> DataFrame:
    """``docs`` with its periodic runs and the text without their repetitions.

    Words are what lies between white space.  A run is a stretch of at least
    ``least`` words (10 or more) and two periods that no neighbouring word extends; its period is
    the smallest number of words after which it repeats.  ``runs`` lists
    (start, length, period) by start, then period, counted in words from 0.
    ``collapsed`` holds the words that no run covers after its first period,
    joined by one space.  A null or empty text has no words and no runs.
    Columns of ``docs`` with the name of an added one are replaced.
    """
    if least < 10:
        raise ValueError("runs need at least 10 words")
    return add_columns(docs.withColumn(text, F.col(text).cast("string")), [text], ADDED, lambda texts: _collapse(texts, least))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    runs = collapse_runs(docs.select("doc_id", "text"))
    # The greatest length wins, then the smallest start, then the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return runs.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

