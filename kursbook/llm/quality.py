"""Quality rules: plain counts on each text, then a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed byte n-grams are counted: one from documents
that labels name as trusted, one from the whole corpus.  A document's score
is its log-likelihood ratio between the two, divided by its number of
n-grams, so that length does not matter.  Documents below the threshold
read more like the raw corpus than like the trusted part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.llm import blocks
from kursbook.llm.frames import add_columns
from kursbook.llm.repeated_bytes import eight_bytes
from kursbook.llm.repeated_windows import mixed, window_keys, word_hashes

BUCKET_BITS = 18
GRAM = 4
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
ADDED = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean"


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every byte n-gram that lies within one text."""
    raw = eight_bytes(np.concatenate([data, np.zeros(7, np.uint8)])) & np.uint64((1 << 8 * GRAM) - 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.arange(len(data)) + GRAM <= np.repeat(offsets[1:], np.diff(offsets))
    bucket = (mixed(raw[whole] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
    return text[whole], bucket.astype(np.int64)


def different_ids(ids: DataFrame) -> DataFrame:
    """The different ids in the first column, as ``id``."""
    return ids.select(F.col(ids.columns[0]).cast("long").alias("id")).filter("id IS NOT NULL").distinct()


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the only column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in blocks.chunks(pa.chunked_array([batch.column(0)])):
                total += np.bincount(grams(data, offsets)[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << BUCKET_BITS)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def gram_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str, text: str) -> np.ndarray:
    """Log ratio of trusted to corpus probability for each bucket; zeros where no trusted document exists.

    One is added to both counts, so an n-gram that a single document brings counts for it rather than against it.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    of_trusted = gram_counts(blocks.with_ids(rows, different_ids(trusted), "id").select("text"))
    if not of_trusted.any():
        return np.zeros(1 << BUCKET_BITS)
    of_all = gram_counts(rows.select("text"))
    return np.log((of_trusted + 1) / (of_all + 1)) + np.log(of_all.sum() / of_trusted.sum())


def gram_scores(data: np.ndarray, offsets: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Mean log ratio of the n-grams of each text."""
    at, bucket = grams(data, offsets)
    n = len(offsets) - 1
    return np.bincount(at, ratios[bucket], minlength=n) / np.maximum(np.bincount(at, minlength=n), 1)


def fitted_threshold(docs: DataFrame, ratios: Broadcast, good: DataFrame, bad: DataFrame, min_words: int, doc_id: str, text: str) -> float:
    """The score that best parts good from bad documents: most bad ones below it, less the good ones below it, as shares.

    Scores are counted in steps of 0.001.  Without documents of both kinds it is 0.
    """
    labels = different_ids(good).withColumn("bad", F.lit(0)).unionByName(different_ids(bad).withColumn("bad", F.lit(1)))
    rows = blocks.with_ids(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")), labels, "id")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks.chunks(pa.chunked_array([batch.column(1)])):
                long = np.diff(word_hashes(data, offsets)[1]) >= min_words
                step = np.floor(gram_scores(data, offsets, ratios.value) * 1000).astype(np.int64)
                kind = batch.column(0).slice(row, len(long)).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(kind[long]), pa.array(step[long])], ["bad", "step"])

    counts = rows.select("bad", "text").mapInArrow(score, "bad int, step long").groupBy("step").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).orderBy("step").toArrow()
    n_bad, n_all = counts["bad"].to_numpy(), counts["n"].to_numpy()
    n_good = n_all - n_bad
    if not n_bad.sum() or not n_good.sum():
        return 0.0
    gain = np.cumsum(n_bad) / n_bad.sum() - np.cumsum(n_good) / n_good.sum()
    return float(counts["step"][int(gain.argmax())].as_py() + 1) / 1000


def _twice(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    by = np.argsort(keys)
    same = keys[by][1:] == keys[by][:-1]
    out = np.zeros(len(keys), bool)
    out[by[1:][same]] = True
    out[by[:-1][same]] = True
    return out


def _within(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Number of set flags between neighbouring cuts."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[cuts])


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, words in repeated three-word windows."""
    words, firsts = word_hashes(data, offsets)
    start, keys = window_keys(words, firsts, 3)
    text = np.searchsorted(firsts, start, side="right") - 1
    start = start[_twice(mixed(keys + text.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)))]
    change = np.zeros(len(words) + 1, np.int64)
    for k in (0, 3):
        np.add.at(change, start + k, 1 - 2 * (k > 0))
    chars = ((data & 0xC0) != 0x80) & ~((data == 32) | ((data >= 9) & (data <= 13)))
    repeated = np.zeros(len(offsets) - 1, np.int64)
    whole = data.tobytes()
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        lines = [x for x in whole[a:b].split(b"\n") if x.strip()]
        repeated[i] = len(lines) - len(set(lines))
    return [np.diff(firsts), _within(chars, offsets), _within(SYMBOLS[data], offsets), repeated, _within(np.cumsum(change[:-1]) > 0, firsts)]


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = 0.0,
    min_words: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    unwanted: DataFrame | None = None,
) -> DataFrame:
    """``docs`` with text counts, the length-normalised score and the verdict ``kept``.

    ``trusted`` holds ids of trusted documents in its first column; all of them
    fit the target multinomial.  The corpus multinomial counts every document.  A document is kept if it has
    ``min_words`` words, at most half of them in repeated three-word windows,
    and a score of at least ``threshold``.  A null text has no words and
    fails.  Without any trusted document every score is 0.  Columns of
    ``docs`` with the name of an added one are replaced.

    ``unwanted`` holds ids of documents to reject, such as toxic ones, in its
    first column.  With it, half of the trusted documents fit the multinomial,
    and the threshold is the one that best parts the other half from the
    unwanted documents; ``threshold`` is not used.
    """
    fit = trusted
    if unwanted is not None:
        half = F.pmod(F.xxhash64(F.col(trusted.columns[0]).cast("long")), F.lit(2))
        fit, held_out = trusted.filter(half == 0), trusted.filter(half == 1)
    ratios = docs.sparkSession.sparkContext.broadcast(gram_ratios(docs, fit, doc_id, text))
    if unwanted is not None:
        threshold = fitted_threshold(docs, ratios, held_out, unwanted, min_words, doc_id, text)

    def judge(texts: pa.Array) -> list[np.ndarray]:
        counts, scores = [], []
        for _, data, offsets in blocks.chunks(pa.chunked_array([texts])):
            scores.append(gram_scores(data, offsets, ratios.value))
            counts.append(text_counts(data, offsets))
        n_words, chars, symbols, lines, repeated = (np.concatenate(c) for c in zip(*counts))
        score = np.concatenate(scores)
        failed = (n_words < min_words) | (100 * repeated > 50 * n_words)
        return [n_words, chars, symbols, lines, repeated, failed, score, ~failed & (score >= threshold)]

    return add_columns(docs.withColumn(text, F.col(text).cast("string")), [text], ADDED, judge)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled as toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter("toxic = 1").select("doc_id")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return apply_quality_rules(docs, trusted_documents(spark, data_dir), unwanted=toxic_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
