"""Exact token statistics for every context limit from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kursbook.llm.blocks import landed
from kursbook.llm.tokens import WordIds, word_tokenizer

#: Lengths that share a range are summed together; running totals then need one row per range.
RANGE = 1024


def length_histogram(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """(n_tokens, n_docs): how many documents encode to each length; a null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(word_tokenizer(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds.of(shared.value)
        for batch in batches:
            lengths = [len(words.encode(t.as_buffer().to_pybytes())) // 4 if t.is_valid else 0 for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit: what fits and what truncation leaves.

    Adds ``docs_longer`` (documents beyond the limit), ``share_within`` (the
    limit's quantile), ``tokens_within`` (tokens of documents that fit) and
    ``tokens_truncated`` (all tokens if each document is cut at the limit).
    An empty histogram gives no rows.
    """
    part = F.floor(F.col("n_tokens") / RANGE)
    rows = histogram.withColumn("part", part).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    sums = rows.groupBy("part").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    longer = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    beyond = sums.select(
        "part",
        *(F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_beyond") for c in "dt"),
        *(F.sum(c).over(whole).alias(f"{c}_all") for c in "dt"),
    )
    within = Window.partitionBy("part").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = rows.join(beyond, "part").select(
        "*",
        (F.col("d_beyond") + F.coalesce(F.sum("n_docs").over(within), F.lit(0))).alias("docs_longer"),
        (F.col("t_beyond") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).alias("tokens_longer"),
    )
    fits = F.col("t_all") - F.col("tokens_longer")
    return suffix.select(
        "n_tokens",
        "n_docs",
        "docs_longer",
        (1 - F.col("docs_longer") / F.col("d_all")).alias("share_within"),
        fits.alias("tokens_within"),
        (fits + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_truncated"),
    )


def token_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, quantile and token totals for every context limit that some document just fits."""
    histogram = length_histogram(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return context_limits(landed(histogram, "token-lengths"))
