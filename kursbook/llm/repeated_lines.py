"""Removal of lines that many documents share, with an index of levelled sorted runs.

The index holds one entry per line key: in how many documents it was seen
and the largest document id.  Documents arrive in batches.  A batch drops
the keys that the runs have settled already (a merge anti-join against each
run) and adds the rest as a run of its own; runs of one level are compacted
into one of the next.  Runs are bucketed and sorted by key, so the
anti-joins do not shuffle them.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kursbook.llm import blocks
from kursbook.session import new_state_dir

KEY = ["h1", "h2"]
BLANK = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANK)), UPPER, LOWER)


def line_hashes(text: Column, min_chars: int) -> Column:
    """(position, h1, h2) of every line whose key has at least ``min_chars`` characters."""
    keys = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line, i: F.struct(i.alias("at"), line_key(line).alias("key")))
    return F.transform(
        F.filter(keys, lambda x: F.char_length(x.key) >= min_chars),
        lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x.key).alias("h1"), F.xxhash64(F.lit("second"), x.key).alias("h2")),
    )


class LineRuns:
    """Levelled runs of (h1, h2, n_docs, last_doc), sorted by key.

    ``settled`` is the number of documents from which on only the largest id
    matters; ``fan_out`` runs of a level make one of the next.
    """

    def __init__(self, spark: SparkSession, settled: int, fan_out: int = 4):
        self.spark, self.settled, self.fan_out = spark, settled, fan_out
        self.levels: list[list[DataFrame]] = []

    def _run(self, keys: DataFrame) -> DataFrame:
        # Rows are dealt like buckets first, so that a bucket is one file however many tasks hold the keys.
        name, keys = f"line_run_{uuid.uuid4().hex}", keys.repartition(*KEY)
        writer = keys.write.bucketBy(blocks.shard_count(keys), *KEY).sortBy(*KEY)
        writer.option("path", new_state_dir(self.spark, "line-runs")).saveAsTable(name)
        return self.spark.table(name)

    def add(self, keys: DataFrame) -> None:
        """Adds the keys of a batch, each with the batch's own count and largest id."""
        for run in [run for level in self.levels for run in level]:
            done = run.filter(F.col("n_docs") >= self.settled).select(*(F.col(c).alias(f"run_{c}") for c in (*KEY, "last_doc")))
            same = (keys.h1 == done.run_h1) & (keys.h2 == done.run_h2) & (done.run_last_doc >= keys.last_doc)
            keys = keys.join(done, same, "left_anti")
        new, level = self._run(keys), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(new)
            if len(self.levels[level]) < self.fan_out:
                return
            new, self.levels[level] = self._run(self._compacted(self.levels[level])), []
            level += 1

    @staticmethod
    def _compacted(runs: list[DataFrame]) -> DataFrame:
        # Spark 4.1 takes a union of bucketed tables for bucketed too, though equal keys lie in different partitions of it, and
        # leaves out a shuffle by the same columns in the same order.
        return reduce(DataFrame.unionByName, runs).repartition(*reversed(KEY)).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def settled_keys(self) -> DataFrame:
        """Every key that reached the settled count, with the largest document id holding it."""
        return self._compacted([run for level in self.levels for run in level]).filter(F.col("n_docs") >= self.settled)


def with_shared_keys(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """``lines`` joined with the ``shared`` keys.

    Keys with more documents than a tenth of an even task's lines are broadcast, so their lines stay where they are; there are at most
    ten of them for each shuffle partition.  The rest is shuffled by key.
    """
    many = lines.count() / (10 * blocks.shard_count(lines))
    common = F.broadcast(shared.filter(F.col("n_docs") > many))
    rest = lines.join(common, KEY, "left_anti").join(shared.filter(F.col("n_docs") <= many), KEY)
    return lines.join(common, KEY).unionByName(rest)


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with shared lines cut out of the text, and ``n_lines`` and ``n_dropped``.

    Lines are split at newlines and compared without white space at their
    ends and without ASCII case.  A key of at least ``min_chars`` characters in
    at least ``min_docs`` documents loses all its lines, except in the largest
    id that holds it.  A null or empty text is one empty line and comes out
    empty.  Rows with the same id count as one document; a null id is smaller
    than any other.  Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    number = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    whole = F.xxhash64(F.col(text))
    lines = docs.select(number.alias("doc"), whole.alias("whole"), F.explode(line_hashes(F.col(text), min_chars)).alias("line"))
    lines = blocks.landed(lines.select("doc", "whole", "line.*"), "line-keys")
    batch = F.pmod(F.xxhash64("doc"), F.lit(batches)).alias("batch")
    seen = lines.select(batch, *KEY, "doc").distinct().groupBy("batch", *KEY).agg(F.count("*").alias("n_docs"), F.max("doc").alias("last_doc"))
    seen = blocks.landed(seen, "line-batches")
    runs = LineRuns(docs.sparkSession, min_docs)
    for k in range(batches):
        runs.add(seen.filter(F.col("batch") == k).drop("batch"))
    shared = with_shared_keys(lines, blocks.landed(runs.settled_keys(), "shared-lines"))
    cut = shared.filter(F.col("doc") < F.col("last_doc")).groupBy("doc", "whole").agg(F.collect_set("at").alias("cut"))

    rows = docs.select(F.struct("*").alias("row"), number.alias("doc"), whole.alias("whole")).join(cut, ["doc", "whole"], "left")
    body = F.coalesce(F.col("row")[text], F.lit(""))
    has_cut = F.col("cut").isNotNull()
    kept = F.when(has_cut, without_lines(F.when(has_cut, body), "cut")).otherwise(body)
    columns = [(kept if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    n_lines = F.size(F.split(body, "\n", -1)).cast("long")
    return rows.select(*columns, n_lines.alias("n_lines"), F.when(has_cut, F.size("cut")).otherwise(0).cast("long").alias("n_dropped"))


@F.pandas_udf(T.StringType())
def without_lines(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    """Texts without the lines at the given positions; rows without positions stay null."""
    out = []
    for body, cut in zip(texts, cuts):
        gone = None if cut is None else set(cut)
        out.append(None if gone is None else "\n".join(line for i, line in enumerate(body.split("\n")) if i not in gone))
    return pd.Series(out, dtype=object)


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many of them other documents share, and a digest of the text without those."""
    docs = drop_shared_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
