"""Streaming loads with checkpointed progress.

Each job reads a folder of Parquet files as a stream and folds every
micro-batch into tables kept below a state folder.  Progress lives in the
stream's checkpoint, and every write of a micro-batch is idempotent (a
replayed epoch overwrites its own output or merges to the same result),
so a restart neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kursbook.operators.history import HistoryStore, dated_receipts
from kursbook.operators.series import fill_forward
from kursbook.operators.tables import VersionedTable
from kursbook.operators.uploads import LATEST, arrived_rows, latest_announcements, workbook_states
from kursbook.session import list_dirs, path_exists
from kursbook.sources import rate_xml
from kursbook.sources.tables import SCHEMAS

QUOTE_KEYS = ["currency", "quote_date"]


def table_stream(spark: SparkSession, folder: str, table: str, files: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream of one input table's Parquet files in ``folder`` (``files`` is a name glob)."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", files or f"{table}*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


class RateStream:
    """Keeps the daily rate table current as rate documents land."""

    def __init__(self, spark: SparkSession, root: str, currency: str = "USD"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.currency = currency
        self.quotes = VersionedTable(spark, f"{self.root}/quotes")
        self.daily = VersionedTable(spark, f"{self.root}/daily_rates")

    def process(self, docs: DataFrame, epoch_id: int) -> None:
        states = rate_xml.with_document_state(rate_xml.distinct_documents(docs))
        states.filter(F.col("state") != "usable").select("doc_id", "batch_id", "currency", "url", F.col("state").alias("reason")).write.mode(
            "overwrite"
        ).parquet(f"{self.root}/quarantine/epoch={epoch_id}")
        new = rate_xml.quote_candidates(docs).filter("valid").select("currency", "quote_date", "nominal", "rate", "doc_id", "fetched_at", "batch_id", "record_no")
        if new.isEmpty():
            return
        cur = self.quotes.current()
        both = new if cur is None else cur.unionByName(new)
        merged = rate_xml.choose_quotes(both.withColumn("valid", F.lit(True))).withColumn("record_no", F.lit(0))
        quotes = self.quotes.write(merged)
        daily = fill_forward(quotes.filter(F.col("currency") == self.currency)).select("date_id", "day", "rate", "batch_id")
        self.daily.upsert(daily, ["date_id"])

    def run(self, stream: DataFrame) -> DataFrame:
        _run(stream, self.process, f"{self.root}/checkpoint")
        return self.daily.current("date_id int, day date, rate decimal(18,4), batch_id long")


class IncomeStream:
    """Versions the ledger as each batch's uploads arrive.

    Arriving rows land per epoch, split by batch, so applying a batch reads
    only that batch's rows.  A batch is applied once a later batch has
    started to arrive (uploads come batch after batch) or when the stream
    is drained, and always after every earlier batch.  Rows that arrive for a
    batch already applied take the history back to before it, and it and all
    later batches are applied again with them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = HistoryStore(spark, f"{self.root}/history")

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def _landed_batches(self) -> list[int]:
        """Batch ids that have landed rows, from the folder names (no scan)."""
        seen = set()
        for epoch in list_dirs(self.spark, self.landing):
            if epoch.startswith("epoch="):
                for part in list_dirs(self.spark, f"{self.landing}/{epoch}"):
                    if part.startswith("batch_id="):
                        seen.add(int(part.split("=", 1)[1]))
        return sorted(seen)

    def landed(self, batch_id: int) -> DataFrame:
        """Every landed row of one batch, once (a replayed epoch lands the same rows again)."""
        paths = [
            f"{self.landing}/{e}/batch_id={batch_id}"
            for e in list_dirs(self.spark, self.landing)
            if e.startswith("epoch=") and f"batch_id={batch_id}" in list_dirs(self.spark, f"{self.landing}/{e}")
        ]
        schema = T.StructType([f for f in SCHEMAS["income_book"].fields if f.name != "batch_id"])
        rows = self.spark.read.schema(schema).parquet(*paths).dropDuplicates(["entry_id"])
        return rows.withColumn("batch_id", F.lit(batch_id).cast("long"))

    def apply_ready(self, final: bool = False) -> None:
        seen = self._landed_batches()
        done = set(self.history.applied_batches())
        ready = seen if final else seen[:-1]
        for b in ready:
            if b not in done:
                self.history.apply(dated_receipts(self.landed(b)), b)

    def process(self, rows: DataFrame, epoch_id: int) -> None:
        rows.write.mode("overwrite").partitionBy("batch_id").parquet(f"{self.landing}/epoch={epoch_id}")
        arrived = [int(p.split("=", 1)[1]) for p in list_dirs(self.spark, f"{self.landing}/epoch={epoch_id}") if p.startswith("batch_id=")]
        if arrived:
            self.history.rewind(min(arrived))
        self.apply_ready()

    def run(self, stream: DataFrame) -> DataFrame:
        _run(stream, self.process, f"{self.root}/checkpoint")
        self.apply_ready(final=True)
        return self.history.history()


class UploadStream:
    """Compares the workbooks that taxpayers announced with the ledger rows that arrived.

    Each table has its own stream, so they may arrive in any order.  Streaming
    aggregations keep the count of arrived rows and the latest announcement of
    each workbook, and every micro-batch writes only the workbooks it changed,
    to a folder of its own.  Both values only grow, so the current one is the
    largest written, however often a micro-batch is replayed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _follow(self, name: str, updates: DataFrame) -> None:
        def write(changed: DataFrame, epoch_id: int) -> None:
            changed.write.mode("overwrite").parquet(f"{self.root}/{name}/epoch={epoch_id}")

        query = updates.writeStream.outputMode("update").foreachBatch(write)
        query = query.option("checkpointLocation", f"{self.root}/checkpoint_{name}").trigger(availableNow=True).start()
        query.awaitTermination()

    def _written(self, name: str, value: str) -> DataFrame:
        paths = [f"{self.root}/{name}/{epoch}" for epoch in list_dirs(self.spark, f"{self.root}/{name}") if epoch.startswith("epoch=")]
        schema = f"batch_id bigint, taxpayer_id bigint, source_file string, {value}"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def follow_announcements(self, manifest: DataFrame) -> None:
        self._follow("announced", latest_announcements(manifest))

    def follow_ledger(self, ledger: DataFrame) -> None:
        self._follow("arrived", arrived_rows(ledger))

    def completeness(self) -> DataFrame:
        """State of every workbook announced or arrived so far, and whether its whole batch is complete."""
        books = workbook_states(self._written("announced", f"latest {LATEST}"), self._written("arrived", "arrived_rows bigint"))
        batches = books.groupBy(F.col("batch_id").alias("_batch")).agg(F.min(F.col("state") == "complete").alias("batch_complete"))
        return books.join(batches, F.col("batch_id").eqNullSafe(F.col("_batch"))).drop("_batch")


class ProcedureFailureStream:
    """Hourly call and failure counts of the procedure log, late rows included.

    A streaming aggregation without a watermark keeps every window in the
    checkpointed state store, so a row arriving hours late still updates
    its window; each micro-batch upserts the updated windows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/hourly")

    @staticmethod
    def aggregate(log: DataFrame) -> DataFrame:
        return log.groupBy(F.window("start_time", "1 hour").alias("w"), "sp_name").agg(
            F.count("*").cast("long").alias("calls"),
            F.count("error_message").cast("long").alias("failed"),
            F.count(F.when(F.col("end_time").isNull(), 1)).cast("long").alias("unfinished"),
        ).select(F.col("w.start").alias("window_start"), "sp_name", "calls", "failed", "unfinished")

    def process(self, updated: DataFrame, epoch_id: int) -> None:
        self.table.upsert(updated, ["window_start", "sp_name"])

    def run(self, stream: DataFrame) -> DataFrame:
        agg = self.aggregate(stream)
        q = (
            agg.writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        cur = self.table.current()
        return cur if cur is not None else self.spark.createDataFrame([], "window_start timestamp_ntz, sp_name string, calls long, failed long, unfinished long")


def has_state(spark: SparkSession, root: str) -> bool:
    return path_exists(spark, root)
