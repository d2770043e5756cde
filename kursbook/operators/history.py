"""Staging of ledger snapshots and their type-2 change history.

Every batch uploads a full snapshot of each taxpayer's workbook.  A receipt
is identified by taxpayer, receipt day and its position among that day's
receipts in load order (``natural_key``); its tracked values are hashed
into ``version_key``.  The history holds one row per version with the
batch that opened it and the batch that closed it (NULL while open).

Two equivalent ways build the history:

* a ``HistoryStore`` merges one batch after the other into the open
  versions and writes the outcome to a folder per batch, so a stopped load
  resumes from the last completed batch;
* ``replay_history`` derives the whole history of many batches in one
  pass: one shuffle by receipt day and a window over each key's batches.
"""

from __future__ import annotations

from collections import Counter

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kursbook.functions.dates import CALENDAR_END, CALENDAR_START, date_key, in_calendar
from kursbook.functions.keys import natural_key, version_key
from kursbook.session import path_exists
from kursbook.sources.tables import MONEY, RATE

STAGED_COLUMNS = [
    "entry_id",
    "taxpayer_id",
    "date_id",
    "lot_order",
    "natural_key",
    "version_key",
    "income_usd",
    "exchange_date_id",
    "exchange_value",
    "exchange_rate",
]

HISTORY_COLUMNS = [
    "history_id",
    "natural_key",
    "batch_id",
    "end_batch_id",
    "version_key",
    "taxpayer_id",
    "date_id",
    "lot_order",
    "income_usd",
    "exchange_date_id",
    "exchange_value",
    "exchange_rate",
]

ROWS_PER_TASK = 500_000

#: A receipt's identity and its tracked values; both keys are hashes of these.
RECEIPT = ["taxpayer_id", "date_id", "lot_order"]
VALUES = ["income_usd", "exchange_date_id", "exchange_value", "exchange_rate"]

#: Versions as a store keeps them; ``uploaded`` is set where the batch's upload holds the receipt.
STORED = T.StructType(
    [
        T.StructField("taxpayer_id", T.LongType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("lot_order", T.IntegerType()),
        T.StructField("history_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("end_batch_id", T.LongType()),
        T.StructField("income_usd", MONEY),
        T.StructField("exchange_date_id", T.IntegerType()),
        T.StructField("exchange_value", MONEY),
        T.StructField("exchange_rate", RATE),
        T.StructField("uploaded", T.BooleanType()),
    ]
)

#: An open version with its keys.
VERSION_SCHEMA = T.StructType(
    [
        T.StructField("history_id", T.LongType()),
        T.StructField("natural_key", T.StringType()),
        T.StructField("version_key", T.StringType()),
        *[STORED[c] for c in (*RECEIPT, *VALUES, "batch_id")],
    ]
)


def dated_receipts(ledger: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END, keep: list[str] | None = None) -> DataFrame:
    """Ledger rows with a receipt day in the calendar, their days as keys; ``keep`` lists extra columns to carry."""
    receipt_day = F.to_date("receipt_date")
    sale_day = F.to_date("exchange_date")
    return ledger.filter(in_calendar(receipt_day, start, end)).select(
        "entry_id",
        "batch_id",
        "taxpayer_id",
        *(keep or []),
        date_key(receipt_day).alias("date_id"),
        F.when(in_calendar(sale_day, start, end), date_key(sale_day)).alias("exchange_date_id"),
        "income_usd",
        "exchange_value",
        "exchange_rate",
    )


def deal_by_day(rows: DataFrame, n_rows: int) -> DataFrame:
    """Rows dealt by taxpayer and day over as many tasks as ``n_rows`` need, so that a task's share does not grow with the ledger."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK), "taxpayer_id", "date_id")


def stage_snapshot(
    ledger: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    money_scale: int = 2,
    keep: list[str] | None = None,
) -> DataFrame:
    """Stage ledger rows: calendar receipts only, lots numbered, keys computed.

    Rows whose receipt day is NULL or outside the calendar are dropped.
    ``lot_order`` numbers one taxpayer's receipts of one day from 1 in
    load order (``entry_id``).  Rows are dealt by taxpayer and day, so even a
    taxpayer holding a large share of the ledger is spread over many
    partitions, and what follows a receipt through the batches needs no
    further shuffle.  ``keep`` lists extra columns to carry.
    """
    c = F.col
    rows = dated_receipts(ledger, start, end, keep).repartition("taxpayer_id", "date_id")
    lots = Window.partitionBy("batch_id", "taxpayer_id", "date_id").orderBy("entry_id")
    rows = rows.withColumn("lot_order", F.row_number().over(lots).cast("int"))
    return rows.withColumn("natural_key", natural_key(c("taxpayer_id"), c("date_id"), c("lot_order"))).withColumn(
        "version_key",
        version_key(
            c("taxpayer_id"),
            c("date_id"),
            c("lot_order"),
            c("income_usd"),
            c("exchange_date_id"),
            c("exchange_value"),
            c("exchange_rate"),
            money_scale,
        ),
    )


def with_keys(versions: DataFrame, money_scale: int = 2) -> DataFrame:
    """Adds ``natural_key`` and ``version_key``."""
    return versions.withColumn("natural_key", natural_key(*map(F.col, RECEIPT))).withColumn("version_key", version_key(*map(F.col, [*RECEIPT, *VALUES]), money_scale))


def merge_upload(open_versions: DataFrame, upload: DataFrame, batch_id: int, scope: str = "all", money_scale: int = 2) -> DataFrame:
    """The versions open after a non-empty upload and those that it closes, as ``STORED`` rows.

    ``upload`` holds staged rows, or those of ``dated_receipts``: lots are then
    numbered here, and one shuffle by taxpayer and day does both, over as many
    tasks as the rows need to be sorted in memory.  An open
    version whose receipt is absent from the upload, or present with other
    values, closes; a row that is new or changed opens a version.  With
    ``scope="window"`` versions dated outside the upload's days stay open.
    """
    absent_closes = F.lit(True)
    if scope == "window":
        bounds = upload.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi")).first()
        absent_closes = F.col("date_id").between(bounds.lo, bounds.hi)
    elif scope != "all":
        raise ValueError(f"unknown delete scope {scope!r}")
    this, none = F.lit(batch_id).cast("long"), F.lit(None)
    numbered = "lot_order" in upload.columns
    was = open_versions.select(*RECEIPT, "history_id", "batch_id", *VALUES, F.lit(False).alias("new"))
    lot = F.col("lot_order") if numbered else none.cast("int").alias("lot_order")
    rows = upload.select("taxpayer_id", "date_id", lot, F.col("entry_id").alias("history_id"), this.alias("batch_id"), *VALUES, F.lit(True).alias("new"))
    rows = was.unionByName(rows)
    rows = deal_by_day(rows, rows.count())
    if not numbered:
        place = F.row_number().over(Window.partitionBy("taxpayer_id", "date_id", "new").orderBy("history_id"))
        rows = rows.withColumn("lot_order", F.when(F.col("new"), place).otherwise(F.col("lot_order")).cast("int"))
    version = F.struct("history_id", "batch_id", *VALUES)
    receipts = rows.groupBy(*RECEIPT).agg(F.max(F.when(~F.col("new"), version)).alias("was"), F.max(F.when(F.col("new"), version)).alias("row"))

    in_upload, was_open = F.col("row").isNotNull(), F.col("was").isNotNull()
    same = in_upload & was_open
    for c in VALUES:
        old, new = F.col(f"was.{c}"), F.col(f"row.{c}")
        same &= old.eqNullSafe(new) if c == "exchange_date_id" else F.round(old, money_scale).eqNullSafe(F.round(new, money_scale))

    def stored(side: str, end: F.Column) -> F.Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in ("history_id", "batch_id", *VALUES)], end.cast("long").alias("end_batch_id"), in_upload.alias("uploaded"))

    stays = same | (~in_upload & ~absent_closes)
    versions = F.array(F.when(stays, stored("was", none)), F.when(was_open & ~stays, stored("was", this)), F.when(in_upload & ~same, stored("row", none)))
    out = receipts.select(*RECEIPT, F.explode(F.array_compact(versions)).alias("v")).select(*RECEIPT, "v.*")
    return out.select(*STORED.names)


def replay_history(staged: DataFrame, receipts: DataFrame | None = None) -> DataFrame:
    """The full history of many staged batches in one pass.

    Batches are applied in ``batch_id`` order and empty batches change
    nothing, so only batches with staged rows form the sequence.  Within a
    natural key, a row opens a version unless the same key was staged in
    the previous non-empty batch with the same content key; a version ends
    in the non-empty batch after the last batch of its run.  A version's
    values are those of the row that opened it, and its ``history_id`` is
    that row's load-order id, unique and increasing with creation.  The batches
    are read from ``receipts``, the rows behind ``staged``, where given: that spares a shuffle.
    """
    seq = (staged if receipts is None else receipts).select("batch_id").distinct()
    order = Window.orderBy("batch_id")
    seq = seq.select(
        "batch_id", F.lag("batch_id").over(order).alias("_prev_nonempty"), F.lead("batch_id").over(order).alias("_next_nonempty")
    )
    rows = staged.join(F.broadcast(seq), "batch_id")
    w = Window.partitionBy(*RECEIPT).orderBy("batch_id")
    starts = (
        F.lag("batch_id").over(w).isNull()
        | (F.lag("batch_id").over(w) != F.col("_prev_nonempty"))
        | (F.lag("version_key").over(w) != F.col("version_key"))
    )
    rows = rows.withColumn("_start", F.when(starts, 1).otherwise(0))
    rows = rows.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min_by(F.struct("entry_id", "natural_key", "version_key", *VALUES), "batch_id")
    agg = rows.groupBy(*RECEIPT, "_run").agg(F.min("batch_id").alias("batch_id"), F.max_by("_next_nonempty", "batch_id").alias("end_batch_id"), first.alias("_first"))
    return agg.select("*", "_first.*").withColumnRenamed("entry_id", "history_id").select(*HISTORY_COLUMNS)


def current_rows(history: DataFrame, as_of_batch: int | None = None) -> DataFrame:
    """Versions open after the last batch, or after ``as_of_batch`` when given."""
    if as_of_batch is None:
        return history.filter(F.col("end_batch_id").isNull())
    return history.filter(
        (F.col("batch_id") <= as_of_batch) & (F.col("end_batch_id").isNull() | (F.col("end_batch_id") > as_of_batch))
    )


class HistoryStore:
    """Type-2 history kept as one folder per batch below ``root``.

    ``after=b`` holds the versions open after batch b and those that it
    closed, so the next batch and the facts read the current state without
    joining the whole history.  Keys are hashes of stored columns and are
    made on reading.

    ``applied`` records completed batches and is appended last, so a batch
    that stopped half way is simply run again; no folder of a completed
    batch is rewritten unless the store is rewound to before it.  Amounts
    equal at ``money_scale`` decimals are the same.
    """

    def __init__(self, spark: SparkSession, root: str, scope: str = "all", money_scale: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.scope = scope
        self.money_scale = money_scale
        self._applied: set[int] | None = None

    @property
    def applied_path(self) -> str:
        return f"{self.root}/applied"

    @property
    def rewound_path(self) -> str:
        return f"{self.root}/rewound"

    def _read(self, batches: list[int]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).parquet(*[f"{self.root}/after={b}" for b in batches])

    def applied_batches(self) -> list[int]:
        """Completed batch ids (read once, then kept up to date by ``apply``)."""
        if self._applied is None:
            times: Counter[int] = Counter()
            for path, step in ((self.applied_path, 1), (self.rewound_path, -1)):
                if path_exists(self.spark, path):
                    for r in self.spark.read.parquet(path).groupBy("batch_id").count().collect():
                        times[r.batch_id] += step * r["count"]
            self._applied = {b for b, n in times.items() if n > 0}
        return sorted(self._applied)

    def rewind(self, batch_id: int) -> None:
        """Forget this batch and all later ones, so that they can be applied again; one append records it."""
        later = [b for b in self.applied_batches() if b >= batch_id]
        if later:
            self.spark.createDataFrame([(b,) for b in later], "batch_id long").coalesce(1).write.mode("append").parquet(self.rewound_path)
            self._applied -= set(later)

    def _below(self, below: int | None) -> list[int]:
        return [b for b in self.applied_batches() if below is None or b < below]

    def _open(self, below: int | None = None) -> DataFrame:
        return self._read(self._below(below)[-1:]).filter("end_batch_id IS NULL")

    def history(self, below: int | None = None) -> DataFrame:
        """All versions of completed batches, with ``end_batch_id``."""
        closed = self._read(self._below(below)).filter("end_batch_id IS NOT NULL")
        return with_keys(closed.unionByName(self._open(below)), self.money_scale).select(*HISTORY_COLUMNS)

    def open_versions(self, below: int | None = None) -> DataFrame:
        """Versions open after the last completed batch before ``below`` (all batches when None)."""
        return with_keys(self._open(below), self.money_scale).select(*VERSION_SCHEMA.names)

    def apply(self, upload: DataFrame, batch_id: int, batch_row: DataFrame | None = None) -> bool:
        """Apply one batch's upload (see ``merge_upload``); returns False when it was already applied.

        An empty upload changes nothing: the versions open before stay open.
        """
        if batch_id in self.applied_batches():
            return False
        path, before = f"{self.root}/after={batch_id}", self._open(batch_id)
        merge_upload(before, upload, batch_id, self.scope, self.money_scale).write.mode("overwrite").option("compression", "zstd").parquet(path)
        if self._read([batch_id]).filter("uploaded").isEmpty():
            before.withColumn("uploaded", F.lit(False)).write.mode("overwrite").option("compression", "zstd").parquet(path)
        if batch_row is None:
            batch_row = self.spark.createDataFrame([(batch_id,)], "batch_id long")
        batch_row.write.mode("append").parquet(self.applied_path)
        self._applied.add(batch_id)
        return True

    def changed(self, batch_id: int) -> DataFrame:
        """The versions that one batch opened or, with an ``end_batch_id``, closed."""
        rows = self._read([batch_id]) if batch_id in self.applied_batches() else self._read([])
        return with_keys(rows.filter((F.col("batch_id") == batch_id) | (F.col("end_batch_id") == batch_id)), self.money_scale)

    def staged_receipts(self, batch_id: int) -> DataFrame:
        """Identity of every receipt in one batch's upload."""
        return self._read([batch_id]).filter("uploaded AND end_batch_id IS NULL").select(*RECEIPT)
