"""Jobs over the uploaded ledger and its change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.functions.dates import in_calendar, key_to_date
from kursbook.functions.text import plain_decimal
from kursbook.operators.content_history import ContentHistory
from kursbook.operators.history import STAGED_COLUMNS, HistoryStore, current_rows, dated_receipts, replay_history, stage_snapshot
from kursbook.plans import rates
from kursbook.session import new_state_dir
from kursbook.sources.tables import read_table

LAST_BATCH = 6


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "income_book")


def staged_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch staged at once (lots are numbered within each batch)."""
    return stage_snapshot(ledger(spark, data_dir))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of all batches, derived in one pass over the staged ledger."""
    return replay_history(staged_all(spark, data_dir), dated_receipts(ledger(spark, data_dir)))


def stage_income_snapshot(spark: SparkSession, data_dir: str, batch: int = LAST_BATCH) -> DataFrame:
    rows = ledger(spark, data_dir).filter(F.col("batch_id") == batch)
    return stage_snapshot(rows).select(*STAGED_COLUMNS)


def batch_ids(spark: SparkSession, data_dir: str) -> list[int]:
    """Ids of the batches to load, in order (the batch table is small and fixed)."""
    return [r.batch_id for r in read_table(spark, data_dir, "batches").select("batch_id").orderBy("batch_id").collect()]


def load_history(spark: SparkSession, data_dir: str, state_dir: str) -> HistoryStore:
    """Applies each batch in order to a history store, resuming after the last completed batch."""
    store = HistoryStore(spark, state_dir)
    batches = read_table(spark, data_dir, "batches")
    for b in batch_ids(spark, data_dir):
        receipts = dated_receipts(ledger(spark, data_dir).filter(F.col("batch_id") == b))
        store.apply(receipts, b, batches.filter(F.col("batch_id") == b))
    return store


def merge_income_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of all batches, written batch by batch."""
    store = load_history(spark, data_dir, new_state_dir(spark, "history"))
    return store.history()


def receipt_history_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of all batches in which receipts are recognised by their content, so that removed or re-sorted rows leave the others alone."""
    store, rows = ContentHistory(spark, new_state_dir(spark, "content-history")), ledger(spark, data_dir)
    for b in sorted(r.batch_id for r in rows.select("batch_id").distinct().collect()):
        store.apply(dated_receipts(rows.filter(F.col("batch_id") == b)), b)
    return store.history()


def history_as_of_batch(spark: SparkSession, data_dir: str, batch: int = 3) -> DataFrame:
    rows = current_rows(history(spark, data_dir), as_of_batch=batch)
    return rows.select(
        "natural_key", "history_id", "taxpayer_id", "date_id", "lot_order", "income_usd", "exchange_date_id", "exchange_value", "exchange_rate"
    )


def income_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts inserted, updated and deleted per batch and taxpayer."""
    h = history(spark, data_dir)
    opened = h.select("natural_key", "batch_id", "taxpayer_id", F.lit(1).alias("o"), F.lit(0).alias("c"))
    closed = h.filter(F.col("end_batch_id").isNotNull()).select(
        "natural_key", F.col("end_batch_id").alias("batch_id"), "taxpayer_id", F.lit(0).alias("o"), F.lit(1).alias("c")
    )
    per_key = opened.unionByName(closed).groupBy("batch_id", "taxpayer_id", "natural_key").agg(F.max("o").alias("o"), F.max("c").alias("c"))
    return per_key.groupBy("batch_id", "taxpayer_id").agg(
        F.sum(F.when((F.col("o") == 1) & (F.col("c") == 0), 1).otherwise(0)).cast("long").alias("inserted"),
        F.sum(F.when((F.col("o") == 1) & (F.col("c") == 1), 1).otherwise(0)).cast("long").alias("updated"),
        F.sum(F.when((F.col("o") == 0) & (F.col("c") == 1), 1).otherwise(0)).cast("long").alias("deleted"),
    )


def late_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First versions of batch b >= 2 dated before the run day of batch b-1."""
    h = history(spark, data_dir)
    batches = read_table(spark, data_dir, "batches").select("batch_id", key_to_date("date_id").alias("run_day"))
    prev = batches.select((F.col("batch_id") + 1).alias("batch_id"), F.col("run_day").alias("prev_run_day"))
    first_batch = h.groupBy("natural_key").agg(F.min("batch_id").alias("first_batch"))
    firsts = h.join(first_batch, "natural_key").filter((F.col("batch_id") == F.col("first_batch")) & (F.col("batch_id") >= 2))
    out = firsts.join(F.broadcast(batches), "batch_id").join(F.broadcast(prev), "batch_id")
    receipt_day = key_to_date("date_id")
    return out.filter(receipt_day < F.col("prev_run_day")).select(
        "natural_key", "batch_id", "taxpayer_id", "date_id", "income_usd", F.datediff("run_day", receipt_day).cast("int").alias("days_late")
    )


def dropped_reasons(rows: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Reason each ledger row yields no income fact, NULL when it yields one."""
    day = F.to_date("receipt_date")
    rated = rows.join(F.broadcast(daily_rates.select(F.col("day").alias("_rate_day"))), day == F.col("_rate_day"), "left")
    reason = (
        F.when(F.col("receipt_date").isNull(), "no_date")
        .when(~in_calendar(day), "outside_calendar")
        .when(F.col("income_usd").isNull(), "no_amount")
        .when(F.col("_rate_day").isNull(), "no_rate")
    )
    return rated.withColumn("reason", reason)


def dropped_receipts(spark: SparkSession, data_dir: str, batch: int = LAST_BATCH) -> DataFrame:
    """Quarantine of the batch's receipts that never reach the income facts."""
    daily = rates.daily_rates_from(rates.quotes_from(rates.documents(spark, data_dir, max_batch=batch)))
    rows = ledger(spark, data_dir).filter(F.col("batch_id") == batch)
    out = dropped_reasons(rows, daily).filter(F.col("reason").isNotNull()).select("entry_id", "taxpayer_id", "reason")
    path = new_state_dir(spark, "dropped_receipts")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of one taxpayer and batch equal in day and every amount."""
    rows = ledger(spark, data_dir).filter(F.col("receipt_date").isNotNull())
    keys = [
        "batch_id",
        "taxpayer_id",
        F.to_date("receipt_date").alias("receipt_day"),
        "income_usd",
        F.to_date("exchange_date").alias("_exchange_day"),
        "exchange_value",
        "exchange_rate",
    ]
    groups = rows.groupBy(*keys).agg(F.count("*").cast("int").alias("copies"), F.sort_array(F.collect_list("entry_id")).alias("entry_ids"))
    return groups.filter(F.col("copies") >= 2).select("batch_id", "taxpayer_id", "receipt_day", "income_usd", "copies", "entry_ids")


def ledger_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ledger(spark, data_dir)
    day = F.to_date("receipt_date")
    sale_day = F.to_date("exchange_date")

    def n(cond):
        return F.count(F.when(cond, 1)).cast("long")

    return rows.groupBy("batch_id").agg(
        F.count("*").cast("long").alias("rows"),
        n(F.col("receipt_date").isNull()).alias("null_receipt"),
        n(~in_calendar(day)).alias("outside_calendar"),
        n(F.col("receipt_date") != F.to_timestamp_ntz(day)).alias("receipt_with_time"),
        n(F.col("income_usd").isNull()).alias("null_income"),
        n(F.col("income_usd") <= 0).alias("non_positive_income"),
        n(sale_day < day).alias("sale_before_receipt"),
        n(F.col("exchange_value") > F.col("income_usd")).alias("sale_above_income"),
        n(F.col("exchange_date").isNotNull() & F.col("exchange_value").isNull()).alias("sale_without_value"),
        n(F.col("exchange_date").isNull() & F.col("exchange_value").isNotNull()).alias("value_without_sale"),
        n(F.col("account_id").isNull()).alias("null_account"),
    )


def taxpayer_activity_summary(spark: SparkSession, data_dir: str, batch: int = LAST_BATCH) -> DataFrame:
    rows = ledger(spark, data_dir).filter(F.col("batch_id") == batch)
    per = rows.groupBy("taxpayer_id").agg(
        F.count("*").cast("long").alias("rows"),
        F.min(F.to_date("receipt_date")).alias("first_receipt"),
        F.max(F.to_date("receipt_date")).alias("last_receipt"),
        F.sum("income_usd").cast("decimal(38,4)").alias("income_usd"),
        F.count("exchange_date").cast("long").alias("sales"),
        F.countDistinct("source_file").cast("long").alias("files"),
    )
    tp = read_table(spark, data_dir, "taxpayers").select("taxpayer_id", F.lower(F.trim("status")).alias("status"))
    return per.join(tp, "taxpayer_id", "left").select(
        "taxpayer_id", "rows", "first_receipt", "last_receipt", "income_usd", "sales", "files", "status"
    )


def format_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ledger(spark, data_dir)
    return rows.select(
        "entry_id", plain_decimal(F.col("income_usd")).alias("income_text"), plain_decimal(F.col("exchange_value")).alias("exchange_value_text")
    )


