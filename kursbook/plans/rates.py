"""Jobs over the official exchange rates.

Rate documents are small (one row per fetch, bounded by the request
windows of ten years), but everything is still written as DataFrame plans
so the same code serves a landing table of any size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kursbook.functions.dates import CALENDAR_END, CALENDAR_START, date_key, date_spine, in_calendar
from kursbook.operators import series
from kursbook.operators.tables import VersionedTable
from kursbook.session import new_state_dir
from kursbook.sources import rate_xml
from kursbook.sources.tables import read_table

RATE_SERVICE_URL = "https://rates.example.test/api/v2/dynamic"
BASE_CURRENCY = "USD"


def documents(spark: SparkSession, data_dir: str, max_batch: int | None = None, below_batch: int | None = None) -> DataFrame:
    docs = read_table(spark, data_dir, "rate_documents")
    if max_batch is not None:
        docs = docs.filter(F.col("batch_id") <= max_batch)
    if below_batch is not None:
        docs = docs.filter(F.col("batch_id") < below_batch)
    return docs


def quotes_from(docs: DataFrame) -> DataFrame:
    """Winning quote per currency and day, with the supplying batch."""
    return rate_xml.choose_quotes(rate_xml.quote_candidates(docs))


def written_quotes(docs: DataFrame) -> DataFrame:
    """``quotes_from``, written out: each document is parsed once, however often a plan reads the quotes."""
    path = new_state_dir(docs.sparkSession, "chosen-quotes")
    quotes_from(docs).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def daily_rates_from(quotes: DataFrame, currency: str = BASE_CURRENCY, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Forward-filled daily rate of one currency: date_id, day, rate, batch_id."""
    one = quotes.filter(F.col("currency") == currency)
    return series.fill_forward(one, by="currency", start=start, end=end).select("date_id", "day", "rate", "batch_id")


def land_quotes(docs: DataFrame, out_dir: str) -> DataFrame:
    """Shreds documents, writes quarantine and quote tables, returns the quote table."""
    spark = docs.sparkSession
    rate_xml.with_document_state(rate_xml.distinct_documents(docs)).drop("body").write.mode("overwrite").parquet(f"{out_dir}/documents")
    states = spark.read.parquet(f"{out_dir}/documents")
    states.filter(F.col("state") != "usable").select("doc_id", "batch_id", "currency", "url", "status", F.col("state").alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine_documents")
    candidates = rate_xml.shredded_candidates(states)
    candidates.filter(~F.col("valid")).select(
        "doc_id", "record_no", "currency", "date_text", "nominal_text", "value_text"
    ).write.mode("overwrite").parquet(f"{out_dir}/quarantine_records")
    rate_xml.choose_quotes(candidates).write.mode("overwrite").parquet(f"{out_dir}/quotes")
    return spark.read.parquet(f"{out_dir}/quotes")


def parse_rate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One official quote per currency and day, bad documents and records quarantined."""
    quotes = land_quotes(documents(spark, data_dir), new_state_dir(spark, "quotes"))
    return quotes.select("currency", "quote_date", "nominal", "rate", "doc_id", "fetched_at")


def rate_document_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable fetches, and whether a later fetch of the same URL succeeded."""
    states = rate_xml.with_document_state(rate_xml.distinct_documents(documents(spark, data_dir))).drop("records", "body")
    last_ok = states.filter(F.col("state") == "usable").groupBy("url").agg(F.max("fetched_at").alias("_last_ok"))
    bad = states.filter(F.col("state") != "usable").join(last_ok, "url", "left")
    return bad.select(
        "doc_id",
        "batch_id",
        F.upper(F.trim("currency")).alias("currency"),
        "url",
        F.col("state").alias("reason"),
        F.coalesce(F.col("_last_ok") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


def quote_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    q = series.quote_intervals(quotes_from(documents(spark, data_dir)))
    return q.select("currency", "valid_from", "valid_to", "rate")


def refresh_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD rate of every day from the first to the last quote, upserted by day."""
    daily = daily_rates_from(quotes_from(documents(spark, data_dir)))
    table = VersionedTable(spark, new_state_dir(spark, "daily_rates"))
    return table.upsert(daily, ["date_id"]).select("date_id", "day", "rate", "batch_id")


def daily_rates_extend_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rates of every currency, the last quote carried to the calendar end."""
    filled = series.fill_forward(quotes_from(documents(spark, data_dir)), extend_last=True)
    return filled.select(
        "currency", "day", "rate", "quote_date", F.datediff("day", "quote_date").cast("int").alias("stale_days")
    )


def rate_nominal_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rate of every currency per single unit, from its first to its last quote.

    The divisor is the nominal of the quote that is valid on the day.  Quotes
    with a nominal below 1 are left out.
    """
    quotes = quotes_from(documents(spark, data_dir)).filter(F.col("nominal") >= 1)
    unit_rate = F.round(F.col("rate") / F.col("nominal"), 8).cast("decimal(22,8)")
    return series.fill_forward(quotes).select("currency", "day", "rate", F.col("nominal").cast("int").alias("nominal"), unit_rate.alias("unit_rate"))


def quote_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency days quoted with different values by different fetches."""
    candidates = rate_xml.quote_candidates(documents(spark, data_dir)).filter("valid")
    kept = rate_xml.choose_quotes(candidates).select("currency", "quote_date", F.col("rate").alias("kept_rate"))
    conflicts = candidates.groupBy("currency", "quote_date").agg(
        F.countDistinct("rate").cast("int").alias("distinct_rates"), F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate")
    ).filter(F.col("distinct_rates") >= 2)
    return conflicts.join(kept, ["currency", "quote_date"], "left").select(
        "currency", "quote_date", "distinct_rates", "min_rate", "max_rate", "kept_rate"
    )


def rate_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    q = quotes_from(documents(spark, data_dir))
    return q.groupBy("currency", F.trunc("quote_date", "month").alias("month")).agg(
        F.count("*").cast("int").alias("quotes"),
        F.min_by("rate", "quote_date").alias("first_rate"),
        F.max_by("rate", "quote_date").alias("last_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg("rate").cast("double").alias("mean_rate"),
    )


def rate_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    q = quotes_from(documents(spark, data_dir))
    w = Window.partitionBy("currency").orderBy("quote_date")
    q = q.withColumn("prev_date", F.lag("quote_date").over(w)).withColumn("prev_rate", F.lag("rate").over(w))
    change = (F.col("rate") - F.col("prev_rate")).cast("decimal(18,4)")
    return q.filter(F.col("prev_date").isNotNull()).select(
        "currency",
        "quote_date",
        "prev_date",
        "rate",
        "prev_rate",
        change.alias("change"),
        (F.lit(100.0) * change.cast("double") / F.col("prev_rate").cast("double")).alias("change_pct"),
        F.datediff("quote_date", "prev_date").cast("int").alias("gap_days"),
    )


def calendar_days(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    return date_spine(spark, start, end).withColumn("date_id", date_key("day"))


def missing_days_for_batch(spark: SparkSession, data_dir: str, batch: int = 6, include_sale_dates: bool = False) -> DataFrame:
    """Days between the batch's first and last calendar receipt day with no known USD rate.

    Known rates come from documents of earlier batches only.  With
    ``include_sale_dates`` the sale days widen the bounds as well.
    """
    ledger = read_table(spark, data_dir, "income_book").filter(F.col("batch_id") == batch)
    days = ledger.select(F.to_date("receipt_date").alias("d"))
    if include_sale_dates:
        days = days.unionByName(ledger.select(F.to_date("exchange_date").alias("d")))
    days = days.filter(in_calendar("d"))
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    wanted = series.day_range(bounds)
    known = daily_rates_from(quotes_from(documents(spark, data_dir, below_batch=batch)))
    return series.missing_days(wanted, known).select("day", date_key("day").alias("date_id"))


def missing_rate_days(spark: SparkSession, data_dir: str, batch: int = 6) -> DataFrame:
    return missing_days_for_batch(spark, data_dir, batch)


def rate_gap_islands(spark: SparkSession, data_dir: str, batch: int = 6) -> DataFrame:
    return series.islands(missing_days_for_batch(spark, data_dir, batch))


def fetch_month_periods(spark: SparkSession, data_dir: str, batch: int = 6) -> DataFrame:
    return series.month_periods(rate_gap_islands(spark, data_dir, batch))


def run_day(spark: SparkSession, data_dir: str, batch: int) -> dt.date:
    """Run day of a batch, read from the (small, fixed-size) batch table."""
    row = read_table(spark, data_dir, "batches").filter(F.col("batch_id") == batch).select("date_id").first()
    if row is None:
        raise ValueError(f"unknown batch {batch}")
    k = row.date_id
    return dt.date(k // 10000, k // 100 % 100, k % 100)


def rate_request_windows(spark: SparkSession, data_dir: str, batch: int = 6, base_url: str = RATE_SERVICE_URL) -> DataFrame:
    periods = fetch_month_periods(spark, data_dir, batch)
    windows = series.request_windows(periods, run_day(spark, data_dir, batch))
    return windows.select("period_start", "window_no", "date_from", "date_to", series.request_url(base_url, BASE_CURRENCY).alias("url"))


def days_in_periods(spark: SparkSession, data_dir: str, batch: int = 6) -> DataFrame:
    periods = fetch_month_periods(spark, data_dir, batch)
    return series.days_in_periods(calendar_days(spark), periods).select("day", "date_id", "period_start")

