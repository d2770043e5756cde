"""The calendar dimension for the days a ledger touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.functions.dates import calendar
from kursbook.session import new_state_dir, path_exists
from kursbook.sources.tables import read_table


def extend_calendar(ledger: DataFrame, path: str, culture: str = "ru-ru") -> None:
    """Adds the days from the ledger's first to its last receipt or sale to the calendar stored at ``path``.

    Only days that the table lacks are appended; stored days keep all their
    values.  So loading a range again changes nothing, and a load that was
    stopped adds the rest when it is repeated.  A ledger without any day adds
    none.
    """
    spark = ledger.sparkSession
    days = [F.to_date(c) for c in ("receipt_date", "exchange_date")]
    bounds = ledger.agg(F.least(*map(F.min, days)).alias("lo"), F.greatest(*map(F.max, days)).alias("hi")).first()
    if bounds.lo is None:
        return
    new = calendar(spark, bounds.lo, bounds.hi, culture)
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        new = new.join(stored.select("date_id"), "date_id", "left_anti").select(*stored.columns)
    new.write.mode("append").parquet(path)


def calendar_dimension(spark: SparkSession, data_dir: str, culture: str = "ru-ru") -> DataFrame:
    """Calendar rows from the first to the last receipt or sale day of the ledger, loaded into a new table."""
    path = f"{new_state_dir(spark, 'calendar')}/days"
    extend_calendar(read_table(spark, data_dir, "income_book"), path, culture)
    return spark.read.schema(calendar(spark, culture=culture).schema).parquet(path) if path_exists(spark, path) else calendar(spark, culture=culture).limit(0)
