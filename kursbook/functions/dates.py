"""Date keys and calendar generation.

A day is keyed by its ``yyyyMMdd`` integer.  Keys are only ever built from
dates and turned back into dates; arithmetic always happens on dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Calendar the ledger jobs run on by default: first and last day covered.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(day: Column | str) -> Column:
    """``yyyyMMdd`` integer key of a date (NULL stays NULL)."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(key: Column | str) -> Column:
    k = _col(key)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def key_year(key: Column | str) -> Column:
    return F.floor(_col(key) / 10000).cast("int")


def key_month(key: Column | str) -> Column:
    return (F.floor(_col(key) / 100) % 100).cast("int")


def key_quarter(key: Column | str) -> Column:
    return (F.floor((key_month(key) - 1) / 3) + 1).cast("int")


def month_start_key(key: Column | str) -> Column:
    """Key of the first day of the key's month, by integer division."""
    return (F.floor(_col(key) / 100) * 100 + 1).cast("int")


def in_calendar(day: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    return _col(day).between(F.lit(start), F.lit(end))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """Every day from ``start`` to ``end``, both included; empty when start > end."""
    n = max((end - start).days + 1, 0)
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def date_attributes(df: DataFrame, day: str = "day") -> DataFrame:
    """Day, month and quarter numbers plus month and quarter bounds."""
    d = F.col(day)
    first_of_quarter = F.trunc(d, "quarter")
    return df.select(
        "*",
        date_key(d).alias("date_id"),
        F.dayofyear(d).alias("day_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.datediff(d, first_of_quarter) + 1).alias("day_of_quarter"),
        F.month(d).alias("month_of_year"),
        ((F.month(d) - 1) % 3 + 1).alias("month_of_quarter"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.last_day(d).alias("last_of_month"),
        first_of_quarter.alias("first_of_quarter"),
        F.date_sub(F.add_months(first_of_quarter, 3), 1).alias("last_of_quarter"),
    )


# Cultures accepted for day and month names, mapped to Java locale tags.
CULTURES = {"ru-ru": "ru-RU", "en-us": "en-US"}


def localized_date_names(df: DataFrame, day: str = "day", culture: str = "ru-ru") -> DataFrame:
    """Full weekday name and stand-alone month name in ``culture``.

    ``LLLL`` is the stand-alone (nominative) month form; ``MMMM`` would give
    the genitive form in Russian.  The month name starts with a capital.
    """
    locale = CULTURES.get(culture.lower(), culture)
    as_text = lambda pattern: F.to_csv(F.struct(F.col(day)), {"dateFormat": pattern, "locale": locale})
    return df.withColumn("day_name", as_text("EEEE")).withColumn("month_name", F.initcap(as_text("LLLL")))


def week_of_year(day: Column | str) -> Column:
    """Week number with weeks starting on Sunday and 1 January in week 1."""
    d = _col(day)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def date_display_columns(df: DataFrame, day: str = "day") -> DataFrame:
    d = F.col(day)
    return df.select(
        "*",
        week_of_year(d).alias("week_of_year"),
        F.date_format(d, "EEEE").alias("english_day_name"),
        F.date_format(d, "MMMM").alias("english_month_name"),
        F.date_format(d, "dd.MM.yyyy").alias("russian_date"),
    )


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END, culture: str = "ru-ru") -> DataFrame:
    """The calendar dimension: one row per day with keys, attributes and names."""
    days = date_spine(spark, start, end)
    return date_display_columns(localized_date_names(date_attributes(days), culture=culture))
