"""Daily series over sparse quotes: validity intervals, forward fill, gaps.

Quotes exist for publication days only.  A quote is valid from its day
until the day before the next quote of the same series; days are
materialised by exploding each interval, which turns the as-of join of
days to quotes into plain row generation with no range join.  Every
window here is partitioned by the series key (currency) and holds at most
one row per calendar day, so its size is bounded by the calendar, not by
the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursbook.functions.dates import CALENDAR_END, CALENDAR_START, date_key


def quote_intervals(quotes: DataFrame, by: str = "currency", day: str = "quote_date", end: dt.date | None = None) -> DataFrame:
    """Adds ``valid_from`` and ``valid_to`` to each quote.

    ``valid_to`` is the day before the next quote of the series; the last
    quote is valid on its own day only, or up to ``end`` when given.
    """
    w = Window.partitionBy(by).orderBy(day)
    last_to = F.col(day) if end is None else F.greatest(F.col(day), F.lit(end))
    return quotes.withColumn("valid_from", F.col(day)).withColumn(
        "valid_to", F.coalesce(F.date_sub(F.lead(day).over(w), 1), last_to)
    )


def fill_forward(
    quotes: DataFrame,
    by: str = "currency",
    day: str = "quote_date",
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    extend_last: bool = False,
) -> DataFrame:
    """One row per series and calendar day covered by a quote interval.

    Each day carries every column of the latest quote on or before it.
    Days before the first quote get no row; days after the last get one
    only with ``extend_last`` (up to ``end``).
    """
    iv = quote_intervals(quotes, by, day, end if extend_last else None)
    lo = F.greatest(F.col("valid_from"), F.lit(start))
    hi = F.least(F.col("valid_to"), F.lit(end))
    days = iv.filter(lo <= hi).withColumn("day", F.explode(F.sequence(lo, hi)))
    return days.drop("valid_from", "valid_to").withColumn("date_id", date_key("day"))


def missing_days(days_wanted: DataFrame, known_days: DataFrame, day: str = "day") -> DataFrame:
    """Days of ``days_wanted`` that ``known_days`` lacks (anti join)."""
    return days_wanted.join(known_days.select(day).distinct(), day, "left_anti")


def day_range(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every day from ``lo`` to ``hi`` of each bounds row, both included."""
    return bounds.filter(F.col(lo) <= F.col(hi)).select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias("day"))


def islands(days: DataFrame, day: str = "day", by: list[str] | None = None) -> DataFrame:
    """Maximal runs of consecutive days (gaps and islands).

    Consecutive days share ``day - row_number``; each run is numbered from 1
    in date order.  Columns: ``by``..., island_no, start_day, end_day, days.
    """
    by = by or []
    order = Window.partitionBy(*by).orderBy(day)
    grouped = days.select(*by, day).distinct().withColumn(
        "_grp", F.date_sub(F.col(day), F.row_number().over(order).cast("int"))
    )
    runs = grouped.groupBy(*by, "_grp").agg(
        F.min(day).alias("start_day"), F.max(day).alias("end_day"), F.count("*").cast("int").alias("days")
    )
    return runs.withColumn(
        "island_no", F.row_number().over(Window.partitionBy(*by).orderBy("start_day")).cast("int")
    ).select(*by, "island_no", "start_day", "end_day", "days")


def month_periods(island_rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Widens islands to whole months and merges ranges that overlap or touch.

    Each island becomes ``[first of start month, first of month after end)``.
    A range starts a new period when it begins after every earlier range
    has ended.  Columns: ``by``..., period_start, period_end and their keys.
    """
    by = by or []
    widened = island_rows.select(
        *by,
        F.trunc("start_day", "month").alias("s"),
        F.add_months(F.trunc("end_day", "month"), 1).alias("e"),
    )
    w = Window.partitionBy(*by).orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = widened.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0))
    numbered = flagged.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*by, "_grp").agg(F.min("s").alias("period_start"), F.max("e").alias("period_end"))
    return merged.select(
        *by,
        "period_start",
        "period_end",
        date_key("period_start").alias("date_id_start"),
        date_key("period_end").alias("date_id_end"),
    )


def request_windows(periods: DataFrame, today: dt.date, days: int = 55) -> DataFrame:
    """Cuts each period into consecutive windows of at most ``days`` days.

    A period covers ``period_start`` to ``period_end`` inclusive, the end
    clamped to ``today``; a period that starts after today is an error.
    """
    start = F.col("period_start")
    end = F.least(F.col("period_end"), F.lit(today))
    checked = periods.withColumn(
        "_end",
        F.when(start > F.lit(today), F.raise_error(F.concat(F.lit("period starts after today: "), start.cast("string")))).otherwise(end),
    )
    n = F.floor(F.datediff(F.col("_end"), start) / days).cast("int")
    k = checked.withColumn("_k", F.explode(F.sequence(F.lit(0), n)))
    date_from = F.date_add(start, F.col("_k") * days)
    return k.select(
        "*",
        (F.col("_k") + 1).cast("int").alias("window_no"),
        date_from.alias("date_from"),
        F.least(F.date_add(date_from, days - 1), F.col("_end")).alias("date_to"),
    ).drop("_k", "_end")


def request_url(base_url: str, currency: str = "USD"):
    """Request URL of a window: both dates as ``dd.MM.yyyy`` plus the currency code."""
    return F.concat(
        F.lit(base_url + "?date_from="),
        F.date_format("date_from", "dd.MM.yyyy"),
        F.lit("&date_to="),
        F.date_format("date_to", "dd.MM.yyyy"),
        F.lit("&cur=" + currency),
    )


def days_in_periods(calendar_days: DataFrame, periods: DataFrame) -> DataFrame:
    """Calendar days with ``period_start <= day < period_end``.

    The range join is rewritten as an equi-join: each period is exploded to
    its days first (periods are disjoint whole months, so the expansion is
    bounded by the calendar).
    """
    expanded = periods.filter(F.col("period_start") < F.col("period_end")).select(
        "period_start", F.explode(F.sequence("period_start", F.date_sub("period_end", 1))).alias("day")
    )
    return calendar_days.join(expanded, "day", "inner")


def neighbor_gaps(days: DataFrame, day: str = "day", by: list[str] | None = None) -> DataFrame:
    """Previous and next day of each day, the next day's key (0 after the last) and the distance to it."""
    by = by or []
    w = Window.partitionBy(*by).orderBy(day)
    nxt = F.lead(day).over(w)
    return days.select(
        "*",
        F.lag(day).over(w).alias("prev_day"),
        nxt.alias("next_day"),
        F.coalesce(date_key(nxt), F.lit(0)).alias("next_date_id"),
        F.datediff(nxt, F.col(day)).alias("days_to_next"),
    )
