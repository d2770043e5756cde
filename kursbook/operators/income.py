"""Rouble income facts and their totals.

The daily rate table has at most one row per calendar day, so its size is
bounded by the calendar (a few thousand rows) however large the ledger
grows; it is broadcast to every lookup.  Products are rounded to four
decimals, half away from zero, before any subtraction or sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kursbook.functions.dates import key_quarter, key_to_date, key_year
from kursbook.sources.tables import MONEY

FACT_COLUMNS = ["natural_key", "kind", "taxpayer_id", "date_id", "batch_id", "amount_rub"]


def round_money(c: Column) -> Column:
    return F.round(c, 4).cast(MONEY)


def rate_lookup(daily_rates: DataFrame, key: str, rate_name: str) -> DataFrame:
    """A broadcast lookup ``key -> rate_name`` over the (calendar-bounded) daily rates."""
    return F.broadcast(daily_rates.select(F.col("date_id").alias(key), F.col("rate").alias(rate_name)))


def with_rates(versions: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Adds ``receipt_rate`` and ``sale_rate`` (NULL when the day has no rate).

    Both lookups join the same broadcast rate table, so the rate plan is
    computed and broadcast once and reused for the second lookup.
    """
    rates = F.broadcast(daily_rates.select("date_id", "rate"))
    on_receipt, on_sale = rates.alias("_receipt"), rates.alias("_sale")
    v = versions.alias("_v")
    return (
        v.join(on_receipt, F.col("_v.date_id") == F.col("_receipt.date_id"), "left")
        .join(on_sale, F.col("_v.exchange_date_id") == F.col("_sale.date_id"), "left")
        .select("_v.*", F.col("_receipt.rate").alias("receipt_rate"), F.col("_sale.rate").alias("sale_rate"))
    )


def gain_columns(rated: DataFrame) -> DataFrame:
    """Adds base_rub, sale_rub and difference for rows with a sale value."""
    v = F.col("exchange_value")
    return (
        rated.withColumn("base_rub", round_money(v * F.col("receipt_rate")))
        .withColumn("sale_rub", round_money(v * F.col("sale_rate")))
        .withColumn("difference", (F.col("sale_rub") - F.col("base_rub")).cast(MONEY))
    )


def build_facts(open_versions: DataFrame, daily_rates: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Income facts plus positive exchange-gain facts of open versions.

    Income: ``income_usd x rate(receipt day)``.  Gain: the sale value at the
    sale day's rate minus the same value at the receipt day's rate, only
    when above zero; losses are ignored and the ledger's own sale rate is
    never used.  Both kinds are dated on the receipt day.  One pass over
    the versions with two broadcast lookups, each row emitting zero, one or
    two facts; no self join and no union of two scans.
    """
    rated = gain_columns(with_rates(open_versions, daily_rates))
    income_amount = round_money(F.col("income_usd") * F.col("receipt_rate"))
    income = F.when(
        F.col("income_usd").isNotNull() & F.col("receipt_rate").isNotNull(),
        F.struct(F.lit("income").alias("kind"), income_amount.alias("amount_rub")),
    )
    gain = F.when(F.col("difference") > 0, F.struct(F.lit("fx_gain").alias("kind"), F.col("difference").alias("amount_rub")))
    kinds = F.filter(F.array(income, gain), lambda f: f.isNotNull())
    keep = keep or []
    facts = rated.select("natural_key", "taxpayer_id", "date_id", "batch_id", *keep, F.explode(kinds).alias("_f"))
    return facts.select(
        "natural_key", F.col("_f.kind").alias("kind"), "taxpayer_id", "date_id", "batch_id", F.col("_f.amount_rub").alias("amount_rub"), *keep
    )


def exact_sum(c: str) -> Column:
    return F.sum(c).cast("decimal(38,4)")


def quarterly_income(facts: DataFrame) -> DataFrame:
    """Sum of facts per taxpayer, year and quarter of the receipt day."""
    return facts.groupBy(
        "taxpayer_id", key_year("date_id").alias("year"), key_quarter("date_id").alias("quarter")
    ).agg(exact_sum("amount_rub").alias("income_rub"))


def quarters_by_sale_day(facts: DataFrame) -> DataFrame:
    """Quarterly sums with gains booked on the sale day, beside those booked on the receipt day.

    ``facts`` carries the ``exchange_date_id`` of the version behind each fact.
    Facts are summed per pair of quarters first, so only those sums are
    booked twice.
    """
    sale_day = F.when(F.col("kind") == "fx_gain", F.col("exchange_date_id")).otherwise(F.col("date_id"))

    def quarter(day: Column | str) -> Column:
        return F.struct(key_year(day).alias("year"), key_quarter(day).alias("quarter"))

    sums = facts.groupBy("taxpayer_id", quarter("date_id").alias("by_receipt"), quarter(sale_day).alias("by_sale")).agg(exact_sum("amount_rub").alias("rub"))
    zero = F.lit(0).cast("decimal(38,4)")
    booked = F.array(
        F.struct(F.col("by_sale").alias("q"), F.col("rub").alias("sale_day_rub"), zero.alias("receipt_day_rub")),
        F.struct(F.col("by_receipt").alias("q"), zero.alias("sale_day_rub"), F.col("rub").alias("receipt_day_rub")),
    )
    out = sums.select("taxpayer_id", F.inline(booked)).groupBy("taxpayer_id", F.col("q.year").alias("year"), F.col("q.quarter").alias("quarter"))
    out = out.agg(exact_sum("sale_day_rub").alias("sale_day_rub"), exact_sum("receipt_day_rub").alias("receipt_day_rub"))
    return out.withColumn("difference_rub", (F.col("sale_day_rub") - F.col("receipt_day_rub")).cast("decimal(38,4)"))


def restatements(version_facts: DataFrame, first_batch: int) -> DataFrame:
    """Quarterly income before and after each batch, wherever a batch after the first changed it.

    ``version_facts`` holds the facts of all versions, closed ones too, with
    their ``end_batch_id``.  A version adds its facts in the batch that opens it
    and takes them back in the batch that closes it; running totals over the
    few batches of a quarter give the income after each.
    """
    events = F.array(
        F.struct(F.col("batch_id").alias("batch_id"), F.col("amount_rub").alias("rub"), F.lit(1).alias("n")),
        F.struct(F.col("end_batch_id").alias("batch_id"), (-F.col("amount_rub")).cast(MONEY).alias("rub"), F.lit(-1).alias("n")),
    )
    by_quarter = version_facts.select("taxpayer_id", key_year("date_id").alias("year"), key_quarter("date_id").alias("quarter"), F.inline(events))
    quarter = ["taxpayer_id", "year", "quarter"]
    changes = by_quarter.filter(F.col("batch_id").isNotNull()).groupBy(*quarter, "batch_id").agg(exact_sum("rub").alias("rub"), F.sum("n").alias("n"))
    until = Window.partitionBy(*quarter).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.withColumn("total", F.sum("rub").over(until).cast("decimal(38,4)")).withColumn("facts", F.sum("n").over(until))
    before = F.when(F.col("facts") > F.col("n"), (F.col("total") - F.col("rub")).cast("decimal(38,4)"))
    after = F.when(F.col("facts") > 0, F.col("total"))
    out = totals.select("batch_id", *quarter, before.alias("before_rub"), after.alias("after_rub"), F.col("rub").alias("change_rub"))
    return out.filter((F.col("batch_id") > first_batch) & ~F.col("before_rub").eqNullSafe(F.col("after_rub")))


def yearly_income(facts: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(38,4)")
    income = F.when(F.col("kind") == "income", F.col("amount_rub"))
    gain = F.when(F.col("kind") == "fx_gain", F.col("amount_rub"))
    out = facts.groupBy("taxpayer_id", key_year("date_id").alias("year")).agg(
        F.coalesce(F.sum(income).cast("decimal(38,4)"), zero).alias("income_rub"),
        F.coalesce(F.sum(gain).cast("decimal(38,4)"), zero).alias("gain_rub"),
        F.count(income).alias("receipts"),
    )
    return out.select(
        "taxpayer_id", "year", "income_rub", "gain_rub", (F.col("income_rub") + F.col("gain_rub")).cast("decimal(38,4)").alias("total_rub"), "receipts"
    )


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Portfolio view per month: taxpayers, USD and rouble income, gains.

    ``facts`` carries the ``income_usd`` of the version behind each fact.
    """
    f = facts
    month = F.trunc(key_to_date("date_id"), "month").alias("month")
    is_income = F.col("kind") == "income"
    zero = F.lit(0).cast("decimal(38,4)")
    return f.groupBy(month).agg(
        F.countDistinct("taxpayer_id").alias("taxpayers"),
        F.coalesce(F.sum(F.when(is_income, F.col("income_usd"))).cast("decimal(38,4)"), zero).alias("income_usd"),
        F.coalesce(F.sum(F.when(is_income, F.col("amount_rub"))).cast("decimal(38,4)"), zero).alias("income_rub"),
        F.coalesce(F.sum(F.when(~is_income, F.col("amount_rub"))).cast("decimal(38,4)"), zero).alias("gain_rub"),
    )


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, spread_by: str, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a ``rank`` column.

    Ranking runs in two steps so that no task sorts a whole large group:
    a top-k per (group, hash bucket of ``spread_by``) first, then a top-k
    over the at most ``k x buckets`` survivors of each group.  Exact.
    """
    bucket = F.pmod(F.xxhash64(spread_by), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    pre = df.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(final).cast("int")).filter(F.col("rank") <= k).drop("_bucket", "_r")


