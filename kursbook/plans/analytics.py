"""Approximate summaries, forecasts and review aids over the ledger and rates.

Sketch-based aggregates (``percentile_approx``, ``approx_count_distinct``)
are mergeable partial aggregates, so they run map-side and shuffle one
small sketch per group and partition, never the group's rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kursbook.functions.dates import CALENDAR_END, in_calendar
from kursbook.functions.text import name_key, normalized_tax_number, one_letter_less, spelling_key
from kursbook.operators import income as income_ops
from kursbook.plans import income, ledger, rates
from kursbook.sources.tables import read_table

# Rank accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Two-sided normal quantile of a 90% band.
Z90 = 1.6448536269514722


def approx_receipt_quantiles(spark: SparkSession, data_dir: str, batch: int = ledger.LAST_BATCH) -> DataFrame:
    rows = ledger.ledger(spark, data_dir).filter(
        (F.col("batch_id") == batch) & F.col("receipt_date").isNotNull() & F.col("income_usd").isNotNull()
    )
    q = F.percentile_approx(F.col("income_usd").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy(F.year("receipt_date").alias("year")).agg(F.count("*").cast("long").alias("receipts"), q.alias("q"))
    return out.select("year", "receipts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ledger.ledger(spark, data_dir).filter(F.col("receipt_date").isNotNull())
    return rows.groupBy(F.trunc(F.to_date("receipt_date"), "month").alias("month")).agg(
        F.approx_count_distinct("taxpayer_id", DISTINCT_RSD).cast("long").alias("taxpayers")
    )


def approx_heavy_taxpayers(spark: SparkSession, data_dir: str, report_share: float = 0.0075) -> DataFrame:
    """Taxpayers holding more than ``report_share`` of all ledger rows.

    Counts per taxpayer are combined map-side (one partial count per
    taxpayer and partition), so one scan of the ledger answers it; the
    counts are checkpointed and the row total is summed from them.  The threshold sits between the 0.5% and 1% shares, and
    the counts are exact, so the error bounds hold with margin.
    """
    rows = ledger.ledger(spark, data_dir).select("taxpayer_id")
    counts = rows.groupBy("taxpayer_id").agg(F.count("*").alias("estimated_rows")).checkpoint(eager=True)
    total = counts.agg(F.sum("estimated_rows")).first()[0] or 0
    return counts.filter(F.col("estimated_rows") > F.lit(report_share * total)).select("taxpayer_id", "estimated_rows")


def rate_gap_forecast(spark: SparkSession, data_dir: str, end: dt.date = CALENDAR_END) -> DataFrame:
    """Random-walk-with-drift forecast of each currency's rate after its last quote.

    Drift and volatility per calendar day are fitted on the log changes of
    all quotes; the band is the 90% interval of the
    log-normal forecast, widening with the square root of the horizon.
    """
    q = rates.quotes_from(rates.documents(spark, data_dir))
    w = Window.partitionBy("currency").orderBy("quote_date")
    steps = (
        q.withColumn("prev_rate", F.lag("rate").over(w))
        .withColumn("gap", F.datediff("quote_date", F.lag("quote_date").over(w)))
        .withColumn("r", F.log(F.col("rate").cast("double") / F.col("prev_rate").cast("double")))
    )
    train = steps.filter(F.col("r").isNotNull())
    fit = steps.groupBy("currency").agg(F.max("quote_date").alias("last_day"), F.max_by("rate", "quote_date").cast("double").alias("last_rate"))
    moments = train.groupBy("currency").agg(
        F.sum("r").alias("_r"),
        F.sum("gap").alias("_g"),
        F.sum(F.col("r") * F.col("r")).alias("_rr"),
        F.sum(F.col("r") * F.col("gap")).alias("_rg"),
        F.sum(F.col("gap") * F.col("gap")).alias("_gg"),
    )
    mu = F.col("_r") / F.col("_g")
    # Residual variance per day of the log changes around the fitted drift.
    var = (F.col("_rr") - 2 * mu * F.col("_rg") + mu * mu * F.col("_gg")) / F.col("_g")
    fit = fit.join(moments, "currency", "left").withColumn("mu", mu).withColumn("var", F.greatest(var, F.lit(0.0)))
    days = fit.filter(F.col("last_day") < F.lit(end)).withColumn("day", F.explode(F.sequence(F.date_add("last_day", 1), F.lit(end))))
    h = F.datediff("day", "last_day").cast("double")
    center = F.log("last_rate") + F.coalesce(F.col("mu"), F.lit(0.0)) * h
    spread = F.lit(Z90) * F.sqrt(F.coalesce(F.col("var"), F.lit(0.0)) * h)
    return days.select(
        "currency", "day", F.exp(center).alias("forecast"), F.exp(center - spread).alias("lower"), F.exp(center + spread).alias("upper")
    )


def receipt_anomaly_scores(spark: SparkSession, data_dir: str, batch: int = ledger.LAST_BATCH) -> DataFrame:
    """Unsupervised score in [0, 1] of how unusual each receipt is for its taxpayer.

    Combines a robust z-score of the log amount against the taxpayer's
    median and interquartile range with flags for defects (missing
    or non-positive amount, missing or implausible dates, a sale before
    the receipt or above the income).  Equal rows of one taxpayer get
    equal scores, since the score depends only on the row and the
    taxpayer's statistics.
    """
    rows = ledger.ledger(spark, data_dir).filter(F.col("batch_id") == batch)
    x = F.log1p(F.greatest(F.col("income_usd").cast("double"), F.lit(0.0)))
    rows = rows.withColumn("_x", x)
    quartiles = rows.groupBy("taxpayer_id").agg(F.percentile_approx("_x", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"))
    rows = rows.join(quartiles, "taxpayer_id", "left")
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    z = F.abs(F.col("_x") - F.col("_q")[1]) / ((F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349) + F.lit(1e-6))
    day = F.to_date("receipt_date")
    flags = (
        F.when(F.col("income_usd").isNull() | (F.col("income_usd") <= 0), 1.0).otherwise(0.0)
        + F.when(F.col("receipt_date").isNull() | ~in_calendar(day), 1.0).otherwise(0.0)
        + F.when(F.to_date("exchange_date") < day, 0.5).otherwise(0.0)
        + F.when(F.col("exchange_value") > F.col("income_usd"), 0.5).otherwise(0.0)
        + F.when(F.col("exchange_date").isNull() != F.col("exchange_value").isNull(), 0.5).otherwise(0.0)
    )
    strength = F.coalesce(z / 4.0, F.lit(0.0)) + flags
    return rows.select("entry_id", "taxpayer_id", (F.lit(1.0) - F.exp(-strength)).alias("score"))


def similar_spellings(taxpayers: DataFrame, min_letters: int = 8) -> DataFrame:
    """Pairs of the first records of two spellings that are equal once each has lost at most one letter."""
    spellings = taxpayers.filter(F.char_length("spelling") >= min_letters).groupBy("spelling").agg(F.min("taxpayer_id").alias("taxpayer_id_b"))
    variants = spellings.select("taxpayer_id_b", F.explode(one_letter_less(F.col("spelling"))).alias("variant")).select("taxpayer_id_b", F.xxhash64("variant").alias("variant"))
    first = variants.groupBy("variant").agg(F.min("taxpayer_id_b").alias("taxpayer_id_a"), F.count("*").alias("_n")).filter("_n > 1")
    pairs = variants.join(first, "variant").filter("taxpayer_id_a <> taxpayer_id_b")
    return pairs.select("taxpayer_id_a", "taxpayer_id_b", F.lit("similar_spelling").alias("reason")).distinct()


def taxpayer_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of taxpayer records likely naming the same person.

    Records are blocked on four keys: the normalised name (NFC, case,
    spaces), the name's tokens in sorted order, its spelling in Latin
    letters, and the normalised tax number.  Within a block each record is
    paired with the block's smallest id only, so output stays linear in the
    block size.  Spellings of eight letters or more that differ in a letter or
    two are paired as well, once for each spelling and not for each record.
    Each pair carries the keys it matched on and a name similarity in [0, 1].
    """
    tp = read_table(spark, data_dir, "taxpayers").select(
        "taxpayer_id", "full_name", name_key(F.col("full_name")).alias("name"), normalized_tax_number(F.col("tax_number")).alias("tax")
    )
    tp = tp.withColumn("tokens", F.array_join(F.array_sort(F.split("name", " ")), " "))
    tp = tp.withColumn("spelling", spelling_key(F.col("name")))
    keys = [("name", "same_name"), ("tokens", "same_tokens"), ("spelling", "same_spelling"), ("tax", "same_tax_number")]
    parts = [similar_spellings(tp)]
    for col, label in keys:
        blocks = tp.filter(F.col(col).isNotNull() & (F.col(col) != ""))
        rep = blocks.groupBy(col).agg(F.min("taxpayer_id").alias("taxpayer_id_a"), F.count("*").alias("_n")).filter("_n > 1")
        pairs = blocks.join(rep, col).filter(F.col("taxpayer_id") != F.col("taxpayer_id_a"))
        parts.append(pairs.select("taxpayer_id_a", F.col("taxpayer_id").alias("taxpayer_id_b"), F.lit(label).alias("reason")))
    pairs = reduce(DataFrame.unionByName, parts)
    pairs = pairs.groupBy("taxpayer_id_a", "taxpayer_id_b").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    a = tp.select(F.col("taxpayer_id").alias("taxpayer_id_a"), F.col("name").alias("name_a"), F.col("full_name").alias("full_name_a"))
    b = tp.select(F.col("taxpayer_id").alias("taxpayer_id_b"), F.col("name").alias("name_b"), F.col("full_name").alias("full_name_b"))
    j = pairs.join(a, "taxpayer_id_a").join(b, "taxpayer_id_b")
    longest = F.greatest(F.length("name_a"), F.length("name_b"), F.lit(1))
    similarity = F.lit(1.0) - F.levenshtein("name_a", "name_b").cast("double") / longest
    return j.select("taxpayer_id_a", "taxpayer_id_b", "full_name_a", "full_name_b", "reasons", similarity.alias("name_similarity"))


def income_forecast(spark: SparkSession, data_dir: str, quarters_ahead: int = 4) -> DataFrame:
    """Linear-trend forecast of each taxpayer's quarterly rouble income.

    All taxpayers are forecast for the same quarters, those after the last
    one with any income.  The trend is a least-squares line over all quarters
    from the taxpayer's first income on, quarters without income counting as
    zero; with a single quarter the forecast is that quarter's value.
    Forecasts never go below zero.
    """
    q = income_ops.quarterly_income(income.facts(spark, data_dir))
    q = q.select("taxpayer_id", (F.col("year") * 4 + F.col("quarter") - 1).alias("t"), F.col("income_rub").cast("double").alias("y")).checkpoint(eager=True)
    last = q.agg(F.max("t")).first()[0] or 0
    return trend_forecast(q, last, quarters_ahead)


def trend_forecast(history: DataFrame, last: int, quarters_ahead: int) -> DataFrame:
    """Forecasts for the quarters after ``last`` from (taxpayer_id, t, y); quarters are counted as year * 4 + quarter - 1."""
    sums = history.groupBy("taxpayer_id").agg(
        (F.lit(last) - F.min("t") + 1).cast("double").alias("n"),
        F.sum("y").alias("sy"),
        F.sum((F.col("t") - last) * F.col("y")).alias("sty"),
        F.count("*").cast("int").alias("history_quarters"),
    )
    # Quarters are numbered from 1 - n to 0, so their sums need no rows.
    n = F.col("n")
    st, stt = -n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("sty") - st * F.col("sy")) / F.when(n > 1, n * stt - st * st)).otherwise(0.0)
    fit = sums.withColumn("slope", slope).withColumn("level", (F.col("sy") - F.col("slope") * st) / n)
    ahead = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(quarters_ahead))))
    t = F.lit(last) + F.col("h")
    return ahead.select(
        "taxpayer_id",
        F.floor(t / 4).cast("int").alias("year"),
        (t % 4 + 1).cast("int").alias("quarter"),
        F.greatest(F.col("level") + F.col("slope") * F.col("h"), F.lit(0.0)).alias("forecast_rub"),
        "history_quarters",
    )
