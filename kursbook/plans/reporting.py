"""What was reported when, and why it changed: facts by batch, restated quarters and yearly statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kursbook.functions.dates import key_quarter, key_year
from kursbook.operators import income, series
from kursbook.operators.fact_feed import FactFeed, statement_lines, touched_facts
from kursbook.operators.history import HistoryStore, dated_receipts
from kursbook.plans import ledger, rates
from kursbook.plans.income import open_versions, usd_rates
from kursbook.session import new_state_dir
from kursbook.sources import rate_xml

#: A day key holds eight digits; the batch whose rates count stands before them.
DAY = 10**8


def ledger_batches(spark: SparkSession, data_dir: str) -> list[int]:
    """Batches of the ledger in order: one per load run, so they are few."""
    return sorted(r.batch_id for r in ledger.ledger(spark, data_dir).select("batch_id").distinct().collect())


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid USD rate records of all documents, parsed once."""
    path = new_state_dir(spark, "rate-records")
    rate_xml.quote_candidates(rates.documents(spark, data_dir)).filter("valid AND currency = 'USD'").write.parquet(path)
    return spark.read.parquet(path)


def known_rates(found: DataFrame, batches: list[int]) -> DataFrame:
    """(known_at, date_id, rate): the daily rates as each batch knew them, from the records fetched up to then."""
    later = F.filter(F.lit(batches), lambda b: b >= F.col("batch_id"))
    seen = found.withColumn("known_at", F.explode(later))
    latest = Window.partitionBy("known_at", "quote_date").orderBy(F.desc("fetched_at"), F.desc("doc_id"), F.desc("record_no"))
    quotes = seen.withColumn("place", F.row_number().over(latest)).filter("place = 1").drop("place", "day")
    return series.fill_forward(quotes, by="known_at").select("known_at", "date_id", "rate")


def income_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly income as each batch reported it, split from the batch before into the effect of rates and of ledger edits.

    Versions and rates are joined on two axes, the day and the batch that
    knows the rate.  Each version open after a batch is converted twice: with
    the rates known then and with those known one batch later.
    """
    batches = ledger_batches(spark, data_dir)
    days = known_rates(records(spark, data_dir), batches).select((F.col("known_at") * DAY + F.col("date_id")).alias("date_id"), "rate")
    views = F.array(*(F.struct(F.lit(at).alias("open_after"), F.lit(known).alias("known_at")) for i, at in enumerate(batches) for known in batches[i : i + 2]))
    is_open = lambda v: (v.open_after >= F.col("batch_id")) & (F.col("end_batch_id").isNull() | (v.open_after < F.col("end_batch_id")))
    seen = ledger.history(spark, data_dir).withColumn("view", F.explode(F.filter(views, is_open)))
    for day in ("date_id", "exchange_date_id"):
        seen = seen.withColumn(day, F.col("view.known_at").cast("long") * DAY + F.col(day))
    facts = income.build_facts(seen, days, keep=["view"]).withColumn("date_id", F.col("date_id") % DAY)
    quarters = facts.groupBy("view", "taxpayer_id", key_year("date_id").alias("year"), key_quarter("date_id").alias("quarter")).agg(income.exact_sum("amount_rub").alias("rub"))
    after = F.element_at(F.create_map(*(F.lit(b) for pair in zip(batches, [*batches[1:], None]) for b in pair)), F.col("view.open_after"))
    zero, rub = F.lit(0).cast("decimal(38,4)"), F.col("rub")
    minus = (-rub).cast("decimal(38,4)")

    def part(batch: F.Column, reported: F.Column, by_rates: F.Column, by_ledger: F.Column) -> F.Column:
        return F.struct(batch.cast("long").alias("batch_id"), reported.alias("a"), by_rates.alias("b"), by_ledger.alias("c"))

    own = F.array(part(F.col("view.known_at"), rub, zero, rub), part(after, zero, minus, zero))
    next_rates = F.array(part(F.col("view.known_at"), zero, rub, minus))
    parts = quarters.select("taxpayer_id", "year", "quarter", F.inline(F.when(F.col("view.open_after") == F.col("view.known_at"), own).otherwise(next_rates)))
    out = parts.filter("batch_id IS NOT NULL").groupBy("batch_id", "taxpayer_id", "year", "quarter")
    return out.agg(income.exact_sum("a").alias("reported_rub"), income.exact_sum("b").alias("rate_change_rub"), income.exact_sum("c").alias("ledger_change_rub"))


def load_fact_feed(spark: SparkSession, data_dir: str, root: str) -> FactFeed:
    """Applies every batch of the ledger to the history and the facts below ``root``, going on where an earlier run stopped."""
    store, feed = HistoryStore(spark, f"{root}/history"), FactFeed(spark, f"{root}/facts")
    batches = ledger_batches(spark, data_dir)
    by_batch = new_state_dir(spark, "known-rates")
    known_rates(records(spark, data_dir), batches).write.partitionBy("known_at").parquet(by_batch)
    known = spark.read.parquet(by_batch)
    previous = known.filter(F.lit(False))
    for batch in batches:
        now = known.filter(F.col("known_at") == batch)
        if batch not in feed.completed():
            store.apply(dated_receipts(ledger.ledger(spark, data_dir).filter(F.col("batch_id") == batch)), batch)
            kept = store.open_versions().filter(F.col("batch_id") != batch)
            feed.apply(batch, *touched_facts(store.changed(batch), kept, previous, now))
        previous = now
    return feed


def income_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed of all facts that a batch added, changed or removed."""
    return load_fact_feed(spark, data_dir, new_state_dir(spark, "fact_feed")).changes()


def yearly_income_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amount behind a taxpayer's yearly income, with its official rates and a running total; written by year."""
    keep = ["lot_order", "income_usd", "exchange_value", "exchange_date_id", "receipt_rate", "sale_rate"]
    # Days and lines are both made from the facts, so these are written once instead of being worked out twice.
    facts, stored = income.build_facts(open_versions(spark, data_dir), usd_rates(spark, data_dir), keep=keep), new_state_dir(spark, "statement-facts")
    facts.write.option("compression", "zstd").parquet(stored)
    lines = statement_lines(spark.read.schema(facts.schema).parquet(stored))
    gain = F.col("kind") == "fx_gain"
    out = lines.select(
        "taxpayer_id", "year", "line_no", "date_id", "kind", F.when(gain, F.col("exchange_value")).otherwise(F.col("income_usd")).alias("amount_usd"), "receipt_rate",
        F.when(gain, F.col("exchange_date_id")).alias("exchange_date_id"), F.when(gain, F.col("sale_rate")).alias("sale_rate"), "amount_rub", "total_rub",
    )
    path = new_state_dir(spark, "statements")
    out.repartition("taxpayer_id", "year").sortWithinPartitions("taxpayer_id", "year", "line_no").write.partitionBy("year").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)
