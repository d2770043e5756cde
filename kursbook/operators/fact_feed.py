"""Income facts kept up to date by changes, and handed on as a feed.

A batch changes few facts: those of versions that it opened or closed, and
those of days whose rate it fetched or revised.  Only these are computed, as
they were and as they are, and only what differs is written.  The feed is
the store: a fact's last row says what it is now, and quarterly totals are
the sums of all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kursbook.functions.dates import key_quarter, key_year
from kursbook.operators.income import build_facts, exact_sum
from kursbook.session import list_dirs, path_exists

FEED = (
    "batch_id long, natural_key string, kind string, action string, taxpayer_id long, date_id int, before_rub decimal(19,4), after_rub decimal(19,4)"
)


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """(date_id) of the days whose rate is new, gone or another one."""
    both = before.select("date_id", F.col("rate").alias("was")).join(after.select("date_id", "rate"), "date_id", "full_outer")
    return both.filter(~F.col("was").eqNullSafe(F.col("rate"))).select("date_id")


def touched_facts(changed: DataFrame, kept: DataFrame, rates_before: DataFrame, rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The facts that a batch may have changed, before and after it.

    ``changed`` are the versions that it opened or closed, ``kept`` those that
    stay open; of these, only the ones on a day whose rate changed count.
    """
    days = F.broadcast(changed_days(rates_before, rates))
    on_receipt, on_sale = days.select(F.col("date_id").alias("r")), days.select(F.col("date_id").alias("s"))
    rated = kept.join(on_receipt, F.col("date_id") == F.col("r"), "left").join(on_sale, F.col("exchange_date_id") == F.col("s"), "left").filter("r IS NOT NULL OR s IS NOT NULL")
    closed = F.col("end_batch_id").isNotNull()
    return tuple(build_facts(changed.filter(side).select(*kept.columns).unionByName(rated.select(*kept.columns)), known) for side, known in ((closed, rates_before), (~closed, rates)))


class FactFeed:
    """Changes of facts below ``root``, one folder per batch; a batch with a complete folder is never written again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def completed(self) -> list[int]:
        names = [n for n in list_dirs(self.spark, self.root) if n.startswith("applied=")]
        return sorted(int(n[8:]) for n in names if path_exists(self.spark, f"{self.root}/{n}/_SUCCESS"))

    def changes(self) -> DataFrame:
        paths = [f"{self.root}/applied={b}" for b in self.completed()]
        return self.spark.read.schema(FEED).parquet(*paths) if paths else self.spark.createDataFrame([], FEED)

    def facts(self) -> DataFrame:
        """(natural_key, kind, taxpayer_id, date_id, amount_rub) of all stored facts."""
        last = self.changes().groupBy("natural_key", "kind").agg(F.max_by(F.struct("taxpayer_id", "date_id", F.col("after_rub").alias("amount_rub")), "batch_id").alias("of"))
        return last.select("natural_key", "kind", "of.*").filter("amount_rub IS NOT NULL")

    def quarterly_income(self) -> DataFrame:
        """Totals per taxpayer and quarter, summed from the changes; quarters that lost all facts are left out."""
        zero = F.lit(0).cast("decimal(19,4)")
        gained = (F.coalesce("after_rub", zero) - F.coalesce("before_rub", zero)).alias("rub")
        facts = F.col("after_rub").isNotNull().cast("int") - F.col("before_rub").isNotNull().cast("int")
        rows = self.changes().select("taxpayer_id", key_year("date_id").alias("year"), key_quarter("date_id").alias("quarter"), gained, facts.alias("n"))
        totals = rows.groupBy("taxpayer_id", "year", "quarter").agg(exact_sum("rub").alias("income_rub"), F.sum("n").alias("n"))
        return totals.filter("n > 0").drop("n")

    def apply(self, batch_id: int, before: DataFrame, after: DataFrame) -> bool:
        """Writes what a batch changed; returns False if that was done before.

        ``before`` and ``after`` hold the facts of the same receipts, at least of all that the batch changed.
        """
        if batch_id in self.completed():
            return False
        amount = lambda facts, new: facts.select("natural_key", "kind", "taxpayer_id", "date_id", "amount_rub", F.lit(new).alias("new"))
        side = lambda new: F.max(F.when(F.col("new") == new, F.col("amount_rub")))
        both = amount(before, False).unionByName(amount(after, True)).groupBy("natural_key", "kind", "taxpayer_id", "date_id")
        both = both.agg(side(False).alias("before_rub"), side(True).alias("after_rub")).filter("NOT before_rub <=> after_rub")
        action = F.when(F.col("before_rub").isNull(), "insert").when(F.col("after_rub").isNull(), "delete").otherwise("update")
        out = both.select(F.lit(batch_id).cast("long").alias("batch_id"), "natural_key", "kind", action.alias("action"), "taxpayer_id", "date_id", "before_rub", "after_rub")
        out.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.root}/applied={batch_id}")
        return True


def statement_lines(facts: DataFrame) -> DataFrame:
    """Facts numbered per taxpayer and year, with a running total.

    Days are summed first, so a task sorts one taxpayer's day, never a whole book.
    """
    statement, day = ["taxpayer_id", "year"], ["taxpayer_id", "year", "date_id"]
    facts = facts.withColumn("year", key_year("date_id"))
    before = Window.partitionBy(*statement).orderBy("date_id").rowsBetween(Window.unboundedPreceding, -1)
    days = facts.groupBy(*day).agg(F.count("*").alias("n"), exact_sum("amount_rub").alias("rub"))
    days = days.select(*day, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines"), F.coalesce(F.sum("rub").over(before), F.lit(0)).alias("carried"))
    until = Window.partitionBy(*day).orderBy("lot_order", F.col("kind") != "income").rowsBetween(Window.unboundedPreceding, 0)
    lines = facts.withColumn("of_day", F.count("*").over(until)).withColumn("sum_of_day", F.sum("amount_rub").over(until)).join(days, day)
    return lines.withColumn("line_no", (F.col("lines") + F.col("of_day")).cast("int")).withColumn("total_rub", (F.col("carried") + F.col("sum_of_day")).cast("decimal(38,4)"))
