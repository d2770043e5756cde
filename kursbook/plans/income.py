"""Jobs producing rouble income: facts, totals and audits of the conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.functions.dates import key_year
from kursbook.functions.text import collapse_spaces
from kursbook.operators import income
from kursbook.operators.history import current_rows, stage_snapshot
from kursbook.plans import ledger, rates
from kursbook.session import new_state_dir
from kursbook.sources.tables import read_table


def usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.daily_rates_from(rates.written_quotes(rates.documents(spark, data_dir)))


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(ledger.history(spark, data_dir))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.build_facts(open_versions(spark, data_dir), usd_rates(spark, data_dir))


def build_income_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts table, replaced in full."""
    path = new_state_dir(spark, "facts")
    facts(spark, data_dir).select(*income.FACT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarterly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.quarterly_income(facts(spark, data_dir))


def quarterly_income_by_sale_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly income with exchange gains in the quarter of the sale, to compare with the declaration's rule."""
    return income.quarters_by_sale_day(income.build_facts(open_versions(spark, data_dir), usd_rates(spark, data_dir), keep=["exchange_date_id"]))


def quarterly_income_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters whose income an upload changed, so that declarations already filed can be amended."""
    first_batch = ledger.ledger(spark, data_dir).agg(F.min("batch_id")).first()[0]
    version_facts = income.build_facts(ledger.history(spark, data_dir), usd_rates(spark, data_dir), keep=["end_batch_id"])
    return income.restatements(version_facts, first_batch or 0)


def yearly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.yearly_income(facts(spark, data_dir))


def monthly_income_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    ov = open_versions(spark, data_dir)
    return income.monthly_totals(income.build_facts(ov, usd_rates(spark, data_dir), keep=["income_usd"]))


def top_taxpayers_by_income(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    yearly = yearly_income(spark, data_dir)
    top = income.top_per_group(yearly, "year", [F.col("total_rub").desc(), F.col("taxpayer_id").asc()], k, "taxpayer_id")
    names = read_table(spark, data_dir, "taxpayers").select("taxpayer_id", collapse_spaces(F.col("full_name")).alias("full_name"))
    return top.join(names, "taxpayer_id", "left").select("year", "rank", "taxpayer_id", "full_name", "total_rub")


def fx_gain_details(spark: SparkSession, data_dir: str) -> DataFrame:
    ov = open_versions(spark, data_dir).filter(F.col("exchange_value").isNotNull() & F.col("exchange_date_id").isNotNull())
    rated = income.gain_columns(income.with_rates(ov, usd_rates(spark, data_dir)))
    rated = rated.filter(F.col("receipt_rate").isNotNull() & F.col("sale_rate").isNotNull())
    return rated.select(
        "natural_key",
        "taxpayer_id",
        "date_id",
        "exchange_date_id",
        "exchange_value",
        "receipt_rate",
        "sale_rate",
        "base_rub",
        "sale_rub",
        "difference",
        (F.col("difference") > 0).alias("booked"),
    )


def ledger_rate_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    ov = open_versions(spark, data_dir).filter(F.col("exchange_rate").isNotNull() & F.col("exchange_date_id").isNotNull())
    official = income.rate_lookup(usd_rates(spark, data_dir), "exchange_date_id", "official_rate")
    j = ov.join(official, "exchange_date_id", "inner")
    bank = F.col("exchange_rate")
    return j.select(
        "natural_key",
        "taxpayer_id",
        "exchange_date_id",
        bank.alias("bank_rate"),
        "official_rate",
        (F.lit(100.0) * (bank - F.col("official_rate")).cast("double") / F.col("official_rate").cast("double")).alias("deviation_pct"),
    )


def account_income_totals(spark: SparkSession, data_dir: str, batch: int = ledger.LAST_BATCH) -> DataFrame:
    """USD and rouble income per account and year, from the batch's staged rows."""
    income_facts = facts(spark, data_dir).filter(F.col("kind") == "income").select("natural_key", "amount_rub")
    rows = ledger.ledger(spark, data_dir).filter(F.col("batch_id") == batch)
    staged = stage_snapshot(rows, keep=["account_id"]).select("natural_key", "account_id", "date_id", "income_usd")
    acc = read_table(spark, data_dir, "accounts").select("account_id", F.upper(F.trim("currency")).alias("currency"))
    # Summed before the accounts are joined, so rows without an account never meet in one task.
    totals = income_facts.join(staged, "natural_key").groupBy("account_id", key_year("date_id").alias("year")).agg(
        F.count("*").cast("long").alias("receipts"),
        F.sum("income_usd").cast("decimal(38,4)").alias("income_usd"),
        F.sum("amount_rub").cast("decimal(38,4)").alias("income_rub"),
    )
    return totals.join(acc, "account_id", "left").select("account_id", "year", "currency", "receipts", "income_usd", "income_rub")
