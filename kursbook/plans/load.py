"""The end-to-end load: every batch from raw uploads and rate documents to quarterly income.

For each batch in order: shred the rate documents landed so far and
upsert the daily USD rates, stage the batch's ledger and merge it into
the history, rebuild the facts and append the load audit.  Every output
of a batch goes to its own folder or a new table version; the batch row
is appended last, so a run that stops part way resumes with the first
batch that has no row, and replaying a batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.operators import income
from kursbook.operators.history import HistoryStore, dated_receipts, merge_upload, with_keys
from kursbook.operators.tables import VersionedTable, register_batch as append_batch_row
from kursbook.plans import ledger, rates
from kursbook.plans.ledger import dropped_reasons
from kursbook.session import list_dirs, new_state_dir, path_exists
from kursbook.sources import rate_xml
from kursbook.sources.tables import read_table

AUDIT_STEPS = ["uploaded", "staged", "dropped", "opened", "closed", "income_facts", "gain_facts", "quotes"]


class IncomeLoad:
    """State of a multi-batch load kept below ``root``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root.rstrip("/")
        self.history = HistoryStore(spark, f"{self.root}/history")
        self.daily_rates = VersionedTable(spark, f"{self.root}/daily_rates")
        self.facts = VersionedTable(spark, f"{self.root}/facts")

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    def completed(self) -> list[int]:
        if not path_exists(self.spark, self.batches_path):
            return []
        return sorted(r.batch_id for r in self.spark.read.parquet(self.batches_path).select("batch_id").distinct().collect())

    def run(self, until: int | None = None) -> None:
        """Load every batch not yet completed, in order (up to ``until`` when given)."""
        done = set(self.completed())
        for b in ledger.batch_ids(self.spark, self.data_dir):
            if until is not None and b > until:
                break
            if b not in done:
                self.load_batch(b)
                done.add(b)

    def load_batch(self, b: int) -> None:
        spark = self.spark
        new_docs = rates.documents(spark, self.data_dir).filter(F.col("batch_id") == b)
        candidates = self.land_documents(new_docs, b)
        quotes = self.merge_quotes(candidates, b)
        daily = self.daily_rates.upsert(rates.daily_rates_from(quotes), ["date_id"])

        rows = ledger.ledger(spark, self.data_dir).filter(F.col("batch_id") == b)
        dropped = dropped_reasons(rows, daily).filter(F.col("reason").isNotNull()).select("entry_id", "taxpayer_id", "reason")
        dropped.write.mode("overwrite").parquet(f"{self.root}/dropped/batch_id={b}")
        self.history.apply(dated_receipts(rows), b)

        facts = self.facts.write(income.build_facts(self.history.open_versions(), daily).select(*income.FACT_COLUMNS))

        self.audit(b, rows, self.history.staged_receipts(b), candidates, facts).write.mode("overwrite").parquet(
            f"{self.root}/audit/batch_id={b}"
        )
        batch_row = read_table(spark, self.data_dir, "batches").filter(F.col("batch_id") == b)
        batch_row.write.mode("append").parquet(self.batches_path)

    def land_documents(self, docs: DataFrame, b: int) -> DataFrame:
        """Shreds the documents landed with batch ``b`` once; quarantines what is unusable."""
        shredded = f"{self.root}/documents/batch_id={b}"
        rate_xml.with_document_state(rate_xml.distinct_documents(docs)).drop("body").write.mode("overwrite").parquet(shredded)
        states = self.spark.read.parquet(shredded)
        states.filter(F.col("state") != "usable").select(
            "doc_id", "batch_id", "currency", "url", "status", F.col("state").alias("reason")
        ).write.mode("overwrite").parquet(f"{self.root}/quarantine_documents/batch_id={b}")
        path = f"{self.root}/candidates/batch_id={b}"
        rate_xml.shredded_candidates(states).write.mode("overwrite").parquet(path)
        candidates = self.spark.read.parquet(path)
        candidates.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{self.root}/quarantine_records/batch_id={b}")
        return candidates

    def merge_quotes(self, candidates: DataFrame, b: int) -> DataFrame:
        """The quote table after batch ``b``: earlier winners plus this batch's valid records."""
        cols = ["currency", "quote_date", "nominal", "rate", "doc_id", "fetched_at", "batch_id", "record_no"]
        new = candidates.filter("valid").select(*cols)
        prev = [d for d in list_dirs(self.spark, f"{self.root}/quotes") if d.startswith("batch_id=") and int(d[9:]) < b]
        if prev:
            latest = f"{self.root}/quotes/{max(prev, key=lambda d: int(d[9:]))}"
            new = self.spark.read.parquet(latest).select(*cols).unionByName(new)
        merged = rate_xml.choose_quotes(new.withColumn("valid", F.lit(True))).withColumn("record_no", F.lit(0))
        path = f"{self.root}/quotes/batch_id={b}"
        merged.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def audit(self, b: int, rows: DataFrame, staged: DataFrame, candidates: DataFrame, facts: DataFrame) -> DataFrame:
        """Row counts of each load step of batch ``b``, zero counts included."""
        spark = self.spark
        changed, closed = self.history.changed(b), F.col("end_batch_id").isNotNull()
        counts = [
            rows.select(F.lit("uploaded").alias("step")),
            staged.select(F.lit("staged").alias("step")),
            spark.read.parquet(f"{self.root}/dropped/batch_id={b}").select(F.lit("dropped").alias("step")),
            changed.filter(~closed).select(F.lit("opened").alias("step")),
            changed.filter(closed).select(F.lit("closed").alias("step")),
            facts.filter(F.col("kind") == "income").select(F.lit("income_facts").alias("step")),
            facts.filter(F.col("kind") == "fx_gain").select(F.lit("gain_facts").alias("step")),
            candidates.filter("valid").select(F.lit("quotes").alias("step")),
        ]
        allrows = counts[0]
        for c in counts[1:]:
            allrows = allrows.unionByName(c)
        per_step = allrows.groupBy("step").agg(F.count("*").alias("rows"))
        steps = spark.createDataFrame([(s,) for s in AUDIT_STEPS], "step string")
        return steps.join(per_step, "step", "left").select(
            F.lit(b).cast("long").alias("batch_id"), "step", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
        )

    def audit_table(self) -> DataFrame:
        parts = [d for d in list_dirs(self.spark, f"{self.root}/audit") if d.startswith("batch_id=")]
        done = self.completed()
        paths = [f"{self.root}/audit/{d}" for d in parts if int(d.split("=")[1]) in done]
        return self.spark.read.schema("step string, rows long, batch_id long").option("basePath", f"{self.root}/audit").parquet(*paths)

    def current_facts(self) -> DataFrame:
        return self.facts.current()


def full_income_load(spark: SparkSession, data_dir: str) -> DataFrame:
    load = IncomeLoad(spark, data_dir, new_state_dir(spark, "income_load"))
    load.run()
    return income.quarterly_income(load.current_facts())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    load = IncomeLoad(spark, data_dir, new_state_dir(spark, "income_load"))
    load.run()
    return load.audit_table().select("batch_id", "step", "rows")


def _diff(before: DataFrame, after: DataFrame, keys: list[str], values: list[str], table: str) -> DataFrame:
    b = before.select(*keys, F.struct(*values).alias("_b"))
    a = after.select(*keys, F.struct(*values).alias("_a"))
    j = b.join(a, keys, "full_outer")
    kind = (
        F.when(F.col("_b").isNull(), "added")
        .when(F.col("_a").isNull(), "removed")
        .when(~F.col("_a").eqNullSafe(F.col("_b")), "changed")
    )
    return j.select(F.lit(table).alias("table_name"), kind.alias("kind")).filter(F.col("kind").isNotNull())


def income_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences made by applying the latest batch a second time (expected: none).

    A batch leaves versions closed before it as they are, so those open after the first time are compared.
    """
    store = ledger.load_history(spark, data_dir, new_state_dir(spark, "reload_check"))
    last = max(ledger.batch_ids(spark, data_dir))
    daily = rates.daily_rates_from(rates.quotes_from(rates.documents(spark, data_dir)))
    before = store.open_versions().withColumn("end_batch_id", F.lit(None).cast("long"))
    again = new_state_dir(spark, "reloaded")
    upload = dated_receipts(ledger.ledger(spark, data_dir).filter(F.col("batch_id") == last))
    merge_upload(store.open_versions(), upload, last).write.option("compression", "zstd").parquet(again)
    after = with_keys(spark.read.parquet(again))
    facts_before = income.build_facts(before, daily)
    facts_after = income.build_facts(after.filter("end_batch_id IS NULL"), daily)
    diffs = (
        _diff(before, after, ["natural_key", "batch_id"], ["end_batch_id", "version_key", "income_usd", "exchange_value", "exchange_rate"], "history")
        .unionByName(_diff(facts_before, facts_after, ["natural_key", "kind"], ["amount_rub", "batch_id"], "facts"))
        .unionByName(
            _diff(income.quarterly_income(facts_before), income.quarterly_income(facts_after), ["taxpayer_id", "year", "quarter"], ["income_rub"], "quarterly_income")
        )
    )
    return diffs.groupBy("table_name", "kind").agg(F.count("*").cast("long").alias("rows"))


# Run time of the batch opened by ``register_batch`` when none is given.
DEFAULT_RUN_TIME = dt.datetime(2025, 10, 15, 6, 0, 0)


def register_batch(spark: SparkSession, data_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The batch table after opening one more batch, written as a new table."""
    table = append_batch_row(read_table(spark, data_dir, "batches"), run_time)
    path = new_state_dir(spark, "batches")
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
