"""A load that applies only uploads which arrived in full.

A taxpayer with a workbook that is cut short, missing or not announced is held
back for that batch: the versions open before it stay open, so a broken
transfer never deletes income.  The workbooks are kept aside with their state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.operators import income
from kursbook.operators.history import HistoryStore, stage_snapshot
from kursbook.operators.tables import VersionedTable
from kursbook.operators.uploads import arrived_rows, latest_announcements, workbook_states
from kursbook.plans import rates
from kursbook.session import new_state_dir
from kursbook.sources.tables import read_table


class CompleteUploadLoad:
    """History, facts and held-back workbooks below ``root``; a stopped load resumes after the last completed batch."""

    def __init__(self, spark: SparkSession, root: str, ledger: DataFrame, manifest: DataFrame):
        self.spark, self.root, self.ledger = spark, root.rstrip("/"), ledger
        self.states = workbook_states(latest_announcements(manifest), arrived_rows(ledger))
        self.held = self.states.filter("state <> 'complete'").select("batch_id", "taxpayer_id").distinct()
        self.history = HistoryStore(spark, f"{self.root}/history")
        self.facts = VersionedTable(spark, f"{self.root}/facts")

    def apply(self, batch_id: int) -> bool:
        if batch_id in self.history.applied_batches():
            return False
        this = F.col("batch_id") == batch_id
        self.states.filter(this).join(self.held, ["batch_id", "taxpayer_id"], "left_semi").write.mode("overwrite").parquet(f"{self.root}/held_back/batch_id={batch_id}")
        held = self.held.filter(this).select("taxpayer_id")
        staged = stage_snapshot(self.ledger.filter(this).join(held, "taxpayer_id", "left_anti"))
        if not staged.isEmpty():
            # Open versions staged as they are change nothing.
            kept = self.history.open_versions().join(held, "taxpayer_id", "left_semi").withColumnRenamed("history_id", "entry_id")
            staged = staged.unionByName(kept.select(*staged.columns))
        return self.history.apply(staged, batch_id)

    def run(self, until: int, daily_rates: DataFrame) -> DataFrame:
        """Applies the batches up to ``until`` in order, replaces the facts and returns them."""
        batches = self.states.filter(F.col("batch_id") <= until).select("batch_id").distinct()
        for batch_id in sorted(r.batch_id for r in batches.collect()):
            self.apply(batch_id)
        return self.facts.write(income.build_facts(self.history.open_versions(), daily_rates).select(*income.FACT_COLUMNS))

    def latest_uploads(self, until: int) -> DataFrame:
        """The last batch up to ``until`` from which each taxpayer's rows were applied."""
        uploads = self.ledger.filter(F.col("batch_id") <= until).select("batch_id", "taxpayer_id").distinct()
        return uploads.join(self.held, ["batch_id", "taxpayer_id"], "left_anti").groupBy("taxpayer_id").agg(F.max("batch_id").alias("upload_batch_id"))


def load_complete_workbooks(spark: SparkSession, data_dir: str, until: int = 3) -> DataFrame:
    """Quarterly income from each taxpayer's last complete upload, and the batch it came with."""
    load = CompleteUploadLoad(spark, new_state_dir(spark, "complete-uploads"), read_table(spark, data_dir, "income_book"), read_table(spark, data_dir, "upload_manifest"))
    facts = load.run(until, rates.refresh_daily_rates(spark, data_dir))
    return income.quarterly_income(facts).join(load.latest_uploads(until), "taxpayer_id", "left").select("taxpayer_id", "year", "quarter", "income_rub", "upload_batch_id")
