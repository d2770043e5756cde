"""Whether announced workbooks arrived in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORKBOOK = ["batch_id", "taxpayer_id", "source_file"]
LATEST = "struct<sent_at: timestamp_ntz, upload_id: bigint, row_count: int>"


def latest_announcements(manifest: DataFrame) -> DataFrame:
    """The announcement of each workbook that was sent last."""
    return manifest.groupBy(*WORKBOOK).agg(F.max(F.struct("sent_at", "upload_id", "row_count")).alias("latest"))


def arrived_rows(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(*WORKBOOK).agg(F.count("*").alias("arrived_rows"))


def workbook_states(announced: DataFrame, arrived: DataFrame) -> DataFrame:
    """State of every workbook announced or arrived; of several rows for one workbook the largest values count."""
    announced = announced.withColumn("arrived_rows", F.lit(0).cast("long"))
    arrived = arrived.withColumn("latest", F.lit(None).cast(LATEST))
    books = announced.unionByName(arrived).groupBy(*WORKBOOK).agg(F.max("latest").alias("latest"), F.max("arrived_rows").alias("arrived_rows"))
    expected, got = F.col("latest.row_count"), F.col("arrived_rows")
    state = (
        F.when(expected.isNull(), "unannounced")
        .when(got == expected, "complete")
        .when(got == 0, "missing")
        .when(got < expected, "short")
        .otherwise("excess")
    )
    return books.select(*WORKBOOK, expected.alias("announced_rows"), "arrived_rows", state.alias("state"))
