"""Streaming jobs over a folder of input tables, run until the folder is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.session import new_state_dir
from kursbook.streaming.jobs import IncomeStream, ProcedureFailureStream, RateStream, UploadStream, table_stream


def stream_rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    job = RateStream(spark, new_state_dir(spark, "rate_stream"))
    return job.run(table_stream(spark, data_dir, "rate_documents")).select("date_id", "day", "rate")


def stream_income_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    job = IncomeStream(spark, new_state_dir(spark, "income_stream"))
    return job.run(table_stream(spark, data_dir, "income_book")).select("natural_key", "batch_id", "end_batch_id", "version_key")


def stream_upload_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which workbooks arrived in full, and which batches can be applied without waiting for more."""
    job = UploadStream(spark, new_state_dir(spark, "upload_stream"))
    job.follow_announcements(table_stream(spark, data_dir, "upload_manifest"))
    job.follow_ledger(table_stream(spark, data_dir, "income_book"))
    return job.completeness()


def stream_procedure_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ProcedureFailureStream(spark, new_state_dir(spark, "procedure_stream"))
    out = job.run(table_stream(spark, data_dir, "proc_log"))
    return out.select(F.col("window_start").cast("timestamp_ntz").alias("window_start"), "sp_name", "calls", "failed", "unfinished")
