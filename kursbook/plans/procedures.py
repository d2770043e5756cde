"""Jobs over the loader's procedure log and the referral links of taxpayers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.operators.links import walk_to_root
from kursbook.sources.tables import read_table

PATH_SEPARATOR = " > "


def proc_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "proc_log")


def procedure_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    log = proc_log(spark, data_dir)
    return log.groupBy("sp_name").agg(
        F.count("*").cast("long").alias("calls"),
        F.count("error_message").cast("long").alias("failed"),
        F.count(F.when(F.col("end_time").isNull(), 1)).cast("long").alias("unfinished"),
        F.sum("duration").cast("long").alias("total_ms"),
        F.max("duration").cast("int").alias("max_ms"),
        F.avg("duration").cast("double").alias("avg_ms"),
        F.sum("row_count").cast("long").alias("rows"),
    )


def failed_procedure_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    log = proc_log(spark, data_dir)
    bad = log.filter(F.col("error_message").isNotNull() | F.col("end_time").isNull())
    roots = log.select(F.col("log_id").alias("root_id"), F.col("sp_name").alias("root_name"))
    j = bad.withColumn("root_id", F.col("main_id")).join(roots, "root_id", "left")
    return j.select(
        "log_id",
        "sp_name",
        "start_time",
        F.when(F.col("error_message").isNotNull(), "failed").otherwise("unfinished").alias("state"),
        "error_message",
        "root_id",
        "root_name",
        F.col("sys_host_name").alias("host"),
    )


def procedure_call_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    walks = walk_to_root(proc_log(spark, data_dir), "log_id", "parent_id", "sp_name")
    return walks.select(
        F.col("start_id").alias("log_id"),
        F.col("hops").alias("depth"),
        "top_id",
        F.array_join("labels", PATH_SEPARATOR).alias("path"),
        "broken",
    )


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    walks = walk_to_root(read_table(spark, data_dir, "taxpayers"), "taxpayer_id", "referred_by")
    return walks.select(F.col("start_id").alias("taxpayer_id"), F.col("top_id").alias("origin_id"), "hops", "cyclic")
