"""Explicit schemas and readers for the raw input tables.

Every table is read with its declared schema, so a file with a drifting
type fails at the scan instead of deep inside a plan, and Parquet column
pruning and filter pushdown apply to all jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
RATE = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "batches": _schema(("batch_id", T.LongType()), ("date_id", T.IntegerType()), ("created_at", T.TimestampNTZType())),
    "income_book": _schema(
        ("entry_id", T.LongType()),
        ("batch_id", T.LongType()),
        ("taxpayer_id", T.LongType()),
        ("account_id", T.LongType()),
        ("source_file", T.StringType()),
        ("sheet_row", T.IntegerType()),
        ("receipt_date", T.TimestampNTZType()),
        ("income_usd", MONEY),
        ("exchange_date", T.TimestampNTZType()),
        ("exchange_value", MONEY),
        ("exchange_rate", RATE),
    ),
    "taxpayers": _schema(
        ("taxpayer_id", T.LongType()),
        ("full_name", T.StringType()),
        ("tax_number", T.StringType()),
        ("referred_by", T.LongType()),
        ("status", T.StringType()),
        ("registered_at", T.TimestampNTZType()),
    ),
    "accounts": _schema(
        ("account_id", T.LongType()),
        ("taxpayer_id", T.LongType()),
        ("currency", T.StringType()),
        ("account_number", T.StringType()),
        ("bank_code", T.StringType()),
        ("opened_on", T.DateType()),
        ("closed_on", T.DateType()),
    ),
    "rate_documents": _schema(
        ("doc_id", T.LongType()),
        ("batch_id", T.LongType()),
        ("currency", T.StringType()),
        ("url", T.StringType()),
        ("date_from", T.DateType()),
        ("date_to", T.DateType()),
        ("fetched_at", T.TimestampNTZType()),
        ("status", T.IntegerType()),
        ("body", T.StringType()),
        ("error", T.StringType()),
    ),
    "object_moves": _schema(
        ("move_id", T.LongType()),
        ("requested_at", T.TimestampNTZType()),
        ("requested_by", T.StringType()),
        ("operation", T.IntegerType()),
        ("target_id", T.LongType()),
        ("source_id", T.LongType()),
        ("target_list", T.StringType()),
    ),
    "upload_manifest": _schema(
        ("upload_id", T.LongType()),
        ("batch_id", T.LongType()),
        ("taxpayer_id", T.LongType()),
        ("source_file", T.StringType()),
        ("sent_at", T.TimestampNTZType()),
        ("row_count", T.IntegerType()),
    ),
    "account_registrations": _schema(
        ("registration_id", T.LongType()),
        ("taxpayer_id", T.LongType()),
        ("account_number", T.StringType()),
        ("registered_on", T.DateType()),
    ),
    "proc_log": _schema(
        ("log_id", T.LongType()),
        ("main_id", T.LongType()),
        ("parent_id", T.LongType()),
        ("start_time", T.TimestampNTZType()),
        ("end_time", T.TimestampNTZType()),
        ("duration", T.IntegerType()),
        ("row_count", T.IntegerType()),
        ("sys_user_name", T.StringType()),
        ("sys_host_name", T.StringType()),
        ("sys_app_name", T.StringType()),
        ("spid", T.IntegerType()),
        ("sp_name", T.StringType()),
        ("sp_params", T.StringType()),
        ("sp_info", T.StringType()),
        ("error_message", T.StringType()),
        ("transaction_count", T.IntegerType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Inputs:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
