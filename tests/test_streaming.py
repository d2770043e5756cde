import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kursbook.plans import ledger, procedures, rates
from kursbook.streaming.jobs import IncomeStream, ProcedureFailureStream, RateStream, table_stream

from tests.helpers import rows_of


def split_copy(src_dir, table, parts, folder, repeat_first=False):
    """Writes a table as several files (optionally landing the first part twice)."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    n = t.num_rows
    step = max(1, -(-n // parts))
    for i, start in enumerate(range(0, n, step)):
        pq.write_table(t.slice(start, step), f"{folder}/{table}-{i:03d}.parquet")
    if repeat_first:
        pq.write_table(t.slice(0, step), f"{folder}/{table}-again.parquet")


def test_rate_stream_survives_restart_and_duplicates(spark, sf_small):
    src = tempfile.mkdtemp(prefix="rate-src-")
    state = tempfile.mkdtemp(prefix="rate-state-")
    split_copy(sf_small, "rate_documents", 4, src, repeat_first=True)
    job = RateStream(spark, state)
    job.run(table_stream(spark, src, "rate_documents", max_files=2))
    again = RateStream(spark, state).run(table_stream(spark, src, "rate_documents", max_files=2))
    want = rates.refresh_daily_rates(spark, sf_small).select("date_id", "day", "rate")
    assert rows_of(again.select("date_id", "day", "rate")) == rows_of(want)


def test_income_stream_equals_batch_history(spark, sf_small):
    src = tempfile.mkdtemp(prefix="income-src-")
    split_copy(sf_small, "income_book", 5, src)
    out = IncomeStream(spark, tempfile.mkdtemp(prefix="income-state-")).run(table_stream(spark, src, "income_book", max_files=1))
    want = ledger.history(spark, sf_small)
    cols = ["natural_key", "batch_id", "end_batch_id", "version_key"]
    assert rows_of(out.select(*cols)) == rows_of(want.select(*cols))


def test_procedure_stream_counts_late_rows(spark, sf_small):
    src = tempfile.mkdtemp(prefix="proc-src-")
    split_copy(sf_small, "proc_log", 3, src)
    out = ProcedureFailureStream(spark, tempfile.mkdtemp(prefix="proc-state-")).run(table_stream(spark, src, "proc_log", max_files=1))
    batch = ProcedureFailureStream.aggregate(procedures.proc_log(spark, sf_small))
    assert rows_of(out.select("window_start", "sp_name", "calls", "failed", "unfinished")) == rows_of(batch)
    assert out.agg(F.sum("calls")).first()[0] == procedures.proc_log(spark, sf_small).count()
