"""Stopped writes, repeated runs and late rows leave the same tables as one unbroken run."""

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from kursbook.plans import ledger, procedures
from kursbook.sources import rate_xml
from kursbook.streaming.jobs import IncomeStream, ProcedureFailureStream, table_stream

from tests.helpers import rows_of

HISTORY = ["natural_key", "batch_id", "end_batch_id", "version_key"]


@pytest.mark.parametrize(
    ("body", "records"),
    [
        ('<R><Record Date="01.02.2020"><Nominal>1</Nominal><Value>2,0</Value></Record></R><R/>', None),
        ("<R/>text after the root", None),
        ("<R><Record", None),
        (None, None),
        ('<Record Date="01.02.2020"><Nominal>1</Nominal><Value>2,0</Value></Record>', [("01.02.2020", "1", "2,0")]),
        ("<R/>", []),
    ],
)
def test_only_well_formed_documents_are_shredded(body, records):
    # The bodies are made up for the test, most of them damaged on purpose.
    assert rate_xml.records_of(body) == records


def test_ledger_stream_stopped_inside_a_batch_and_late_rows(spark, sf_small):
    source, state = tempfile.mkdtemp(prefix="late-src-"), tempfile.mkdtemp(prefix="late-state-")
    rows = pq.read_table(f"{sf_small}/income_book.parquet")
    late = [i for i in range(rows.num_rows) if i % 97 == 5]
    first = [i for i in range(rows.num_rows // 2) if i % 97 != 5]
    second = [i for i in range(rows.num_rows // 2, rows.num_rows) if i % 97 != 5]
    for k, part in enumerate((first, second, late)):
        pq.write_table(rows.take(part), f"{source}/income_book-{k}.parquet")
        out = IncomeStream(spark, state).run(table_stream(spark, source, "income_book", max_files=1))
    assert rows_of(out.select(*HISTORY)) == rows_of(ledger.history(spark, sf_small).select(*HISTORY))


def test_procedure_stream_counts_unnamed_calls_once(spark, odd_dir):
    source = tempfile.mkdtemp(prefix="odd-src-")
    rows = pq.read_table(f"{odd_dir}/proc_log.parquet")
    for k in range(3):
        pq.write_table(rows.take(list(range(k, rows.num_rows, 3))), f"{source}/proc_log-{k}.parquet")
    out = ProcedureFailureStream(spark, tempfile.mkdtemp(prefix="odd-state-")).run(table_stream(spark, source, "proc_log", max_files=1))
    want = ProcedureFailureStream.aggregate(procedures.proc_log(spark, odd_dir))
    assert rows_of(out.select(*want.columns)) == rows_of(want)
    assert out.agg(F.sum("calls")).first()[0] == rows.num_rows
