"""Reported income by batch against plain recalculations with the ledger and rates known then."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kursbook.operators import income as ops
from kursbook.operators.fact_feed import touched_facts
from kursbook.operators.history import current_rows
from kursbook.plans import income, ledger, rates, reporting
from tests.helpers import rows_of


def facts_at(spark, data_dir, ledger_batch, rate_batch):
    daily = rates.daily_rates_from(rates.written_quotes(rates.documents(spark, data_dir, max_batch=rate_batch)))
    return ops.build_facts(current_rows(ledger.history(spark, data_dir), ledger_batch), daily)


def totals(facts):
    return {tuple(r)[:3]: r.income_rub for r in ops.quarterly_income(facts).collect()}


@pytest.fixture(params=["odd_dir", "sf_small"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_income_as_reported_adds_up(spark, data_dir):
    got = defaultdict(dict)
    for r in reporting.income_as_reported(spark, data_dir).collect():
        got[r.batch_id][(r.taxpayer_id, r.year, r.quarter)] = (r.reported_rub, r.rate_change_rub, r.ledger_change_rub)
    before = {}
    for previous, batch in [(None, 1), (1, 2), (4, 5)]:
        own = totals(facts_at(spark, data_dir, batch, batch))
        before, mixed = (totals(facts_at(spark, data_dir, previous, r)) for r in (previous, batch)) if previous else ({}, {})
        zero = Decimal(0)
        want = {k: (own.get(k, zero), mixed.get(k, zero) - before.get(k, zero), own.get(k, zero) - mixed.get(k, zero)) for k in {*own, *before, *mixed}}
        assert got[batch] == want


def test_feed_equals_a_rebuild_after_every_batch(spark, data_dir, tmp_path):
    feed = reporting.load_fact_feed(spark, data_dir, str(tmp_path))
    changes = [r.asDict() for r in feed.changes().collect()]
    table = {}
    for batch in feed.completed():
        for r in changes:
            if r["batch_id"] == batch:
                key = (r["natural_key"], r["kind"])
                assert table.get(key) == r["before_rub"] != r["after_rub"]
                table[key] = r["after_rub"]
        table = {k: v for k, v in table.items() if v is not None}
        if batch in (1, 3, 6):
            assert table == {(r.natural_key, r.kind): r.amount_rub for r in facts_at(spark, data_dir, batch, batch).collect()}
    assert rows_of(feed.quarterly_income()) == rows_of(income.quarterly_income(spark, data_dir))
    assert rows_of(reporting.load_fact_feed(spark, data_dir, str(tmp_path)).changes()) == rows_of(feed.changes())
    assert rows_of(feed.facts().select("natural_key", "amount_rub")) == rows_of(income.facts(spark, data_dir).select("natural_key", "amount_rub"))


def test_statements_run_up_to_the_yearly_income(spark, data_dir):
    lines = defaultdict(list)
    for r in sorted(reporting.yearly_income_statements(spark, data_dir).collect(), key=lambda r: r.line_no):
        lines[r.taxpayer_id, r.year].append(r)
    for rows in lines.values():
        total = Decimal(0)
        for i, r in enumerate(rows):
            total += r.amount_rub
            assert (r.line_no, r.total_rub) == (i + 1, total) and (r.sale_rate is None) == (r.kind == "income")
        assert [r.date_id for r in rows] == sorted(r.date_id for r in rows)
    want = income.quarterly_income(spark, data_dir).groupBy("taxpayer_id", "year").agg(F.sum("income_rub").alias("rub")).collect()
    assert {k: rows[-1].total_rub for k, rows in lines.items()} == {(r.taxpayer_id, r.year): r.rub for r in want}


def test_only_versions_on_days_with_another_rate_are_converted_again(spark):
    versions = "natural_key string, taxpayer_id long, date_id int, batch_id long, end_batch_id long, income_usd decimal(19,4), exchange_date_id int, exchange_value decimal(19,4)"
    kept = spark.createDataFrame([(k, 1, day, 1, None, Decimal(2), None, None) for k, day in (("same", 20240105), ("revised", 20240106))], versions)
    before, after = (spark.createDataFrame([(20240105, Decimal(90)), (20240106, Decimal(rate))], "date_id int, rate decimal(18,4)") for rate in (91, 92))
    facts = touched_facts(kept.limit(0), kept, before, after)
    assert [[(r.natural_key, r.amount_rub) for r in f.collect()] for f in facts] == [[("revised", Decimal(182))], [("revised", Decimal(184))]]


def test_statement_facts_are_worked_out_once(spark, monkeypatch, capsys):
    columns = "history_id long, natural_key string, version_key string, taxpayer_id long, date_id int, lot_order int, income_usd decimal(19,4), exchange_date_id int, exchange_value decimal(19,4), exchange_rate decimal(18,4), batch_id long"
    rows = [(1, "a", "a", 5, 20240110, 1, Decimal(10), 20240111, Decimal(10), Decimal(95), 1), (2, "b", "b", 5, 20240111, 1, Decimal(2), None, None, None, 1)]
    versions = spark.createDataFrame(rows, columns).repartition("taxpayer_id")
    monkeypatch.setattr(reporting, "open_versions", lambda *_: versions)
    monkeypatch.setattr(reporting, "usd_rates", lambda *_: spark.createDataFrame([(20240110, Decimal(90)), (20240111, Decimal(92))], "date_id int, rate decimal(18,4)"))
    lines, plans = reporting.statement_lines, []

    def seen(facts):
        capsys.readouterr()
        facts.explain()
        plans.append(capsys.readouterr().out)
        return lines(facts)

    monkeypatch.setattr(reporting, "statement_lines", seen)
    out = reporting.yearly_income_statements(spark, "").orderBy("line_no").collect()
    assert [(r.line_no, r.kind, r.amount_rub, r.total_rub) for r in out] == [(1, "income", 900, 900), (2, "fx_gain", 20, 920), (3, "income", 184, 1104)]
    assert "Scan parquet" in plans[0] and "Exchange" not in plans[0]
