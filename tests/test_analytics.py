"""Checks of jobs without an exact statement: bounds, laws and brute-force counts."""

import math

import duckdb
from pyspark.sql import functions as F

from kursbook.plans import analytics, calendar, income, ledger, load, relations

from tests.helpers import rows_of


def test_receipt_quantiles_are_within_one_percent_in_rank(spark, odd_dir):
    out = {r.year: r for r in analytics.approx_receipt_quantiles(spark, odd_dir).collect()}
    rows = ledger.ledger(spark, odd_dir).filter((F.col("batch_id") == 6) & F.col("receipt_date").isNotNull() & F.col("income_usd").isNotNull())
    by_year = {}
    for r in rows.select(F.year("receipt_date").alias("y"), F.col("income_usd").cast("double").alias("v")).collect():
        by_year.setdefault(r.y, []).append(r.v)
    assert set(out) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert out[year].receipts == n
        for q, got in ((0.5, out[year].p50), (0.9, out[year].p90), (0.99, out[year].p99)):
            exact_rank = max(1, math.ceil(q * n))
            lo = sum(1 for v in values if v < got) + 1
            hi = sum(1 for v in values if v <= got)
            slack = 0.01 * n + 1
            assert lo - slack <= exact_rank <= hi + slack


def test_distinct_payers_within_five_percent(spark, odd_dir):
    got = {r.month: r.taxpayers for r in analytics.approx_distinct_payers(spark, odd_dir).collect()}
    exact = {
        r.month: r.n
        for r in ledger.ledger(spark, odd_dir).filter(F.col("receipt_date").isNotNull())
        .groupBy(F.trunc(F.to_date("receipt_date"), "month").alias("month")).agg(F.countDistinct("taxpayer_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_heavy_taxpayers_meet_the_share_bounds(spark, odd_dir):
    got = {r.taxpayer_id: r.estimated_rows for r in analytics.approx_heavy_taxpayers(spark, odd_dir).collect()}
    counts = {r.taxpayer_id: r["count"] for r in ledger.ledger(spark, odd_dir).groupBy("taxpayer_id").count().collect()}
    n = sum(counts.values())
    for t, c in counts.items():
        if c > 0.01 * n:
            assert t in got
        if c <= 0.005 * n:
            assert t not in got
    assert all(abs(got[t] - counts[t]) <= 0.005 * n for t in got)


def test_rate_forecast_bands_hold_the_forecast(spark, sf_small):
    out = analytics.rate_gap_forecast(spark, sf_small)
    bad = out.filter(~((F.col("lower") <= F.col("forecast")) & (F.col("forecast") <= F.col("upper")) & (F.col("forecast") > 0)))
    assert out.count() > 0 and bad.count() == 0
    assert out.groupBy("currency", "day").count().filter("count > 1").count() == 0
    assert out.agg(F.max("day")).first()[0].isoformat() == "2025-12-31"


def test_anomaly_scores_are_bounded_and_equal_rows_score_equally(spark, odd_dir):
    scores = analytics.receipt_anomaly_scores(spark, odd_dir)
    rows = ledger.ledger(spark, odd_dir).filter(F.col("batch_id") == 6)
    assert scores.count() == rows.count()
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    values = ["taxpayer_id", "receipt_date", "income_usd", "exchange_date", "exchange_value", "exchange_rate"]
    j = rows.select("entry_id", *values).join(scores.select("entry_id", "score"), "entry_id")
    spread = j.groupBy(*values).agg((F.max("score") - F.min("score")).alias("d"))
    assert spread.filter(F.col("d") > 1e-12).count() == 0


def test_name_matching_pairs_each_shared_tax_number(spark, odd_dir):
    pairs = {(r.taxpayer_id_a, r.taxpayer_id_b) for r in analytics.taxpayer_name_matching(spark, odd_dir).collect()}
    for r in relations.duplicate_taxpayers(spark, odd_dir).collect():
        ids = list(r.taxpayer_ids)
        assert all((ids[0], other) in pairs for other in ids[1:])
    assert all(a < b for a, b in pairs)


def test_income_forecast_covers_the_next_four_quarters_for_everyone(spark, sf_small):
    out = analytics.income_forecast(spark, sf_small)
    quarterly = income.quarterly_income(spark, sf_small)
    assert out.count() == 4 * quarterly.select("taxpayer_id").distinct().count()
    assert out.filter(F.col("forecast_rub") < 0).count() == 0
    last = max(r.year * 4 + r.quarter for r in quarterly.select("year", "quarter").distinct().collect())
    assert {r.year * 4 + r.quarter for r in out.select("year", "quarter").distinct().collect()} == {last + h for h in range(1, 5)}


def test_trend_counts_quarters_without_income_as_zero(spark):
    # Taxpayer 1 earns 10, 20, 30; taxpayer 2 stopped after one quarter; taxpayer 3 has just begun.
    history = spark.createDataFrame([(1, 8098, 10.0), (1, 8099, 20.0), (1, 8100, 30.0), (2, 8099, 8.0), (3, 8100, 5.0)], "taxpayer_id long, t int, y double")
    out = {(r.taxpayer_id, r.year, r.quarter): r.forecast_rub for r in analytics.trend_forecast(history, 8100, 2).collect()}
    expected = {(1, 2025, 2): 40.0, (1, 2025, 3): 50.0, (2, 2025, 2): 0.0, (2, 2025, 3): 0.0, (3, 2025, 2): 5.0, (3, 2025, 3): 5.0}
    assert set(out) == set(expected) and all(abs(out[k] - v) < 1e-9 for k, v in expected.items())


def test_outliers_score_above_ordinary_receipts(spark, tmp_path):
    day = "timestamp_ntz'2024-03-0{}'"
    rows = spark.range(1, 41).selectExpr(
        "id AS entry_id", "6L AS batch_id", "7L AS taxpayer_id", f"{day.format(1)} AS receipt_date", "CAST(IF(id = 40, 90000, 100 + id) AS decimal(19,4)) AS income_usd",
        "CAST(NULL AS timestamp_ntz) AS exchange_date", "CAST(NULL AS decimal(19,4)) AS exchange_value", "CAST(NULL AS decimal(18,4)) AS exchange_rate",
    )
    rows.write.parquet(str(tmp_path / "income_book.parquet"))
    scores = {r.entry_id: r.score for r in analytics.receipt_anomaly_scores(spark, str(tmp_path)).collect()}
    assert scores[40] > 0.99 and max(s for i, s in scores.items() if i < 40) < 0.6


def test_names_match_despite_spelling_and_script(spark, tmp_path):
    # Names are made up for the test.
    names = ["Петров Алексей Юрьевич", "Petrov Aleksei Yurevich", "Петров Алексей Юрьвич", "Сидорова Мария Олеговна", "Сидороав Мария Олеговна", "Громов Олег", None, ""]
    rows = spark.createDataFrame([(i, n, f"{i:012d}") for i, n in enumerate(names, 1)], "taxpayer_id long, full_name string, tax_number string")
    rows.write.parquet(str(tmp_path / "taxpayers.parquet"))
    pairs = {(r.taxpayer_id_a, r.taxpayer_id_b) for r in analytics.taxpayer_name_matching(spark, str(tmp_path)).collect()}
    assert pairs == {(1, 2), (1, 3), (4, 5)}


def test_load_audit_counts_agree_with_the_change_log(spark, sf_small):
    audit = {(r.batch_id, r.step): r.rows for r in load.load_audit(spark, sf_small).collect()}
    changes = ledger.income_change_log(spark, sf_small).groupBy("batch_id").agg(
        F.sum(F.col("inserted") + F.col("updated")).alias("opened"), F.sum(F.col("updated") + F.col("deleted")).alias("closed")
    )
    for r in changes.collect():
        assert audit[(r.batch_id, "opened")] == r.opened and audit[(r.batch_id, "closed")] == r.closed
    uploads = {r.batch_id: r["count"] for r in ledger.ledger(spark, sf_small).groupBy("batch_id").count().collect()}
    assert all(audit[(b, "uploaded")] == n for b, n in uploads.items())
    assert all(audit[(b, "staged")] <= audit[(b, "uploaded")] for b in uploads)


def test_change_report_matches_each_request_run_alone(spark, odd_dir):
    report = {(r.move_id, r.table_name, r.action): r.rows for r in relations.change_report(spark, odd_dir).collect()}
    deletes = relations.cascade_delete(spark, odd_dir).groupBy("table_name", "action").count().collect()
    delete_moves = [r.move_id for r in relations.moves(spark, odd_dir).filter(F.col("operation") == 1).collect()]
    if len(delete_moves) == 1:
        for r in deletes:
            assert report[(delete_moves[0], r.table_name, r.action)] == r["count"]


def test_calendar_matches_python_dates(spark, sf_small):
    cal = calendar.calendar_dimension(spark, sf_small)
    con = duckdb.connect()
    lo, hi = con.execute(
        f"SELECT least(min(CAST(receipt_date AS DATE)), min(CAST(exchange_date AS DATE))), "
        f"greatest(max(CAST(receipt_date AS DATE)), max(CAST(exchange_date AS DATE))) FROM '{sf_small}/income_book.parquet'"
    ).fetchall()[0]
    assert cal.count() == (hi - lo).days + 1
    sample = cal.filter(F.col("day").isin(lo, hi)).collect()
    for r in sample:
        assert r.date_id == r.day.year * 10000 + r.day.month * 100 + r.day.day
        assert r.quarter == (r.day.month - 1) // 3 + 1 and r.day_of_year == r.day.timetuple().tm_yday
    assert rows_of(cal.groupBy("date_id").count().filter("count > 1")) == []
