import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from kursbook.operators import history, income
from kursbook.operators.history import HistoryStore, current_rows, dated_receipts, merge_upload, replay_history, stage_snapshot
from kursbook.plans.rates import daily_rates_from
from kursbook.sources.tables import SCHEMAS

from tests.test_rates import golden_quotes

D = dt.date
START, END = D(2019, 1, 1), D(2022, 12, 31)
T = dt.datetime

BATCH1 = [
    (T(2020, 1, 5), "100", None, None, None),
    (T(2020, 1, 11), "1000", T(2020, 1, 14), "400", "62.1000"),
    (T(2020, 1, 11), "250.50", None, None, None),
    (T(2020, 3, 31), "200", T(2020, 4, 2), "200", "67.9000"),
    (T(2020, 3, 31), "10.0005", T(2020, 4, 10), "10", "74.5000"),
    (T(2020, 4, 10), "300", None, None, None),
    (T(2020, 4, 11), "50", None, None, None),
    (T(2023, 1, 10), "999", None, None, None),
]
BATCH2 = [
    (T(2020, 1, 5), "100", None, None, None),
    (T(2020, 1, 11), "1000", T(2020, 1, 14), "400", "62.1049"),
    (T(2020, 1, 11), "260", None, None, None),
    (T(2020, 3, 31), "200", T(2020, 4, 2), "200", "67.9000"),
    (T(2020, 3, 31), "10.0005", T(2020, 4, 10), "10", "74.5000"),
    (T(2020, 4, 2), "10", None, None, None),
    (T(2020, 4, 11), "50", None, None, None),
    (T(2023, 1, 10), "999", None, None, None),
]


def ledger(spark, batch, rows):
    dec = lambda v: None if v is None else Decimal(v)
    data = [
        (batch * 100 + i, batch, 1, None, "book.xlsx", i + 1, d, dec(a), sd, dec(sv), dec(sr))
        for i, (d, a, sd, sv, sr) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(data, SCHEMAS["income_book"])


def quarters(facts):
    return {(r.year, r.quarter): r.income_rub for r in income.quarterly_income(facts).collect()}


def test_two_batches_golden_totals(spark):
    rates = daily_rates_from(golden_quotes(spark), start=START, end=END)
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="history-"))
    s1 = stage_snapshot(ledger(spark, 1, BATCH1), START, END)
    assert s1.count() == 7
    store.apply(s1, 1)
    assert store.history().count() == 7
    facts1 = income.build_facts(current_rows(store.history()), rates)
    assert facts1.count() == 7
    assert quarters(facts1) == {(2020, 1): Decimal("90804.7151"), (2020, 2): Decimal("22500.0000")}

    s2 = stage_snapshot(ledger(spark, 2, BATCH2), START, END)
    store.apply(s2, 2)
    h = store.history()
    assert h.count() == 9 and current_rows(h).count() == 7
    facts2 = income.build_facts(current_rows(h), rates)
    assert quarters(facts2) == {(2020, 1): Decimal("91374.7151"), (2020, 2): Decimal("680.0000")}

    replay = replay_history(s1.unionByName(s2))
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, h.collect()))
    # Applying a batch that is already applied changes nothing.
    assert store.apply(s2, 2) is False


def test_empty_snapshot_changes_nothing_and_returning_key_reopens(spark):
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="history-"))
    b1 = stage_snapshot(ledger(spark, 1, BATCH1[:2]), START, END)
    b2 = stage_snapshot(ledger(spark, 2, [BATCH1[7]]), START, END)
    b3 = stage_snapshot(ledger(spark, 3, BATCH1[:1]), START, END)
    b4 = stage_snapshot(ledger(spark, 4, BATCH1[:2]), START, END)
    for b, s in [(1, b1), (2, b2), (3, b3), (4, b4)]:
        store.apply(s, b)
    h = store.history()
    versions = sorted((r.date_id, r.batch_id, r.end_batch_id) for r in h.collect())
    assert versions == [(20200105, 1, None), (20200111, 1, 3), (20200111, 4, None)]
    replay = replay_history(b1.unionByName(b2).unionByName(b3).unionByName(b4))
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, h.collect()))


def test_half_cent_edit_is_not_a_change_but_four_decimals_are(spark):
    a = stage_snapshot(ledger(spark, 1, [BATCH1[1]]), START, END)
    b = stage_snapshot(ledger(spark, 2, [BATCH2[1]]), START, END)
    assert a.first().version_key == b.first().version_key
    c = stage_snapshot(ledger(spark, 2, [BATCH2[1]]), START, END, money_scale=4)
    assert c.first().version_key != stage_snapshot(ledger(spark, 1, [BATCH1[1]]), START, END, money_scale=4).first().version_key


def test_income_product_rounds_once(spark):
    v = spark.createDataFrame([("k", 1, 20200101, 1, Decimal("0.0001"), None, None)], "natural_key string, taxpayer_id long, date_id int, batch_id long, income_usd decimal(19,4), exchange_date_id int, exchange_value decimal(19,4)")
    r = spark.createDataFrame([(20200101, Decimal("60.4996"))], "date_id int, rate decimal(18,4)")
    assert income.build_facts(v, r).first().amount_rub == Decimal("0.0060")


def test_top_per_group_matches_a_plain_ranking(spark):
    rows = [(y, t, Decimal(v)) for y in (2020, 2021) for t, v in enumerate(["5", "7", "7", "1", "9", "3", "2", "8", "6", "4", "0", "11"])]
    df = spark.createDataFrame(rows, "year int, taxpayer_id long, total_rub decimal(38,4)")
    top = income.top_per_group(df, "year", [F.col("total_rub").desc(), F.col("taxpayer_id").asc()], 3, "taxpayer_id", buckets=4)
    got = sorted((r.year, r.rank, r.taxpayer_id) for r in top.collect())
    assert got == [(y, 1, 11) for y in (2020,)] + [(2020, 2, 4), (2020, 3, 7)] + [(2021, 1, 11), (2021, 2, 4), (2021, 3, 7)]


def test_window_scope_keeps_absent_keys_outside_the_snapshot_days(spark):
    everywhere = HistoryStore(spark, tempfile.mkdtemp(prefix="history-"))
    window = HistoryStore(spark, tempfile.mkdtemp(prefix="history-"), scope="window")
    b1 = stage_snapshot(ledger(spark, 1, BATCH1[:7]), START, END)
    b2 = stage_snapshot(ledger(spark, 2, BATCH1[1:3]), START, END)
    for store in (everywhere, window):
        store.apply(b1, 1)
        store.apply(b2, 2)
    assert current_rows(everywhere.history()).count() == 2
    open_days = sorted(r.date_id for r in current_rows(window.history()).collect())
    assert open_days == [20200105, 20200111, 20200111, 20200331, 20200331, 20200410, 20200411]


def test_a_batch_is_numbered_and_merged_in_one_shuffle(spark, capsys):
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="history-"))
    store.apply(stage_snapshot(ledger(spark, 1, BATCH1), START, END), 1)
    upload = dated_receipts(ledger(spark, 2, BATCH2), START, END)
    merge_upload(store.open_versions(), upload, 2).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    store.apply(upload, 2)
    replay = replay_history(stage_snapshot(ledger(spark, 1, BATCH1).unionByName(ledger(spark, 2, BATCH2)), START, END))
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, store.history().collect()))


def test_a_merge_takes_as_many_tasks_as_its_rows_need(spark, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 1)
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="history-"))
    upload = dated_receipts(ledger(spark, 1, BATCH1), START, END)
    assert merge_upload(store.open_versions(), upload, 1).rdd.getNumPartitions() == upload.count() > spark.sparkContext.defaultParallelism


def test_receipts_are_followed_without_a_shuffle_by_key(spark, capsys):
    rows = ledger(spark, 1, BATCH1)
    replay_history(stage_snapshot(rows, START, END), dated_receipts(rows, START, END)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(taxpayer_id") == 1 and "Exchange hashpartitioning(natural_key" not in plan
