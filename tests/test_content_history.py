import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from kursbook.operators.content_history import VERSION_COLUMNS, ContentHistory, matched
from kursbook.operators.history import stage_snapshot
from kursbook.plans import ledger

STAGED = "entry_id long, taxpayer_id long, date_id int, income_usd decimal(19,4), exchange_date_id int, exchange_value decimal(19,4), exchange_rate decimal(18,4)"


def cents(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)


def by_loop(batches):
    """The history by matching one row at a time; ``batches`` maps ids to rows in the order of ``STAGED``."""
    content = lambda v: (cents(v[0]), v[1], cents(v[2]), cents(v[3]))
    still_open, out = defaultdict(list), []
    for batch, rows in sorted(batches.items()):
        if not rows:
            continue
        days = defaultdict(list)
        for entry, taxpayer, day, *values in sorted(rows, key=lambda r: r[0]):
            days[taxpayer, day].append((entry, tuple(values)))
        after = defaultdict(list)
        for day in set(days) | set(still_open):
            rows, old = days[day], sorted(still_open[day], key=lambda v: v["latest"])
            for number, key in enumerate((content, lambda v: cents(v[0]), lambda v: None)):
                for entry, values in list(rows):
                    match = next((v for v in old if key(v["values"]) == key(values)), None)
                    if match is None:
                        continue
                    old.remove(match)
                    rows.remove((entry, values))
                    if number:
                        out.append((match["id"], match["batch"], batch, *day, *match["values"]))
                        match = {"id": match["id"], "batch": batch, "values": values}
                    after[day].append({**match, "latest": entry})
            out += [(v["id"], v["batch"], batch, *day, *v["values"]) for v in old]
            after[day] += [{"id": entry, "batch": batch, "values": values, "latest": entry} for entry, values in rows]
        still_open = after
    return set(out) | {(v["id"], v["batch"], None, *day, *v["values"]) for day, versions in still_open.items() for v in versions}


def rows_of(df):
    rows = [tuple(r) for r in df.select(*VERSION_COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def apply_all(spark, root, batches):
    store = ContentHistory(spark, str(root))
    for batch, rows in sorted(batches.items()):
        store.apply(spark.createDataFrame(rows, STAGED), batch)
    return store


def receipt(entry, income, taxpayer=1, day=20240105, sale=None, value=None, rate=None):
    return (entry, taxpayer, day, None if income is None else Decimal(income), sale, None if value is None else Decimal(value), None if rate is None else Decimal(rate))


def test_random_uploads_match_a_plain_loop(spark, tmp_path):
    rng, batches, entry = random.Random(5), {}, 0
    for batch in range(1, 5):
        rows = []
        for _ in range(0 if batch == 3 else 60):
            entry += 1
            income, value = rng.choice(["10.0000", "10.0049", "20.0000", "30.0000", None]), rng.choice(["5.0000", None])
            rows.append(receipt(entry, income, rng.randint(1, 3), rng.choice([20240105, 20240106]), rng.choice([20240110, None]), value, rng.choice(["90.1000", "91.0000"])))
        batches[batch] = rows
    assert rows_of(apply_all(spark, tmp_path, batches).history()) == by_loop(batches)


def test_a_removed_receipt_closes_one_version_and_a_new_order_none(spark, tmp_path):
    first = [receipt(i, f"{i}0.0000") for i in range(1, 6)]
    again = [receipt(10 + place, f"{income}0.0000") for place, income in enumerate([5, 3, 4, 2])]
    store = apply_all(spark, tmp_path, {1: first, 2: again})
    assert [(r.receipt_id, r.end_batch_id) for r in store.history().filter("end_batch_id IS NOT NULL").collect()] == [(1, 2)]
    assert store.history().count() == 5


def test_applied_and_empty_uploads_change_nothing(spark, tmp_path):
    store = apply_all(spark, tmp_path, {2: [receipt(1, "10.0000")], 3: []})
    before = rows_of(store.history())
    assert not store.apply(spark.createDataFrame([receipt(9, "11.0000")], STAGED), 2)
    assert rows_of(store.history()) == before
    with pytest.raises(ValueError):
        store.apply(spark.createDataFrame([receipt(9, "11.0000")], STAGED), 1)


def test_a_stopped_batch_is_applied_again(spark, tmp_path):
    batches = {1: [receipt(1, "10.0000"), receipt(2, "20.0000")], 2: [receipt(3, "20.0000")]}
    store = apply_all(spark, tmp_path, batches)
    whole = rows_of(store.history())
    (tmp_path / "after=2" / "_SUCCESS").unlink()
    assert store.applied() == [1]
    assert rows_of(apply_all(spark, tmp_path, batches).history()) == whole


def test_the_ledger_matches_a_plain_loop(spark, odd_dir):
    batches = defaultdict(list)
    staged = stage_snapshot(ledger.ledger(spark, odd_dir))
    for r in staged.select("batch_id", *[c.split()[0] for c in STAGED.split(", ")]).collect():
        batches[r[0]].append(tuple(r)[1:])
    assert rows_of(ledger.receipt_history_by_content(spark, odd_dir)) == by_loop(batches)


def test_each_pass_sorts_once(spark, tmp_path, capsys):
    rows = spark.createDataFrame([receipt(1, "10.0000")], STAGED)
    matched(ContentHistory(spark, str(tmp_path)).open_versions(), rows, 1).explain()
    assert capsys.readouterr().out.count("- Sort [") <= 4
