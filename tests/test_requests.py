"""Ordered requests and unique-key merges against a plain loop over the requests, on made-up registries."""

import datetime as dt
import random

import pytest

from kursbook.plans import requests
from kursbook.sources.tables import SCHEMAS, read_table

NAMES = ("taxpayers", "accounts", "income_book", "object_moves", "account_registrations")


def dicts(spark, data_dir):
    return {n: [r.asDict() for r in read_table(spark, data_dir, n).collect()] for n in NAMES}


def frames(spark, rows):
    return {n: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[n].names) for r in rows[n]], SCHEMAS[n]) for n in NAMES}


def made(seed, n_requests=40):
    r = random.Random(seed)
    people = list(range(1, 25))
    rows = {
        "taxpayers": [{"taxpayer_id": p, "referred_by": r.choice([None, *people])} for p in people],
        "accounts": [{"account_id": 100 + i, "taxpayer_id": r.choice(people)} for i in range(60)],
        "income_book": [{"entry_id": 1000 + i, "taxpayer_id": r.choice(people), "account_id": r.choice([None, *range(95, 165)])} for i in range(200)],
        "account_registrations": [{"registration_id": 1 + i, "taxpayer_id": r.choice(people), "account_number": r.choice([None, f"{r.randrange(12)}", f"{r.randrange(12)} "])} for i in range(70)],
    }
    rows["object_moves"] = [
        {
            "move_id": i,
            "requested_at": dt.datetime(2025, 1, 1) + dt.timedelta(hours=r.randrange(60)),
            "operation": r.choice([None, 0, 1, 2, 2, 3, 3, 3, 7]),
            "target_id": r.choice([None, 99, *people * 2]),
            "source_id": r.choice([None, 98, *people * 2]),
            "target_list": r.choice([None, None, None, f" {r.choice(people)}, x,,{r.choice(people)}"]),
        }
        for i in range(n_requests)
    ]
    return rows


def replayed(rows, exclude):
    """The tables after a plain loop over the requests."""
    people = {t["taxpayer_id"]: t["referred_by"] for t in rows["taxpayers"]}
    accounts = {a["account_id"]: a["taxpayer_id"] for a in rows["accounts"]}
    ledger = {e["entry_id"]: (e["taxpayer_id"], e["account_id"]) for e in rows["income_book"]}
    for m in sorted(rows["object_moves"], key=lambda m: (m["requested_at"], m["move_id"])):
        op, old, new = m["operation"], m["target_id"], m["source_id"]
        free = lambda table: (table, op) not in exclude
        if op == 1:
            items = [x.strip() for x in (m["target_list"] or "").split(",")]
            gone = {i for i in [old, *(int(x) for x in items if x.lstrip("-").isdigit())] if i in people}
            lost = {a for a, t in accounts.items() if t in gone} if free("accounts") else set()
            accounts = {a: t for a, t in accounts.items() if a not in lost}
            if free("income_book"):
                ledger = {e: v for e, v in ledger.items() if v[0] not in gone and v[1] not in lost}
            if free("taxpayers"):
                people = {p: None if ref in gone else ref for p, ref in people.items() if p not in gone}
        elif op in (2, 3) and old != new and old in people and new in people:
            if free("accounts"):
                accounts = {a: new if t == old else t for a, t in accounts.items()}
            if free("income_book"):
                ledger = {e: (new if v[0] == old else v[0], v[1]) for e, v in ledger.items()}
            if free("taxpayers"):
                people = {p: new if ref == old else ref for p, ref in people.items() if op == 2 or p != old}
    return people, accounts, ledger


def differences(rows, after):
    people, accounts, ledger = after
    out = set()
    for table, key, column, now in (("taxpayers", "taxpayer_id", "referred_by", people), ("accounts", "account_id", "taxpayer_id", accounts), ("income_book", "entry_id", "taxpayer_id", {e: v[0] for e, v in ledger.items()})):
        for row in rows[table]:
            k, old = row[key], row[column]
            if k not in now:
                out.add((table, k, None, "delete", None, None))
            elif now[k] != old:
                out.add((table, k, column, "set_null" if now[k] is None else "update", old, now[k]))
    return out


@pytest.mark.parametrize(("seed", "exclude"), [(1, requests.KEEP_LEDGER), (2, ()), (3, (("accounts", 1), ("income_book", 3), ("taxpayers", 2))), (4, (("taxpayers", 1), ("taxpayers", 3)))])
def test_requests_apply_in_order(spark, seed, exclude):
    rows = made(seed)
    tables = frames(spark, rows)
    changes, per_request, new = requests.apply_requests(tables["object_moves"], tables, exclude)
    after = replayed(rows, set(exclude))
    assert {tuple(r) for r in changes.collect()} == differences(rows, after) and changes.count() == len(differences(rows, after))
    assert {r.taxpayer_id: r.referred_by for r in new["taxpayers"].collect()} == after[0]
    assert {r.account_id: r.taxpayer_id for r in new["accounts"].collect()} == after[1]
    assert {r.entry_id: (r.taxpayer_id, r.account_id) for r in new["income_book"].collect()} == after[2]
    assert {r.move_id for r in per_request.collect()} <= {m["move_id"] for m in rows["object_moves"] if m["operation"] in (1, 2, 3)}


def test_rows_changed_are_counted_per_request(spark):
    rows = made(9, 0)
    day = dt.datetime(2025, 1, 1)
    rows["object_moves"] = [{"move_id": i, "requested_at": day, "operation": op, "target_id": a, "source_id": b} for i, (op, a, b) in enumerate([(2, 1, 2), (3, 2, 3), (1, 3, None)])]
    tables = frames(spark, rows)
    counts = {(r.move_id, r.table_name): r.rows for r in requests.apply_requests(tables["object_moves"], tables)[1].collect()}
    held = [sum(a["taxpayer_id"] == p for a in rows["accounts"]) for p in (1, 2, 3)]
    assert [counts[i, "accounts"] for i in range(3)] == [held[0], held[0] + held[1], sum(held)]


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
def test_requests_of_the_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = dicts(spark, data_dir)
    assert {tuple(r) for r in requests.apply_entity_requests(spark, data_dir).collect()} == differences(rows, replayed(rows, set(requests.KEEP_LEDGER)))


@pytest.mark.parametrize("on_conflict", ["report", "delete"])
def test_each_taxpayer_holds_a_number_once_after_a_merge(spark, on_conflict):
    rows = made(5, 0)
    mapping = {1: (20, 3), 2: (20, 3), 3: (20, 2), 4: (21, 3), 5: (21, 2), 6: (22, 3), 7: (23, 3)}
    tables = frames(spark, rows)
    moved = spark.createDataFrame([(a, b, op) for a, (b, op) in mapping.items()], "retired_id long, survivor_id long, operation int")
    changes, new = requests.merge_unique_accounts(moved, tables, on_conflict)
    number = lambda r: r["account_number"] and r["account_number"].replace(" ", "")
    held = {(r["taxpayer_id"], number(r)) for r in rows["account_registrations"] if r["taxpayer_id"] not in mapping}
    want, kept = set(), set()
    for r in sorted(rows["account_registrations"], key=lambda r: r["registration_id"]):
        old = r["taxpayer_id"]
        if old in mapping:
            to, op = mapping[old]
            clash = number(r) is not None and (to, number(r)) in held
            held.add((to, number(r)))
            if clash and op == 3 and on_conflict == "delete":
                want.add(("account_registrations", r["registration_id"], None, "delete", old, None))
            else:
                want.add(("account_registrations", r["registration_id"], "taxpayer_id", "conflict" if clash else "update", old, to))
                kept |= {old} if clash else set()
    want |= {("taxpayers", t, None, "delete", t, None) for t, (_, op) in mapping.items() if op == 3 and t not in kept}
    for table, (key, column) in requests.REFERENCES.items():
        want |= {(table, r[key], column, "update", r[column], mapping[r[column]][0]) for r in rows[table] if r[column] in mapping}
    got = [tuple(r) for r in changes.collect()]
    assert set(got) == want and len(got) == len(want) and any(w[3] == "conflict" for w in want)
    left = {r.taxpayer_id for r in new["taxpayers"].collect()}
    assert all({r[column] for r in new[t].collect()} - {None} <= left for t, (_, column) in requests.REFERENCES.items())
    assert {r.taxpayer_id for r in new["account_registrations"].collect()} <= left


def test_unique_merges_of_the_tables_leave_no_dangling_reference(spark, odd_dir):
    actions = {r.action for r in requests.merge_taxpayers_unique_accounts(spark, odd_dir).collect()}
    assert "update" in actions and actions <= {"update", "delete", "conflict"}
    with pytest.raises(ValueError):
        requests.merge_taxpayers_unique_accounts(spark, odd_dir, "ignore")
