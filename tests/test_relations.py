import pytest
from pyspark.sql import functions as F

from kursbook.operators import relations as rel
from kursbook.operators.links import walk_to_root


def graph(spark):
    return rel.Model(
        tables={
            "customer": spark.createDataFrame([(1, None), (2, 1)], "id long, referred_by long"),
            "orders": spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "id long, customer long"),
            "item": spark.createDataFrame([(100, 10), (101, 10), (102, 12)], "id long, order_id long"),
        },
        keys={"customer": "id", "orders": "id", "item": "id"},
        edges=[rel.Edge("orders", "customer", "customer"), rel.Edge("item", "order_id", "orders"), rel.Edge("customer", "referred_by", "customer", rel.SET_NULL)],
    )


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "target_id long")


def test_find_dependents_level_by_level(spark):
    m = graph(spark)
    out = {(r.level, r.table_name, r.column_name): list(r.keys) for r in rel.find_dependents(m, "customer", ids(spark, 1)).collect()}
    assert out == {(1, "orders", "customer"): [10, 11], (1, "customer", "referred_by"): [2], (2, "orders", "customer"): [12], (2, "item", "order_id"): [100, 101], (3, "item", "order_id"): [102]}


def test_cascade_delete_keeps_unrelated_rows_and_nulls_references(spark):
    m = graph(spark)
    out = {(r.table_name, r.row_key, r.action) for r in rel.cascade_delete(m, "customer", ids(spark, 1, 999)).collect()}
    assert out == {("customer", 1, "delete"), ("orders", 10, "delete"), ("orders", 11, "delete"), ("item", 100, "delete"), ("item", 101, "delete"), ("customer", 2, "set_null")}
    changes = rel.cascade_delete(m, "customer", ids(spark, 1))
    new = rel.apply_changes(m, deletes=changes.filter("action = 'delete'"), set_nulls=changes.filter("action = 'set_null'"))
    assert sorted(map(tuple, new["customer"].collect())) == [(2, None)]
    assert sorted(r.id for r in new["item"].collect()) == [102]
    assert rel.orphans(rel.Model(new, m.keys, m.edges)).count() == 0


def test_bulk_delete_leaves_grandchildren(spark):
    m = graph(spark)
    out = {(r.table_name, r.row_key, r.action) for r in rel.bulk_delete(m, "customer", ids(spark, 1)).collect()}
    assert out == {("customer", 1, "delete"), ("orders", 10, "delete"), ("orders", 11, "delete"), ("customer", 2, "set_null")}


def test_excluded_tables_stay_untouched(spark):
    m = graph(spark)
    out = {(r.table_name, r.row_key, r.action) for r in rel.cascade_delete(m, "customer", ids(spark, 1), exclude={"orders"}).collect()}
    assert out == {("customer", 1, "delete"), ("customer", 2, "set_null")}
    assert {r.table_name for r in rel.bulk_delete(m, "customer", ids(spark, 1), exclude={"customer"}).collect()} == {"customer", "orders"}
    mapping = spark.createDataFrame([(1, 2)], "retired_id long, survivor_id long")
    assert {r.table_name for r in rel.repoint(m, "customer", mapping, exclude={"customer"}).collect()} == {"orders"}
    assert rel.repoint(m, "customer", mapping, exclude={"customer", "orders"}).count() == 0


def test_repoint_and_merge(spark):
    m = graph(spark)
    mapping = spark.createDataFrame([(1, 2)], "retired_id long, survivor_id long")
    moves = rel.repoint(m, "customer", mapping)
    got = {(r.table_name, r.column_name, r.row_key, r.old_id, r.new_id) for r in moves.collect()}
    assert got == {("orders", "customer", 10, 1, 2), ("orders", "customer", 11, 1, 2), ("customer", "referred_by", 2, 1, 2)}
    new = rel.apply_changes(m, updates=moves)
    assert {r.customer for r in new["orders"].collect()} == {2}
    merged = rel.apply_changes(m, deletes=spark.createDataFrame([("customer", 1)], "table_name string, row_key long"), updates=moves)
    assert sorted(r.id for r in merged["customer"].collect()) == [2]


def test_merge_chains_follow_and_reject(spark):
    mappings = spark.createDataFrame([(1, 2), (2, 3), (4, 4), (5, 6), (6, 5), (7, 99)], "retired_id long, source_id long")
    known = spark.createDataFrame([(i,) for i in range(1, 8)], "k long")
    out = {r.retired_id: (r.survivor_id, r.hops, r.status) for r in rel.resolve_chains(mappings, known).collect()}
    assert out[1] == (3, 2, "ok") and out[2] == (3, 1, "ok")
    assert out[4] == (None, 1, "self")
    assert out[5][2] == "cycle" and out[6][2] == "cycle" and out[5][0] is None
    assert out[7] == (None, 1, "missing")


def test_walks_stop_at_cycles_and_broken_links(spark):
    nodes = spark.createDataFrame(
        [(1, None, "a"), (2, 1, "b"), (3, 2, "c"), (4, 77, "d"), (5, 6, "e"), (6, 5, "f"), (7, 7, "g")], "id long, parent long, name string"
    )
    out = {r.start_id: r for r in walk_to_root(nodes, "id", "parent", "name").collect()}
    assert (out[3].top_id, out[3].hops, out[3].labels, out[3].broken, out[3].cyclic) == (1, 2, ["a", "b", "c"], False, False)
    assert (out[4].top_id, out[4].hops, out[4].broken) == (4, 0, True)
    assert (out[5].top_id, out[5].hops, out[5].cyclic) == (6, 1, True)
    assert (out[7].top_id, out[7].hops, out[7].cyclic) == (7, 0, True)


def test_merge_raises_or_deletes_children_that_cannot_move(spark):
    m = graph(spark)
    # Each customer holds at most one order per order number.
    orders = spark.createDataFrame([(10, 1, "A"), (11, 1, "B"), (12, 2, "A"), (13, 2, "C")], "id long, customer long, number string")
    items = spark.createDataFrame([(100, 10), (101, 13)], "id long, order_id long")
    u = rel.Model({**m.tables, "orders": orders, "item": items}, m.keys, m.edges, unique={"orders": [("customer", "number")]})
    mapping = spark.createDataFrame([(2, 1)], "retired_id long, survivor_id long")
    with pytest.raises(ValueError):
        rel.merge(u, "customer", mapping)
    out = {(r.table_name, r.row_key, r.action) for r in rel.merge(u, "customer", mapping, on_conflict="delete").collect()}
    assert out == {("orders", 12, "delete"), ("orders", 13, "delete"), ("item", 101, "delete"), ("customer", 2, "delete")}
    clean = spark.createDataFrame([(10, 1, "A"), (12, 2, "B")], "id long, customer long, number string")
    ok = rel.Model({**u.tables, "orders": clean}, u.keys, u.edges, u.unique)
    out = {(r.table_name, r.row_key, r.action, r.old_id, r.new_id) for r in rel.merge(ok, "customer", mapping).collect()}
    assert out == {("orders", 12, "update", 2, 1), ("customer", 2, "delete", 2, None)}
    # NULL order numbers never clash, even when two of them meet under one customer.
    nulls = spark.createDataFrame([(10, 1, None), (12, 2, None)], "id long, customer long, number string")
    both_null = rel.Model({**u.tables, "orders": nulls}, u.keys, u.edges, u.unique)
    assert rel.repoint_conflicts(both_null, rel.repoint(both_null, "customer", mapping)).count() == 0
    # Retiring an id that does not exist changes nothing.
    unknown = spark.createDataFrame([(999, 1)], "retired_id long, survivor_id long")
    assert rel.merge(ok, "customer", unknown).count() == 0
    # A one-column unique set: each customer holds at most one order.
    single = rel.Model(ok.tables, ok.keys, ok.edges, unique={"orders": [("customer",)]})
    out = {(r.table_name, r.row_key, r.action) for r in rel.merge(single, "customer", mapping, on_conflict="delete").collect()}
    assert out == {("orders", 12, "delete"), ("customer", 2, "delete")}
