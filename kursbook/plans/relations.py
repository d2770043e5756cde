"""Entity operations on the taxpayer registry and everything that refers to it.

Requests come from the ``object_moves`` table: 0 reports dependents,
1 deletes with dependents, 2 moves references from a retired taxpayer to
its survivor, 3 moves them and then deletes the retired taxpayer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.functions.text import is_integer_text, name_key, normalized_tax_number, split_items
from kursbook.operators import relations as rel
from kursbook.session import new_state_dir
from kursbook.sources.tables import read_table


def taxpayer_model(spark: SparkSession, data_dir: str) -> rel.Model:
    """Taxpayers, their accounts and ledger rows, and the references between them."""
    return rel.Model(
        tables={
            "taxpayers": read_table(spark, data_dir, "taxpayers"),
            "accounts": read_table(spark, data_dir, "accounts"),
            "income_book": read_table(spark, data_dir, "income_book"),
        },
        keys={"taxpayers": "taxpayer_id", "accounts": "account_id", "income_book": "entry_id"},
        edges=[
            rel.Edge("accounts", "taxpayer_id", "taxpayers"),
            rel.Edge("income_book", "taxpayer_id", "taxpayers"),
            rel.Edge("income_book", "account_id", "accounts"),
            rel.Edge("taxpayers", "referred_by", "taxpayers", rel.SET_NULL),
        ],
    )


def moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_moves")


def effective_operation() -> F.Column:
    """Operation code with NULL or unknown codes read as 0 (report only)."""
    op = F.col("operation")
    return F.when(op.isNull() | ~op.between(0, 3), F.lit(0)).otherwise(op)


def list_items(m: DataFrame) -> DataFrame:
    """(move_id, position, item) for every kept item of a target list."""
    items = m.filter(F.col("target_list").isNotNull()).select("move_id", F.posexplode(split_items(F.col("target_list"))).alias("pos", "item"))
    return items.select("move_id", (F.col("pos") + 1).cast("int").alias("position"), "item")


def list_ids(m: DataFrame) -> DataFrame:
    items = list_items(m)
    return items.filter(is_integer_text(F.col("item"))).select("move_id", "position", F.col("item").cast("bigint").alias("target_id"))


def delete_targets(m: DataFrame) -> DataFrame:
    """(move_id, target_id) of delete requests: the target id and every integer list item."""
    deletes = m.filter(effective_operation() == 1)
    direct = deletes.filter(F.col("target_id").isNotNull()).select("move_id", "target_id")
    return direct.unionByName(list_ids(deletes).select("move_id", "target_id"))


def split_target_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_items(moves(spark, data_dir))


def split_target_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_ids(moves(spark, data_dir))


def find_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    model = taxpayer_model(spark, data_dir)
    targets = moves(spark, data_dir).filter(effective_operation() == 0).select("target_id").filter(F.col("target_id").isNotNull()).distinct()
    return rel.find_dependents(model, "taxpayers", targets).select("target_id", F.col("level").cast("int"), "table_name", "column_name", "rows", "keys")


def _write_tables(tables: dict[str, DataFrame], root: str) -> None:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    model = taxpayer_model(spark, data_dir)
    targets = delete_targets(moves(spark, data_dir)).select("target_id").distinct()
    changes = rel.cascade_delete(model, "taxpayers", targets)
    root = new_state_dir(spark, "cascade_delete")
    changes.write.mode("overwrite").parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    _write_tables(
        rel.apply_changes(model, deletes=changes.filter(F.col("action") == "delete"), set_nulls=changes.filter(F.col("action") == "set_null")),
        f"{root}/tables",
    )
    return changes


def bulk_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    model = taxpayer_model(spark, data_dir)
    targets = delete_targets(moves(spark, data_dir)).select("target_id").distinct()
    changes = rel.bulk_delete(model, "taxpayers", targets)
    root = new_state_dir(spark, "bulk_delete")
    changes.write.mode("overwrite").parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    _write_tables(
        rel.apply_changes(model, deletes=changes.filter(F.col("action") == "delete"), set_nulls=changes.filter(F.col("action") == "set_null")),
        f"{root}/tables",
    )
    return changes


def winning_mappings(m: DataFrame) -> DataFrame:
    """One mapping per retired id from move requests (2 and 3): the largest move_id wins."""
    cand = m.filter(F.col("operation").isin(2, 3) & F.col("target_id").isNotNull() & F.col("source_id").isNotNull())
    best = cand.groupBy("target_id").agg(F.max_by(F.struct("source_id", "operation", "move_id"), "move_id").alias("w"))
    return best.select(
        F.col("target_id").alias("retired_id"), F.col("w.source_id").alias("source_id"), F.col("w.operation").alias("operation"), F.col("w.move_id").alias("move_id")
    )


def resolved_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    mappings = winning_mappings(moves(spark, data_dir))
    known = read_table(spark, data_dir, "taxpayers").select(F.col("taxpayer_id").alias("k"))
    resolved = rel.resolve_chains(mappings.select("retired_id", "source_id"), known)
    return resolved.join(mappings.select("retired_id", "operation"), "retired_id")


def resolve_merge_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolved_mappings(spark, data_dir).select("retired_id", "survivor_id", "hops", "status")


def _move_references(spark: SparkSession, data_dir: str, operation: int, job: str) -> tuple[DataFrame, DataFrame, rel.Model, str]:
    model = taxpayer_model(spark, data_dir)
    resolved = resolved_mappings(spark, data_dir).filter(F.col("operation") == operation)
    root = new_state_dir(spark, job)
    resolved.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{root}/rejected_mappings")
    ok = resolved.filter(F.col("status") == "ok").select("retired_id", "survivor_id")
    return rel.repoint(model, "taxpayers", ok), ok, model, root


def repoint_references(spark: SparkSession, data_dir: str) -> DataFrame:
    updates, _, model, root = _move_references(spark, data_dir, 2, "repoint_references")
    updates.write.mode("overwrite").parquet(f"{root}/changes")
    updates = spark.read.parquet(f"{root}/changes")
    _write_tables(rel.apply_changes(model, updates=updates), f"{root}/tables")
    return updates.select("table_name", "column_name", "row_key", "old_id", "new_id")


def merge_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    updates, ok, model, root = _move_references(spark, data_dir, 3, "merge_entities")
    upd = updates.select("table_name", "row_key", "column_name", F.lit("update").alias("action"), "old_id", "new_id")
    dels = ok.select(
        F.lit("taxpayers").alias("table_name"),
        F.col("retired_id").alias("row_key"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit("delete").alias("action"),
        F.col("retired_id").alias("old_id"),
        F.lit(None).cast("bigint").alias("new_id"),
    )
    changes = upd.unionByName(dels)
    changes.write.mode("overwrite").parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    _write_tables(
        rel.apply_changes(model, deletes=changes.filter(F.col("action") == "delete"), updates=changes.filter(F.col("action") == "update")),
        f"{root}/tables",
    )
    return changes


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: rows each request would change, per table and action, each request alone."""
    model = taxpayer_model(spark, data_dir)
    m = moves(spark, data_dir).withColumn("op", effective_operation())
    known = model.rows("taxpayers")
    found_roots = m.filter((F.col("op") == 0) & F.col("target_id").isNotNull()).select(
        "move_id", F.lit("taxpayers").alias("table_name"), F.col("target_id").alias("k")
    )
    found = rel.propagate(model, found_roots, ["move_id"], model.edges).select("move_id", "table_name", "k").distinct()
    found = found.groupBy("move_id", "table_name").agg(F.count("*").alias("rows")).withColumn("action", F.lit("found"))
    deletes = rel.cascade_delete(model, "taxpayers", delete_targets(m), tags=["move_id"])
    deletes = deletes.groupBy("move_id", "table_name", "action").agg(F.count("*").alias("rows"))
    alone = m.filter(F.col("op").isin(2, 3) & F.col("target_id").isNotNull() & F.col("source_id").isNotNull())
    alone = alone.filter(F.col("target_id") != F.col("source_id"))
    alone = alone.join(known.withColumnRenamed("k", "target_id"), "target_id", "left_semi").join(
        known.withColumnRenamed("k", "source_id"), "source_id", "left_semi"
    )
    mapping = alone.select("move_id", "op", F.col("target_id").alias("retired_id"), F.col("source_id").alias("survivor_id"))
    updates = rel.repoint(model, "taxpayers", mapping.drop("op"), tags=["move_id"])
    updates = updates.groupBy("move_id", "table_name").agg(F.count("*").alias("rows")).withColumn("action", F.lit("update"))
    merged = mapping.filter(F.col("op") == 3).select("move_id", F.lit("taxpayers").alias("table_name"), F.lit("delete").alias("action"), F.lit(1).cast("long").alias("rows"))
    out = found.unionByName(deletes).unionByName(updates).unionByName(merged)
    return out.groupBy("move_id", "table_name", "action").agg(F.sum("rows").cast("long").alias("rows"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    model = taxpayer_model(spark, data_dir)
    return rel.orphans(model)


def duplicate_taxpayers(spark: SparkSession, data_dir: str) -> DataFrame:
    tp = read_table(spark, data_dir, "taxpayers").select(
        "taxpayer_id", normalized_tax_number(F.col("tax_number")).alias("tax_number"), name_key(F.col("full_name")).alias("_name")
    )
    groups = tp.filter(F.col("tax_number").isNotNull()).groupBy("tax_number").agg(
        F.sort_array(F.collect_list("taxpayer_id")).alias("taxpayer_ids"),
        (F.countDistinct("_name") == 1).alias("same_name"),
        F.count("*").alias("_n"),
        F.count("_name").alias("_named"),
    )
    groups = groups.withColumn("same_name", F.col("same_name") & (F.col("_named") == F.col("_n")))
    return groups.filter(F.col("_n") >= 2).select("tax_number", "taxpayer_ids", "same_name")


def taxpayer_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    tp = read_table(spark, data_dir, "taxpayers").select("taxpayer_id", "tax_number", normalized_tax_number(F.col("tax_number")).alias("norm"))
    missing = tp.filter(F.col("tax_number").isNull()).select("taxpayer_id", F.lit("missing_tax_number").alias("rule"))
    bad = tp.filter(F.col("tax_number").isNotNull() & F.col("norm").isNull()).select("taxpayer_id", F.lit("bad_tax_number").alias("rule"))
    shared = tp.filter(F.col("norm").isNotNull()).groupBy("norm").agg(F.countDistinct("taxpayer_id").alias("_n")).filter(F.col("_n") >= 2)
    dup = tp.join(shared, "norm", "left_semi").select("taxpayer_id", F.lit("duplicate_tax_number").alias("rule"))
    return missing.unionByName(bad).unionByName(dup).distinct()


