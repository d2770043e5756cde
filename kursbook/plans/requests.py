"""Requests on taxpayers applied in the order they were made, and merges under a unique key."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.operators.request_log import claims, followed, settled
from kursbook.plans.relations import list_ids, moves, resolved_mappings
from kursbook.session import new_state_dir
from kursbook.sources.tables import read_table

DELETE, MOVE, MERGE = 1, 2, 3
#: Columns that refer to taxpayers, with the key of their table.
REFERENCES = {"accounts": ("account_id", "taxpayer_id"), "income_book": ("entry_id", "taxpayer_id"), "taxpayers": ("taxpayer_id", "referred_by")}
KEEP_LEDGER = (("income_book", DELETE),)


def change(table: str, key: str, action: Column, column: Column, old: Column, new: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"), column.cast("string").alias("column_name"),
        action.alias("action"), old.cast("long").alias("old_id"), new.cast("long").alias("new_id"),
    ]


def request_events(m: DataFrame) -> DataFrame:
    """(at, operation, id, to): one event per taxpayer that a request deletes, moves or merges; ``at`` orders them."""
    at = F.struct("requested_at", "move_id").alias("at")
    deletes = m.filter(F.col("operation") == DELETE)
    named = deletes.select("move_id", "target_id").unionByName(list_ids(deletes).select("move_id", "target_id")).filter("target_id IS NOT NULL").distinct()
    named = named.join(deletes.select("move_id", "requested_at", "operation"), "move_id").select(at, "operation", F.col("target_id").alias("id"), F.lit(None).cast("long").alias("to"))
    moved = m.filter(F.col("operation").isin(MOVE, MERGE) & (F.col("target_id") != F.col("source_id")))
    return named.unionByName(moved.select(at, "operation", F.col("target_id").alias("id"), F.col("source_id").alias("to"))).distinct()


def apply_requests(m: DataFrame, tables: dict[str, DataFrame], exclude: Collection[tuple[str, int]] = KEEP_LEDGER) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Applies delete (1), move (2) and merge (3) requests in the order of ``requested_at``, then ``move_id``.

    ``exclude`` holds pairs of table and operation to leave untouched.  Returns
    the changes against the given tables, the number of references that each
    request changed per table, and the new tables.
    """

    def excluded(table: str) -> Column:
        return F.col("operation").isin([op for name, op in exclude if name == table])

    events = request_events(m).withColumn("deletes", F.col("operation").isin(DELETE, MERGE) & ~excluded("taxpayers"))
    counted = settled(events.select("at", "id", "to", "deletes"), tables["taxpayers"].select("taxpayer_id"))
    counted = events.join(counted.select("at", "id"), ["at", "id"]).checkpoint()
    gone = counted.filter("deletes").select(F.col("id").alias("gone_id")).distinct()
    changes = [tables["taxpayers"].join(gone, F.col("taxpayer_id") == F.col("gone_id"), "left_semi").select(*change("taxpayers", "taxpayer_id", F.lit("delete"), F.lit(None), F.lit(None), F.lit(None)))]
    per_request, new, deleted_accounts = [], {}, None
    for table, (key, column) in REFERENCES.items():
        last, passed = followed(counted.filter(~excluded(table)).select("at", "id", "to"))
        rows = tables[table].join(last.withColumnRenamed("id", "ref_id"), F.col(column) == F.col("ref_id"), "left").withColumn("ended", F.coalesce("ended", F.lit(False)))
        sizes = tables[table].groupBy(F.col(column).alias("id")).agg(F.count("*").alias("n"))
        per_request.append(passed.join(sizes, "id").groupBy(F.col("at.move_id").alias("move_id")).agg(F.sum("n").alias("rows")).withColumn("table_name", F.lit(table)))
        if table == "taxpayers":
            rows = rows.join(gone, F.col(key) == F.col("gone_id"), "left_anti")
            value = F.when(~F.col("ended"), F.coalesce("last_id", column))
            drop = F.lit(False)
        else:
            value, drop = F.coalesce("last_id", column), F.col("ended")
            if table == "income_book" and (table, DELETE) not in exclude:
                rows = rows.join(deleted_accounts, "account_id", "left").withColumn("ended", F.col("ended") | F.col("lost").isNotNull()).drop("lost")
        if table == "accounts":
            deleted_accounts = rows.filter("ended").select("account_id", F.lit(True).alias("lost"))
        changed = rows.withColumn("now", value).filter(drop | ~F.col("now").eqNullSafe(F.col(column)))
        action = F.when(drop, "delete").when(F.col("now").isNull(), "set_null").otherwise("update")
        kept = ~drop
        changes.append(changed.select(*change(table, key, action, F.when(kept, column), F.when(kept, F.col(column)), F.when(kept, F.col("now")))))
        new[table] = rows.withColumn(column, value).filter(~drop).select(*tables[table].columns)
    return reduce(DataFrame.unionByName, changes), reduce(DataFrame.unionByName, per_request), new


def _write(root: str, tables: dict[str, DataFrame]) -> None:
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}")


def apply_entity_requests(spark: SparkSession, data_dir: str, exclude: Collection[tuple[str, int]] = KEEP_LEDGER) -> DataFrame:
    """What all requests together change; the new tables and the rows changed per request are written beside it."""
    tables = {name: read_table(spark, data_dir, name) for name in REFERENCES}
    changes, per_request, new = apply_requests(moves(spark, data_dir), tables, exclude)
    root = new_state_dir(spark, "entity_requests")
    _write(root, {"changes": changes, "rows_per_request": per_request, **{f"tables/{name}": rows for name, rows in new.items()}})
    return spark.read.parquet(f"{root}/changes")


def merge_unique_accounts(mapping: DataFrame, tables: dict[str, DataFrame], on_conflict: str = "report") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merges taxpayers who may each hold an account number once; ``mapping`` is (retired_id, survivor_id, operation).

    A registration whose number the survivor holds already is a conflict.  With
    ``report`` it stays and keeps its taxpayer, whose other references still
    move; with ``delete`` it goes with a taxpayer that is to be deleted
    (operation 3), and is reported otherwise.  Returns changes and new tables.
    """
    if on_conflict not in ("report", "delete"):
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    mapping = mapping.select("retired_id", "survivor_id", (F.col("operation") == MERGE).alias("deletes")).checkpoint()
    number = F.replace(F.col("account_number"), F.lit(" "), F.lit(""))
    claimed = claims(tables["account_registrations"], mapping.drop("deletes"), "registration_id", "taxpayer_id", number).join(mapping.select("retired_id", "deletes"), "retired_id")
    lost = F.col("conflict") & F.col("deletes") & F.lit(on_conflict == "delete")
    action = F.when(lost, "delete").when(F.col("conflict"), "conflict").otherwise("update")
    claimed = claimed.withColumn("action", action).checkpoint()
    held_back = claimed.filter("action = 'conflict'").select("retired_id").distinct()
    gone = mapping.filter("deletes").join(held_back, "retired_id", "left_anti").select("retired_id")
    stays = F.col("action") != "delete"
    registrations = change("account_registrations", "key", F.col("action"), F.when(stays, "taxpayer_id"), F.col("retired_id"), F.when(stays, F.col("survivor_id")))
    changes = [claimed.select(*registrations), gone.select(*change("taxpayers", "retired_id", F.lit("delete"), F.lit(None), F.col("retired_id"), F.lit(None)))]
    new = {}
    for table, (key, column) in REFERENCES.items():
        rows = tables[table].join(mapping.drop("deletes"), F.col(column) == F.col("retired_id"), "left")
        changes.append(rows.filter("retired_id IS NOT NULL").select(*change(table, key, F.lit("update"), F.lit(column), F.col("retired_id"), F.col("survivor_id"))))
        new[table] = rows.withColumn(column, F.coalesce("survivor_id", column)).select(*tables[table].columns)
    new["taxpayers"] = new["taxpayers"].join(gone.withColumnRenamed("retired_id", "taxpayer_id"), "taxpayer_id", "left_anti").select(*tables["taxpayers"].columns)
    kept = tables["account_registrations"].join(claimed.select(F.col("key").alias("registration_id"), "action", "survivor_id"), "registration_id", "left")
    kept = kept.filter("action IS NULL OR action <> 'delete'").withColumn("taxpayer_id", F.when(F.col("action") == "update", F.col("survivor_id")).otherwise(F.col("taxpayer_id")))
    new["account_registrations"] = kept.select(*tables["account_registrations"].columns)
    return reduce(DataFrame.unionByName, changes), new


def merge_taxpayers_unique_accounts(spark: SparkSession, data_dir: str, on_conflict: str = "report") -> DataFrame:
    """Changes and conflicts of all requested merges; rejected mappings and the merged tables are written beside them."""
    tables = {name: read_table(spark, data_dir, name) for name in (*REFERENCES, "account_registrations")}
    resolved = resolved_mappings(spark, data_dir).checkpoint()
    changes, new = merge_unique_accounts(resolved.filter("status = 'ok'"), tables, on_conflict)
    root = new_state_dir(spark, "unique_accounts")
    _write(root, {"changes": changes, "rejected_mappings": resolved.filter("status <> 'ok'"), **{f"tables/{name}": rows for name, rows in new.items()}})
    return spark.read.parquet(f"{root}/changes")
