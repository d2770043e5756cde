"""Referential operations over tables linked by declared foreign keys.

A ``Model`` holds DataFrames, their single-column integer keys and the
edges ``child.column -> parent`` between them.  Every operation is a
set-based job over many ids at once: dependents are found breadth first,
one join per edge and level, with an anti join against the rows already
reached so that cycles end; lineage is cut after each level.  Requests
carry a tag column (a target or request id), so thousands of requests
are answered by the same few joins.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASCADE = "cascade"
SET_NULL = "set_null"


@dataclass(frozen=True)
class Edge:
    child: str
    column: str
    parent: str
    on_delete: str = CASCADE


@dataclass
class Model:
    tables: dict[str, DataFrame]
    keys: dict[str, str]
    edges: list[Edge] = field(default_factory=list)
    # Column sets whose non-NULL values are unique within a table.
    unique: dict[str, list[tuple[str, ...]]] = field(default_factory=dict)

    def rows(self, table: str, column: str | None = None) -> DataFrame:
        """(k, ref) of one table: its key and, when given, one referring column."""
        df = self.tables[table]
        cols = [F.col(self.keys[table]).alias("k")]
        if column is not None:
            cols.append(F.col(column).alias("ref"))
        return df.select(*cols)

    def without(self, exclude: Collection[str]) -> Model:
        """The model without references out of the excluded tables, so operations leave those untouched."""
        return replace(self, edges=[e for e in self.edges if e.child not in exclude]) if exclude else self

    def edges_into(self, parent: str) -> list[Edge]:
        return [e for e in self.edges if e.parent == parent]


def _cut(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration (reliable checkpoint in the shared folder)."""
    return df.checkpoint(eager=True)


def propagate(model: Model, roots: DataFrame, tags: list[str], edges: list[Edge], max_levels: int | None = None) -> DataFrame:
    """Rows reached from ``roots`` through ``edges``, breadth first.

    ``roots`` has the tag columns plus ``table_name`` and ``k``.  Returns
    (tags..., level, table_name, column_name, k): each row at the smallest
    level at which it is reached, once per edge that reaches it at that
    level.  Roots themselves are never returned.
    """
    frontier = _cut(roots.select(*tags, "table_name", "k").distinct())
    visited = frontier
    found = []
    level = 0
    while max_levels is None or level < max_levels:
        level += 1
        live_tables = {r.table_name for r in frontier.select("table_name").distinct().collect()}
        parts = []
        for e in edges:
            if e.parent not in live_tables:
                continue
            f = frontier.filter(F.col("table_name") == e.parent).select(*tags, F.col("k").alias("ref"))
            child = model.rows(e.child, e.column).filter(F.col("ref").isNotNull())
            parts.append(
                child.join(f, "ref").select(*tags, F.lit(e.child).alias("table_name"), F.lit(e.column).alias("column_name"), "k")
            )
        if not parts:
            break
        reached = parts[0]
        for p in parts[1:]:
            reached = reached.unionByName(p)
        reached = reached.distinct().join(visited, [*tags, "table_name", "k"], "left_anti")
        reached = _cut(reached.withColumn("level", F.lit(level)))
        if reached.isEmpty():
            break
        found.append(reached)
        frontier = _cut(reached.select(*tags, "table_name", "k").distinct())
        visited = _cut(visited.unionByName(frontier))
    if not found:
        return roots.sparkSession.createDataFrame(
            [], roots.select(*tags).schema.add("level", "integer").add("table_name", "string").add("column_name", "string").add("k", "long")
        )
    out = found[0]
    for p in found[1:]:
        out = out.unionByName(p)
    return out.select(*tags, "level", "table_name", "column_name", "k")


def find_dependents(model: Model, table: str, targets: DataFrame, tag: str = "target_id") -> DataFrame:
    """All rows referring to each target, transitively, summarised per level, table and column."""
    roots = targets.select(F.col(tag), F.lit(table).alias("table_name"), F.col(tag).alias("k")).filter(F.col(tag).isNotNull())
    reached = propagate(model, roots, [tag], model.edges)
    return reached.groupBy(tag, "level", "table_name", "column_name").agg(
        F.count("*").alias("rows"), F.sort_array(F.collect_list("k")).alias("keys")
    )


def _existing(model: Model, table: str, ids: DataFrame, tags: list[str], id_col: str) -> DataFrame:
    keys = model.rows(table).withColumnRenamed("k", id_col)
    return ids.join(keys, id_col, "left_semi")


def cascade_delete(
    model: Model, table: str, targets: DataFrame, tags: list[str] | None = None, id_col: str = "target_id", exclude: Collection[str] = ()
) -> DataFrame:
    """Rows deleted with the targets, transitively over cascading edges, and rows whose reference becomes NULL.

    Returns (tags..., table_name, row_key, action) with action ``delete``
    or ``set_null``.  Unknown targets affect nothing, and rows of tables in
    ``exclude`` stay as they are.
    """
    tags, model = tags or [], model.without(exclude)
    roots = _existing(model, table, targets.select(*tags, id_col).distinct(), tags, id_col)
    roots = roots.select(*tags, F.lit(table).alias("table_name"), F.col(id_col).alias("k"))
    cascading = [e for e in model.edges if e.on_delete == CASCADE]
    reached = propagate(model, roots, tags, cascading).select(*tags, "table_name", "k")
    deleted = _cut(roots.unionByName(reached).distinct())
    nulls = []
    for e in model.edges:
        if e.on_delete != SET_NULL:
            continue
        gone = deleted.filter(F.col("table_name") == e.parent).select(*tags, F.col("k").alias("ref"))
        child = model.rows(e.child, e.column).filter(F.col("ref").isNotNull())
        hit = child.join(gone, "ref").select(*tags, F.lit(e.child).alias("table_name"), "k")
        nulls.append(hit.join(deleted, [*tags, "table_name", "k"], "left_anti").distinct())
    out = deleted.withColumn("action", F.lit("delete"))
    for n in nulls:
        out = out.unionByName(n.withColumn("action", F.lit("set_null")))
    return out.select(*tags, "table_name", F.col("k").alias("row_key"), "action")


def bulk_delete(model: Model, table: str, targets: DataFrame, id_col: str = "target_id", exclude: Collection[str] = ()) -> DataFrame:
    """The existing targets and their direct children only; direct set-null references become NULL.

    Rows of tables in ``exclude`` stay as they are.
    """
    model = model.without(exclude)
    ids = targets.select(F.col(id_col).alias("ref")).filter(F.col("ref").isNotNull()).distinct()
    gone = _existing(model, table, ids.withColumnRenamed("ref", id_col), [], id_col).select(
        F.lit(table).alias("table_name"), F.col(id_col).alias("k")
    )
    parts = [gone.withColumn("action", F.lit("delete"))]
    deleted_children = []
    for e in model.edges_into(table):
        hit = model.rows(e.child, e.column).join(ids, "ref", "left_semi").select(F.lit(e.child).alias("table_name"), "k")
        if e.on_delete == CASCADE:
            deleted_children.append(hit)
    deleted = gone
    for d in deleted_children:
        deleted = deleted.unionByName(d)
    deleted = deleted.distinct()
    for e in model.edges_into(table):
        if e.on_delete == SET_NULL:
            hit = model.rows(e.child, e.column).join(ids, "ref", "left_semi").select(F.lit(e.child).alias("table_name"), "k")
            parts.append(hit.join(deleted, ["table_name", "k"], "left_anti").withColumn("action", F.lit("set_null")))
    for d in deleted_children:
        parts.append(d.withColumn("action", F.lit("delete")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().select("table_name", F.col("k").alias("row_key"), "action")


def resolve_chains(mappings: DataFrame, known: DataFrame) -> DataFrame:
    """Final survivor of each retired id, following chains of mappings.

    ``mappings`` has one row per retired id: (retired_id, source_id);
    ``known`` holds the existing ids in column ``k``.  Status is ``self``
    (source equals retired), ``cycle`` (the chain revisits an id),
    ``missing`` (retired or survivor unknown) or ``ok``.
    """
    step = mappings.select(F.col("retired_id").alias("cur"), F.col("source_id").alias("nxt"))
    state = mappings.select(
        "retired_id",
        F.col("source_id").alias("cur"),
        F.lit(1).alias("hops"),
        F.array("retired_id", "source_id").alias("path"),
        F.when(F.col("source_id") == F.col("retired_id"), F.lit("self")).alias("status"),
    )
    state = _cut(state)
    done = []
    while True:
        active = state.filter(F.col("status").isNull())
        done.append(state.filter(F.col("status").isNotNull()))
        if active.isEmpty():
            break
        j = active.join(step, "cur", "left")
        ended = j.filter(F.col("nxt").isNull()).select("retired_id", "cur", "hops", "path", F.lit("end").alias("status"))
        moving = j.filter(F.col("nxt").isNotNull())
        revisit = F.array_contains(F.col("path"), F.col("nxt"))
        moved = moving.select(
            "retired_id",
            F.col("nxt").alias("cur"),
            (F.col("hops") + 1).alias("hops"),
            F.concat(F.col("path"), F.array("nxt")).alias("path"),
            F.when(revisit, F.lit("cycle")).alias("status"),
        )
        state = _cut(ended.unionByName(moved))
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    ids = known.select(F.col("k"))
    out = out.join(ids.withColumnRenamed("k", "retired_id").withColumn("_r_ok", F.lit(True)), "retired_id", "left")
    out = out.join(ids.withColumnRenamed("k", "cur").withColumn("_s_ok", F.lit(True)), "cur", "left")
    status = (
        F.when(F.col("status") == "self", "self")
        .when(F.col("status") == "cycle", "cycle")
        .when(F.col("_r_ok").isNull() | F.col("_s_ok").isNull(), "missing")
        .otherwise("ok")
    )
    out = out.withColumn("status", status)
    return out.select(
        "retired_id",
        F.when(F.col("status") == "ok", F.col("cur")).alias("survivor_id"),
        F.col("hops").cast("int").alias("hops"),
        "status",
    )


def repoint(model: Model, table: str, mapping: DataFrame, tags: list[str] | None = None, exclude: Collection[str] = ()) -> DataFrame:
    """Every direct reference to a retired id, with the survivor it moves to.

    ``mapping`` has (tags..., retired_id, survivor_id).  Returns
    (tags..., table_name, column_name, row_key, old_id, new_id).  References
    in tables of ``exclude`` do not move.
    """
    tags, model = tags or [], model.without(exclude)
    m = mapping.select(*tags, F.col("retired_id").alias("ref"), "survivor_id")
    parts = []
    for e in model.edges_into(table):
        rows = model.rows(e.child, e.column).filter(F.col("ref").isNotNull())
        parts.append(
            rows.join(m, "ref").select(
                *tags,
                F.lit(e.child).alias("table_name"),
                F.lit(e.column).alias("column_name"),
                F.col("k").alias("row_key"),
                F.col("ref").alias("old_id"),
                F.col("survivor_id").alias("new_id"),
            )
        )
    if not parts:
        return m.select(*tags, *(F.lit("").alias(c) for c in ("table_name", "column_name")), *(F.col("ref").alias(c) for c in ("row_key", "old_id")), F.col("survivor_id").alias("new_id")).limit(0)
    return reduce(DataFrame.unionByName, parts)


def repoint_conflicts(model: Model, updates: DataFrame) -> DataFrame:
    """Moved references that would break a unique column set of their table.

    ``updates`` as returned by ``repoint``.  After every update is applied,
    a moved row conflicts when another row of its table holds the same
    values in one of the table's unique sets.  Returns (table_name,
    column_name, row_key, old_id); duplicates are found by one aggregation
    per unique set, so a large group is counted map side, never gathered.
    """
    parts = []
    for name, sets in model.unique.items():
        key = model.keys[name]
        moved = updates.filter(F.col("table_name") == name)
        after = apply_changes(Model({name: model.tables[name]}, model.keys, [e for e in model.edges if e.child == name]), updates=moved)[name]
        for cols in sets:
            present = after.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            dup = present.groupBy(*cols).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).drop("_n")
            hit = present.join(dup, list(cols), "left_semi").select(F.col(key).alias("row_key"))
            parts.append(moved.join(hit, "row_key", "left_semi").select("table_name", "column_name", "row_key", "old_id"))
    if not parts:
        return updates.select("table_name", "column_name", "row_key", "old_id").limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def merge(model: Model, table: str, mapping: DataFrame, on_conflict: str = "error") -> DataFrame:
    """Moves every reference from retired to surviving ids, then deletes the retired rows.

    ``mapping`` has (retired_id, survivor_id).  When a move would break a
    unique column set, ``on_conflict="error"`` raises and changes nothing;
    ``"delete"`` deletes, with their dependents, all rows that were to move
    on that edge from that retired id.  Returns (table_name, row_key,
    column_name, action, old_id, new_id) with action ``update``, ``delete``
    or ``set_null``.
    """
    if on_conflict not in ("error", "delete"):
        raise ValueError(f"on_conflict must be 'error' or 'delete', not {on_conflict!r}")
    updates = _cut(repoint(model, table, mapping.select("retired_id", "survivor_id")))
    conflicts = repoint_conflicts(model, updates)
    empty = F.lit(None).cast("string")
    removed = mapping.select(F.lit(table).alias("table_name"), F.col("retired_id").alias("row_key"), F.lit("delete").alias("action"))
    removed = removed.join(model.rows(table).withColumnRenamed("k", "row_key"), "row_key", "left_semi")
    if on_conflict == "error":
        if not conflicts.isEmpty():
            raise ValueError("merge would break a unique key; pass on_conflict='delete' to delete the rows that cannot move")
    else:
        failed_edges = conflicts.select("table_name", "column_name", "old_id").distinct()
        failed = updates.join(failed_edges, ["table_name", "column_name", "old_id"], "left_semi")
        for child in model.unique:
            targets = failed.filter(F.col("table_name") == child).select(F.col("row_key").alias("target_id"))
            removed = removed.unionByName(cascade_delete(model, child, targets))
        removed = _cut(removed.distinct())
        updates = updates.join(removed.select("table_name", "row_key"), ["table_name", "row_key"], "left_anti")
    upd = updates.select("table_name", "row_key", "column_name", F.lit("update").alias("action"), "old_id", "new_id")
    gone = removed.select(
        "table_name", "row_key", empty.alias("column_name"), "action", F.lit(None).cast("long").alias("old_id"), F.lit(None).cast("long").alias("new_id")
    )
    gone = gone.withColumn("old_id", F.when((F.col("table_name") == table) & (F.col("action") == "delete"), F.col("row_key")))
    return upd.unionByName(gone)


def apply_changes(model: Model, deletes: DataFrame | None = None, set_nulls: DataFrame | None = None, updates: DataFrame | None = None) -> dict[str, DataFrame]:
    """New tables with deleted rows removed, references nulled and references moved.

    ``deletes`` and ``set_nulls`` have (table_name, row_key); ``updates``
    has (table_name, column_name, row_key, new_id).
    """
    out = {}
    for name, df in model.tables.items():
        key = model.keys[name]
        if deletes is not None:
            gone = deletes.filter(F.col("table_name") == name).select(F.col("row_key").alias(key))
            df = df.join(gone, key, "left_anti")
        for e in [e for e in model.edges if e.child == name]:
            if set_nulls is not None and e.on_delete == SET_NULL:
                nulled = set_nulls.filter(F.col("table_name") == name).select(F.col("row_key").alias(key), F.lit(True).alias("_null"))
                df = df.join(nulled, key, "left").withColumn(e.column, F.when(F.col("_null"), F.lit(None)).otherwise(F.col(e.column))).drop("_null")
            if updates is not None:
                moved = updates.filter((F.col("table_name") == name) & (F.col("column_name") == e.column)).select(
                    F.col("row_key").alias(key), F.col("new_id").alias("_new")
                )
                df = df.join(moved, key, "left").withColumn(e.column, F.coalesce(F.col("_new"), F.col(e.column))).drop("_new")
        out[name] = df.select(*model.tables[name].columns)
    return out


def orphans(model: Model) -> DataFrame:
    """References to missing parents: (table_name, column_name, missing_id, rows)."""
    parts = []
    for e in model.edges:
        refs = model.rows(e.child, e.column).filter(F.col("ref").isNotNull())
        parent = model.rows(e.parent).withColumnRenamed("k", "ref")
        # Counted before the join, so a frequent reference is one row there.
        missing = refs.groupBy("ref").agg(F.count("*").alias("rows")).join(parent, "ref", "left_anti")
        parts.append(missing.select(F.lit(e.child).alias("table_name"), F.lit(e.column).alias("column_name"), F.col("ref").alias("missing_id"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
