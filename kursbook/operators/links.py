"""Walks along parent links: call trees, referral chains.

Each row walks towards its root one link per iteration; an iteration is a
single equi-join of the still-walking rows with the link table, so the
number of jobs is the depth of the deepest chain, not the number of rows.
A walk stops at a NULL link, at a link to an unknown id (``broken``) or
when it would revisit an id already on its chain (``cyclic``).  Lineage
is cut after every iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def walk_to_root(nodes: DataFrame, id_col: str, parent_col: str, label_col: str | None = None, max_steps: int | None = None) -> DataFrame:
    """For every node: the last node reached, links followed, labels from root to node, and why it stopped.

    Returns (start_id, top_id, hops, labels, broken, cyclic).
    """
    links = nodes.select(
        F.col(id_col).alias("_id"),
        F.col(parent_col).alias("_parent"),
        (F.col(label_col) if label_col else F.lit(None).cast("string")).alias("_label"),
    )
    state = links.select(
        F.col("_id").alias("start_id"),
        F.col("_id").alias("cur"),
        F.col("_parent").alias("next_id"),
        F.lit(0).alias("hops"),
        F.array("_id").alias("visited"),
        F.array("_label").alias("labels"),
        F.lit(False).alias("broken"),
        F.lit(False).alias("cyclic"),
        F.col("_parent").isNull().alias("done"),
    ).checkpoint(eager=True)
    finished = [state.filter("done")]
    active = state.filter(~F.col("done"))
    steps = 0
    while not active.isEmpty() and (max_steps is None or steps < max_steps):
        steps += 1
        j = active.join(links, F.col("next_id") == F.col("_id"), "left")
        missing = F.col("_id").isNull()
        revisit = F.array_contains(F.col("visited"), F.col("next_id"))
        moved = ~missing & ~revisit
        nxt = j.select(
            "start_id",
            F.when(moved, F.col("_id")).otherwise(F.col("cur")).alias("cur"),
            F.when(moved, F.col("_parent")).alias("next_id"),
            F.when(moved, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
            F.when(moved, F.concat("visited", F.array("_id"))).otherwise(F.col("visited")).alias("visited"),
            F.when(moved, F.concat(F.array("_label"), F.col("labels"))).otherwise(F.col("labels")).alias("labels"),
            missing.alias("broken"),
            (~missing & revisit).alias("cyclic"),
        ).withColumn("done", F.col("broken") | F.col("cyclic") | F.col("next_id").isNull())
        nxt = nxt.checkpoint(eager=True)
        finished.append(nxt.filter("done"))
        active = nxt.filter(~F.col("done"))
    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    return out.select("start_id", F.col("cur").alias("top_id"), F.col("hops").cast("int").alias("hops"), "labels", "broken", "cyclic")
