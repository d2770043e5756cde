"""Hard negatives by exact search along lists that clustered anchors share.

Anchors are clustered by direction.  For a cluster the candidates are sorted
once by an upper bound on their score with any member: no member can be
closer in angle to a candidate than the cluster's center is, less the
cluster's own radius.  Every member walks that one list from the top, and
stops as soon as the bound of what is left falls below the worst result that it
holds.  Results are exact, whatever the clusters are.

Anchors and candidates meet in cells of bounded size, one group of clusters
against one shard of candidates; what the cells find is merged per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kursbook.llm import blocks

FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
#: Candidates that a cluster scores at once on its walk, and components beyond which rows take no part (scores stay exact integers).
STRIDE, LARGEST = 2048, 1 << 20


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    flat = pa.chunked_array([vectors]) if isinstance(vectors, pa.Array) else vectors
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in flat.chunks])
    return values.reshape(len(vectors), -1).astype(np.float64)


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster_centers(vectors: np.ndarray, clusters: int, steps: int = 8) -> np.ndarray:
    """Unit centers of spherical k-means; each step assigns the vectors and averages their directions."""
    units = directions(vectors)
    centers = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(steps):
        nearest = (units @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, units)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centers[filled] = directions(sums[filled])
    return centers


class Wanted:
    """The best ``most`` candidates of each query with a score from ``low`` to ``high``; ties go to the smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int):
        self.low, self.high, self.most = low, high, most
        self.query, self.score, self.id = np.zeros((3, 0), np.int64)
        self.worst = low.copy()

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """``scores`` has a row for each of the given queries and a column for each candidate; only those that fit count."""
        row, col = np.nonzero(fits & (scores >= self.worst[query, None]) & (scores <= self.high[query, None]))
        q = np.concatenate([self.query, query[row]])
        s = np.concatenate([self.score, scores[row, col].astype(np.int64)])
        i = np.concatenate([self.id, ids[col]])
        by = np.lexsort((i, -s, q))
        q, s, i = q[by], s[by], i[by]
        first = np.searchsorted(q, q)
        keep = np.arange(len(q)) - first < self.most
        self.query, self.score, self.id = q[keep], s[keep], i[keep]
        full = np.flatnonzero(np.bincount(self.query, minlength=len(self.low)) == self.most)
        self.worst[full] = self.score[np.searchsorted(self.query, full, side="right") - 1]


def walk(center: np.ndarray, anchors: np.ndarray, items: np.ndarray, ids: np.ndarray, owner: np.ndarray, fits, wanted: Wanted, queries: np.ndarray) -> None:
    """Lets the queries of one cluster walk its shared list; ``owner`` is the anchor of each query.

    ``fits(queries, items)`` says which candidates count for which queries.
    """
    length = np.linalg.norm(items, axis=1)
    reach = np.linalg.norm(anchors, axis=1)
    radius = np.arccos(np.clip(directions(anchors) @ center, -1, 1)).max()
    angle = np.arccos(np.clip(directions(items) @ center, -1, 1))
    bound = length * (np.cos(np.maximum(angle - radius, 0)) + 1e-6)
    order = np.argsort(-bound, kind="stable")
    going = np.arange(len(queries))
    for k in range(0, len(order), STRIDE):
        going = going[reach[owner[going]] * bound[order[k]] + 0.5 >= wanted.worst[queries[going]]]
        if not len(going):
            return
        part = order[k : k + STRIDE]
        used, at = np.unique(owner[going], return_inverse=True)
        scores = anchors[used] @ items[part].T
        wanted.add(queries[going], scores[at], ids[part], fits(queries[going], part))


def search_cell(anchors: pa.Table, items: pa.Table, centers: np.ndarray, positives: int, negatives: int, least: int, most: int) -> pa.Table:
    """What the candidates of one cell hold for its anchors: their positives, or the negatives of known positives."""
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    if not anchors.num_rows or not items.num_rows:
        return pa.table({n: pa.array([], pa.int64()) for n in names})
    own, cluster, label = (anchors[c].to_numpy() for c in ("id", "cluster", "label"))
    ids, labels = items["id"].to_numpy(), items["label"].to_numpy()
    u, v = matrix(anchors["vector"]), matrix(items["vector"])
    if negatives:
        known = [(a, p["id"], p["score"]) for a, ps in enumerate(anchors["positives"].to_pylist()) for p in ps]
        owner, positive, score = (np.array(x, np.int64) for x in zip(*known))
        wanted = Wanted(-(-least * score // 100), most * score // 100, negatives)
    else:
        owner = np.arange(len(own))
        positive = score = np.zeros(len(own), np.int64)
        wanted = Wanted(np.full(len(own), -(1 << 62)), np.full(len(own), 1 << 62), positives)

    def fits(queries: np.ndarray, part: np.ndarray) -> np.ndarray:
        mine = owner[queries]
        same = label[mine, None] == labels[None, part]
        return ~same if negatives else same & (own[mine, None] != ids[None, part])

    for c in np.unique(cluster):
        members = np.flatnonzero(cluster == c)
        queries = np.flatnonzero(cluster[owner] == c)
        walk(centers[c], u[members], v, ids, np.searchsorted(members, owner[queries]), fits, wanted, queries)
    q = wanted.query
    return pa.table(dict(zip(names, (own[owner[q]], positive[q], score[q], wanted.id, wanted.score))))


def whole_vectors(rows: DataFrame, scale: int, vec_id: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector) of the rows that take part, with components as whole numbers and one row for each id."""
    parts = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    whole = rows.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(usable, F.lit(False)))
    whole = whole.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), parts.cast("array<int>").alias("vector"))
    whole = blocks.landed(whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("of")).select("id", "of.*"), "vectors")
    size = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    return whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), F.lit(size) - F.size("vector"))))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    clusters: int = 64,
    sample: int = 20_000,
    group_rows: int = 8_192,
    shard_rows: int = 65_536,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of the hardest negatives.

    Components are multiplied by ``scale`` and rounded down, and a score is the
    inner product with the anchor, so scores are exact and ties go to the
    smaller id.  An anchor's positives are the best ``positives`` other rows of
    its label.  Each gets the best ``negatives`` rows of other labels that score
    from ``least_percent`` to ``most_percent`` of what the positive scores, or as
    many as there are.

    ``is_anchor`` is a condition on the column ``id``.  Rows without id, label or
    vector, and rows with a null, infinite, undefined or huge component (2^20 and
    more after scaling), take no part.  Of rows with the same id the one with the
    smallest label, then vector, counts.  Shorter vectors end in zeros.  The
    cluster centers are fitted on at most ``sample`` anchors, chosen by hash; they
    change how far the lists are walked, never the result.
    """
    spark = rows.sparkSession
    whole = whole_vectors(rows, scale, vec_id, vector, label)
    anchors = whole.filter(is_anchor)
    seen = anchors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"]
    if not len(seen) or not len(seen.chunk(0)[0]):
        return spark.createDataFrame([], RESULT)
    centers = cluster_centers(matrix(seen), clusters)
    shared = spark.sparkContext.broadcast(centers)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best = (matrix(batch["vector"]) @ shared.value.T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.int32())], [*batch.schema.names, "cluster"])

    placed = blocks.landed(anchors.mapInArrow(nearest, "id long, label long, vector array<int>, cluster int"), "anchors")
    # Clusters share a group until it is full; one beyond that size is split by hash over groups of its own.
    groups = room = 0
    plan = []
    for cluster, size in placed.groupBy("cluster").count().orderBy("cluster").collect():
        parts = -(-size // group_rows)
        if size > room:
            groups, room = groups + parts, group_rows if parts == 1 else size
        room -= size
        plan += [F.lit(cluster), F.struct(F.lit(groups - parts).alias("first"), F.lit(parts).alias("parts"))]
    shards = max(blocks.shard_count(rows), -(-whole.count() // shard_rows))
    spot = F.element_at(F.create_map(*plan), F.col("cluster"))
    placed = placed.withColumn("group", spot["first"] + F.pmod(F.xxhash64("id"), spot["parts"]).cast("int"))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    cell = (F.col("group") * F.lit(shards) + F.col("shard")).alias("cell")
    items = whole.withColumn("shard", shard).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(cell, "id", "label", "vector")

    def best(asked: DataFrame, kept: int, by: list[str], negatives: int) -> DataFrame:
        """The results of all cells for the anchors in ``asked``, ranked within ``by``."""

        def search(a: pa.Table, b: pa.Table) -> pa.Table:
            return search_cell(a, b, shared.value, positives, negatives, least_percent, most_percent)

        spread = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).select(cell, *(c for c in asked.columns if c != "group"))
        found = spread.groupBy("cell").cogroup(items.groupBy("cell")).applyInArrow(search, FOUND)
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= kept)

    near = best(placed, positives, ["anchor_id"], 0)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    hard = best(placed.join(near, "id"), negatives, ["anchor_id", "positive_id"], negatives)
    return hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

