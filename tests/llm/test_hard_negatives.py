"""Hard negatives against scores of all pairs, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kursbook.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cluster string"


def all_pairs(rows, is_anchor):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    out = set()
    for a in np.flatnonzero(is_anchor(ids)):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(int(ids[a]), int(ids[p]), k + 1, int(ids[n]), int(scores[p]), int(scores[n])) for k, n in enumerate(fit[:3])}
    return out


def made_vectors():
    """Clustered directions, many equal vectors (ties), zeros, and lengths that differ."""
    r = np.random.Generator(np.random.PCG64(8))
    centers = r.normal(size=(6, 12))
    rows = []
    for i in range(700):
        v = centers[r.integers(6)] + r.normal(size=12) * 0.7
        v = v / np.linalg.norm(v) * r.choice([0.5, 1, 3])
        rows.append([i, v.tolist(), int(r.integers(4))])
    for i in range(0, 200):
        rows[i * 3][1] = rows[0][1]
    rows[5][1] = rows[10][1] = [0.0] * 12
    return rows


@pytest.mark.parametrize("sizes", [{}, {"clusters": 3, "group_rows": 7, "shard_rows": 90, "sample": 20}])
def test_equals_a_comparison_of_all_pairs(spark, sizes):
    rows = made_vectors()
    odd = [(None, rows[0][1], 1), (900, None, 1), (910, rows[0][1], None), (920, [float("nan")] * 12, 1), (930, [None] * 12, 1), (940, [float("inf")] * 12, 1), (950, [1e30] * 12, 1)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in [*rows, *odd, rows[20]]], SCHEMA).repartition(5)
    got = [tuple(r) for r in mine_hard_negatives(frame, F.col("id") % 10 == 0, **sizes).collect()]
    want = all_pairs(rows, lambda ids: ids % 10 == 0)
    assert set(got) == want and len(got) == len(want) > 300


def test_without_anchors_there_is_no_result(spark):
    frame = spark.createDataFrame([(1, [1.0], 1, "x", "y")], SCHEMA)
    assert mine_hard_negatives(frame, F.col("id") == 0).count() == 0
    assert mine_hard_negatives(frame.limit(0), F.col("id") == 0).count() == 0
    assert mine_hard_negatives(frame, F.col("id") == 1).count() == 0
