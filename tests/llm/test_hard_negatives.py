"""Mined negatives equal a search over all pairs, with ties, copies and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from headway.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, dims string"


def all_pairs(ids, labels, vectors, anchors):
    found = set()
    ranked = lambda rows, scores: sorted(rows, key=lambda i: (-scores[i], ids[i]))
    for a in anchors:
        scores = vectors @ vectors[a]
        same = ranked([i for i in range(len(ids)) if labels[i] == labels[a] and i != a], scores)
        others = ranked([i for i in range(len(ids)) if labels[i] != labels[a]], scores)
        for p in same[:5]:
            inside = [i for i in others if 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(inside[:3], 1)}
    return found


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 30)
    pick = np.random.default_rng(8)
    vectors = pick.integers(-5, 6, (600, 12))
    vectors[100:300] = vectors[0]  # a third of the rows are copies
    labels = np.where(np.arange(600) < 250, 1, pick.integers(0, 4, 600))
    rows = [(i, int(c), v.tolist(), "own") for i, (c, v) in enumerate(zip(labels, vectors))]
    odd = [(900, None, [1] * 12, ""), (910, 1, None, ""), (None, 1, [1] * 12, ""), (920, 1, [], ""), (930, 7, [9] * 12, "")]
    table = spark.createDataFrame([*rows, *odd, rows[10], rows[11]], SCHEMA)
    got = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()
    ids, labels, vectors = [*range(600), 930], [*labels, 7], np.vstack([vectors, [9] * 12])
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == all_pairs(ids, labels, vectors, [*range(0, 600, 10), 600])


def test_no_rows(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).isEmpty()
