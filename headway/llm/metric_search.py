"""Exact top-k inner-product search with M-trees.

Inner products become distances by one more coordinate: with ``m`` the
greatest norm, ``(x, sqrt(m^2 - |x|^2))`` lies closer to ``(q, 0)`` the greater
``q . x`` is.  Vectors are dealt into trees of bounded size, each tree is
searched for a block of queries in one task, and the trees' answers are merged.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.sources.tables import read_table

NEIGHBOURS = 10
TREE_VECTORS = 2048
QUERY_BLOCK = 4096
PAGE_ENTRIES = 128
FANOUT = 16


@dataclass
class Page:
    """One node: its entries' distances to the node's router, and child pages or the rows of a leaf."""

    to_parent: np.ndarray
    rows: np.ndarray
    radii: np.ndarray | None = None
    children: list[Page] | None = None


class MTree:
    """A paged metric tree over integer vectors, built from the top by dealing rows to their nearest router."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = (vectors.astype("float64") ** 2).sum(axis=1)
        self.reach = float(norms.max())
        self._points = np.column_stack([vectors, np.sqrt(self.reach - norms)])
        self.slack = 1e-6 * (1 + np.sqrt(self.reach))
        self.root = self._page(np.arange(len(ids)), 0)

    def _apart(self, rows: np.ndarray, router: int) -> np.ndarray:
        return np.sqrt(((self._points[rows] - self._points[router]) ** 2).sum(axis=1))

    def _page(self, rows: np.ndarray, router: int) -> Page:
        if len(rows) <= PAGE_ENTRIES:
            return Page(self._apart(rows, router), rows)
        routers = rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]
        nearest = np.argmin([self._apart(rows, r) for r in routers], axis=0)
        groups = [(routers[i], rows[nearest == i]) for i in range(FANOUT) if (nearest == i).any()]
        if len(groups) == 1:  # equal vectors cannot be told apart: split them by position
            groups = [(part[0], part) for part in np.array_split(rows, FANOUT)]
        heads = np.array([r for r, _ in groups])
        radii = np.array([self._apart(g, r).max() for r, g in groups])
        return Page(self._apart(heads, router), heads, radii, [self._page(g, r) for r, g in groups])

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` greatest ``(score, id)`` other than the query's own row, ties to smaller ids.

        Pages are opened in the order of their least possible distance, until
        that exceeds the distance of the k-th answer.  Stored distances to the
        parent's router rule entries out before their own distance is computed.
        """
        far = float((query.astype("float64") ** 2).sum()) + self.reach
        best_ids, best = np.zeros(0, "int64"), np.zeros(0, "int64")
        limit = np.inf

        def distance(scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(far - 2.0 * scores, 0))

        to_root = float(distance(self.vectors[:1] @ query)[0])
        queue, opened = [(0.0, 0, self.root, to_root)], 0
        while queue:
            least, _, page, to_router = heappop(queue)
            if least > limit:
                break
            spare = np.abs(to_router - page.to_parent)
            if page.children is None:
                rows = page.rows[spare <= limit]
                scores = self.vectors[rows] @ query
                ids = self.ids[rows]
                if len(best) == k:
                    better = scores >= best[-1]
                    scores, ids = scores[better], ids[better]
                other = ids != query_id
                if other.any():
                    best, best_ids = np.concatenate([best, scores[other]]), np.concatenate([best_ids, ids[other]])
                    order = np.lexsort((best_ids, -best))[:k]
                    best, best_ids = best[order], best_ids[order]
                    if len(best) == k:
                        limit = float(distance(best[-1:])[0]) + self.slack
                continue
            near = np.flatnonzero(spare - page.radii <= limit)
            apart = distance(self.vectors[page.rows[near]] @ query)
            for i, d in zip(near.tolist(), apart.tolist()):
                bound = d - page.radii[i] - self.slack
                if bound <= limit:
                    opened += 1
                    heappush(queue, (bound, opened, page.children[i], d))
        return list(zip(best.tolist(), best_ids.tolist()))


def _search_tree(points: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(points) and len(queries):
        tree = MTree(points["vec_id"].to_numpy(), np.stack(points["vector"].to_numpy()))
        for query_id, query in zip(queries["query_id"], queries["vector"]):
            found += [(query_id, vec_id, score) for score, vec_id in tree.search(query_id, query, k)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_by_product(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """Each query's ``k`` greatest inner products with the other rows, ties to the smaller id.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long); ``queries``
    is the condition that picks the query rows.  Only vectors of equal length
    are compared.  Null ids and vectors take no part; rows that repeat a
    query's id count as its own.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.
    """
    rows = vectors.select("vec_id", "vector", F.size("vector").alias("dims"), queries.alias("asks"))
    rows = rows.where("vec_id is not null and vector is not null and dims > 0")
    sizes = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    trees, blocks = max(1, -(-sizes["all"] // TREE_VECTORS)), max(1, -(-sizes["asking"] // QUERY_BLOCK))
    by_id = F.xxhash64("vec_id")
    points = rows.select(
        "vec_id", "vector", "dims", F.pmod(by_id, F.lit(trees)).alias("tree"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"),
    )
    asked = rows.where("asks").select(
        F.col("vec_id").alias("query_id"), "vector", "dims", F.pmod(by_id, F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(trees - 1)).cast("array<long>")).alias("tree"),
    )
    key = ["dims", "tree", "block"]
    found = points.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(
        lambda p, q: _search_tree(p, q, k), "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 1024, *others: Column) -> DataFrame:
    """``vec_id``, ``others`` and ``vector``: every component times ``scale``, rounded down.

    Vectors that are null, or hold a null or non-finite component, are null.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.select("vec_id", *others, F.when(finite, whole).alias("vector"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten greatest inner products for every vector whose id is divisible by 100."""
    return nearest_by_product(whole_vectors(read_table(spark, folder, "embeddings")), F.col("vec_id") % 100 == 0)
