"""Hard negatives for contrastive training, by a vertical scan of embedding dimensions.

Rows lie in blocks that store one column for each dimension.  An anchor reads
the columns in the order of its own greatest components.  After every few
columns, the least and greatest amounts that the unread ones can still add
rule out rows that cannot reach the wanted scores.  A first scan finds each
anchor's best rows of its own label, a second one the rows of other labels
whose scores lie in a window below those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.metric_search import whole_vectors
from headway.sources.tables import read_table

POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of the positive's score.
WINDOW = (50, 95)
SCALE = 256

ROW_BLOCK = 16_384
ANCHOR_BLOCK = 8_192
COLUMNS_AT_ONCE = 8


class Columns:
    """A block of rows stored by dimension, rows of one label side by side."""

    def __init__(self, rows: pd.DataFrame):
        if rows["vec_id"].duplicated().any():
            order = sorted(range(len(rows)), key=lambda i: (rows["label"].iloc[i], tuple(rows["vector"].iloc[i])))
            rows = rows.iloc[order].drop_duplicates("vec_id")
        rows = rows.sort_values("label", kind="stable")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.values = np.ascontiguousarray(np.stack(rows["vector"].to_numpy()).T, dtype="float64")
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def same_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))

    def scan(
        self, vector: np.ndarray, rows: np.ndarray, possible: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rows with their inner products, less those that ``possible`` rules out by the bounds of their scores."""
        order = np.argsort(-np.abs(vector), kind="stable")
        ends = np.sort([vector * self.low, vector * self.high], axis=0)[:, order]
        left = ends.sum(axis=1, keepdims=True) - ends.cumsum(axis=1)
        scores = np.zeros(len(rows))
        for start in range(0, len(order), COLUMNS_AT_ONCE):
            read = order[start : start + COLUMNS_AT_ONCE]
            scores += vector[read] @ self.values[read[:, None], rows]
            least, most = left[:, min(start + COLUMNS_AT_ONCE, len(order)) - 1]
            kept = possible(scores + least, scores + most)
            rows, scores = rows[kept], scores[kept]
        return rows, scores

    def first(self, rows: np.ndarray, scores: np.ndarray, count: int) -> list[tuple[int, int]]:
        """The ``count`` greatest scores with their ids, ties to the smaller id."""
        order = np.lexsort((self.ids[rows], -scores))[:count]
        return list(zip(self.ids[rows[order]].tolist(), scores[order].astype("int64").tolist()))


def _positives(rows: pd.DataFrame, anchors: pd.DataFrame, count: int) -> pd.DataFrame:
    found = []
    if len(rows) and len(anchors):
        block = Columns(rows)

        def possible(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            if len(least) <= count:
                return np.ones(len(least), dtype=bool)
            return most >= np.partition(least, -count)[-count]

        for anchor, label, vector in zip(anchors["anchor_id"], anchors["label"], anchors["vector"]):
            others = np.arange(len(block.ids))[block.same_label(label)]
            others, scores = block.scan(vector.astype("float64"), others[block.ids[others] != anchor], possible)
            found += [(anchor, *hit) for hit in block.first(others, scores, count)]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])


def _negatives(rows: pd.DataFrame, anchors: pd.DataFrame, count: int, window: tuple[int, int]) -> pd.DataFrame:
    found = []
    if len(rows) and len(anchors):
        block = Columns(rows)
        for anchor, label, vector, positives in zip(
            anchors["anchor_id"], anchors["label"], anchors["vector"], anchors["positives"]
        ):
            bounds = [(window[0] * p["positive_score"], window[1] * p["positive_score"]) for p in positives]

            def possible(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                return np.any([(100 * most >= a) & (100 * least <= b) for a, b in bounds], axis=0)

            same = block.same_label(label)
            others = np.r_[0 : same.start, same.stop : len(block.ids)]
            others, scores = block.scan(vector.astype("float64"), others, possible)
            for positive, (a, b) in zip(positives, bounds):
                inside = (100 * scores >= a) & (100 * scores <= b)
                found += [
                    (anchor, positive["positive_id"], positive["positive_score"], *hit)
                    for hit in block.first(others[inside], scores[inside], count)
                ]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def mine_negatives(
    rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives in the window below the positive.

    ``rows`` has ``vec_id``, ``label`` (whole numbers) and ``vector`` (array of
    long); ``anchors`` is the condition that picks the anchor rows.  Rows with
    a null in one of the three, or an empty vector, take no part, and only
    vectors of equal length are compared.  Where an id repeats, its row with
    the least label and vector counts.  Scores are inner products, ties go to
    the smaller id.  Anchors without positives, and positives without
    negatives in their window, give no rows.
    """
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", F.size("vector").alias("dims"),
        anchors.alias("asks"),
    ).where("vec_id is not null and label is not null and dims > 0")
    sizes = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    row_blocks, anchor_blocks = -(-sizes["all"] // ROW_BLOCK) or 1, -(-sizes["asking"] // ANCHOR_BLOCK) or 1
    by_id = F.xxhash64("vec_id")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    key = ["dims", "row_block", "anchor_block"]
    dealt = rows.select(
        "vec_id", "label", "vector", "dims", F.pmod(by_id, F.lit(row_blocks)).alias("row_block"),
        every(anchor_blocks).alias("anchor_block"),
    ).groupBy(key)
    asked = rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "vector", "dims")).alias("row")).select(
        F.col("vec_id").alias("anchor_id"), "row.*", F.pmod(by_id, F.lit(anchor_blocks)).alias("anchor_block")
    )
    near = dealt.cogroup(asked.withColumn("row_block", every(row_blocks)).groupBy(key)).applyInPandas(
        lambda block, some: _positives(block, some, positives), "anchor_id long, positive_id long, positive_score long"
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    windows = asked.join(near, "anchor_id").withColumn("row_block", every(row_blocks))
    hard = dealt.cogroup(windows.groupBy(key)).applyInPandas(
        lambda block, some: _negatives(block, some, negatives, window),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, where each seventh row has been given the next label."""
    embeddings = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = whole_vectors(embeddings, SCALE, moved.alias("label"))
    return mine_negatives(rows, F.col("vec_id") % 50 == 0)
