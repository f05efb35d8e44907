"""Quality classifier: cumulative-link regression of graded ratings on hashed words."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.common import documents
from headway.sources.tables import read_table

BUCKETS = 1 << 18
TRAINING_ROWS = 20_000
MIN_DOCUMENTS = 20
_SHARES = (0.01, 0.03, 0.1, 0.3, 0.6)


def features(text: bytes) -> np.ndarray:
    """Distinct hash buckets of a UTF-8 text's words, of the marks that end them and of its overall shape."""
    words = text.split()
    low = set(text.lower().split())
    marks = {b"\0" + w[len(c) :] for w in low if len(c := w.rstrip(b".,;:!?*$%&#|\"'")) < len(w)}
    cores = {w.strip(b".,;:!?*$%&#|\"'") for w in low}
    n = max(1, len(words))
    shape = (
        len(set(words)) / n, sum(map(bytes.isupper, words)) / n,
        sum(map(text.count, (b"#", b"*", b"$", b"%", b"&", b"|"))) / n,
    )
    levels = {b"\1%d:%d" % (i, sum(x > s for s in _SHARES)) for i, x in enumerate(shape)}
    tokens = cores | marks | levels
    return np.unique(np.fromiter((zlib.crc32(t) % BUCKETS for t in tokens), dtype="int32", count=len(tokens)))


@dataclass(frozen=True)
class OrdinalModel:
    """``P(grade <= k) = sigmoid(thresholds[k] - score)``, the score being the sum of a text's bucket weights."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: np.ndarray) -> np.ndarray:
        """Probabilities of a grade above 0, above 1, and so on."""
        return 1 / (1 + np.exp(self.thresholds - self.weights[found].sum()))


def fit(found: list[np.ndarray], grades: np.ndarray, rounds: int = 300, penalty: float = 2e-4) -> OrdinalModel:
    """Maximum-likelihood fit by gradient steps with momentum and per-weight scaling.

    After each step weights shrink towards zero, so that only telling words
    keep one and long texts gather no noise.  Buckets in fewer than
    ``MIN_DOCUMENTS`` texts keep weight zero.  Thresholds are kept in order as a
    first value and positive gaps.  Without rows, or with one grade only, all
    texts get the same probabilities.
    """
    top = max(1, int(grades.max(initial=0)))
    flat = np.concatenate(found) if found else np.zeros(0, "int32")
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    used = np.flatnonzero(np.bincount(flat, minlength=BUCKETS) >= MIN_DOCUMENTS)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    known = place[flat] >= 0
    flat, row = place[flat[known]], row[known]
    n, size = max(1, len(found)), len(used)
    values = np.concatenate([np.zeros(size), [-1.0], np.zeros(top - 1)])
    speed, scale = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        cuts = values[size] + np.concatenate([[0.0], np.cumsum(np.exp(values[size + 1 :]))])
        score = np.bincount(row, values[flat], minlength=len(found))
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper, lower = (1 / (1 + np.exp(np.clip(score - edges[grades + i], -40, 40))) for i in (1, 0))
        chance = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = up - down
        by_cut = np.array([down[grades == k + 1].sum() - up[grades == k].sum() for k in range(top)]) / n
        gaps = np.exp(values[size + 1 :]) * by_cut[::-1].cumsum()[::-1][1:]
        slope = np.concatenate([
            np.bincount(flat, by_score[row], minlength=size) / n, [by_cut.sum()], gaps,
        ])
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        rate = 0.1 / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        values = values - rate * speed / (1 - 0.9**step)
        shrunk = np.maximum(np.abs(values[:size]) - penalty * rate[:size], 0)
        values[:size] = np.copysign(shrunk, values[:size])
    weights = np.zeros(BUCKETS, dtype="float32")
    weights[used] = values[:size]
    return OrdinalModel(weights, values[size] + np.concatenate([[0.0], np.cumsum(np.exp(values[size + 1 :]))]))


def grade(toxic: Column, quality: Column) -> Column:
    """Graded rating from two labels: 0 toxic, 1 poor, 2 good; null if either label is."""
    rated = toxic.isNotNull() & quality.isNotNull()
    return F.when(rated & (toxic == 1), 0).when(rated & (quality == 0), 1).when((toxic == 0) & (quality == 1), 2)


def train(docs: DataFrame, ratings: DataFrame, rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit on at most ``rows`` rated documents, chosen by a hash of their id.

    ``ratings`` has ``doc_id`` and ``grade``; null grades and texts are left out.
    Only the sample's hashed features reach the driver.
    """
    sample = ratings.where("grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows)
    rated = docs.select("doc_id", F.col("text").cast("binary").alias("utf8")).where("utf8 is not null").join(
        F.broadcast(sample.select("doc_id", "grade")), "doc_id"  # at most ``rows`` small rows
    )

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t).tobytes() for t in batch["utf8"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": batch["grade"], "found": found})

    kind = docs.schema["doc_id"].dataType.simpleString()
    got = rated.mapInPandas(hashed, f"doc_id {kind}, grade int, found binary").toPandas().sort_values(["doc_id", "grade"])
    return fit([np.frombuffer(f, dtype="int32") for f in got["found"]], got["grade"].to_numpy(dtype="int64"))


def score_documents(docs: DataFrame, model: OrdinalModel, min_chance: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``top_grade_chance`` and ``kept`` of every document.

    A document is kept if its chance of the highest grade is at least
    ``min_chance``.  Null and empty texts are scored by their missing words
    alone; repeated rows are scored alike; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tails = np.array([shared.value.tails(features(t or b"")) for t in batch["utf8"]]).reshape(len(batch), -1)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "expected_grade": tails.sum(axis=1), "top_grade_chance": tails[:, -1],
                "kept": tails[:, -1] >= min_chance,
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("utf8")).mapInPandas(
        score, f"doc_id {kind}, expected_grade double, top_grade_chance double, kept boolean"
    )


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document from a model fitted on the labelled ones."""
    docs = documents(spark, folder)
    ratings = read_table(spark, folder, "labels").select("doc_id", grade(F.col("toxic"), F.col("quality")).alias("grade"))
    return score_documents(docs, train(docs, ratings))
