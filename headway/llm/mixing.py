"""Temperature mixing: flatten source shares within a repetition limit and realise them in shuffled blocks."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.common import documents, store

MAX_REPEATS = 2.0
BLOCKS = 128
MIXING_KEY = 7919
_FINE = 1024


def tempered_weights(tokens: dict, exponent: float) -> dict:
    """Shares of ``tokens`` raised to ``exponent`` and scaled to one."""
    total = sum(tokens.values())
    raw = {s: (t / total) ** exponent for s, t in tokens.items()}
    return {s: w / sum(raw.values()) for s, w in raw.items()}


def entropy(weights: dict) -> float:
    """Entropy in bits."""
    return -sum(w * math.log2(w) for w in weights.values() if w > 0)


def _budget(tokens: dict, weights: dict, budget: float | None) -> float:
    """The given budget, or else the least one that uses every source once in full."""
    return budget or max(tokens[s] / w for s, w in weights.items())


def choose_exponent(
    tokens: dict, max_repeats: float = MAX_REPEATS, min_entropy: float | None = None, budget: float | None = None
) -> float:
    """Bisect the exponent between 0 (equal shares) and 1 (shares as they are).

    With ``min_entropy``, the greatest exponent whose weights reach it (0 if
    none does); otherwise the least one at which no source is repeated more
    than ``max_repeats`` times (1 if none is).
    """

    def low_enough(x: float) -> bool:
        weights = tempered_weights(tokens, x)
        if min_entropy is not None:
            return entropy(weights) < min_entropy
        total = _budget(tokens, weights, budget)
        return max(total * w / tokens[s] for s, w in weights.items()) <= max_repeats

    low, high = 0.0, 1.0
    if low_enough(low):
        return low
    if not low_enough(high):
        return high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if low_enough(middle) else (middle, high)
    return low if min_entropy is not None else high


def mix_sources(
    docs: DataFrame, max_repeats: float = MAX_REPEATS, min_entropy: float | None = None,
    budget: float | None = None, key: int = MIXING_KEY,
) -> DataFrame:
    """The documents, each as often as its source's weight asks for, with its place in the mixture.

    Adds ``mix_tokens`` (words plus an end mark), ``mix_repeat`` (from 1),
    ``mix_block`` and ``mix_order``, by which blocks of all sources interleave.
    A source's documents are dealt into blocks by a keyed hash.  Whole repeats
    take every block; what is left of the budget takes blocks in a new keyed
    order and cuts the last one.  Without a budget every document is used at
    least once.

    A null source is a source of its own and a null text counts one token.
    Repeated rows go the same way.  An empty table gives no rows.  All columns
    are kept; ones named like the added columns are replaced.  Per source, one
    small row for each of 128 blocks reaches the driver.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    place = F.xxhash64(F.lit(key), "doc_id")
    marked = (
        docs.withColumn("mix_tokens", (words + 1).cast("long")).withColumn("mix_block", F.pmod(place, F.lit(BLOCKS)))
        .withColumn("_fine", F.pmod(F.shiftright(place, 20), F.lit(_FINE)))
    )
    sizes = store(marked.groupBy("source", "mix_block", "_fine").agg(F.sum("mix_tokens").alias("n")), "mixing-sizes")
    blocks: dict = defaultdict(dict)
    for r in sizes.groupBy("source", "mix_block").agg(F.sum("n").alias("n")).collect():
        blocks[r["source"]][r["mix_block"]] = r["n"]
    if not blocks:
        return marked.withColumn("mix_repeat", F.lit(1)).withColumn("mix_order", F.lit(0).cast("long")).drop("_fine")
    tokens = {s: sum(b.values()) for s, b in blocks.items()}
    weights = tempered_weights(tokens, choose_exponent(tokens, max_repeats, min_entropy, budget))
    total = _budget(tokens, weights, budget)

    plan = []
    for number, source in enumerate(sorted(blocks, key=lambda s: (s is not None, s))):
        whole, left = divmod(total * weights[source], tokens[source])
        if tokens[source] - left < 0.5:
            whole, left = whole + 1, 0.0
        order = np.random.default_rng([key, number]).permutation(sorted(blocks[source]))
        taken, cut = [], None
        for block in order.tolist():
            if blocks[source][block] > left:
                cut = block
                break
            taken.append(block)
            left -= blocks[source][block]
        plan.append((source, int(whole), taken, cut, float(left)))
    plan_type = "source {}, whole int, taken array<int>, cut int, room double".format(
        docs.schema["source"].dataType.simpleString()
    )
    plans = docs.sparkSession.createDataFrame(plan, plan_type).select(F.struct("*").alias("_plan"))
    own_plan = F.col("source").eqNullSafe(F.col("_plan.source"))

    # The cut block is taken up to the finest part that still fits.
    parts = sizes.join(F.broadcast(plans), own_plan & (F.col("mix_block") == F.col("_plan.cut")))
    ends: dict = {}
    filled: dict = defaultdict(float)
    for r in parts.select("source", "_fine", "n", "_plan.room").orderBy("source", "_fine").collect():
        filled[r["source"]] += r["n"]
        if filled[r["source"]] <= r["room"]:
            ends[r["source"]] = r["_fine"]
    rows = [(*p[:4], ends.get(p[0], -1)) for p in plan]
    plans = docs.sparkSession.createDataFrame(rows, plan_type.replace("room double", "last int"))
    plans = plans.select(F.struct("*").alias("_plan"))

    extra = F.array_contains("_plan.taken", F.col("mix_block").cast("int")) | (
        F.coalesce(F.col("mix_block") == F.col("_plan.cut"), F.lit(False)) & (F.col("_fine") <= F.col("_plan.last"))
    )
    repeats = F.col("_plan.whole") + F.when(extra, 1).otherwise(0)
    mixed = (
        marked.join(F.broadcast(plans), own_plan)  # one row per source
        .withColumn("mix_repeat", F.explode(F.when(repeats > 0, F.sequence(F.lit(1), repeats))))
        .withColumn("mix_order", F.xxhash64(F.lit(key), "source", "mix_repeat", "mix_block"))
    )
    return mixed.drop("_fine", "_plan")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a balanced mixture of the sources takes, how often and in which order of blocks."""
    return mix_sources(documents(spark, folder)).select(
        "doc_id", "source", "mix_tokens", "mix_repeat", "mix_block", "mix_order"
    )
