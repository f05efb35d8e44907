"""Reproducible shuffling and sharding by a keyed permutation of global row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.common import documents, store

SHARDS = 8
SHUFFLE_KEY = 20240607
ROUNDS = 6
_MAX_STEPS = 64


def feistel(number: Column, count: int, key: int = SHUFFLE_KEY) -> Column:
    """The place of row ``number`` in a keyed permutation of ``0 .. count - 1``.

    The number is split into a digit below ``a`` and one below ``b`` with
    ``a * b`` just above ``count``; each round shifts one digit by a keyed
    hash of the other, which can be undone, so the whole is a permutation of
    ``a * b`` places.  Results outside ``count`` are permuted again until they
    fall inside.  Fewer than ``a`` places are outside, so the chance of
    needing the last allowed step is below ``count ** -32``, and zero while
    ``a`` is at most the number of steps.
    """
    a = max(1, math.isqrt(max(count - 1, 0)) + 1)
    b = max(1, -(-count // a))

    def permute(x: Column) -> Column:
        pair = F.struct((x % a).alias("l"), F.floor(x / a).cast("long").alias("r"))
        rounds = F.sequence(F.lit(1), F.lit(ROUNDS))

        def mix(p: Column, i: Column) -> Column:
            left = F.pmod(p["l"] + F.pmod(F.xxhash64(F.lit(key), i, p["r"]), F.lit(a)), F.lit(a))
            right = F.pmod(p["r"] + F.pmod(F.xxhash64(F.lit(~key), i, p["l"]), F.lit(b)), F.lit(b))
            return F.when(i % 2 == 0, F.struct(left.alias("l"), p["r"].alias("r"))).otherwise(
                F.struct(p["l"].alias("l"), right.alias("r"))
            )

        return F.aggregate(rounds, pair, mix, lambda p: p["r"] * a + p["l"])

    steps = F.sequence(F.lit(1), F.lit(_MAX_STEPS))
    return F.aggregate(steps, permute(number), lambda x, _: F.when(x < count, x).otherwise(permute(x)))


def number_rows(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` from 0, gapless over the whole table in the given order, and return the row count.

    Rows are sorted by range; each adds its place in its own partition to the
    number of rows in the partitions before, so no task sees all rows.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", 33)).withColumn("_at", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    placed = store(placed.drop("_id"), "numbered")
    sizes = placed.groupBy("_part").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"), "n")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    numbered = placed.join(F.broadcast(before.drop("n")), "_part")  # one row per partition
    return numbered.withColumn("row_number", F.col("_before") + F.col("_at")).drop("_part", "_at", "_before"), total


def shard_documents(docs: DataFrame, shards: int = SHARDS, key: int = SHUFFLE_KEY) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document in a keyed shuffle.

    A document's place in the shuffle is computed from its row number in
    ``doc_id`` order: the shard is the place modulo ``shards``, the slot the
    rest.  Shards hold counts at most one apart and slots have no gaps.  Ties
    and repeated rows are ordered by checksum and size, which makes them
    interchangeable; null texts have size one and checksum zero; an empty
    table gives no rows; other columns play no part.
    """
    utf8 = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(
        "doc_id", (F.octet_length(utf8) + 1).cast("long").alias("size"), F.crc32(utf8).alias("text_crc32")
    )
    numbered, total = number_rows(rows, ["doc_id", "text_crc32", "size"])
    place = numbered.withColumn("place", feistel(F.col("row_number"), total, key))
    return place.select(
        "doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; shard sizes follow the row-count law, so no later shard count is given."""
    return shard_documents(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
