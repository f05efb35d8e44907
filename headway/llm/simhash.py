"""SimHash near-duplicate groups, found through an inverted index of fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.common import documents, store
from headway.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: each bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype="int64", count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype="int64")
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view("uint8"), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row; null texts have no words."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t or b"", shingle_words) for t in batch["utf8"]], dtype="<u8")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits.view("<i8")})

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("utf8"))
    return rows.mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def _near(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one posting whose members share the guaranteed bytes and differ in few enough bits."""
    if len(bits) <= 512:
        a, b = np.triu_indices(len(bits), 1)
    else:
        # a large posting: look the allowed neighbours of every member up instead of comparing all members
        free = [k for k in range(64) if (int(np.bitwise_or.reduce(bits ^ bits[0])) >> k) & 1]
        order = np.argsort(bits)
        found = []
        for flips in (c for n in range(1, max_bits + 1) for c in combinations(free, n)):
            other = bits ^ np.uint64(sum(1 << k for k in flips))
            at = np.minimum(np.searchsorted(bits, other, sorter=order), len(bits) - 1)
            hit = np.flatnonzero(bits[order[at]] == other)
            found.append((hit, order[at[hit]]))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
        a, b = a[a < b], b[a < b]
    apart = bits[a] ^ bits[b]
    shared = (apart.view("uint8").reshape(-1, 8) == 0).sum(axis=1)
    a, b, apart = (x[shared >= 8 - max_bits] for x in (a, b, apart))
    near = np.bitwise_count(apart) <= max_bits
    return a[near], b[near]


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the nodes whose distinct ``bits`` differ in at most ``max_bits`` places.

    Fingerprints that differ in ``d`` bits share at least ``8 - d`` of their
    eight bytes in place.  The index therefore has a posting for every choice
    of so many byte positions and their values; all pairs that can reach the
    count meet in one.  A posting leaves only ``d`` bytes free, which bounds
    its size whatever the corpus holds.
    """
    masks = []
    for kept in combinations(range(8), 8 - max_bits):
        mask = sum(0xFF << (8 * k) for k in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).alias("mask")) for i, m in enumerate(masks)])
    postings = nodes.select("node", "bits", F.explode(choices).alias("c")).select(
        "node", "bits", "c.choice", F.col("bits").bitwiseAND(F.col("c.mask")).alias("value")
    )

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rest["choice"] == rest["choice"].iloc[-1]) & (rest["value"] == rest["value"].iloc[-1])
            yield links(rest[~last])
            rest = rest[last]
        if rest is not None:
            yield links(rest)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        choice, value = rows["choice"].to_numpy(), rows["value"].to_numpy()
        node, bits = rows["node"].to_numpy(), rows["bits"].to_numpy().view("<u8")
        cuts = np.flatnonzero((np.diff(choice) != 0) | (np.diff(value) != 0)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(rows)]])
        found = [(node[:0], node[:0])]
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            left, right = _near(bits[a:b], max_bits)
            found.append((node[a:b][left], node[a:b][right]))
        left, right = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"a": left, "b": right})

    kind = nodes.schema["node"].dataType.simpleString()
    return (
        postings.repartition("choice", "value").sortWithinPartitions("choice", "value")
        .mapInPandas(scan, f"a {kind}, b {kind}")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every document.

    ``component_id`` is the least ``doc_id`` reachable over links between
    fingerprints at most ``max_bits`` bits apart.  Texts without words share
    the fingerprint zero.  Equal fingerprints are one node, so copies cost
    one row each; rows with a null ``doc_id`` link others but are no one's
    least, and a group of such rows alone has a null ``component_id``.  Other
    columns play no part.
    """
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    nodes = store(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(near_links(nodes.select(F.col("bits").alias("node"), "bits"), max_bits))
    # Only fingerprints with links need their group's least id looked up.
    linked = nodes.join(groups.withColumnRenamed("node", "bits"), "bits")
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    grouped = linked.join(least, "component").select("bits", "component_id", F.lit(True).alias("linked"))
    found = nodes.join(grouped, "bits", "left").select(
        "bits", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("least")).alias("component_id")
    )
    return prints.join(found, "bits").select("doc_id", "bits", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(documents(spark, folder))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
