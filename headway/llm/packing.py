"""Best-fit-decreasing packing of tokenized documents into fixed-length training sequences.

Piece lengths are whole numbers up to the sequence length, so the packing
plan is made from their histogram: pieces of one length are placed many at
a time, and sequences with the same room left are kept as ranges of numbers.
The plan has a size that depends on the sequence length, not on the corpus;
Spark then gives every piece its place from its rank among equal lengths.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.common import documents, store

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

_CACHED_WORDS = 1_000_000


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write visible bytes as themselves and the others as letters from 256 on."""
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


class _UncuttableText(Exception):
    """White space or a special token at a cut: the text must be tokenized in one go."""


class _KnownWords(dict):
    """Token ids, as bytes, of the words that follow ``lead``; a missing word is tokenized and remembered."""

    def __init__(self, lead: str, tokenizer: WordTokenizer):
        super().__init__()
        self._lead, self._tokenizer = lead, tokenizer

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or "<|" in word:
            raise _UncuttableText
        core = word.rstrip(".,")
        if core != word and core and core[-1].isalpha():
            ids = self[core] + self._tokenizer.encode(word[len(core) :])
        elif word.isalpha():
            ids = self._tokenizer.encode_letters(self._lead + word)
        else:
            ids = self._tokenizer.encode(self._lead + word)
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes.

    No token of a byte-level vocabulary with this split pattern crosses a
    lone space or line break, or the end of a run of letters before a mark.
    Texts are cut there, so that words seen before need no new work.  Texts
    with other white space at a cut are tokenized whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        self._pieces = self._whole.model.tokenize
        self._letters = _byte_letters()
        self._first, self._next = _KnownWords("", self), _KnownWords(" ", self)
        self._break = self.encode("\n")

    def encode(self, text: str) -> bytes:
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode_letters(self, word: str) -> bytes:
        """Ids of one run of letters, which needs no splitting first."""
        found = self._pieces(word.encode().decode("latin-1").translate(self._letters))
        return np.array([t.id for t in found], dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if not text:
            return b""
        try:
            lines = []
            for line in text.split("\n"):
                first, *rest = line.split(" ")
                lines.append(self._first[first] + b"".join(map(self._next.__getitem__, rest)))
            return self._break.join(lines)
        except _UncuttableText:
            return self.encode(text)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every document and cut those longer than ``limit``.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, and the task and rank that number equal lengths.  A null
    text is empty, an empty text is its end token alone, and a repeated row
    is a document of its own.  When a document's length is no multiple of
    ``limit``, its first piece takes the shorter part.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _tokenizer(tokenizer_path).ids
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                total = len(ids) // 4
                starts = [0, *range(total % limit or limit, total, limit)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), task, seen[b - a]))
                    seen[b - a] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, task int, place long"
    )


class RoomTree:
    """Segment tree over the room left in open sequences: finds the tightest one that fits in log time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)

    def mark(self, room: int, there: bool) -> None:
        at = room + self._leaves
        self._any[at] = there
        while at > 1:
            at //= 2
            self._any[at] = self._any[2 * at] or self._any[2 * at + 1]

    def tightest(self, need: int) -> int | None:
        """The least marked room of at least ``need``."""
        at = need + self._leaves
        if not self._any[at]:
            while at % 2 or not self._any[at + 1]:
                at //= 2
                if at <= 1:
                    return None
            at += 1
        while at < self._leaves:
            at = 2 * at if self._any[2 * at] else 2 * at + 1
        return at - self._leaves


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit-decreasing plan for ``counts[length]`` pieces of each length.

    Each row places pieces ``rank .. rank + pieces - 1`` of one length at
    ``offset`` in the sequences numbered from ``sequence`` on.
    """
    open_ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)
    tree, plan, opened = RoomTree(capacity), [], 0

    def put_back(room: int, first: int, n: int) -> None:
        if room and n:
            open_ranges[room].append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                each = capacity // length
                full, rest = divmod(left, each)
                for first, n, layers in ((opened, full, each), (opened + full, 1, rest)):
                    if n and layers:
                        plan += [(length, rank + k * n, n, first, k * length) for k in range(layers)]
                        rank += n * layers
                        put_back(capacity - layers * length, first, n)
                        opened += n
                left = 0
            else:
                first, n = open_ranges[room].pop()
                if not open_ranges[room]:
                    tree.mark(room, False)
                used = min(n, left)
                plan.append((length, rank, used, first, capacity - room))
                rank, left = rank + used, left - used
                put_back(room - length, first, used)
                put_back(room, first + used, n - used)
    return pd.DataFrame(plan, columns=["length", "rank", "pieces", "sequence", "offset"])


def pack_documents(docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of at most ``limit`` tokens as best-fit decreasing finds.

    Adds ``sequence_id`` and ``offset`` to the pieces of :func:`token_pieces`.
    Pieces of a sequence follow each other without gaps.  An empty table
    gives no rows; columns other than ``doc_id`` and ``text`` play no part.
    """
    pieces = store(token_pieces(docs, tokenizer_path, limit), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, limit)
    ranges = {k: g.sort_values("rank").to_numpy()[:, 1:] for k, g in plan.groupby("length")}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), dtype="int64"), np.zeros(len(batch), dtype="int64")
            rank = (batch["before"] + batch["place"]).to_numpy()
            for length, at in batch.groupby("length").indices.items():
                found = ranges[length]
                row = np.searchsorted(found[:, 0], rank[at], side="right") - 1
                sequence[at] = found[row, 2] + rank[at] - found[row, 0]
                offset[at] = found[row, 3]
            yield batch[kept].assign(sequence_id=sequence, offset=offset)

    # Numbers of equal lengths in the tasks before: one row per length and task, a fixed number per task.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(kept).schema)
    return pieces.join(before, ["length", "task"]).mapInPandas(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in 2048-token sequences."""
    return pack_documents(documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
