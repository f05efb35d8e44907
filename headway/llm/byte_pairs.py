"""Byte-level BPE: texts to token ids and back, with DuckDB queries inside each Spark partition.

A text is split into words, and every word seen for the first time is merged
from its bytes by a recursive query: rows of token positions join the table
of merges until no pair of a word can merge.  Token ids are decoded by an
ordered aggregation of their bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.common import documents

RANKS_FILE = "byte_bpe_50k.tiktoken"

# The vocabulary's split pattern.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_BLOCK_BYTES = 4_000_000
_BLOCK_TOKENS = 250_000
_QUERY_BYTES = 1_000_000
_REMEMBERED_WORDS = 2_000_000

# Every way to put a token together from two others.
MERGES_SQL = """
create table merges as
select first.id as token, second.id as following, whole.id as joined
from (select id, hex, unnest(range(2, length(hex), 2)) as cut from vocabulary) whole
join vocabulary first on first.hex = left(whole.hex, whole.cut)
join vocabulary second on second.hex = substring(whole.hex, whole.cut + 1)
"""

# Each step merges the pair of least rank in every word, wherever it occurs: a merge never brings about a pair
# of lower rank, because tokens are ranked in the order in which they were merged.  In a run of overlapping
# pairs every other one merges, from the left.  Seats number the tokens of all unfinished words, so that one order
# serves every word; the last token of a word has no pair, which keeps runs within words.
MERGE_WORDS_SQL = """
with recursive parts(word, seat, token, joined, final) as (
    select word, seat, token, joined, false
    from (
        select word, seat, token, if(lead(word) over line = word, lead(token) over line, null) as following
        from word_bytes
        window line as (order by seat)
    )
    left join merges using (token, following)
    union all
    select word, seat, token, merges.joined, best is null
    from (
        select word, token, best, (row_number() over line)::int as seat,
            if(lead(word) over line = word, lead(token) over line, null) as following
        from (
            select word, seat, best, if(least and (seat - run) % 2 = 0, joined, token) as token,
                follows and (seat - run) % 2 = 1 as absorbed
            from (
                select *, coalesce(lag(least) over line, false) as follows,
                    coalesce(max(if(least, null, seat)) over before, 0) + 1 as run
                from (
                    select *, coalesce(joined = best, false) as least
                    from parts join (select word, min(joined) as best from parts where not final group by word) using (word)
                    where not final
                )
                window line as (order by seat),
                    before as (order by seat rows between unbounded preceding and 1 preceding)
            )
        )
        where not absorbed
        window line as (order by best is null, seat)
    )
    left join merges using (token, following)
)
select word, token from parts where final order by word, seat
"""

DECODE_SQL = """
select text, unhex(string_agg(hex, '' order by place)) as bytes
from tokens join vocabulary using (id) group by text order by text
"""


def characters_new_to_tiktoken(category: str) -> set[str]:
    """Characters of a Unicode category that regex's tables have and tiktoken's, which may be older, do not."""
    import regex
    import tiktoken

    ours = "".join(regex.findall(category, "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))))
    single_bytes = {bytes([b]): b for b in range(256)}
    theirs = tiktoken.Encoding("category", pat_str=category, mergeable_ranks=single_bytes, special_tokens={})
    return set(ours) - set(bytes(theirs.encode_ordinary(ours)).decode())


class BytePairs:
    """One vocabulary in DuckDB, and the token ids (little-endian 32-bit bytes) of the words met so far."""

    def __init__(self, path: str):
        import regex

        with open(path, "rb") as lines:
            ranks = [line.split() for line in lines if line.strip()]
        tokens = pa.table({
            "id": pa.array([int(rank) for _, rank in ranks], pa.int32()),
            "bytes": pa.array([base64.b64decode(token) for token, _ in ranks], pa.binary()),
        })
        self._db = duckdb.connect(config={"threads": 1})
        self._db.register("ranks", tokens)
        self._db.execute("create table vocabulary as select id, hex(bytes) as hex from ranks")
        self._db.execute(MERGES_SQL)
        singles = {token: rank for rank, token in zip(*tokens.to_pydict().values()) if len(token) == 1}
        self._byte_ids = np.array([singles[bytes([b])] for b in range(256)], dtype="int32")
        self._pattern = regex.compile(WORD_PATTERN)
        self._symbols = characters_new_to_tiktoken(r"\p{L}") | characters_new_to_tiktoken(r"\p{N}")
        self._lone_space_only = re.compile(r" (?!\S)")
        self._word_ids: dict[str, bytes] = {}
        self._chunk_ids: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if self._symbols.isdisjoint(text):
            return self._pattern.findall(text)
        # Characters that tiktoken does not know yet are split like symbols.
        known = "".join("\N{CURRENCY SIGN}" if c in self._symbols else c for c in text)
        return [text[m.start() : m.end()] for m in self._pattern.finditer(known)]

    def _merge(self, words: list[str]) -> Iterator[bytes]:
        """Token ids of each word, merged in queries of bounded size."""
        spelled = [word.encode() for word in words]
        ends = np.cumsum([len(b) for b in spelled])
        cuts = np.flatnonzero(np.diff(ends // _QUERY_BYTES)) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(words)]):
            sizes = np.array([len(b) for b in spelled[first:last]])
            letters = np.frombuffer(b"".join(spelled[first:last]), dtype="uint8")
            self._db.register("word_bytes", pa.table({
                "word": np.repeat(np.arange(len(sizes), dtype="int32"), sizes),
                "seat": np.arange(1, len(letters) + 1, dtype="int32"),
                "token": self._byte_ids[letters],
            }))
            merged = self._db.sql(MERGE_WORDS_SQL).to_arrow_table()
            ids = merged["token"].to_numpy().astype("<i4").tobytes()
            bounds = 4 * np.cumsum(np.bincount(merged["word"].to_numpy(), minlength=len(sizes)))
            yield from (ids[a:b] for a, b in zip([0, *bounds[:-1].tolist()], bounds.tolist()))

    def _learn(self, words: Iterable[str]) -> None:
        new = list({*words} - self._word_ids.keys())
        if new:
            self._word_ids.update(zip(new, self._merge(new)))

    def _ids(self, words: list[str]) -> bytes:
        return b"".join(map(self._word_ids.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts.

        A lone space always opens a word, so texts are cut there first and
        only chunks not seen before are split into words.  Texts with other
        white space after a space are split as a whole.
        """
        if len(self._chunk_ids) > _REMEMBERED_WORDS:
            self._chunk_ids.clear()
            self._word_ids.clear()
        chunks = [[text] if self._lone_space_only.search(text) else text.split(" ") for text in texts]
        heads = [self._words(parts[0]) for parts in chunks]
        new = list({part for parts in chunks for part in parts[1:]} - self._chunk_ids.keys())
        tails = [self._words(" " + part) for part in new]
        self._learn(chain.from_iterable(chain(heads, tails)))
        self._chunk_ids.update(zip(new, map(self._ids, tails)))
        known = self._chunk_ids.__getitem__
        return [self._ids(head) + b"".join(map(known, parts[1:])) for head, parts in zip(heads, chunks)]

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of texts whose token ids follow each other in ``ids``, ``sizes`` of them for each text."""
        self._db.register("tokens", pa.table({
            "text": np.repeat(np.arange(len(sizes)), sizes), "place": np.arange(len(ids)), "id": ids.astype("int32"),
        }))
        found = self._db.sql(DECODE_SQL).to_arrow_table()
        texts = [b""] * len(sizes)
        for text, spelled in zip(found["text"].to_pylist(), found["bytes"].to_pylist()):
            texts[text] = spelled
        return texts


@lru_cache(maxsize=2)
def _byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def _blocks(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose sizes add up to about ``most`` or that hold a single greater row."""
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // most)) + 1
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(first, last - first)


def _encoded(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` of rows of ``doc_id`` and ``text``."""
    codec = _byte_pairs(ranks_path)
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        for block in _blocks(batch, lengths, _BLOCK_BYTES):
            found = codec.encode([text or "" for text in block["text"].to_pylist()])
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype("int32")
            ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), dtype="<i4"))
            yield pa.RecordBatch.from_arrays([block["doc_id"], ids], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    """The given rows of ``doc_id`` and ``ids`` with ``decoded``."""
    codec = _byte_pairs(ranks_path)
    for batch in batches:
        lengths = pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy(zero_copy_only=False)
        for block in _blocks(batch, lengths, _BLOCK_TOKENS):
            sizes = pc.fill_null(pc.list_value_length(block["ids"]), 0).to_numpy(zero_copy_only=False)
            spelled = codec.decode(block["ids"].flatten().to_numpy(zero_copy_only=False), sizes)
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(spelled, pa.binary())], [*block.schema.names, "decoded"])


def encode_texts(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, special tokens' names being ordinary text.

    ``ranks_path`` names a file of base64 tokens and ranks that every worker
    can read.  A null text is empty and has no tokens.  Repeated rows are
    kept; columns other than ``doc_id`` and ``text`` play no part.  With
    ``decode``, the ids are also turned back into bytes, as by
    :func:`decode_tokens` but in the same pass.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encoded(batches, ranks_path)
        return _decoded(encoded, ranks_path) if decode else encoded

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, schema + ", decoded binary" * decode)


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for; null ids give no bytes.

    An id that is not in the vocabulary adds nothing.
    """
    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary"
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, ranks_path), schema)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text decoded from them."""
    tokens = encode_texts(documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/{RANKS_FILE}", decode=True)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
