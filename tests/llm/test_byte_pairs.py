"""Token ids equal tiktoken's, and decoding gives the texts back."""

import base64
import os
import random

import pytest
import tiktoken

from headway.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks_path():
    return f"{os.environ['TOKENIZER_DIR']}/{byte_pairs.RANKS_FILE}"


def test_tokens_equal_tiktoken(spark, ranks_path):
    pick = random.Random(3)
    letters = "abcdefghij  \n\t 　.,'s0179éßЖ中文\U0001f600́\U000323b0<|endoftext|>"
    texts = [
        None, "", " ", "\n", "a \n b", "it's  we'll\r\n\r\n  end ", "x" * 70_001, "ab" * 30_000, " " * 9_999 + "z",
        "<|endoftext|>", "the quick brown fox " * 3_000, "\U000323b0\U000323b1 x\U000323b0",
        *("".join(pick.choices(letters, k=pick.randrange(300))) for _ in range(400)),
    ]
    rows = [(i % 300, text, "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = byte_pairs.encode_texts(docs, ranks_path, decode=True).collect()
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = sorted((i, known.encode_ordinary(text or ""), (text or "").encode()) for i, text, _ in rows)
    assert sorted((r["doc_id"], r["ids"], bytes(r["decoded"])) for r in got) == want


def test_no_documents_and_no_tokens(spark, ranks_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encode_texts(empty, ranks_path).isEmpty()
    ids = spark.createDataFrame([(1, None), (2, []), (3, [31373])], "doc_id long, ids array<int>")
    got = {r["doc_id"]: bytes(r["decoded"]) for r in byte_pairs.decode_tokens(ids, ranks_path).collect()}
    assert got == {1: b"", 2: b"", 3: b"hello"}
