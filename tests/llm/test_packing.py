"""Packing: token ids, cuts, gapless places and the number of sequences."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from headway.llm.packing import TOKENIZER_FILE, RoomTree, WordTokenizer, pack_documents, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def whole():
    model = Tokenizer.from_file(PATH)
    return lambda text: model.encode(text, add_special_tokens=False).ids


def test_cached_ids_equal_whole_text_ids(whole):
    cached, pick = WordTokenizer(PATH), random.Random(5)
    parts = ["word", "Été", "don't", "x1", "12", ",", "...", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " ",
             "<|endoftext|>", "'s", "日本", "🙂", "a,b.", "!?", "-", "\x1c", "é"]
    for _ in range(4000):
        text = "".join(pick.choice(parts) + pick.choice(["", " ", " "]) for _ in range(pick.randrange(9)))
        assert np.frombuffer(cached.ids(text), dtype="<u4").tolist() == whole(text), repr(text)


def test_tree_finds_the_tightest_room():
    tree, rooms, pick = RoomTree(20), set(), random.Random(1)
    for _ in range(2000):
        room = pick.randrange(21)
        rooms ^= {room}
        tree.mark(room, room in rooms)
        need = pick.randrange(21)
        assert tree.tightest(need) == min((r for r in rooms if r >= need), default=None)


def test_plan_equals_one_by_one_best_fit():
    pick = random.Random(2)
    for _ in range(50):
        lengths = sorted((pick.randrange(1, 17) for _ in range(60)), reverse=True)
        rooms = []
        for n in lengths:
            fits = [i for i, r in enumerate(rooms) if r >= n]
            if fits:
                rooms[min(fits, key=lambda i: rooms[i])] -= n
            else:
                rooms.append(16 - n)
        plan = plan_sequences({n: lengths.count(n) for n in set(lengths)}, 16)
        assert plan["pieces"].sum() == 60
        assert (plan["sequence"] + plan["pieces"]).max() == len(rooms)


def test_pieces_are_whole_and_gapless(spark, whole):
    texts = [None, "", "one", "one", "two words " * 40, "long " * 75, "a\n\nb  c"]
    docs = spark.createDataFrame([(i % 6, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs, PATH, limit=32).collect()
    expected = sum(len(whole(t or "")) + 1 for t in texts)
    assert sum(r["length"] for r in rows) == expected
    by_sequence = {}
    for r in rows:
        assert r["piece"] == 0 or r["length"] == 32
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 32
    assert len(by_sequence) <= -(-expected // 32) + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
