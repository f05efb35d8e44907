"""Repeated passages, compared with a check of every window."""

import random
from collections import Counter

from headway.llm.repeats import PART_WINDOWS, remove_repeats, window_runs


def brute(texts, window):
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)


def test_equals_check_of_every_window(spark):
    pick = random.Random(3)
    passages = ["".join(pick.choices("abcdé ", k=n)) for n in (60, 99, 100, 130, 300, 700)]
    texts = [None, "", "x" * 350, "ab" * 200, "ab" * 50, "same text " * 30, "same text " * 30]
    for _ in range(120):
        parts = [pick.choice([pick.choice(passages), "".join(pick.choices("efgh ", k=pick.randrange(80)))])
                 for _ in range(pick.randrange(1, 6))]
        cut = pick.randrange(40)
        texts.append("".join(parts)[cut:])
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, no int")
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(docs, window=100).collect()}
    for i, expected in enumerate(brute([(t or "").encode() for t in texts], 100)):
        assert (*got[i][:3], bytes(got[i][3])) == expected, i


def test_window_alone_in_equal_parts_and_inside_a_larger_one(spark):
    pick, texts = random.Random(5), []
    for _ in range(60):
        text = bytes(pick.choices(b"abcdefgh", k=900))
        for first, count, place, *_ in window_runs(text, 200)[1:-1]:
            last = first + count - 1
            if count > 8 and (first + place - last) % PART_WINDOWS == PART_WINDOWS - 1:
                # the first two differ before the run's last window, the third right after it
                texts += [text[:at] + b"-" + text[at + 1 :] for at in (last - 2, last - 5, last + 200)]
    assert texts
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(docs, window=200).collect()}
    for i, expected in enumerate(brute(texts, 200)):
        assert (*got[i][:3], bytes(got[i][3])) == expected, i


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
