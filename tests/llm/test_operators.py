"""Corpus operators against brute force, closed forms and held-out labels."""

import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.llm import blob_ledger, metric_search, mixing, ordinal, surrogates
from headway.llm.components import connected_components
from headway.llm.sharding import feistel
from headway.llm.simhash import near_links
from headway.session import checkpoint_root


@pytest.mark.parametrize("count", [1, 2, 3, 5, 48, 1000, 4099])
def test_feistel_is_a_permutation(spark, count):
    places = spark.range(count).select(feistel(F.col("id"), count).alias("p"))
    assert sorted(r["p"] for r in places.collect()) == list(range(count))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 5)]
    pairs = spark.createDataFrame(random.Random(1).sample(links, len(links)), "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(pairs).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}


def test_links_equal_all_pairs(spark):
    pick = random.Random(4)
    bits = {0}
    for _ in range(12):
        start = pick.getrandbits(64)
        bits |= {start ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for _ in range(40)}
        bits |= {start ^ pick.getrandbits(10) for _ in range(700)}  # one large posting
    signed = [b - (1 << 64) if b >> 63 else b for b in sorted(bits)]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, bits long")
    got = {tuple(sorted(r)) for r in near_links(nodes, 2).collect()}
    values = np.array(sorted(bits), dtype="uint64")
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert got == {(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(near, 1)))}


def test_search_equals_brute_force_with_ties_and_copies(spark):
    pick = np.random.default_rng(2)
    vectors = pick.integers(-3, 4, (700, 4))
    vectors[200:520] = vectors[0]
    table = [(i * 10, v.tolist()) for i, v in enumerate(vectors)] + [(7001, None)]
    got = metric_search.nearest_by_product(
        spark.createDataFrame(table, "vec_id long, vector array<long>"), F.col("vec_id") % 100 == 0
    )
    found = {}
    for r in got.orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    for q in range(0, 700, 10):
        scores = sorted((-int(vectors[i] @ vectors[q]), i * 10) for i in range(700) if i != q)
        assert found[q * 10] == [(-s, i) for s, i in scores[:10]]


def test_ledger_scans_each_text_once_per_rules_version(spark):
    ledger = blob_ledger.create_ledger(spark, f"{checkpoint_root(spark)}/ledger-{uuid.uuid4().hex}")
    # made-up credentials
    first = spark.createDataFrame([(1, "password=abcdef1"), (2, "x password=abcdef1"), (3, "password=abcdef1")], "doc_id long, text string")
    later = spark.createDataFrame([(4, "password=abcdef1"), (5, "secret=token :abcdefg")], "doc_id long, text string")
    scanned = lambda: spark.read.parquet(f"{ledger}/scanned").count()
    blob_ledger.update_ledger(first, ledger)
    assert scanned() == 2
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in blob_ledger.secret_spans(later, ledger).collect()}
    assert scanned() == 3 and spans == {4: [(0, 0, 16)], 5: []}
    blob_ledger.update_ledger(later, ledger, version=2)
    assert scanned() == 5


def test_surrogates_keep_format_identity_and_difference(spark):
    # made-up people and numbers
    text = "Mr. John Smith, Mrs Smith, Госпожа Иванова: (578) 555-6437, +1 578-555-6437, 4918187128635271, Ann@ex.org ann@ex.org"
    others = [(i, f"call (578) 555-{i:04d} or mail u{i}@ex.org") for i in range(400)]
    docs = spark.createDataFrame([(1000, text), *others], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(docs).collect()}
    people, numbers = got[1000].split(": ")
    mr, mrs, ms = people.split(", ")
    assert mr.startswith("Mr. ") and mr.split()[-1] == mrs.split()[-1] != "Smith" and ms.startswith("Госпожа ")
    assert all("а" <= c.lower() <= "я" for c in ms.split()[1])
    local, abroad, card, mails = numbers.split(", ")
    assert abroad == "+1 " + local.replace("(", "").replace(") ", "-") and "555-6437" not in local
    digits = [int(c) for c in card][::-1]
    assert len(card) == 16 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert len(set(mails.split())) == 1
    replaced = [got[i] for i in range(400)]
    assert len({t.split(" or ")[0] for t in replaced}) == len({t.split()[-1] for t in replaced}) == 400
    assert not {t for _, t in others} & set(replaced)


def test_exponent_meets_its_target():
    tokens = {"a": 900, "b": 90, "c": 10}
    x = mixing.choose_exponent(tokens, max_repeats=3.0)
    weights = mixing.tempered_weights(tokens, x)
    ratios = [weights[s] / tokens[s] for s in tokens]
    assert abs(max(ratios) / min(ratios) - 3) < 1e-6
    x = mixing.choose_exponent(tokens, min_entropy=1.2)
    assert abs(mixing.entropy(mixing.tempered_weights(tokens, x)) - 1.2) < 1e-6


def test_mixture_follows_its_weights(spark):
    docs = spark.createDataFrame([(i, "w " * 9, "ab"[i % 10 == 0]) for i in range(6000)], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, max_repeats=2.5).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in got}
    assert counts["a"] == 5400 and abs(counts["b"] - 1500) <= 15


def test_classifier_on_held_out_labels(spark, data_dir):
    read = lambda t: spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet")
    ratings = read("labels").select("doc_id", ordinal.grade(F.col("toxic"), F.col("quality")).alias("grade"))
    model = ordinal.train(read("documents"), ratings.where("doc_id % 4 > 0"))
    tested = ordinal.score_documents(read("documents"), model).join(ratings.where("doc_id % 4 = 0"), "doc_id")
    right = tested.agg(F.avg(((F.col("grade") == 2) == F.col("kept")).cast("int"))).first()[0]
    assert right > 0.93
