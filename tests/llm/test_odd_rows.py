"""Every corpus operator and pipeline stage on odd rows: nulls, empty and long texts, repeats, clashing columns."""

import random
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from headway.llm import blob_ledger, divergence, mixing, ordinal, repeats, sharding, simhash, surrogates

LONG = "the quick brown fox and a lazy dog of some renown went to the sea " * 4000
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "node long, bits long, length int, n int, kept string, tree int, place int, mix_block string, whole int, w int"
)


def rows():
    # made-up mail address and number, so that there is something to replace
    texts = [None, "", " \n\t ", "one", "one", "Write to ann@example.org or 555-12-3456.", LONG, LONG, "a b c d"]
    found = [(i, t, None if i % 3 else "en", None if i % 2 else "web", None) for i, t in enumerate(texts)]
    return [(*r, 1, 2, 3, 4, "x", 5, 6, "y", 7, 8) for r in [*found, found[0], found[3], found[6]]]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).cache()


OPERATORS = {
    "judge": divergence.judge,
    "shards": sharding.shard_documents,
    "groups": simhash.near_duplicate_groups,
    "secrets": blob_ledger.secret_spans,
    "surrogates": surrogates.replace_entities,
    "repeats": repeats.remove_repeats,
    "mixture": mixing.mix_sources,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_every_row(odd_docs, name):
    got = OPERATORS[name](odd_docs).select("doc_id").distinct().count()
    assert got == odd_docs.select("doc_id").distinct().count()
    if name != "mixture":
        assert OPERATORS[name](odd_docs).count() == odd_docs.count()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, odd_docs, name, stage):
    for docs in (odd_docs, spark.createDataFrame([], SCHEMA)):
        out = stage(spark, docs, "")
        assert out.count() >= 0
        assert name == "packing" or out.columns == docs.columns


def test_good_texts_stay_whatever_their_id(spark):
    pick = random.Random(6)
    texts = [" ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(6)]
    ids = [None, None, 1, 1, 2, 3]
    table = [(i, t, "xx") for i, t in zip(ids, texts)] + [(None, texts[5], "xx"), (0, texts[4], "xx"), (1, "same words again " * 30, "xx")]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string")
    good = corpus_pipeline.quality_rules(spark, docs, "")
    assert Counter(map(tuple, good.collect())) == Counter(table[:-1])
    single = corpus_pipeline.near_duplicates(spark, good, "")
    assert Counter(map(tuple, single.collect())) == Counter([*table[:4], table[5], table[7]])


def test_packing_keeps_large_ids_beside_missing_ones(spark):
    docs = spark.createDataFrame([((1 << 60) + 1, "one"), (None, "two")], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in corpus_pipeline.packed_sequences(spark, docs, "").collect()} == {(1 << 60) + 1, None}


def test_repeated_rows_share_a_group(odd_docs):
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert got[0] == got[1] == got[2] == 0 and got[3] == got[4] == 3 and got[6] == got[7] == 6


def test_classifier_scores_odd_rows(spark, odd_docs):
    nobody = spark.createDataFrame([], "doc_id long, grade int")
    scored = ordinal.score_documents(odd_docs, ordinal.train(odd_docs, nobody))
    assert scored.count() == odd_docs.count()
    assert scored.where(F.col("top_grade_chance").isNull()).count() == 0


def test_repeated_rows_have_the_same_secrets(spark):
    # made-up credentials
    text = "password = hunter22 and later token: abcdef123 in one text"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    for r in blob_ledger.secret_spans(docs).collect():
        assert [text[s["start"] : s["end"]] for s in r["spans"]] == ["password = hunter22", "token: abcdef123"]
