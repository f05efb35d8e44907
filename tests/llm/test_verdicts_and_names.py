"""Short texts, half-given labels, rows without ids and names without titles."""

import random

from pyspark.sql import functions as F

from headway.llm import divergence, ordinal, simhash, surrogates


def test_fingerprint_without_id_links_its_neighbours(spark, monkeypatch):
    rows = [(5, 0b0011), (9, 0b111111), (None, 0b1111), (None, 1 << 40), (7, 1 << 60 | 1 << 50), (7, 1 << 60 | 1 << 50)]
    prints = spark.createDataFrame(rows, "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: prints)
    got = sorted(((r.doc_id or 0, r.bits, r.component_id) for r in simhash.near_duplicate_groups(prints).collect()), key=str)
    assert got == sorted([(5, 3, 5), (9, 63, 5), (0, 15, 5), (0, 1 << 40, None), *[(7, 1 << 60 | 1 << 50, 7)] * 2], key=str)


def test_grade_needs_both_labels(spark):
    rows = [(t, q) for t in (None, 0, 1) for q in (None, 0, 1)]
    table = spark.createDataFrame(rows, "toxic int, quality int").select("*", ordinal.grade(F.col("toxic"), F.col("quality")).alias("g"))
    assert {(r.toxic, r.quality): r.g for r in table.collect() if r.g is not None} == {(0, 0): 1, (0, 1): 2, (1, 0): 0, (1, 1): 0}


def test_texts_without_common_words_fail_from_fewer_words_on(spark):
    pick = random.Random(2)
    other = lambda n: " ".join("".join(pick.choices("abdeghiklmnorstu", k=5)) for _ in range(n))
    # made-up prose: every third word is a common one
    prose = lambda n: " ".join(w if i % 3 else pick.choice(divergence.COMMON_WORDS["en"]) for i, w in enumerate(other(n).split()))
    docs = [(i, prose(n), "en") for i, n in enumerate([60, 100, 200, 400, 800] * 12)]
    docs += [(100, other(250), "en"), (101, other(900), "en"), (102, prose(12), "en"), (103, "", "en"), (104, None, "en")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    kept = lambda df: {r.doc_id for r in df.where("kept").collect()}
    assert kept(divergence.judge(table)) == set(range(60))
    assert {r.doc_id for r in divergence.keep_good_documents(table, min_words=1).collect()} == {*range(60), 102}
    references = divergence.language_references(divergence.measure(table))
    alone = table.where("doc_id in (3, 101)")
    assert kept(divergence.judge(alone, references=references)) == {3}


def test_one_surrogate_for_a_person_with_any_title_or_none(spark):
    # made-up people
    texts = [
        "Mr John Smith met Dr. John Smith. John Smith left; John Smithson and Ann Lee stayed. Dear John Smith!",
        "John Smith alone", "Dr Kim Lee and Kim Lee", "Mr Jo Day, Mrs Jo Day and Jo Day",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_entities(docs).collect()}
    name = got[0].split(" met ")[0].removeprefix("Mr ")
    assert name != "John Smith" and got[0] == (
        f"Mr {name} met Dr. {name}. {name} left; John Smithson and Ann Lee stayed. Dear {name}!"
    )
    assert got[1] == texts[1]
    titled, bare = got[2].split(" and ")
    assert titled == f"Dr {bare}" and bare != "Kim Lee"
    assert "Jo Day" not in got[3]
