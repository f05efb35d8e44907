"""Quality rules: repetition counts and the distance of a document's histograms from its language's."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.common import SPACE, SPACE_CHARS, documents, let, store, words_of

SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-"

# Frequent function words of the languages that references are made for.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "on", "with"],
    "fr": ["de", "la", "le", "les", "et", "des", "un", "une", "du", "est", "que", "pour"],
    "de": ["der", "die", "und", "das", "den", "von", "zu", "mit", "ein", "eine", "nicht", "ist"],
    "es": ["de", "la", "el", "en", "los", "que", "un", "una", "las", "del", "por", "con"],
}
VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words})

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Character classes of shorter texts say too little and are not judged.
MIN_CHARACTERS = 200
# The distance allowed to a text so long that chance plays no part in its histogram.
MAX_DISTANCE = 0.15


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once."""

    def windows(w: Column) -> Column:
        keys = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("key"), i.alias("at")),
        )
        return let(F.sort_array(keys), repeated)

    def repeated(s: Column) -> Column:
        same = F.filter(
            s, lambda x, i: (F.get(s, i - 1)["key"] == x["key"]) | (F.get(s, i + 1)["key"] == x["key"])
        )
        return F.size(F.array_distinct(F.flatten(F.transform(same, lambda x: F.sequence(x["at"], x["at"] + 2)))))

    return let(words, windows)


def measure(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every text, with its character-class and common-word histograms."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACE_CHARS, "")) > 0)

    def of_words(w: Column) -> Column:
        common = F.filter(w, lambda x: x.isin(VOCABULARY))
        counts = let(common, lambda c: F.array(*[F.size(c) - F.size(F.array_remove(c, x)) for x in VOCABULARY]))
        return F.struct(
            F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"),
            counts.alias("common"),
        )

    measured = docs.select(
        "doc_id", "lang", F.length(F.translate(text, SPACE_CHARS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("upper"),
        (F.length(text) - F.length(F.translate(text, PUNCTUATION, ""))).alias("marks"),
        let(words_of(text), of_words).alias("w"),
    )
    others = F.col("word_chars") - F.col("upper") - F.col("marks") - F.col("n_symbols")
    return measured.select(
        "doc_id", "lang", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        F.array(*[x.cast("double") for x in (others, F.col("upper"), F.col("marks"), F.col("n_symbols"))])
        .alias("characters"),
        F.concat(
            F.transform("w.common", lambda x: x.cast("double")),
            F.array((F.col("w.n_words") - F.aggregate("w.common", F.lit(0), lambda a, x: a + x)).cast("double")),
        ).alias("common"),
    )


def _failed(n_words: Column, n_repeat_words: Column, min_words: int = MIN_WORDS) -> Column:
    return (n_words < min_words) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def language_references(measured: DataFrame) -> list[dict[str, list[float]]]:
    """The typical histograms of each language with a word list.

    Every bin is the median share over all documents of the language that
    pass the basic rules, so junk below half of them leaves no trace.  One
    small row per listed language reaches the driver.
    """
    sizes = {"characters": 4, "common": len(VOCABULARY) + 1}
    good = measured.where(F.col("lang").isin(list(COMMON_WORDS)) & ~_failed(F.col("n_words"), F.col("n_repeat_words")))
    totals = {"characters": F.col("word_chars"), "common": F.col("n_words")}
    medians = good.groupBy("lang").agg(
        *[F.array(*[F.percentile_approx(F.col(c)[i] / totals[c], 0.5) for i in range(n)]).alias(c)
          for c, n in sizes.items()]
    )
    return [{c: [x / sum(r[c]) for x in r[c]] for c in sizes} for r in medians.collect()]


def divergence(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram of counts and a reference distribution."""

    def part(p: Column, q: Column) -> Column:
        def term(x: Column) -> Column:
            return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)

        return (term(p) + term(q)) / 2

    def distance(total: Column) -> Column:
        shares = F.zip_with(counts, F.array(*map(F.lit, reference)), lambda c, q: part(c / total, q))
        return F.sqrt(F.greatest(F.aggregate(shares, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))

    return let(F.greatest(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x), F.lit(1.0)), distance)


def _too_far(distance: Column, bins: int, count: Column) -> Column:
    """Whether a histogram of ``count`` draws lies further from its reference than length and ``MAX_DISTANCE`` explain.

    The squared distance of a sample from its own source is about
    ``(bins - 1) / (8 ln 2 count)``, which short texts are granted on top.
    """
    by_chance = F.lit((bins - 1) / (8 * math.log(2))) / F.greatest(count, F.lit(1))
    return distance * distance > MAX_DISTANCE**2 + by_chance


def judge(
    docs: DataFrame, min_words: int = MIN_WORDS, references: list[dict[str, list[float]]] | None = None
) -> DataFrame:
    """Every document's counts, its distances from the nearest language reference and the verdict ``kept``.

    A document fails the basic rules with under ``min_words`` words or when
    over half of its words lie in repeated three-word windows.  It then must
    lie near one of the language references in both histograms, the shorter
    the text the less near; the nearest language counts, so a wrong or null
    ``lang`` does no harm.  ``references`` kept from an earlier corpus (see
    :func:`language_references`) give a text the same verdict in any company;
    by default they are made from ``docs``.  Languages without a reference are judged by the basic
    rules alone.  Null texts have no words; repeated rows are judged alike;
    without any reference (as in an empty table) no distance is held against
    a document.  Other columns play no part.
    """
    measured = store(measure(docs), "measured-texts")
    references = language_references(measured) if references is None else references

    def nearest(name: str) -> Column:
        found = [divergence(F.col(name), r[name]) for r in references]
        return F.array_min(F.array(*found)) if found else F.lit(0.0)

    failed = _failed(F.col("n_words"), F.col("n_repeat_words"), min_words)
    far = (
        (F.col("word_chars") >= MIN_CHARACTERS) & _too_far(F.col("character_distance"), 4, F.col("word_chars"))
    ) | _too_far(F.col("word_distance"), len(VOCABULARY) + 1, F.col("n_words"))
    known = F.coalesce(F.col("lang").isin(list(COMMON_WORDS)), F.lit(True))
    return (
        measured.withColumn("character_distance", nearest("characters")).withColumn("word_distance", nearest("common"))
        .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~(known & far))
        .drop("characters", "common", "lang")
    )


def keep_good_documents(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that :func:`judge` keeps, all their columns unchanged.

    Every row is judged by its own text, whatever its ``doc_id``: rows without
    one, or with one that other texts share, stay if they are good.
    """
    # The whole row takes the place of its id, so that no verdict has to find its row again.
    rows = docs.select(F.struct("*").alias("doc_id"), "lang", "text")
    return judge(rows, min_words).where("kept").select("doc_id.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance",
    )
