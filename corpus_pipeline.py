"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of the session, the documents so far and the folder
of the input tables.  Its result is written as Parquet and read again for the
next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.common import documents, store
from headway.llm.divergence import keep_good_documents
from headway.llm.mixing import mix_sources
from headway.llm.packing import TOKENIZER_FILE, pack_documents
from headway.llm.simhash import near_duplicate_groups
from headway.llm.surrogates import replace_entities


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; short ones may stay, those without words go."""
    return keep_good_documents(docs, min_words=1)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least ``doc_id``.

    Rows are told apart by a number of their own, so texts that share a
    ``doc_id`` or have none are grouped by their words alone.
    """
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = (
        groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
        .groupBy("component_id").agg(least.alias("least")).select("least._row")
    )
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced and their lengths brought up to date."""
    replaced = replace_entities(docs)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of every source, repeated as its weight in the mixture asks for."""
    return mix_sources(docs).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the mixture with their places in training sequences."""
    # As text, since pandas rounds large whole numbers in a column that also holds nulls.
    packed = pack_documents(
        docs.withColumn("doc_id", F.col("doc_id").cast("string")), f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    return packed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", private_data),
    ("source mixture", source_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), "pipeline-stage")
    return STAGES[-1][1](spark, docs, folder)
