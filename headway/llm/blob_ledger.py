"""Incremental secret scanning over content-addressed texts.

Every version of a document is addressed by the SHA-256 of its text.  A
ledger remembers which texts were scanned under which version of the rules
and what was found, so a text is scanned once however many documents,
versions or runs hold it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.common import documents
from headway.session import checkpoint_root


@dataclass(frozen=True)
class Rule:
    """A secret pattern; a match counts if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Base kinds first; spans that start together are listed in this order.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,2}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("host_token", r"(?<![A-Za-z0-9_])(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})"),
)
RULES = BASE_RULES + FORMAT_RULES
RULES_VERSION = 1

_FINDINGS = "blob string, rules_version int, rule int, start long, end long"


def blob_id(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def create_ledger(spark: SparkSession, path: str) -> str:
    """Write an empty ledger to a new folder and return its path."""
    spark.createDataFrame([], "blob string, rules_version int").write.parquet(f"{path}/scanned")
    spark.createDataFrame([], _FINDINGS).write.parquet(f"{path}/findings")
    return path


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans ``blob``, ``rule`` (its number), ``start``, ``end`` (code points, end exclusive) of every secret.

    Each rule's matches are found from left to right without overlaps.  A
    match's start is the length of all text pieces and matches before it.
    """
    text = F.col("text")

    def parts(number: int, rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        rows = F.arrays_zip(
            F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        )
        sized = F.transform(rows, lambda r: F.struct(
            F.lit(number).alias("rule"), F.length(r["gap"]).cast("long").alias("gap"),
            F.length(r["hit"]).cast("long").alias("hit"), (F.length(r["value"]) >= rule.min_length).alias("long_enough"),
        ))
        return F.when(text.rlike(rule.pattern), F.filter(sized, lambda r: r["hit"].isNotNull()))

    found = F.flatten(F.array_compact(F.array(*[parts(i, r) for i, r in enumerate(rules)])))
    rows = blobs.select("blob", F.posexplode(found).alias("at", "part")).select("blob", "at", "part.*")
    so_far = Window.partitionBy("blob", "rule").orderBy("at")
    # repeated rows hold a text twice; its matches count once
    ends = rows.distinct().withColumn("end", F.sum(F.col("gap") + F.col("hit")).over(so_far))
    return ends.where("long_enough").select("blob", "rule", (F.col("end") - F.col("hit")).alias("start"), "end")


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION) -> None:
    """Scan the texts of ``doc_id``, ``text`` that the ledger lacks for this version of the rules.

    Findings are written before the texts are marked as scanned: a run that
    stops between the two scans them again, and readers drop repeats.
    """
    spark = versions.sparkSession
    known = spark.read.parquet(f"{ledger}/scanned").where(F.col("rules_version") == version)
    rows = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", blob_id(F.col("text")))
    new = rows.groupBy("blob").agg(F.min("doc_id").alias("holder")).join(known, "blob", "left_anti")
    chosen = rows.join(new, (rows["blob"] == new["blob"]) & rows["doc_id"].eqNullSafe(new["holder"]), "left_semi")
    found = scan(chosen, rules).select("blob", F.lit(version).alias("rules_version"), "rule", "start", "end")
    found.write.mode("append").parquet(f"{ledger}/findings")
    new.select("blob", F.lit(version).alias("rules_version")).write.mode("append").parquet(f"{ledger}/scanned")


def findings(spark: SparkSession, ledger: str, version: int = RULES_VERSION) -> DataFrame:
    """The distinct spans that the ledger holds for one version of the rules."""
    table = spark.read.schema(_FINDINGS).parquet(f"{ledger}/findings")
    return table.where(F.col("rules_version") == version).drop("rules_version").distinct()


def secret_spans(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Every document with the spans of the secrets in its text.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``rule``, ``end``
    in order; null and clean texts have an empty one, repeated rows one each.
    Without a ledger a new one is made in the shared work folder.  Other
    columns play no part.
    """
    spark = docs.sparkSession
    ledger = ledger or create_ledger(spark, f"{checkpoint_root(spark)}/secret-ledger-{uuid.uuid4().hex}")
    update_ledger(docs, ledger)
    by_blob = findings(spark, ledger).groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("start", "rule", "end"))).alias("spans")
    )
    held = docs.select("doc_id", blob_id(F.col("text")).alias("blob")).join(by_blob, "blob", "left")
    none = F.array().cast(by_blob.schema["spans"].dataType)
    return held.select("doc_id", F.coalesce("spans", none).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    kinds = F.array(*[F.lit(r.kind) for r in RULES])

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ","
        )

    def count(rule: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("long")

    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    return secret_spans(documents(spark, folder)).select(
        "doc_id", *[count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
