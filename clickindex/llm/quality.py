"""Keep documents of good quality by fixed limits and a learned decision list.

The fixed limits reject texts under 50 words and texts more than half of whose
words lie in repeated 3-word windows. The decision list is learned from labelled
documents: ``labels`` holds ``quality`` 1 for good and 0 for bad.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickindex.llm.decision_list import Rule, learn_rules, rejected_by
from clickindex.llm.text_stats import STATS, text_stats
from clickindex.session import fresh_work_dir, send_little_text
from clickindex.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: About how many labelled documents the rules are learned from; if there are more, a hash of their ids picks them.
MAX_LABELLED = 50_000
#: Bytes of text that are measured together, unless one text is longer.
SENT_BYTES = 2 << 20

FEATURES = (
    "word_length", "symbols", "repeated_lines", "repeated_words", "distinct_words",
    "letters", "capitals", "digits", "marks", "words_per_line",
)


def base_failed(stats: Column) -> Column:
    """Whether the fixed limits reject a text."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def features(stats: Column) -> list[Column]:
    """``FEATURES`` as columns: shares and means, which do not depend on the length of a text."""

    def share(part: str, whole: str) -> Column:
        return stats[part] / F.greatest(stats[whole], F.lit(1))

    return [
        share("word_chars", "n_words"), share("n_symbols", "n_words"), share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"), share("n_distinct_words", "n_words"), share("n_letters", "word_chars"),
        share("n_capitals", "n_letters"), share("n_digits", "word_chars"), share("n_marks", "n_words"),
        share("n_words", "n_lines"),
    ]


def pick_labelled(labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id`` and ``quality`` of about ``max_labelled`` labelled documents, or of all if there are fewer.

    Labels that are null are left out; a document labelled more than once counts
    as bad if any label says so.
    """
    votes = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    total = votes.count()
    if total > max_labelled:
        votes = votes.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (max_labelled << 30) // total)
    return votes


def learn_quality_rules(stats: DataFrame, votes: DataFrame) -> list[Rule]:
    """Rules from documents that have both ``stats`` and a vote of ``pick_labelled``.

    ``stats`` holds ``doc_id`` and ``stats``. Documents that the fixed limits
    reject are left out. Of rows with the same id one takes part.
    """
    measured = stats.where(~base_failed(F.col("stats"))).join(F.broadcast(votes), "doc_id")
    rows = measured.select("doc_id", "quality", F.struct(*[f.alias(n) for f, n in zip(features(F.col("stats")), FEATURES)]).alias("x"))
    rows = rows.groupBy("doc_id", "quality").agg(F.min("x").alias("x"))
    rows = rows.select(F.xxhash64("doc_id").alias("place"), (F.col("quality") == 0).alias("bad"), "x.*").toPandas()
    rows = rows.sort_values(["place", *FEATURES])
    return learn_rules(rows[list(FEATURES)].to_numpy(float), rows["bad"].to_numpy(bool))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document; ``rule`` names the learned rule that rejects it, 0 if none."""
    send_little_text(spark, SENT_BYTES)
    folder = fresh_work_dir(spark, "text-stats")
    docs = read_table(spark, tables_dir, "documents")
    docs.select("doc_id", text_stats("text").alias("stats")).write.parquet(folder)
    table = spark.read.parquet(folder)
    rules = learn_quality_rules(table, pick_labelled(read_table(spark, tables_dir, "labels")))
    stats = F.col("stats")
    rule = rejected_by(rules, features(stats))
    return table.select(
        "doc_id",
        *[f"stats.{name}" for name in STATS[:5]],
        base_failed(stats).alias("base_failed"),
        (~base_failed(stats) & (rule == 0)).alias("kept"),
        rule.alias("rule"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the fixed limits nor the learned rules reject, with all their columns.

    The rules are learned from the labelled ones among ``docs``. Null texts
    count as empty and are rejected.
    """
    send_little_text(docs.sparkSession, SENT_BYTES)
    votes = pick_labelled(labels)
    labelled = docs.select("doc_id", "text").join(F.broadcast(votes), "doc_id", "left_semi")
    folder = fresh_work_dir(docs.sparkSession, "labelled-stats")
    labelled.select("doc_id", text_stats("text").alias("stats")).write.parquet(folder)
    rules = learn_quality_rules(docs.sparkSession.read.parquet(folder), votes)
    rows = docs.select(F.struct("*").alias("row"), text_stats("text").alias("stats"))
    good = ~base_failed(F.col("stats")) & (rejected_by(rules, features(F.col("stats"))) == 0)
    return rows.where(good).select("row.*")
