"""Prepare a document table for training: filter, remove repetitions, mix sources and pack.

Each stage takes ``(spark, docs, tables_dir)`` and returns the next table. All
but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickindex.llm.fuzzy_lines import remove_repeated_lines
from clickindex.llm.mixing import mix_sources
from clickindex.llm.packing import pack_by_length
from clickindex.llm.quality import keep_good_documents
from clickindex.llm.shingle_join import keep_one_of_each
from clickindex.llm.storage import free_shuffles
from clickindex.llm.words import word_count
from clickindex.session import fresh_work_dir
from clickindex.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def fresh_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones."""
    return remove_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    free_shuffles(spark)
    return keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources meet their target weights; some are taken twice."""
    free_shuffles(spark)
    return mix_sources(docs, word_count("text"))


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign documents to padded batches in the order of the mix, so copies of one document stay apart."""
    packed = pack_by_length(docs, word_count("text"), order=F.monotonically_increasing_id())
    return packed.select("row.doc_id", "row.text", F.col("length").alias("n_words"), "padded_length", "batch_id", "place")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    folder = fresh_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
