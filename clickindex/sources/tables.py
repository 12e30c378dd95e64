"""Readers for the Parquet tables the jobs start from.

``impression_log`` and ``click_log`` hold raw log lines as a collector
delivered them (``seq, log_file, ingested_at, line``); ``corpus_files`` and
``corpus_changes`` hold a text collection and its later edits. Only the
columns a job selects are read, since Parquet scans prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IMPRESSION_LOG = "impression_log"
CLICK_LOG = "click_log"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, by name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tag_log(df: DataFrame, log: str) -> DataFrame:
    """Raw log rows with the name of their log as a ``log`` column."""
    return df.select(F.lit(log).alias("log"), "seq", "log_file", "ingested_at", "line")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer partitions than cores.

    A small Parquet file with a single row group is read by one task, and any
    per-row work on it would then run on one core. Large inputs already have
    more scan partitions than cores and are left as they are, so this never
    adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_ad_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw logs as one input: ``log, seq, log_file, ingested_at, line``.

    Either log may hold either kind of event, so they are read as one
    ``UNION ALL``; ``log`` keeps the two ``seq`` spaces apart.
    """
    return spread(tag_log(read_table(spark, tables_dir, IMPRESSION_LOG), IMPRESSION_LOG)).unionByName(
        spread(tag_log(read_table(spark, tables_dir, CLICK_LOG), CLICK_LOG))
    )


def read_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file listing: ``path, modified_at, content``."""
    return read_table(spark, tables_dir, "corpus_files")


def read_corpus_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later edits to the listing: ``change_id, path, changed_at, op, content``."""
    return read_table(spark, tables_dir, "corpus_changes")
