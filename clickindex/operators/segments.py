"""Posting lists in numbered segments of limited length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickindex.session import checkpoint_root

SEGMENT_SIZE = 1000
#: About how many counts one task places and gathers into segments.
ROWS_PER_TASK = 1 << 18


def posting_segments(counts: DataFrame, segment_size: int = SEGMENT_SIZE) -> DataFrame:
    """``token, segment_no, postings`` from ``token, file_name, occurrences``.

    A token's postings, one name for each occurrence in ascending order, are cut into
    segments of ``segment_size`` names. They are never gathered in one value: the
    counts are sorted over the cluster, so a very frequent token spans several
    partitions, and running sums inside and over partitions tell which segments
    each file's occurrences fall into.
    """
    if segment_size < 1:
        raise ValueError("a segment holds at least one name")
    checkpoint_root(counts.sparkSession)
    in_order = counts.select("token", "file_name", "occurrences").orderBy("token", "file_name")
    # Stored once, since a second sort could cut the ranges elsewhere.
    parts = in_order.withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    # Larger inputs get more tasks, not larger ones, since each task sorts its rows in memory.
    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, parts.count() // ROWS_PER_TASK)
    totals = parts.groupBy("token", "part").agg(F.sum("occurrences").alias("total"))

    def earlier(*group: str, order: str) -> Window:
        return Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    before = F.coalesce(F.sum("total").over(earlier("token", order="part")), F.lit(0))
    placed = parts.repartition(tasks, "token", "part").join(totals.select("token", "part", before.alias("before")), ["token", "part"])
    start = F.col("before") + F.coalesce(F.sum("occurrences").over(earlier("token", "part", order="file_name")), F.lit(0))
    placed = placed.select("token", "file_name", start.alias("start"), (start + F.col("occurrences")).alias("end"))
    size = F.lit(segment_size)
    first, last = F.floor(F.col("start") / size), F.floor((F.col("end") - 1) / size)
    pieces = placed.withColumn("segment", F.explode(F.sequence(first, last))).repartition(tasks, "token", "segment")
    inside = F.least(F.col("end"), (F.col("segment") + 1) * size) - F.greatest(F.col("start"), F.col("segment") * size)
    grouped = pieces.groupBy("token", "segment").agg(
        F.sort_array(F.collect_list(F.struct("file_name", inside.cast("int").alias("n")))).alias("held")
    )
    names = F.flatten(F.transform("held", lambda h: F.array_repeat(h["file_name"], h["n"])))
    return grouped.select("token", (F.col("segment") + 1).cast("bigint").alias("segment_no"), names.alias("postings"))
