"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickindex.session import fresh_work_dir


def union_find(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """The smallest member of each node's component, over edges that fit in memory."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = union_find(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        stars = [(x, top) for x, top in roots.items() if x != top]
        yield pa.RecordBatch.from_pydict(
            {"a": pa.array([x for x, _ in stars], pa.int64()), "b": pa.array([top for _, top in stars], pa.int64())}
        )


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge to another.

    ``edges`` holds two bigint columns. Batches are first contracted on their own;
    then each node hands its larger, and then its smaller, neighbours to the
    smallest one, until nothing changes. The number of steps grows with the
    logarithm of the graph. A node with very many edges is summed up before its
    shuffle, and every step is written to the shared work folder.
    """
    spark = edges.sparkSession
    folder = fresh_work_dir(spark, "components")

    def stored(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{step}")
        df = spark.read.parquet(f"{folder}/{step}")
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    first, second = edges.columns
    plain = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b")
    now, state = stored(plain.mapInArrow(_local_stars, "a bigint, b bigint").distinct(), 0)
    step, before = 0, None
    while state != before and state[0]:
        step, before = step + 1, state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now, state = stored(small.union(least).distinct(), step)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
