"""Ordered output: consecutive row numbers and top-k, without a single-task sort.

``row_number()`` over a window with no partition key moves every row into one
task. ``number_rows`` instead range-partitions and sorts the rows across the
cluster, numbers them inside each partition, and adds the row count of all
earlier partitions, taken from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickindex.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def sort_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Rows in key order: text in UTF-8 byte order, numbers numerically.

    A range-partitioned sort: every partition holds one key range, so the
    part files of a write follow the order.
    """
    return df.orderBy(*keys)


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based consecutive ``name`` column.

    ``order`` must be a total order (no ties) for the numbering to be
    deterministic. The sorted rows are stored once: a second sort for the
    counts could cut the ranges elsewhere. The table of row counts has one row
    per partition, so broadcasting it is bounded by the partition count.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part, local = F.shiftright("_rid", _LOCAL_BITS), F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + local + 1).cast("bigint")).drop("_rid", "_part", "_offset")


def top_rows(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order``, with their 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``n`` rows per partition.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
