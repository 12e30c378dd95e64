"""Batch documents of like length so that little padding is needed.

The histogram of all lengths decides bucket boundaries: dynamic programming
finds those that need the fewest padding tokens. Every sequence is padded to the
boundary of its bucket, so a bucket's batches hold a fixed number of sequences
that fills the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickindex.llm.words import word_count
from clickindex.sources.tables import read_table

BUCKETS = 32
TOKEN_BUDGET = 65_536
#: Lengths up to this many tokens are possible boundaries one by one; beyond, 1/256 to 1/512 apart.
FINE = 512
#: Documents that are numbered in one task.
GROUP_DOCS = 100_000


def grid_length(length: Column) -> Column:
    """A length rounded up to the next possible boundary.

    The number of possible boundaries so grows with the logarithm of the longest
    length, which bounds the histogram on the driver.
    """
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)) / F.lit(FINE))) + 1)
    return F.when(length <= FINE, length).otherwise(F.ceil(length / step) * step).cast("bigint")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The at most ``buckets`` boundaries that need the fewest padding tokens.

    ``lengths`` are distinct and ascending, ``counts`` the documents of each. The
    last boundary is the greatest length.
    """
    n = len(lengths)
    if n == 0:
        return []
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    # Padded tokens when one bucket holds the lengths of places i to j - 1 (the true tokens are the same for any choice).
    best, cuts = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        step, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        step[0] = 0.0
        for j in range(1, n + 1):
            cost = best[:j] + lengths[j - 1] * (before[j] - before[:j])
            cut[j] = int(np.argmin(cost))
            step[j] = cost[cut[j]]
        best = step
        cuts.append(cut)
    out, j = [], n
    for cut in reversed(cuts):
        if j == 0:
            break
        out.append(int(lengths[j - 1]))
        j = int(cut[j])
    return out[::-1]


def pack_by_length(
    docs: DataFrame,
    length: Column,
    id_col: str = "doc_id",
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    group_docs: int = GROUP_DOCS,
    seed: int = 13,
    order: Column | None = None,
) -> DataFrame:
    """Each row as ``row`` with ``length``, ``padded_length``, ``batch_id`` and ``place`` in its batch.

    A batch holds ``token_budget`` tokens with padding at most, or one longer
    document. Rows of length 0 or null take no part: their other columns are
    null. Large buckets are numbered in groups of about ``group_docs``
    documents, each of which may end in one batch that is not full. ``order``, a
    whole number that tells the rows apart, fills batches in this order; without
    it, equal ids may meet in one batch.
    """
    place = F.lit(0) if order is None else order
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), length.cast("bigint").alias("length"), place.cast("bigint").alias("order")
    )
    grid = F.when(F.col("length") > 0, grid_length(F.col("length")))
    histogram = rows.groupBy(grid.alias("length")).agg(F.count("*").alias("n")).where("length is not null").toPandas()
    histogram = histogram.sort_values("length")
    ends = best_boundaries(histogram["length"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64), buckets)
    inside = np.searchsorted(ends, histogram["length"].to_numpy(np.int64))
    sizes = np.bincount(inside, weights=histogram["n"].to_numpy(np.int64), minlength=len(ends)).astype(int)

    padded, groups = F.lit(None).cast("bigint"), F.lit(1)
    for end, size in reversed(list(zip(ends, sizes.tolist()))):
        padded = F.when(F.col("length") <= end, F.lit(end)).otherwise(padded)
        groups = F.when(F.col("padded_length") == end, F.lit(-(-size // group_docs))).otherwise(groups)
    rows = rows.withColumn("padded_length", F.when(F.col("length") > 0, padded))
    # Rows without a length are spread out, since they need no numbering.
    key = F.xxhash64(F.lit(seed), "id", "length", *([] if order is None else ["order"]))
    group = F.when(F.col("padded_length").isNull(), F.pmod(key, F.lit(1 << 20))).otherwise(F.pmod(key, groups))
    rows = rows.withColumn("part", group.cast("int"))
    number = F.row_number().over(Window.partitionBy("padded_length", "part").orderBy("order", key, "id")) - 1
    fit = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("padded_length"))).cast("int")
    batch = F.concat_ws("-", "padded_length", "part", F.floor(F.col("number") / fit))
    used = F.col("padded_length").isNotNull()
    return rows.withColumn("number", number).select(
        "row",
        "length",
        "padded_length",
        F.when(used, batch).alias("batch_id"),
        F.when(used, F.col("number") % fit).alias("place"),
    )


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch, place and padded length of every document; lengths are in words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", word_count("text").alias("n_words"))
    packed = pack_by_length(docs, F.col("n_words"))
    return packed.select("row.doc_id", "length", "padded_length", "batch_id", "place")
