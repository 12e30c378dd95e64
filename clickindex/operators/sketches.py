"""Bounded-memory summaries: frequent tokens and distinct counts.

Frequent tokens use the Misra-Gries summary with ``k`` counters, which is
mergeable: each task summarises its own tokens in one pass with at most ``k``
counters (plus one Arrow batch), the per-task summaries are summed by token,
and the sum is reduced once more to ``k`` counters. Every reported count is at
most the true count and at least the true count minus N / (k + 1), where N is
the number of tokens seen.
"""

from __future__ import annotations

import sys

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickindex.session import checkpoint_root

# Functions of this module run inside Spark tasks; ship them by value so an
# executor does not need this package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Counters per summary: the undercount is at most N / (k + 1) = 0.0001 N.
FREQUENT_COUNTERS = 9_999


def _reduce(tokens: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep the k largest counters, each lowered by the (k+1)-th largest."""
    if len(counts) <= k:
        return tokens, counts
    cut = np.partition(counts, len(counts) - k - 1)[len(counts) - k - 1]
    keep = counts > cut
    return tokens[keep], counts[keep] - cut


def _summarise(batches, k: int):
    """Misra-Gries summary of the ``token`` column of one task, plus its token count."""
    keys = np.array([], dtype=object)
    counts = np.array([], dtype=np.int64)
    seen = 0
    for batch in batches:
        col = batch.column("token")
        seen += len(col)
        vc = pc.value_counts(col)
        new_keys = vc.field("values").to_numpy(zero_copy_only=False)
        new_counts = vc.field("counts").to_numpy().astype(np.int64)
        merged_keys = np.concatenate([keys, new_keys])
        merged_counts = np.concatenate([counts, new_counts])
        table = pa.table({"t": pa.array(merged_keys, pa.string()), "c": merged_counts})
        grouped = table.group_by("t").aggregate([("c", "sum")])
        keys, counts = _reduce(
            grouped.column("t").to_numpy(zero_copy_only=False), grouped.column("c_sum").to_numpy(), k
        )
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(keys) + [None], pa.string()), pa.array(list(counts) + [seen], pa.int64())],
        names=["token", "count"],
    )


def frequent_tokens(tokens_df: DataFrame, min_share: float = 0.001, max_miss_share: float = 0.0005, k: int = FREQUENT_COUNTERS) -> DataFrame:
    """Tokens with count >= min_share * N, none below max_miss_share * N.

    Returns ``token, approx_occurrences``. With undercount at most
    N / (k + 1), the cut is placed halfway between the two shares.
    """
    checkpoint_root(tokens_df.sparkSession)
    summaries = tokens_df.select("token").mapInArrow(partial(_summarise, k=k), "token string, count bigint")
    # The summaries are small (at most k + 1 rows per task) and read three times.
    summaries = summaries.checkpoint(eager=True)
    total = summaries.where(F.col("token").isNull()).agg(F.sum("count")).first()[0] or 0
    merged = summaries.where(F.col("token").isNotNull()).groupBy("token").agg(F.sum("count").alias("c"))
    ranked = merged.orderBy(F.col("c").desc()).limit(k + 1)
    kth = ranked.agg(F.count(F.lit(1)).alias("n"), F.min("c").alias("m")).first()
    cut = kth["m"] if kth["n"] == k + 1 else 0
    threshold = (min_share + max_miss_share) / 2.0 * total
    return merged.select("token", (F.col("c") - F.lit(cut)).alias("approx_occurrences")).where(
        (F.col("approx_occurrences") > 0) & (F.col("approx_occurrences") >= F.lit(threshold))
    )
