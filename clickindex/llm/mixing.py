"""Mix sources to target weights with an exact splitting tree.

Each source's documents fall into blocks by a hash of their id. Whole blocks are
drawn in a permuted order until a source's target size is met, once more from
the start if the target exceeds the source. The drawn blocks are then dealt to
output shards by a tree: each node halves its shards and draws, from a
multivariate hypergeometric distribution, how many blocks of each source go to
the left half. Every shard so holds a random sample of the whole mix, the quotas
are met exactly, and no two shards share a block of one pass.

Only block totals reach the driver: at most ``BLOCKS`` for each source,
whatever the size of the corpus. The same input and seed give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickindex.llm.words import word_count
from clickindex.sources.tables import read_table

#: Blocks in which the documents of one source fall.
BLOCKS = 1024
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a multiple of all sources together.
TOTAL_SHARE = 1.5
#: Most times that a document is taken.
MAX_PASSES = 2
#: Words of one output shard, some 100 MB of text.
SHARD_SIZE = 1 << 24


def share_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MAX_PASSES
) -> list[float]:
    """Split ``total`` by weight so that no source gets over ``most`` times its size.

    What a full source cannot take is shared again among the others.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, w in enumerate(weights) if w > 0]
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def draw_blocks(sizes: np.ndarray, target: float, rng: np.random.Generator) -> tuple[int, np.ndarray]:
    """Full passes over a source, and which blocks one more pass takes so that the sum comes near ``target``.

    Blocks are tried in a permuted order and taken while they fit.
    """
    total = int(sizes.sum())
    passes = min(MAX_PASSES, int(target // total)) if total else 1
    left = target - passes * total
    taken = np.zeros(len(sizes), bool)
    if passes == MAX_PASSES or not total:
        return passes, taken
    order = rng.permutation(len(sizes))
    for i in order:
        if sizes[i] <= left:
            taken[i] = True
            left -= sizes[i]
    rest = order[~taken[order]]
    if len(rest):  # one block too many may be nearer than one too few
        small = rest[np.argmin(sizes[rest])]
        taken[small] = sizes[small] - left < left
    return passes, taken


def deal_to_shards(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) that each shard (rows) gets, by a hypergeometric splitting tree."""
    if shards == 1:
        return quotas[None, :]
    left_shards = shards // 2
    places = int(quotas.sum()) * left_shards // shards
    left = rng.multivariate_hypergeometric(quotas, places, method="marginals")
    return np.concatenate([deal_to_shards(left, left_shards, rng), deal_to_shards(quotas - left, shards - left_shards, rng)])


def plan_blocks(blocks: pd.DataFrame, weights: Sequence[float], total_share: float, shards: int, seed: int) -> pd.DataFrame:
    """Which shards take each block.

    ``blocks`` holds ``source, block, size``; the result adds the source's
    ``source_size`` and ``target`` and the list ``shards``, with one entry for
    each time that the block is taken.
    """
    if blocks.empty:
        return blocks.assign(source_size=0, target=0.0, shards=None)
    rng = np.random.default_rng(seed)
    # Text order of UTF-8 and of code points agree; the null source comes last.
    names = sorted(blocks["source"].dropna().unique()) + [None] * int(blocks["source"].isna().any())
    groups = [
        blocks[blocks["source"].isna() if name is None else blocks["source"] == name].sort_values("block") for name in names
    ]
    sizes = [int(g["size"].sum()) for g in groups]
    weight = [weights[i % len(weights)] for i in range(len(names))]
    targets = share_targets(sizes, weight, total_share * sum(sizes))
    drawn = [draw_blocks(g["size"].to_numpy(), t, rng) for g, t in zip(groups, targets)]
    quotas = np.array([passes * len(taken) + taken.sum() for passes, taken in drawn], np.int64)
    dealt = deal_to_shards(quotas, shards, rng)
    planned = []
    for i, (group, (passes, taken)) in enumerate(zip(groups, drawn)):
        # One permuted sequence of all drawn blocks of the source, cut at the shards' quotas.
        sequence = np.concatenate([*[rng.permutation(len(group)) for _ in range(passes)], rng.permutation(np.flatnonzero(taken))])
        shard_of = np.repeat(np.arange(shards), dealt[:, i])
        chosen: list[list[int]] = [[] for _ in range(len(group))]
        for block, shard in zip(sequence.astype(int), shard_of):
            chosen[block].append(int(shard))
        planned.append(group.assign(source_size=sizes[i], target=targets[i], shards=chosen))
    return pd.concat(planned)


def plan_mixture(
    docs: DataFrame,
    size: Column,
    source_col: str = "source",
    id_col: str = "doc_id",
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    shards: int | None = None,
    seed: int = 11,
) -> DataFrame:
    """Each row as ``row``, with ``size``, ``source_size``, ``target`` and the ``shards`` that take it.

    ``shards`` has one entry for each time that the row is taken, at most
    ``MAX_PASSES``. Rows of a null source form a source of their own; null ids
    share a block; repeated rows are taken alike. Without a number of ``shards``,
    each gets about ``SHARD_SIZE``.
    """
    return _plan(docs, size, source_col, id_col, weights, total_share, shards, seed)[0]


def _plan(
    docs: DataFrame, size: Column, source_col: str, id_col: str, weights: Sequence[float], total_share: float, shards: int | None, seed: int
) -> tuple[DataFrame, int]:
    """``plan_mixture`` and the number of shards."""
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS)).cast("int")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), block.alias("block"), size.alias("size"))
    totals = rows.groupBy("source", "block").agg(F.sum("size").alias("size")).toPandas()
    shards = shards or max(1, round(total_share * float(totals["size"].sum()) / SHARD_SIZE))
    plan = plan_blocks(totals, weights, total_share, shards, seed)
    planned = docs.sparkSession.createDataFrame(
        list(plan[["source", "block", "source_size", "target", "shards"]].itertuples(index=False, name=None)),
        f"plan_source {docs.schema[source_col].dataType.simpleString()}, plan_block int, source_size bigint, target double, shards array<int>",
    )
    same = F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("block") == F.col("plan_block"))
    return rows.join(planned, same).select("row", "size", "source_size", "target", "shards"), shards


def mix_sources(
    docs: DataFrame,
    size: Column,
    source_col: str = "source",
    id_col: str = "doc_id",
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    shards: int | None = None,
    seed: int = 11,
) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as taken, one partition for each shard, shuffled inside it."""
    planned, shards = _plan(docs, size, source_col, id_col, weights, total_share, shards, seed)
    taken = planned.select("row", F.posexplode("shards").alias("pass", "shard"))
    key = F.xxhash64(F.lit(seed), "pass", F.to_json("row"))
    return taken.repartitionById(shards, "shard").sortWithinPartitions(key).select("row.*")


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its size in words, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("n_words"))
    planned = plan_mixture(docs, F.col("n_words"))
    return planned.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )
