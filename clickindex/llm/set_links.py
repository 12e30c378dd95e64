"""Link sets that overlap by at least three quarters, without comparing all pairs of a group.

Postings ``(key, node)`` propose candidates: only sets that share a key are
compared. Parity bitmaps give a lower bound of the difference between two sets,
which rules out most pairs of a group without their members. Of the others,
first a spanning forest is compared in full, and then every pair that is not yet
in one component. So no link between different components is lost among sets
that share a key, and what is compared in full grows with the sets and not with
the square of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickindex.llm.components import components
from clickindex.llm.words import mix
from clickindex.session import fresh_work_dir

#: Sets of one group that are compared in one task.
BLOCK = 2048
POSTING_TYPE = "key bigint, node bigint, salt int"


def set_id(hashes: np.ndarray) -> int:
    """One id for equal sets, as a signed 64-bit number."""
    return int((mix(hashes).sum(dtype=np.uint64) ^ np.uint64(len(hashes))).view(np.int64))


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Bit ``h mod size`` flipped for every hash; the size is a power of two, at least twice the set's."""
    size = max(64, 1 << int(2 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def postings(key: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
    """Rows of ``POSTING_TYPE`` for the distinct postings of a batch.

    What a batch already shows to be shared is spread by ``salt``, so that a
    key of very many sets is not gathered in one task; one row for each batch
    and key, with salt 0, tells the other batches of it.
    """
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    key, node = key[fresh], node[fresh]
    head = np.ones(len(key), bool)
    head[1:] = key[1:] != key[:-1]
    shared = ~head
    shared[:-1] |= ~head[1:]
    again = head & shared
    salt = np.where(shared, 1 + node % 61, 0)
    return pa.RecordBatch.from_pydict(
        {
            "key": pa.array(np.concatenate([key, key[again]]).view(np.int64)),
            "node": pa.array(np.concatenate([node, node[again]])),
            "salt": pa.array(np.concatenate([salt, np.zeros(again.sum(), np.int64)]).astype(np.int32)),
        }
    )


def shared_postings(rows: DataFrame) -> DataFrame:
    """``key`` and ``node`` of the postings whose key more than one batch, or several sets of one batch, hold."""
    seen = F.count("*").over(Window.partitionBy("key", "salt"))
    return rows.withColumn("n", seen).where("salt > 0 or n > 1").select("key", "node").distinct()


def _fold(bitmap: np.ndarray, size: int) -> np.ndarray:
    """A parity bitmap of fewer bits for the same set."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, size), axis=0)


def possible_pairs(sizes: np.ndarray, bitmaps: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of places whose sets may be similar enough, and a lower bound of their relative difference."""
    order = np.argsort(sizes, kind="stable")
    words = [np.frombuffer(bitmaps[i], np.uint64) for i in order]
    sizes = sizes[order]
    left, right, bound = [], [], []
    ends = np.searchsorted(sizes, sizes * 4 // 3, side="right")
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)  # a run, since sizes ascend
        matrix = np.array([_fold(w, length) for w in words[own[0] : ends[own[-1]]]])
        for i in own:
            others = matrix[i + 1 - own[0] : ends[i] - own[0]]
            if len(others):
                apart = np.bitwise_count(others ^ matrix[i - own[0]]).sum(axis=1, dtype=np.int64)
                both = sizes[i] + sizes[i + 1 : ends[i]]
                near = np.flatnonzero(7 * apart <= both)
                left.append(np.full(len(near), i))
                right.append(i + 1 + near)
                bound.append(apart[near] / both[near])
    if not left:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    return order[np.concatenate(left)], order[np.concatenate(right)], np.concatenate(bound)


def _propose(everything: bool):
    def pairs_of(node: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], root: np.ndarray) -> list[tuple[int, int]]:
        if (root == root[0]).all():
            return []
        a, b, bound = possible_pairs(sizes, bitmaps)
        apart = root[a] != root[b]
        a, b, bound = a[apart], b[apart], bound[apart]
        if not everything:  # a spanning forest of the likeliest pairs
            keep, parent = [], list(range(len(node)))

            def top(x: int) -> int:
                while parent[x] != x:
                    parent[x] = x = parent[parent[x]]
                return x

            for k in np.lexsort((node[b], node[a], bound)):
                x, y = top(a[k]), top(b[k])
                if x != y:
                    parent[x] = y
                    keep.append(k)
            a, b = a[keep], b[keep]
        return list(zip(np.minimum(node[a], node[b]).tolist(), np.maximum(node[a], node[b]).tolist()))

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Go through rows sorted by group and emit the pairs to compare; at most one group is held."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            key, block = rest["key"].to_numpy(), rest["block"].to_numpy()
            if key[0] == key[-1] and block[0] == block[-1]:
                continue
            last = int(np.flatnonzero((key != key[-1]) | (block != block[-1]))[-1]) + 1
            yield from compare(rest.slice(0, last))
            rest = rest.slice(last)
        if rest is not None:
            yield from compare(rest)

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, block = table["key"].to_numpy(), table["block"].to_numpy()
        node, sizes, root = (table[c].to_numpy() for c in ("node", "size", "root"))
        bitmaps = table["bitmap"].to_pylist()
        heads = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (block[1:] != block[:-1]), [True]]))
        found: set[tuple[int, int]] = set()
        for i, j in zip(heads[:-1], heads[1:]):
            if j - i > 1:
                found.update(pairs_of(node[i:j], sizes[i:j], bitmaps[i:j], root[i:j]))
        yield pa.RecordBatch.from_pydict(
            {"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())}
        )

    return propose


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether 100 times the intersection is at least 75 times the union of two sorted sets."""
    at = np.searchsorted(y, x)
    shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
    return 4 * shared >= 3 * (len(x) + len(y) - shared)


def _verify(unpack: Callable[[pa.Array], list[np.ndarray]], passes: Callable[[np.ndarray, np.ndarray], bool] | None):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(unpack(batch["set_a"]), unpack(batch["set_b"]))
            linked = [(passes is None or passes(x, y)) and similar(x, y) for x, y in sets]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return verify


def shared_groups(shared: DataFrame) -> DataFrame:
    """Postings of the keys that several sets share, as ``key, block, node``: sets of one block are to be compared.

    Keys with the same holders propose the same pairs, so one of them is enough.
    A large group is cut into parts, and every two parts meet in one block.
    """
    holders = shared.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"))
    groups = holders.where("n > 1").groupBy("n", "who").agg(F.min("key").alias("key"))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = shared.join(groups.select("key", "n"), "key").withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    block = F.least("part", "other") * F.lit(1 << 15) + F.greatest("part", "other")
    return rows.select("key", block.alias("block"), "node")


def link_sets(
    groups: DataFrame,
    nodes: DataFrame,
    sets_of: Callable[[DataFrame], DataFrame],
    unpack: Callable[[pa.Array], list[np.ndarray]],
    passes: Callable[[np.ndarray, np.ndarray], bool] | None = None,
) -> DataFrame:
    """``node`` and ``root`` of every set that is linked with another.

    ``groups`` holds stored ``shared_groups``; ``nodes`` holds ``node, size,
    bitmap``. ``sets_of`` returns ``node`` and ``members`` for the nodes asked
    for, ``unpack`` turns ``members`` into sorted sets, and ``passes`` is a
    further condition that every link meets and that is quicker to test.
    """
    spark = groups.sparkSession
    folder = fresh_work_dir(spark, "links")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links, roots = None, None
    for step, everything in enumerate((False, True)):
        state = nodes.select("node", "size", "bitmap", F.col("node").alias("root"))
        if roots is not None:
            state = state.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        full = groups.join(state, "node").repartition("key", "block").sortWithinPartitions("key", "block")
        pairs = stored(full.mapInArrow(_propose(everything), "a bigint, b bigint").distinct(), f"pairs-{step}")
        sets = stored(sets_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()), f"sets-{step}")
        first = sets.select(F.col("node").alias("a"), F.col("members").alias("set_a"))
        second = sets.select(F.col("node").alias("b"), F.col("members").alias("set_b"))
        compared = pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
        new = stored(compared.mapInArrow(_verify(unpack, passes), "a bigint, b bigint"), f"links-{step}")
        links = new if links is None else links.union(new)
        roots = components(links)
    return roots
