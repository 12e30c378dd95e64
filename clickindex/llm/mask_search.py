"""Find the best documents for each item of a query set, by groups with the same matched terms.

A term is a run of letters and digits (any character beyond ASCII counts as one),
with A-Z in lower case. Terms weigh more the fewer documents hold them, and count
less in long documents. All but the weights is in whole numbers, so results are
the same everywhere.

For each item, a bitmap per term tells which documents of a batch hold it. Read
across its terms, the bitmaps give every document a mask, and documents with the same
mask form a group. No document of a group can score more than the greatest
contributions of its terms together. Groups are scored from the greatest such bound
on, until the best documents found so far beat all that is left.

The query set goes to the tasks in blocks of bounded size, and each block is held
against all documents. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickindex.llm.words import text_slices, word_hashes
from clickindex.session import fresh_work_dir, send_little_text
from clickindex.sources.tables import read_table

BEST = 10
#: About how many distinct terms of items are sent to every task at once.
BLOCK_TERMS = 1 << 20
#: Documents that are scored at first; each further step scores twice as many.
FIRST_STEP = 64

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each term of a batch, and the terms before each row."""
    return word_hashes(texts, lower=True, gaps=~_LETTERS)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, bounds = term_hashes(batch.column(1))
        lists = [np.unique(part).view(np.int64) for part in np.split(terms, bounds[1:-1])] if len(batch) else []
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int64()))], names=["item_id", "terms"])


def _find_terms(known: np.ndarray):
    """``known`` holds the sorted hashes of the wanted terms."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document its terms in all and the wanted ones; and for each batch, without ``n_terms``, their holders."""
        for batch in batches:
            texts, holders = batch.column(1), np.zeros(len(known), np.int64)
            for at, to in text_slices(texts):
                terms, bounds = term_hashes(texts.slice(at, to - at))
                row = np.repeat(np.arange(to - at), np.diff(bounds))
                place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                wanted = known[place] == terms
                pairs, counts = np.unique(row[wanted] * len(known) + place[wanted], return_counts=True)
                row, term = np.divmod(pairs, len(known))
                holders += np.bincount(term, minlength=len(known))
                ends = pa.array(np.searchsorted(row, np.arange(to - at + 1)).astype(np.int32))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0).slice(at, to - at),
                        "n_terms": pa.array(np.diff(bounds)),
                        "terms": pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                        "counts": pa.ListArray.from_arrays(ends, pa.array(counts)),
                    }
                )
            held = np.flatnonzero(holders)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.nulls(1, pa.int64()),
                    "n_terms": pa.nulls(1, pa.int64()),
                    "terms": pa.array([held.astype(np.int32)], pa.list_(pa.int32())),
                    "counts": pa.array([holders[held]], pa.list_(pa.int64())),
                }
            )

    return find


class _Batch:
    """Contributions of the wanted terms to the documents of a batch, by term."""

    def __init__(self, row: np.ndarray, term: np.ndarray, share: np.ndarray, n_rows: int, n_terms: int):
        order = np.argsort(term, kind="stable")
        self.row, self.share, self.n_rows = row[order], share[order], n_rows
        self.bounds = np.searchsorted(term[order], np.arange(n_terms + 1))

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows that hold any of the terms, the distinct masks as a table of flags, and the mask of each row."""
        bitmaps = np.zeros((len(terms), -(-self.n_rows // 8)), np.uint8)
        for i, term in enumerate(terms):
            held = np.zeros(self.n_rows, bool)
            held[self.row[self.bounds[term] : self.bounds[term + 1]]] = True
            bitmaps[i] = np.packbits(held)
        rows = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bitmaps, axis=0), count=self.n_rows))
        flags = np.unpackbits(bitmaps, axis=1, count=self.n_rows)[:, rows].T
        packed = np.packbits(flags, axis=1)
        keys = np.zeros((len(rows), -(-packed.shape[1] // 8) * 8), np.uint8)
        keys[:, : packed.shape[1]] = packed
        words = keys.view(np.uint64)
        order = np.lexsort(words.T)
        new = np.ones(len(rows), bool)
        new[1:] = (words[order][1:] != words[order][:-1]).any(axis=1)
        mask_of = np.empty(len(rows), np.int64)
        mask_of[order] = np.cumsum(new) - 1
        return rows, flags[order[new]], mask_of

    def most(self, terms: np.ndarray) -> np.ndarray:
        """The greatest contribution of each term."""
        return np.array([self.share[self.bounds[t] : self.bounds[t + 1]].max(initial=0) for t in terms], np.float64)

    def scores(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The exact scores of some rows, in ascending order of rows."""
        out = np.zeros(len(rows), np.int64)
        for term in terms:
            held = self.row[self.bounds[term] : self.bounds[term + 1]]
            at = np.minimum(np.searchsorted(held, rows), max(0, len(held) - 1))
            if len(held):
                out += np.where(held[at] == rows, self.share[self.bounds[term] : self.bounds[term + 1]][at], 0)
        return out


def best_rows(batch: _Batch, terms: np.ndarray, best: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the ``best`` ones with a score of at least ``floor``, and their scores."""
    rows, masks, mask_of = batch.masks(terms)
    # Sums stay far below 2**53, so they are exact.
    bounds = masks @ batch.most(terms)
    ranked = np.argsort(-bounds, kind="stable")
    by_mask = np.argsort(mask_of, kind="stable")
    cuts = np.searchsorted(mask_of[by_mask], np.arange(len(masks) + 1))
    sizes = np.diff(cuts)[ranked]
    reach = np.cumsum(sizes)
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, step = 0, FIRST_STEP
    while at < len(ranked) and bounds[ranked[at]] >= floor:
        to = max(at + 1, int(np.searchsorted(reach, (reach[at - 1] if at else 0) + step)))
        group = np.sort(rows[np.concatenate([by_mask[cuts[m] : cuts[m + 1]] for m in ranked[at:to]])])
        found, scores = np.append(found, group), np.append(scores, batch.scores(group, terms))
        if len(scores) >= best:
            floor = max(floor, int(np.partition(scores, len(scores) - best)[len(scores) - best]))
        at, step = to, 2 * step
    good = scores >= floor
    return found[good], scores[good]


def _rank(items: list[tuple], weights: np.ndarray, n_docs: int, all_terms: int, best: int):
    """``items`` holds for each one its number, id and terms as places in ``weights``."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of a partition for each item."""
        top: list[list[tuple]] = [[] for _ in items]
        for batch in batches:
            lists = batch.column(2)
            row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            term, count = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            length = 10 + 90 * batch.column(1).to_numpy() * n_docs // max(1, all_terms)
            share = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
            table = _Batch(row, term, share, len(batch), len(weights))
            ids = batch.column(0).to_pylist()
            for place, (_, _, terms) in enumerate(items):
                if len(terms):
                    known = top[place]
                    rows, scores = best_rows(table, terms, best, known[-1][0] if len(known) == best else 1)
                    merged = known + [(score, ids[r]) for r, score in zip(rows.tolist(), scores.tolist())]
                    top[place] = sorted(merged, key=lambda s: (-s[0], s[1] is None, s[1]))[:best]
        out = [(number, item_id, doc_id, score) for (number, item_id, _), found in zip(items, top) for score, doc_id in found]
        columns = list(zip(*out)) or [[], [], [], []]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["item", "item_id", "doc_id", "score"])

    return rank


def best_documents(
    docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``best`` documents of each item with a score above 0.

    ``items`` holds the texts in a column ``text`` too. Equal scores go by ascending
    id, null ids last. Null and empty texts have no terms: such items have no
    rows. Repeated rows of either table count each on their own.
    """
    spark = docs.sparkSession
    send_little_text(spark)
    folder = fresh_work_dir(spark, "mask-search")
    picked = items.select(F.col(item_col).cast("bigint"), F.col("text").cast("string"))
    picked.mapInArrow(_item_terms, "item_id bigint, terms array<bigint>").write.parquet(f"{folder}/items")
    queries = spark.read.parquet(f"{folder}/items")
    blocks = max(1, -(-(queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS))
    source = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block).collect()
        found.append(_best_of_block(source, rows, best, f"{folder}/{block}"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _best_of_block(source: DataFrame, rows: list, best: int, folder: str) -> DataFrame:
    spark = source.sparkSession
    known = np.unique(np.concatenate([np.zeros(1, np.int64), *[np.array(r.terms, np.int64) for r in rows]]).view(np.uint64))
    kind = "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>"
    source.mapInArrow(_find_terms(known), kind).write.parquet(folder)
    table = spark.read.parquet(folder)
    n_docs, all_terms = table.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = table.where("n_terms is null").select(F.inline(F.arrays_zip("terms", "counts")))
    held = held.groupBy("terms").agg(F.sum("counts").alias("n")).toPandas()
    weights = np.zeros(len(known), np.int64)
    for term, n in zip(held["terms"], held["n"]):
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1)))
    items = [(i, r.item_id, np.searchsorted(known, np.array(r.terms, np.int64).view(np.uint64))) for i, r in enumerate(rows)]
    matched = table.where("n_terms > 0 and size(terms) > 0")
    top = matched.mapInArrow(_rank(items, weights, n_docs, all_terms, best), "item bigint, item_id bigint, doc_id bigint, score bigint")
    return top.withColumn("block", F.lit(folder))


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
