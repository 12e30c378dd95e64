"""Find documents whose sets of word shingles overlap, by prefixes under several token orders.

Two sets with a Jaccard similarity of at least 3/4 share a shingle among the
first quarter of each, under any common order of all shingles. An index of these
prefixes proposes candidates; orders that put frequent shingles last keep it
sparse. A candidate pair must share a prefix shingle under every order of
``ORDERS``, and only then are its full sets compared.

Equal sets count once, and very similar groups are not expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickindex.llm.row_numbers import number_rows
from clickindex.llm.set_links import POSTING_TYPE, link_sets, parity_bitmap, postings, set_id, shared_groups, shared_postings
from clickindex.llm.words import mix, shingles, small_batches, text_slices, word_hashes
from clickindex.session import fresh_work_dir, send_little_text
from clickindex.sources.tables import read_table

WIDTH = 5
#: Seeds of the orders of equally frequent shingles. The first one makes the index.
ORDERS = (0, 1, 2)
#: Share of all documents from which on a shingle is put last, by its frequency. Any order gives right results.
FREQUENT = 3e-4


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, bounds = word_hashes(texts, lower=True)
    found, ends = shingles(words, bounds, WIDTH)
    out = []
    for i in range(len(ends) - 1):
        part = np.sort(found[ends[i] : ends[i + 1]])
        out.append(part[np.concatenate([[True], part[1:] != part[:-1]])] if len(part) else part)
    return out


def prefix(hashes: np.ndarray, frequent: np.ndarray, order: int = 0) -> np.ndarray:
    """The first ``n - ceil(3 n / 4) + 1`` hashes of a set under one order.

    ``frequent`` holds frequent hashes from the rarest on, as sorted hashes and
    their ranks. All others come before them, by a hash of their own.
    """
    length = len(hashes) - (3 * len(hashes) + 3) // 4 + 1
    known, ranks = frequent
    rank = np.zeros(len(hashes), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        rank = np.where(known[at] == hashes, ranks[at], 0)
    place = mix(hashes + np.uint64(order)) if order else hashes
    return hashes[np.lexsort((place, rank))[:length]]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each shingle that several documents of a batch hold."""
    for batch in batches:
        texts = batch.column(2)
        sets = [s for at, to in text_slices(texts) for s in _sets(texts.slice(at, to - at))]
        full = [len(s) > 0 for s in sets]
        n, filled = len(sets), pa.array(full)
        docs = {
            "row_id": batch.column(0),
            "doc_id": batch.column(1),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
            "bitmap": pa.array([parity_bitmap(s) if len(s) else None for s in sets], pa.binary()),
            "shingle": pa.nulls(n, pa.int64()),
            "holders": pa.nulls(n, pa.int64()),
        }
        yield pa.RecordBatch.from_pydict(docs)
        if any(full):
            found, holders = np.unique(np.concatenate(sets), return_counts=True)
            often = holders >= max(2, FREQUENT * n)
            m = int(often.sum())
            yield pa.RecordBatch.from_pydict(
                {
                    "row_id": pa.nulls(m, pa.int64()), "doc_id": pa.nulls(m, pa.int64()), "n_shingles": pa.nulls(m, pa.int64()), "node": pa.nulls(m, pa.int64()),
                    "bitmap": pa.nulls(m, pa.binary()), "shingle": pa.array(found[often].view(np.int64)), "holders": pa.array(holders[often]),
                }
            )


def _index(frequent: tuple[np.ndarray, np.ndarray]):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prefix shingles with the sets that hold them."""
        for batch in small_batches(batches):
            sets = {set_id(s): s for s in _sets(batch.column(0)) if len(s)}
            if sets:
                firsts = [prefix(s, frequent) for s in sets.values()]
                nodes = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(f) for f in firsts])
                yield postings(np.concatenate(firsts), nodes)

    return index


def _node_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = [s for s in _sets(batch.column(0)) if len(s)]
        yield pa.RecordBatch.from_pydict(
            {"node": pa.array([set_id(s) for s in sets], pa.int64()), "members": pa.array([s.tobytes() for s in sets], pa.binary())}
        )


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    A document without words is linked with nothing and is its own component.
    Rows with a null id take part; a component of such rows only has a null id.
    """
    source = docs.select(F.lit(None).cast("bigint").alias("row_id"), F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    placed = _placed_documents(source)
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def _placed_documents(source: DataFrame) -> DataFrame:
    """``row_id``, ``doc_id``, ``n_shingles`` and ``root`` of each row of ``row_id, doc_id, text``.

    Similar documents have the same root; those without words have none.
    """
    spark = source.sparkSession
    send_little_text(spark)
    folder = fresh_work_dir(spark, "shingle-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = stored(
        source.mapInArrow(
            _describe, "row_id bigint, doc_id bigint, n_shingles bigint, node bigint, bitmap binary, shingle bigint, holders bigint"
        ),
        "described",
    )
    members = described.where("shingle is null").select("row_id", "doc_id", "n_shingles", "node", "bitmap")
    nodes = stored(
        members.where("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bitmap").alias("bitmap")
        ),
        "nodes",
    )
    # At most twice the mean set size over FREQUENT shingles can be this frequent, whatever the number of documents.
    least = max(8.0, FREQUENT * nodes.count() / 2)
    often = described.where("shingle is not null").groupBy("shingle").agg(F.sum("holders").alias("holders"))
    often = often.where(F.col("holders") >= least).orderBy("holders", "shingle").toPandas()
    known = often["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    frequent = known[order], order + 1

    shared = stored(shared_postings(source.select("text").mapInArrow(_index(frequent), POSTING_TYPE)), "shared")

    def sets_of(asked: DataFrame) -> DataFrame:
        wanted = nodes.join(asked, "node").select("doc_id").distinct()
        texts = source.join(wanted, source["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi").select("text")
        return texts.mapInArrow(_node_sets, "node bigint, members binary").dropDuplicates(["node"])

    def passes(x: np.ndarray, y: np.ndarray) -> bool:
        return all(np.isin(prefix(x, frequent, order), prefix(y, frequent, order)).any() for order in ORDERS[1:])

    def unpack(members: pa.Array) -> list[np.ndarray]:
        return [np.frombuffer(m, np.uint64) for m in members.to_pylist()]

    roots = link_sets(stored(shared_groups(shared), "groups"), nodes, sets_of, unpack, passes)
    placed = members.select("row_id", "doc_id", "n_shingles", "node").join(roots, "node", "left")
    return placed.select("row_id", "doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest id, null ids last.

    Of several rows with that id the first one stays. Documents without words all stay.
    """
    numbered = number_rows(docs)
    placed = _placed_documents(numbered.select("row_id", F.col("row.doc_id").cast("bigint").alias("doc_id"), "row.text"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    first = placed.where("root is not null").groupBy("root").agg(F.min(place).alias("first")).select("first.row_id")
    kept = first.union(placed.where("root is null").select("row_id"))
    return numbered.join(kept, "row_id", "left_semi").select("row.*")


def similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles and component of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
