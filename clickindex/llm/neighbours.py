"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Scaling all vectors by the greatest norm and adding one coordinate makes the
order by inner product equal to the order by Euclidean distance. Each of several
tables hashes a vector to a bucket by a few random projections of normal
(2-stable) numbers, cut into steps. A query visits its own bucket and those
around it in the order in which they are likely to hold near vectors, and all
candidates are ranked by their exact inner product.

Equal vectors are searched once. Buckets are cut into parts of bounded size, so
a crowded bucket is spread over many tasks. Vectors that are null, zero, or hold
a null or non-finite component take no part. Only vectors of the same length have an
inner product, so each length is searched on its own.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickindex.session import fresh_work_dir
from clickindex.sources.tables import read_table

#: Vectors of one bucket that are compared in one task.
PART_VECTORS = 8192
#: Steps to either side of a query's own step that may be visited.
REACH = 3
_CODE_BASE = 1 << 10


@dataclass(frozen=True)
class Hashing:
    """Random projections for vectors of ``size`` components, and how many buckets a query visits in each table."""

    size: int
    tables: int = 4
    projections: int = 2
    step: float = 1.0
    probes: int = 9
    seed: int = 17

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where vectors fall, in steps: one row for each, by table and projection."""
        rng = np.random.default_rng(self.seed)
        lines = rng.standard_normal((self.size + 1, self.tables * self.projections))
        shifts = rng.random(self.tables * self.projections)
        return (vectors @ lines / self.step + shifts).reshape(-1, self.tables, self.projections)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        return self._codes(np.floor(self.places(vectors)))

    def _codes(self, steps: np.ndarray) -> np.ndarray:
        return ((steps.astype(np.int64) + _CODE_BASE // 2) * _CODE_BASE ** np.arange(self.projections)).sum(axis=-1)

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """For each query and table, the buckets to visit, likeliest first."""
        places = self.places(queries)
        own = np.floor(places)
        inside = (places - own)[:, :, None, :]
        moves = np.array(list(itertools.product(range(-REACH, REACH + 1), repeat=self.projections)))
        # How far the middle of each bucket is: near vectors scatter normally around the query's place.
        away = ((moves + 0.5 - inside) ** 2).sum(axis=-1)
        order = np.argsort(away, axis=-1, kind="stable")[:, :, : self.probes]
        return self._codes(own[:, :, None, :] + moves[order])


def _unpack(column: pd.Series | pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(-1, size)


def pack_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` as the bytes of its doubles, and its squared ``norm``, of all usable rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.array(v.as_py(), np.float64) for v in batch.column(1)]
            keep = [i for i, v in enumerate(values) if np.isfinite(v).all() and v.any()]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column(0).take(pa.array(keep, pa.int64())),
                    "vector": pa.array([values[i].tobytes() for i in keep], pa.binary()),
                    "norm": pa.array([float(values[i] @ values[i]) for i in keep], pa.float64()),
                }
            )

    whole = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    picked = rows.where(whole).select(F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<double>"))
    return picked.mapInArrow(pack, "id bigint, vector binary, norm double")


def _rank_part(k: int, size: int):
    def rank(key: tuple, data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The best ``k`` vectors of a part for each query that visits it."""
        if data.empty or queries.empty:
            return pd.DataFrame({"query": [], "vector": [], "score": []})
        left, right = _unpack(queries["vector"], size), _unpack(data["vector"], size)
        out = []
        for at in range(0, len(left), 1024):
            scores = left[at : at + 1024] @ right.T
            best = np.argpartition(-scores, k - 1, axis=1)[:, :k] if scores.shape[1] > k else np.tile(np.arange(scores.shape[1]), (len(scores), 1))
            # Vectors as good as the last one count too, since smaller ids win ties.
            worst = np.take_along_axis(scores, best, 1).min(axis=1)
            query, found = np.nonzero(scores >= worst[:, None] - 1e-9)
            out.append(
                pd.DataFrame({"query": queries["key"].to_numpy()[at + query], "vector": data["key"].to_numpy()[found], "score": scores[query, found]})
            )
        return pd.concat(out)

    return rank


def nearest(
    rows: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", hashing: dict | None = None
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each row that ``is_query`` selects.

    Returns ``query_id, rank, vec_id, score``, ties to the smaller id. A row is
    never its own neighbour. A query that finds fewer than ``k`` rows in the
    buckets it visits is compared with all rows whose vectors are as long as its own.
    """
    spark = rows.sparkSession
    folder = fresh_work_dir(spark, "vectors")
    pack_vectors(rows, id_col, vector_col).write.parquet(f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed").withColumn("key", F.unhex(F.md5("vector")))
    width = F.octet_length("vector")
    lengths = packed.groupBy(width.alias("width")).agg(F.max("norm").alias("longest"), F.count("*").alias("total"))
    found = [
        _nearest_of_length(packed.where(width == group.width), group.width // 8, group.longest, group.total, is_query, k, hashing)
        for group in lengths.where("total > 1").orderBy("width").collect()
    ]
    if not found:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return functools.reduce(DataFrame.unionByName, found)


def _nearest_of_length(packed: DataFrame, size: int, longest: float, total: int, is_query, k: int, hashing: dict | None) -> DataFrame:
    """``nearest`` among ``total`` packed vectors of ``size`` components, with squared norms up to ``longest``."""
    spark = packed.sparkSession
    folder = fresh_work_dir(spark, "vectors")
    plan = Hashing(size, **(hashing or {}))

    # Of equal vectors only the k + 1 with the smallest ids can be among the k nearest of a query.
    by_id = Window.partitionBy("key").orderBy("id")
    first = packed.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    distinct = first.groupBy("key").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    asked = packed.where(is_query(F.col("id")))
    asked_vectors = asked.groupBy("key").agg(F.first("vector").alias("vector"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unpack(batch.column(1).to_pylist(), size) / np.sqrt(longest)
            rest = np.sqrt(np.maximum(0.0, 1.0 - (vectors**2).sum(axis=1)))
            yield from _bucket_rows(batch, plan.buckets(np.column_stack([vectors, rest]))[:, :, None])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unpack(batch.column(1).to_pylist(), size)
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            yield from _bucket_rows(batch, plan.visits(np.column_stack([vectors, np.zeros(len(vectors))])))

    kind = "key binary, vector binary, hash_table int, bucket bigint"
    placed = distinct.select("key", "vector").mapInArrow(place, kind)
    parts = placed.groupBy("hash_table", "bucket").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"))
    parts.write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    placed_columns = ["key", "vector", "hash_table", "bucket", "part"]
    data = placed.join(parts, ["hash_table", "bucket"]).withColumn("part", part).select(placed_columns)
    sizes = spark.read.parquet(f"{folder}/parts")

    def search(visits: DataFrame) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        spread = visits.join(sizes, ["hash_table", "bucket"]).withColumn("part", each).select(placed_columns)
        where = ["hash_table", "bucket", "part"]
        found = data.groupBy(*where).cogroup(spread.groupBy(*where)).applyInPandas(
            _rank_part(k + 1, size), "query binary, vector binary, score double"
        )
        return found.groupBy("query", "vector").agg(F.max("score").alias("score"))

    def best(found: DataFrame) -> DataFrame:
        """The k + 1 best ids for each query vector, as one bounded list."""
        ids = found.join(distinct.select(F.col("key").alias("vector"), "ids"), "vector").select("query", "score", F.explode("ids").alias("vec_id"))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        top = ids.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
        return top.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))

    best(search(asked_vectors.mapInArrow(visit, kind))).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    enough = found.where(F.size("found") >= min(k + 1, total))
    short = asked_vectors.join(enough, F.col("key") == F.col("query"), "left_anti")
    everywhere = parts.where("hash_table = 0").select("hash_table", "bucket")
    all_buckets = everywhere.agg(F.collect_list("bucket").alias("buckets"))
    rest = short.join(F.broadcast(all_buckets)).select("key", "vector", F.lit(0).alias("hash_table"), F.explode("buckets").alias("bucket"))
    results = enough.unionByName(best(search(rest)))
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("id")), 1, k)
    return (
        asked.select("id", F.col("key").alias("query"))
        .join(results, "query")
        .select(F.col("id").alias("query_id"), F.posexplode(others).alias("place", "near"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")
    )


def _bucket_rows(batch: pa.RecordBatch, buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each vector, table and bucket; ``buckets`` has these three axes."""
    n, tables, visits = buckets.shape
    for table in range(tables):
        rows = pa.array(np.repeat(np.arange(n), visits))
        yield pa.RecordBatch.from_pydict(
            {
                "key": batch.column(0).take(rows),
                "vector": batch.column(1).take(rows),
                "hash_table": pa.array(np.full(n * visits, table), pa.int32()),
                "bucket": pa.array(buckets[:, table].reshape(-1), pa.int64()),
            }
        )


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, tables_dir, "embeddings"), lambda vec_id: vec_id % 20 == 0)
