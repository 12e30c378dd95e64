"""Repeated lines, identical files, near-duplicate files and topical clusters."""

from __future__ import annotations

import sys

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickindex.functions.text import TOKEN_PATTERN, utf8_length

# Functions of this module run inside Spark tasks; ship them by value so an
# executor does not need this package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts holding a token that occur at least twice: occurrences and distinct files.

    ``lines`` is ``path, line``. Most lines occur once, so the texts are not
    shuffled to find out: a first aggregate counts 64-bit hashes of the lines
    (eight bytes per distinct line and task), and only lines whose hash
    repeats go on to the exact count by text. Counting per (line, path) first
    keeps a boilerplate line that appears in many files spread over tasks.
    """
    with_token = lines.where(F.col("line").rlike(TOKEN_PATTERN)).select("path", "line", F.xxhash64("line").alias("_h"))
    repeated = with_token.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    candidates = with_token.join(repeated, "_h", "left_semi")
    per_file = candidates.groupBy("line", "path").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("files"))
        .where(F.col("occurrences") >= 2)
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """Non-empty files whose content equals another file's, with their group.

    Files are grouped on (SHA-256 of the content, byte length), so the shuffle
    moves 40 bytes per file instead of the content.
    """
    keyed = files.where(F.length("content") > 0).select(
        "path", F.sha2("content", 256).alias("_digest"), utf8_length("content").alias("bytes")
    )
    groups = keyed.groupBy("_digest", "bytes").agg(
        F.min("path").alias("group_path"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    return keyed.join(groups, ["_digest", "bytes"]).select("path", "group_path", "bytes", "copies")


# MinHash banding: 30 bands of 8 rows. A pair with Jaccard 0.9 shares a band
# with probability 1 - (1 - 0.9**8)**30 > 0.9999999; at 0.3 about 0.002.
MINHASH_BANDS = 30
MINHASH_ROWS = 8
_MERSENNE_31 = (1 << 31) - 1


def _minhash_coefficients(k: int, seed: int = 20240611) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.integers(1, _MERSENNE_31, size=k, dtype=np.int64), rng.integers(0, _MERSENNE_31, size=k, dtype=np.int64)


def _band_keys(batches, bands: int, rows: int):
    """(set_key, band, band_key) for each token-hash set, by MinHash banding."""
    k = bands * rows
    a, b = _minhash_coefficients(k)
    for batch in batches:
        keys = batch.column("set_key")
        hashes = batch.column("hashes")
        offsets = hashes.offsets.to_numpy()
        values = hashes.values.to_numpy(zero_copy_only=False).astype(np.int64) & _MERSENNE_31
        out_key, out_band, out_val = [], [], []
        for i in range(len(batch)):
            hs = values[offsets[i] : offsets[i + 1]]
            mins = np.full(k, _MERSENNE_31, dtype=np.int64)
            for lo in range(0, len(hs), 4096):
                part = hs[lo : lo + 4096]
                mins = np.minimum(mins, ((a[:, None] * part[None, :] + b[:, None]) % _MERSENNE_31).min(axis=1))
            acc = np.zeros(bands, dtype=np.uint64)
            grid = mins.reshape(bands, rows).astype(np.uint64)
            for j in range(rows):
                acc = acc * np.uint64(1000003) + grid[:, j]
            out_key.append(np.repeat(i, bands))
            out_band.append(np.arange(bands, dtype=np.int32))
            out_val.append(acc.view(np.int64))
        if not out_key:
            continue
        take = pa.array(np.concatenate(out_key), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [keys.take(take), pa.array(np.concatenate(out_band)), pa.array(np.concatenate(out_val))],
            names=["set_key", "band", "band_key"],
        )


def near_duplicate_files(
    file_token_sets: DataFrame, min_jaccard: float = 0.7, bands: int = MINHASH_BANDS, rows: int = MINHASH_ROWS
) -> DataFrame:
    """Pairs of files (path_a < path_b) whose token sets have Jaccard >= ``min_jaccard``.

    ``file_token_sets`` is ``path, token`` with one row per distinct token of
    a file. Files with the same token set are collapsed first, so identical
    files never crowd an LSH bucket; they pair up with Jaccard 1. Distinct
    sets are banded with MinHash, pairs sharing a band are candidates, and
    every candidate's Jaccard is computed exactly from the token sets.
    """
    hashed = file_token_sets.select("path", "token", F.xxhash64("token").alias("h"))
    sets = hashed.groupBy("path").agg(
        F.array_sort(F.collect_list("token")).alias("toks"), F.collect_list("h").alias("hashes")
    )
    sets = sets.withColumn("set_key", F.sha2(F.to_json("toks"), 256))
    members = sets.select("path", "set_key")
    distinct_sets = sets.dropDuplicates(["set_key"]).select("set_key", "toks", "hashes")

    band_schema = "set_key string, band int, band_key bigint"
    banded = distinct_sets.select("set_key", "hashes").mapInArrow(
        partial(_band_keys, bands=bands, rows=rows), band_schema
    )
    left, right = banded.alias("l"), banded.alias("r")
    candidates = (
        left.join(right, ["band", "band_key"])
        .where(F.col("l.set_key") < F.col("r.set_key"))
        .select(F.col("l.set_key").alias("ka"), F.col("r.set_key").alias("kb"))
        .distinct()
    )
    toks = distinct_sets.select("set_key", "toks")
    scored = (
        candidates.join(toks.withColumnRenamed("set_key", "ka").withColumnRenamed("toks", "ta"), "ka")
        .join(toks.withColumnRenamed("set_key", "kb").withColumnRenamed("toks", "tb"), "kb")
        .select(
            "ka",
            "kb",
            (F.size(F.array_intersect("ta", "tb")) / F.size(F.array_union("ta", "tb"))).alias("jaccard"),
        )
        .where(F.col("jaccard") >= min_jaccard)
    )
    ma = members.withColumnRenamed("path", "pa").withColumnRenamed("set_key", "ka")
    mb = members.withColumnRenamed("path", "pb").withColumnRenamed("set_key", "kb")
    across = scored.join(ma, "ka").join(mb, "kb").select("pa", "pb", "jaccard")
    within = (
        ma.join(mb, F.col("ka") == F.col("kb"))
        .where(F.col("pa") < F.col("pb"))
        .select("pa", "pb", F.lit(1.0).alias("jaccard"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"), "jaccard"
    )
