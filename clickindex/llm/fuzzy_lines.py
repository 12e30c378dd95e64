"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Every line is cut into character shingles. A MinHash signature, one minimum for
each of ``BANDS * ROWS`` bins of the shingles' hashes, is read in bands; lines
that agree in a band are candidates. Their shingle sets are compared in full, and
lines with a Jaccard similarity of at least 3/4 are joined into components. Of each
component only the first line stays, by document id, row and line number. Every row
is a document of its own, also if its id is null or repeated.

Lines shorter than one shingle only equal identical lines. Lines without a word
are never removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickindex.llm.row_numbers import number_rows
from clickindex.llm.set_links import POSTING_TYPE, link_sets, parity_bitmap, postings, shared_groups, shared_postings
from clickindex.llm.words import mix, small_batches
from clickindex.session import fresh_work_dir, send_little_text
from clickindex.sources.tables import read_table

#: Characters of a shingle.
WIDTH = 8
#: A pair with a similarity of 0.75 shares a band with a probability of 0.98, one of 0.85 with 0.999.
BANDS, ROWS = 10, 4
#: Characters whose shingles are hashed at once.
PIECE_CHARS = 1 << 20
#: Most line ids that are sent to every task; more of them are joined by a shuffle.
MOST_SENT = 1_000_000

_BLANKS = " \t\n\r\x0b\x0c"


def _lines(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Lines with a word, the row of each, and its number in the text."""
    lines, rows, numbers = [], [], []
    for row, text in enumerate(texts.to_pylist()):
        for number, line in enumerate(text.split("\n") if text else ()):
            if line.strip(_BLANKS):
                lines.append(line)
                rows.append(row)
                numbers.append(number)
    return lines, np.array(rows, np.int64), np.array(numbers, np.int64)


def line_ids(lines: list[str]) -> np.ndarray:
    """One id for equal lines."""
    return pd.util.hash_array(np.array(lines, object), categorize=False).view(np.int64)


def _grams(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all lines, and the line of each; short lines are one shingle."""
    padded = [line if len(line) >= WIDTH else line.ljust(WIDTH, "\0") for line in lines]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    codes *= np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    for reach, factor in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB), (4, 0xD6E8FEB86659FD93)):
        codes = codes[:-reach] * np.uint64(factor) + codes[reach:]
    inside = np.ones(int(sizes.sum()), bool)
    ends = np.cumsum(sizes)
    for k in range(1, WIDTH):  # shingles that would reach into the next line
        inside[ends - k] = False
    return mix(codes[inside[: len(codes)]]), np.repeat(np.arange(len(lines)), sizes - WIDTH + 1)


def signatures(lines: list[str]) -> np.ndarray:
    """The least hash in each bin of each line; an empty bin takes the value of the next full one."""
    grams, owner = _grams(lines)
    bins = BANDS * ROWS
    out = np.full(len(lines) * bins, 0xFFFFFFFF, np.uint32)
    place = ((grams >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(out, owner * bins + place, (grams & np.uint64(0xFFFFFFFF)).astype(np.uint32))
    out = out.reshape(len(lines), bins).astype(np.uint64)
    full = out != 0xFFFFFFFF
    carried = out[:, 0].copy()
    for column in [*range(bins - 1, -1, -1), *range(bins - 1, -1, -1)]:
        carried = np.where(full[:, column], out[:, column], carried + np.uint64(1 << 32))
        out[:, column] = carried
    return out


def _band_keys(lines: list[str]) -> np.ndarray:
    values = signatures(lines).reshape(len(lines), BANDS, ROWS)
    factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((mix(values) * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        lines = list(dict.fromkeys(line for line in _lines(batch.column(0))[0] if len(line) >= WIDTH))
        if lines:
            pieces = np.cumsum([len(line) for line in lines]) // PIECE_CHARS
            cuts = np.searchsorted(pieces, np.arange(pieces[-1] + 2))
            keys = np.concatenate([_band_keys(lines[i:j]) for i, j in zip(cuts[:-1], cuts[1:]) if j > i])
            yield postings(keys.reshape(-1), np.repeat(line_ids(lines), BANDS))


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        lines = list(dict.fromkeys(_lines(batch.column(0))[0]))
        if lines:
            yield pa.RecordBatch.from_pydict({"node": pa.array(line_ids(lines)), "members": pa.array(lines, pa.string())})


def _line_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 2):
        lines, rows, numbers = _lines(batch.column(2))
        if lines:
            rows = pa.array(rows)
            yield pa.RecordBatch.from_pydict(
                {
                    "row_id": batch.column(0).take(rows), "doc_id": batch.column(1).take(rows),
                    "line": pa.array(numbers), "node": pa.array(line_ids(lines)),
                }
            )


def _line_sets(lines: pa.Array) -> list[np.ndarray]:
    lines = lines.to_pylist()
    if not lines:
        return []
    grams, owner = _grams(lines)
    return [np.unique(part) for part in np.split(grams, np.searchsorted(owner, np.arange(1, len(lines))))]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        sets = _line_sets(batch.column(1))
        yield pa.RecordBatch.from_pydict(
            {
                "node": batch.column(0),
                "members": batch.column(1),
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "bitmap": pa.array([parity_bitmap(s) for s in sets], pa.binary()),
            }
        )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the numbers (from 0) of the ``lines`` to remove, for each row that has any.

    Rows with the same id are documents of their own; null ids come first.
    """
    return _repeated_lines(number_rows(docs), id_col, text_col).select("doc_id", "lines")


def _repeated_lines(numbered: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row_id``, ``doc_id`` and ``lines`` for the rows of ``number_rows`` that have lines to remove."""
    spark = numbered.sparkSession
    send_little_text(spark)
    folder = fresh_work_dir(spark, "lines")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    row = F.col("row")
    source = numbered.select("row_id", row[id_col].cast("bigint").alias("doc_id"), row[text_col].alias("text"))
    shared = stored(shared_postings(source.select("text").mapInArrow(_index, POSTING_TYPE)), "shared")
    groups = stored(shared_groups(shared), "groups")
    active = stored(groups.select("node").distinct(), "active")
    if active.count() <= MOST_SENT:
        active = F.broadcast(active)
    texts = source.select("text").mapInArrow(_line_texts, "node bigint, members string").join(active, "node", "left_semi")
    described = texts.dropDuplicates(["node"]).mapInArrow(_describe, "node bigint, members string, size bigint, bitmap binary")
    nodes = stored(described, "nodes")
    roots = link_sets(groups, nodes, lambda asked: nodes.select("node", "members").join(asked, "node"), _line_sets)

    places = stored(source.mapInArrow(_line_places, "row_id bigint, doc_id bigint, line bigint, node bigint"), "places")
    same = F.coalesce("root", "node")
    place = F.struct("doc_id", "row_id", "line")
    placed = places.join(roots, "node", "left").select("row_id", "doc_id", "line", same.alias("root"))
    first = placed.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = placed.join(first, "root").where(~place.eqNullSafe(F.col("first")))
    return again.groupBy("row_id").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_set("line")).alias("lines"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines, with all their columns.

    A document whose every line with a word is a repetition holds nothing of
    its own and is left out. Null texts stay null.
    """
    numbered = number_rows(docs)
    rows = numbered.join(_repeated_lines(numbered).select("row_id", "lines"), "row_id", "left")
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("lines", i.cast("bigint")))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    rows = rows.withColumn("text", text).where("lines is null or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return rows.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how many lines repeat earlier ones, and their numbers from 0."""
    numbered = number_rows(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    rows = numbered.select("row_id", "row.doc_id").join(_repeated_lines(numbered).select("row_id", "lines"), "row_id", "left")
    return rows.select(
        "doc_id", F.coalesce(F.size(F.col("lines")), F.lit(0)).alias("n_removed"), F.array_join("lines", ",").alias("removed_lines")
    )
