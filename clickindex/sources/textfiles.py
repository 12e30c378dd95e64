"""Text-file sources: lines, lines with their file, and whole files.

All readers list a file, a folder (recursively) or a glob, and skip names
starting with ``_`` or ``.`` as Hadoop's text input does. Lines end at LF,
CRLF or a lone CR; a leading byte-order mark is dropped by the line reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickindex.functions.text import is_readable_path


def _paths(paths: tuple[str, ...]) -> list[str]:
    if not paths:
        raise ValueError("give at least one input path")
    return list(paths)


def _each(read, paths: tuple[str, ...]) -> DataFrame:
    """Read every path on its own and stack the results, so a path given twice counts twice."""
    frames = [read(p) for p in _paths(paths)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def decoded_file_name(encoded: Column) -> Column:
    """The file name as stored: ``_metadata.file_name`` is URL-encoded."""
    return F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))


def _full_path(spark: SparkSession, path: str) -> str:
    """A path without scheme and host, from the root of its file system on."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = given.getFileSystem(spark._jsc.hadoopConfiguration())
    return given.makeQualified(system.getUri(), system.getWorkingDirectory()).toUri().getPath()


def _readable(df: DataFrame, root: str) -> DataFrame:
    """Drop files with a hidden name below the input path.

    Spark itself skips such names, but not those that hold a ``=``. Of a glob
    only the file names are tested, since its own folders are wanted.
    """
    path = F.regexp_replace(decoded_file_name(F.col("_metadata.file_path")), "^[A-Za-z0-9+.-]+:(//[^/]*)?", "")
    if any(c in root for c in "*?[{"):
        return df.where(is_readable_path(F.substring_index(path, "/", -1)))
    top = _full_path(df.sparkSession, root)
    return df.where((path == top) | is_readable_path(F.substr(path, F.lit(len(top) + 1))))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per line: ``line``. A path given twice is read twice."""
    return _each(lambda p: _readable(spark.read.text(p, recursiveFileLookup=True), p), paths).select(F.col("value").alias("line"))


def read_corpus(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per line with its file: ``path, file_name, line``."""
    def one(p: str) -> DataFrame:
        return _readable(spark.read.text(p, recursiveFileLookup=True), p).select(
            decoded_file_name(F.col("_metadata.file_path")).alias("path"),
            decoded_file_name(F.col("_metadata.file_name")).alias("file_name"),
            F.col("value").alias("line"),
        )

    return _each(one, paths)


def read_whole_files(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per file with its full text: ``path, content``.

    Each file is one row, so a file must fit in a single value (under 2 GB).
    """
    def one(p: str) -> DataFrame:
        return _readable(spark.read.text(p, wholetext=True, recursiveFileLookup=True), p).select(
            decoded_file_name(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("content")
        )

    return _each(one, paths)


def read_log_lines(spark: SparkSession, log: str, *paths: str) -> DataFrame:
    """Raw log lines of text files as ``log, line``; every physical line is kept."""
    return read_lines(spark, *paths).select(F.lit(log).alias("log"), "line")


# Endings of files that can only be read from the start.
PACKED = r"(?i)\.(gz|bz2|zst|snappy|lz4|deflate)$"


def read_lines_with_offset(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per line with the byte offset where it starts in its file: ``path, byte_offset, line``.

    Offsets count bytes (terminators and a leading byte-order mark included)
    and restart in every file. Large files are read in splits by several tasks;
    compressed ones are read whole.
    """
    return _each(lambda p: _split_lines(spark, p).unionByName(_packed_lines(spark, p)), paths)


def _packed_lines(spark: SparkSession, path: str) -> DataFrame:
    from clickindex.operators.corpus import file_lines

    packed = read_whole_files(spark, path).where(F.col("path").rlike(PACKED))
    return file_lines(packed).select("path", "byte_offset", "line")


def _split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain files. Splits are cut at LF, so each one's bytes add up; a CR may end further lines inside."""
    from clickindex.operators.corpus import file_lines, running_offsets

    rows = _readable(spark.read.text(path, lineSep="\n", recursiveFileLookup=True), path).select(
        decoded_file_name(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("value").alias("text"),
    )
    rows = rows.where(~F.col("path").rlike(PACKED))
    sizes = rows.groupBy("path", "split").agg(F.sum(F.octet_length("text") + 1).alias("size"), F.first("file_size").alias("file_size"))
    by_file = Window.partitionBy("path")
    earlier = by_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # The reader leaves out a byte-order mark, and a last line may have no LF.
    missing = F.col("file_size") - F.sum("size").over(by_file)
    starts = sizes.select(
        "path",
        "split",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.when(missing >= 2, 3).otherwise(0).alias("mark"),
    )
    placed = running_offsets(rows.select("path", "split", "text")).join(starts, ["path", "split"])
    place = F.col("before") + F.col("offset")
    placed = placed.select("path", F.when(place > 0, place + F.col("mark")).otherwise(0).alias("place"), "mark", "text")
    plain = placed.where(~F.contains("text", F.lit("\r"))).select("path", F.col("place").alias("byte_offset"), F.col("text").alias("line"))
    split = placed.where(F.contains("text", F.lit("\r"))).select("path", "place", "mark", F.concat("text", F.lit("\n")).alias("text"), F.lit(False).alias("marked"))
    inner = file_lines(split, ["path", "place", "mark"], text="text", bom="marked")
    after_mark = F.when((F.col("place") == 0) & (F.col("byte_offset") > 0), F.col("mark")).otherwise(0)
    return plain.unionByName(inner.select("path", (F.col("place") + F.col("byte_offset") + after_mark).alias("byte_offset"), "line"))
