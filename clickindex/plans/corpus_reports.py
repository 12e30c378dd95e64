"""Reports over a text collection stored as a ``corpus_files`` table.

Each public function takes a session and the folder holding
``corpus_files.parquet`` (``path, modified_at, content``) and returns a lazy
DataFrame. Readable files are those none of whose path components starts
with ``_`` or ``.``, the files a text reader lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickindex.functions.text import base_name, is_readable_path
from clickindex.operators import corpus as C
from clickindex.operators import passages as P
from clickindex.operators import search as S
from clickindex.operators import similarity as SIM
from clickindex.operators import spelling
from clickindex.operators.changes import apply_changes, change_log
from clickindex.operators.ordering import top_rows
from clickindex.operators.pieces import lines_of_pieces
from clickindex.operators.segments import SEGMENT_SIZE, posting_segments
from clickindex.operators.sketches import frequent_tokens
from clickindex.session import checkpoint_root, stored
from clickindex.sources.tables import read_corpus_changes, read_corpus_files, read_table


def _readable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.spread(C.readable_files(read_corpus_files(spark, tables_dir)))


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.file_tokens(_readable(spark, tables_dir))


# ------------------------------------------------------------------ index


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """token -> base file name of every occurrence (``token, postings, postings_text``)."""
    return C.inverted_index(read_corpus_files(spark, tables_dir))


def posting_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token per base file name: the index in counted form."""
    return C.file_posting_counts(_readable(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count: occurrences of each token over the readable files."""
    return C.token_counts(_tokens(spark, tables_dir))


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each token the commonest one a letter away, to offer when a search finds little."""
    checkpoint_root(spark)
    return spelling.spelling_suggestions(token_counts(spark, tables_dir).checkpoint())


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token: readable files (by path) holding it, and its occurrences."""
    return C.document_frequency(_tokens(spark, tables_dir))


def top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens (ties by token, UTF-8 byte order)."""
    counts = C.token_counts(_tokens(spark, tables_dir))
    top = top_rows(counts, [F.col("occurrences").desc(), F.col("token").asc()], 100)
    return top.select("rank", "token", "occurrences")


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent tokens (at least 0.1% of all occurrences) from one bounded-memory pass."""
    return frequent_tokens(_tokens(spark, tables_dir))


# HLL sketch size (log2 of buckets): relative standard error about 0.4%.
VOCABULARY_LG_K = 16


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate vocabulary size, with the exact occurrence count."""
    return _tokens(spark, tables_dir).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("token", VOCABULARY_LG_K)).alias("approx_tokens"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its path, base name and position in the file."""
    return C.token_occurrences(_readable(spark, tables_dir))


def positional_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with its path, byte offset and the byte offset of its line."""
    return C.token_positions(_readable(spark, tables_dir)).select("token", "path", "byte_offset", "line_offset")


# ------------------------------------------------------------------ lines


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every readable file with its path, base name and number."""
    lines = C.file_lines(_readable(spark, tables_dir))
    return lines.select("path", base_name("path").alias("file_name"), "line_no", "line")


def lines_with_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every readable file with the byte offset where it starts."""
    return C.file_lines(_readable(spark, tables_dir)).select("path", "byte_offset", "line")


def offset_keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines keyed by their byte offset, ordered by offset then line text."""
    lines = C.file_lines(_readable(spark, tables_dir)).select("byte_offset", "line")
    return lines.orderBy("byte_offset", "line")


def corpus_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, skipped ones included: size, lines, tokens, terminators and encoding marks."""
    files = C.spread(read_corpus_files(spark, tables_dir))
    prof = C.file_profiles(files)
    return prof.select(
        "path",
        (~is_readable_path("path")).alias("skipped"),
        "bytes", "lines", "blank_lines", "tokens", "crlf", "lone_cr", "lone_lf", "has_bom", "non_ascii",
    )


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts (holding a token) that recur across the corpus."""
    return SIM.duplicate_lines(C.file_lines(_readable(spark, tables_dir)).select("path", "line"))


# ------------------------------------------------------------------ files


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable non-empty files whose content equals another file's."""
    return SIM.duplicate_files(C.readable_files(read_corpus_files(spark, tables_dir)))


def near_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of files with nearly the same vocabulary (Jaccard of token sets >= 0.7)."""
    sets = _tokens(spark, tables_dir).select("path", "token").distinct()
    return SIM.near_duplicate_files(sets)


def base_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names shared by several readable files, with their paths."""
    files = C.readable_files(read_corpus_files(spark, tables_dir)).select("path", base_name("path").alias("file_name"))
    return (
        files.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("files") >= 2)
    )


def tfidf_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tokens of each readable file with the highest tf-idf."""
    files = _readable(spark, tables_dir)
    weights = C.tfidf(C.file_tokens(files), C.files_with_tokens(files))
    w = Window.partitionBy("path").orderBy(F.col("tfidf").desc(), F.col("token").asc())
    return (
        weights.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 10)
        .select("path", F.col("rank").cast("int").alias("rank"), "token", "tf", "df", "tfidf")
    )


def corpus_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current content of every file after the recorded changes."""
    return apply_changes(read_corpus_files(spark, tables_dir), read_corpus_changes(spark, tables_dir))


def corpus_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who changed which file and why, the lines gained and lost, and whether the change still stands."""
    return change_log(
        read_corpus_files(spark, tables_dir), read_corpus_changes(spark, tables_dir), read_table(spark, tables_dir, "change_notes")
    )


def index_segments(spark: SparkSession, tables_dir: str, segment_size: int = SEGMENT_SIZE) -> DataFrame:
    """The inverted index with each token's postings in numbered segments of limited length."""
    return posting_segments(C.file_posting_counts(_readable(spark, tables_dir)), segment_size)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of neighbouring tokens that follow each other more often than chance explains."""
    return P.collocations(_readable(spark, tables_dir))


def log_line_offsets_bom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of raw log files that were shipped in pieces, with the byte offset where it starts."""
    pieces = read_table(spark, tables_dir, "log_pieces").select(F.col("log_file").alias("file"), "piece_id", F.col("data").alias("text"))
    return lines_of_pieces(pieces).select(F.col("file").alias("log_file"), "byte_offset", "line")


# ----------------------------------------------------------------- search


def boolean_search(spark: SparkSession, tables_dir: str, queries: DataFrame) -> DataFrame:
    """Files (by base name) whose postings hold every term of a query."""
    queries = stored(queries.select("query_id", "text"), "queries")
    # Only tokens that are asked for are counted.
    words = C.holding(_tokens(spark, tables_dir), "token", C.query_terms(queries).select("term"))
    return C.boolean_search(queries, stored(C.posting_counts(words), "postings"))


def ranked_search(spark: SparkSession, tables_dir: str, queries: DataFrame) -> DataFrame:
    """The ten readable files with the highest summed tf-idf of each query's terms."""
    files = _readable(spark, tables_dir)
    queries = stored(queries.select("query_id", "text"), "queries")
    # Only tokens that are asked for are weighed.
    words = C.holding(C.file_tokens(files), "token", C.query_terms(queries).select("term"))
    return S.ranked_search(queries, C.tfidf(words, C.files_with_tokens(files)))


def phrase_search(spark: SparkSession, tables_dir: str, queries: DataFrame) -> DataFrame:
    """Files where a query's terms occur as consecutive tokens, with the number of matches."""
    return S.phrase_search(queries, _readable(spark, tables_dir))


def best_passages(spark: SparkSession, tables_dir: str, queries: DataFrame) -> DataFrame:
    """For each query and file that holds all its terms, the shortest passage with every term."""
    return P.best_passages(queries, _readable(spark, tables_dir))


__all__ = [
    "approx_distinct_tokens",
    "approx_top_tokens",
    "base_name_collisions",
    "best_passages",
    "collocations",
    "corpus_apply_changes",
    "corpus_change_log",
    "corpus_file_profile",
    "corpus_lines",
    "document_frequency",
    "duplicate_files",
    "duplicate_lines",
    "index_segments",
    "inverted_index",
    "log_line_offsets_bom",
    "lines_with_offsets",
    "near_duplicate_files",
    "offset_keyed_lines",
    "positional_index",
    "posting_counts",
    "tfidf_terms",
    "token_counts",
    "token_occurrences",
    "top_tokens",
]
