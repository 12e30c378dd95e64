"""Corpus operators: readable files, lines, tokens and the inverted index.

Input is a DataFrame of files with at least ``path`` and ``content``. Token
rules are those of ``clickindex.functions.text``; line and offset rules those
of ``clickindex.operators.layout``.

The index is built in counted form first: occurrences per (token, base name)
are summed with a map-side partial aggregate, so the shuffle carries one row
per (token, file) rather than one per occurrence, and a very frequent token
reaches its reducer as one row per file. Posting lists are expanded from those
counts only at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickindex.functions.text import TOKEN_PATTERN, base_name, is_readable_path, strip_bom, tokens
from clickindex.operators import layout
from clickindex.session import send_little_text
from clickindex.sources.tables import spread


def readable_files(files: DataFrame) -> DataFrame:
    """Files none of whose path components starts with ``_`` or ``.``."""
    return files.where(is_readable_path("path"))


#: Bytes of text that a scan is handed at once, unless one text is longer.
SCAN_BYTES = 4 << 20


def _scan(files: DataFrame, scan: Callable, schema: str) -> DataFrame:
    """Run a scan of ``layout`` over texts, of which each task holds few at a time."""
    send_little_text(files.sparkSession, SCAN_BYTES)
    return files.mapInArrow(scan, schema)


def _key_fields(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


def file_lines(files: DataFrame, keys: list[str] | None = None, text: str = "content", bom: str | None = None) -> DataFrame:
    """One row per line: the key columns, ``byte_offset``, ``line_no``, ``line``.

    ``bom`` optionally names a boolean column saying whether a leading U+FEFF
    is a byte-order mark to leave out of the first line (default: always).
    """
    keys = keys if keys is not None else ["path"]
    cols = keys + [text] + ([bom] if bom else [])
    src = files.select(*cols)
    schema = f"{_key_fields(src, keys)}, {layout.LINE_SCHEMA}"
    fn = partial(layout.split_lines, keys=keys, text_col=text, bom_col=bom)
    return _scan(src, fn, schema)


def running_offsets(rows: DataFrame) -> DataFrame:
    """``path, split, text`` with the ``offset`` of each text in its split, in the order in which a scan yields them."""
    return rows.mapInArrow(layout.running_offsets, "path string, split bigint, text string, offset bigint")


def token_positions(files: DataFrame, keys: list[str] | None = None, text: str = "content") -> DataFrame:
    """One row per token: keys, ``token_no``, ``byte_offset``, ``line_offset``, ``token``."""
    keys = keys if keys is not None else ["path"]
    src = files.select(*keys, text)
    schema = f"{_key_fields(src, keys)}, {layout.TOKEN_SCHEMA}"
    fn = partial(layout.token_positions, keys=keys, text_col=text)
    return _scan(src, fn, schema)


def file_profiles(files: DataFrame, keys: list[str] | None = None, text: str = "content") -> DataFrame:
    """One row per file: bytes, lines, blank lines, tokens, terminators and encoding marks."""
    keys = keys if keys is not None else ["path"]
    src = files.select(*keys, text)
    schema = f"{_key_fields(src, keys)}, {layout.PROFILE_SCHEMA}"
    fn = partial(layout.text_profile, keys=keys, text_col=text)
    return _scan(src, fn, schema)


def token_occurrences(files: DataFrame) -> DataFrame:
    """Every token occurrence: ``path, file_name, token_no, token`` (token_no from 1)."""
    return files.select(
        "path",
        base_name("path").alias("file_name"),
        F.posexplode(tokens("content")).alias("_pos", "token"),
    ).select("path", "file_name", (F.col("_pos") + 1).cast("bigint").alias("token_no"), "token")


def file_tokens(files: DataFrame) -> DataFrame:
    """Token occurrences without positions: ``path, file_name, token``."""
    return files.select("path", base_name("path").alias("file_name"), F.explode(tokens("content")).alias("token"))


def posting_counts(tokens_df: DataFrame, doc: str = "file_name") -> DataFrame:
    """Occurrences per (token, document)."""
    return tokens_df.groupBy("token", doc).agg(F.count(F.lit(1)).alias("occurrences"))


def file_posting_counts(files: DataFrame) -> DataFrame:
    """Occurrences per (token, base name) of ``path, content``, counted text by text.

    A task that summed all its tokens in one table would need more memory the
    more text it reads. Here it holds the tokens of a few texts; sums over files
    that share a base name follow the shuffle.
    """
    src = files.select(base_name("path").alias("file_name"), "content")
    fn = partial(layout.token_counts, keys=["file_name"], text_col="content")
    counted = _scan(src, fn, "file_name string, token string, occurrences bigint")
    # Dealt out before the sum, so that no table is built on the reading side.
    return counted.repartition("token", "file_name").groupBy("token", "file_name").agg(F.sum("occurrences").alias("occurrences"))


def posting_lists(counts: DataFrame, doc: str = "file_name") -> DataFrame:
    """``token, postings, postings_text`` from per-(token, document) counts.

    ``postings`` repeats each document name once per occurrence, in ascending
    UTF-8 byte order; ``postings_text`` is the names each followed by a space.
    """
    grouped = counts.groupBy("token").agg(
        F.sort_array(F.collect_list(F.struct(F.col(doc).alias("d"), F.col("occurrences").alias("n")))).alias("_c")
    )
    postings = F.flatten(F.transform("_c", lambda x: F.array_repeat(x["d"], x["n"].cast("int"))))
    return grouped.select("token", postings.alias("postings")).withColumn(
        "postings_text", F.concat(F.array_join("postings", " "), F.lit(" "))
    )


def inverted_index(files: DataFrame) -> DataFrame:
    """token -> base name of every file occurrence, from readable files."""
    return posting_lists(file_posting_counts(spread(readable_files(files))))


def token_counts(tokens_df: DataFrame) -> DataFrame:
    """Occurrences per token."""
    return tokens_df.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def document_frequency(tokens_df: DataFrame) -> DataFrame:
    """Per token: distinct files holding it and total occurrences.

    Counting per (token, path) first keeps the distinct count a plain sum.
    """
    per_file = tokens_df.groupBy("token", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("token").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("occurrences")
    )


def files_with_tokens(files: DataFrame) -> int:
    """How many files hold at least one token: a scan with a pattern test, no tokenizing."""
    return files.where(strip_bom("content").rlike(TOKEN_PATTERN)).count()


def tfidf(tokens_df: DataFrame, n_files: int | None = None) -> DataFrame:
    """``path, token, tf, df, tfidf`` with tfidf = tf * ln(N / df).

    N, the number of files holding any token, is one number; it enters the
    plan as a literal. Pass it when known (``files_with_tokens``); otherwise it
    is counted from the token rows.
    """
    tf = tokens_df.groupBy("path", "token").agg(F.count(F.lit(1)).alias("tf"))
    if n_files is None:
        n_files = tf.select("path").distinct().count()
    df_ = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    joined = tf.join(df_, "token")
    return joined.select(
        "path",
        "token",
        "tf",
        "df",
        (F.col("tf") * F.log(F.lit(float(n_files)) / F.col("df"))).alias("tfidf"),
    )


def query_terms(queries: DataFrame, keep_order: bool = False) -> DataFrame:
    """Terms of keyword queries, split as tokens are.

    ``keep_order`` keeps every term with its 0-based position; otherwise each
    distinct term of a query appears once.
    """
    split = queries.select("query_id", F.posexplode(tokens("text")).alias("term_idx", "term"))
    if keep_order:
        return split
    return split.select("query_id", "term").distinct()


#: Most distinct texts of which every task gets the hashes.
MOST_KEYS = 1 << 20


def holding(rows: DataFrame, column: str, texts: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in the only column of ``texts``, or all rows if those are too many to hand to every task.

    Rows are compared by a hash, so a later join by the text itself has to follow.
    It then shuffles only what it needs.
    """
    keys = texts.select(F.xxhash64(texts.columns[0]).alias("_key")).distinct()
    if keys.count() > MOST_KEYS:
        return rows
    return rows.join(F.broadcast(keys), F.xxhash64(column) == F.col("_key"), "left_semi")


def rarest_terms(terms: DataFrame, frequency: DataFrame) -> DataFrame:
    """Per query, its term with the smallest ``frequency.n`` (ties by term position or text).

    ``frequency`` is ``token, n``. A term absent from it counts as 0, so a
    query with a missing term is anchored on it and finds nothing.
    """
    order = "term_idx" if "term_idx" in terms.columns else "term"
    weighted = terms.join(frequency.withColumnRenamed("token", "term"), "term", "left").select(
        "query_id", F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col(order).alias("o"), "term").alias("_k")
    )
    picked = weighted.groupBy("query_id").agg(F.min("_k").alias("_k"))
    cols = [F.col("_k.term").alias("term"), F.col("_k.n").alias("n")]
    if order == "term_idx":
        cols.append(F.col("_k.o").alias("term_idx"))
    return picked.select("query_id", *cols)


def boolean_search(queries: DataFrame, counts: DataFrame) -> DataFrame:
    """(query_id, file_name) for files whose postings hold every distinct query term.

    ``counts`` is ``token, file_name, ...`` with one row per pair. Candidates
    come from each query's rarest term only, then every other term is checked
    with an equi-join on (term, file_name); a common word in a query never
    fans out over all the files that hold it.
    """
    terms = query_terms(queries)
    pairs = counts.select("token", "file_name").join(terms.select(F.col("term").alias("token")).distinct(), "token", "left_semi")
    n_terms = terms.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"))
    frequency = pairs.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    anchors = rarest_terms(terms, frequency).where(F.col("n") > 0)
    candidates = anchors.join(pairs.withColumnRenamed("token", "term"), "term").select("query_id", "file_name")
    checks = candidates.join(terms, "query_id").join(pairs.withColumnRenamed("token", "term"), ["term", "file_name"], "left_semi")
    hits = checks.groupBy("query_id", "file_name").agg(F.count(F.lit(1)).alias("_m"))
    return hits.join(n_terms, "query_id").where(F.col("_m") == F.col("_n")).select("query_id", "file_name")
