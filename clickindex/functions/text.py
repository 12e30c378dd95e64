"""Column functions for corpus files: paths, lines and tokens.

A token is a maximal run of characters other than space, tab, LF, CR and form
feed. Nothing else splits: vertical tab and no-break space stay inside tokens,
and case, punctuation and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a run of characters other than space, tab, LF, CR and form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# A line with its terminator (LF, CRLF or a lone CR), or a last unterminated line.
LINE_WITH_TERMINATOR_PATTERN = r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+"
BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_readable_path(path: Column | str) -> Column:
    """False when any component of a ``/``-separated path starts with ``_`` or ``.``.

    Text readers skip such files (``_SUCCESS``, hidden files, ``_temporary``).
    """
    return ~_col(path).rlike(r"(^|/)[_.]")


def base_name(path: Column | str) -> Column:
    """Last component of a ``/``-separated path, kept exactly."""
    return F.substring_index(_col(path), "/", -1)


def strip_bom(text: Column | str) -> Column:
    """Text without one leading U+FEFF."""
    text = _col(text)
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(text)


# A run of separators, for splitting text into tokens.
SEPARATOR_RUN_PATTERN = r"[ \t\n\r\f]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of a text, in reading order (a leading U+FEFF is dropped).

    Splitting on runs of separators and dropping the empty strings at the
    ends gives the maximal runs of other characters, a little faster than
    extracting them one match at a time.
    """
    return line_tokens(strip_bom(text))


def line_tokens(line: Column | str) -> Column:
    """Array of the tokens of a line inside a file, where a U+FEFF is text like any other."""
    return F.array_remove(F.split(_col(line), SEPARATOR_RUN_PATTERN), "")


def lines_with_terminators(text: Column | str) -> Column:
    """Array of the lines of a text, each still carrying its terminator."""
    return F.regexp_extract_all(_col(text), F.lit(LINE_WITH_TERMINATOR_PATTERN), 0)


def drop_terminator(line: Column | str) -> Column:
    """A line without its trailing LF, CRLF or CR."""
    return F.regexp_replace(_col(line), r"(?:\r\n|\r|\n)$", "")


def utf8_length(text: Column | str) -> Column:
    """Length of a text in UTF-8 bytes."""
    return F.octet_length(_col(text)).cast("bigint")
