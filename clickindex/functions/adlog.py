"""Column functions for ad-log lines and click-rate reports.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level payload fields the attribution needs; everything else is ignored.
EVENT_FIELDS = T.StructType(
    [
        T.StructField("impressionId", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("adId", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# Strict JSON: double-quoted strings only, no NaN/Infinity; a record that
# cannot be read lands in _corrupt_record instead of failing the job.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# The word whose presence marks a payload as an impression.
IMPRESSION_MARKER = "referrer"

# Status values of a parsed line.
STATUS_OK = "ok"
STATUS_MISSING_ID = "missing_id"
STATUS_MALFORMED = "malformed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_log_prefix(line: Column | str) -> Column:
    """The line from its first ``{`` on; the whole line if it has none."""
    line = _col(line)
    return F.substr(line, F.greatest(F.instr(line, "{"), F.lit(1)))


def parse_event_fields(payload: Column | str) -> Column:
    """Struct of impressionId, referrer, adId and _corrupt_record read from a payload."""
    return F.from_json(_col(payload), EVENT_FIELDS, JSON_OPTIONS)


def event_time(payload: Column | str) -> Column:
    """The payload's top-level ``ts`` as a timestamp, when it is a JSON integer of epoch ms; null if out of range."""
    ts = F.from_json(_col(payload), "ts bigint", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.timestamp_micros(F.try_multiply(ts["ts"], F.lit(1000)))


_JSON_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Deepest objects inside a payload that are told apart from its own fields.
NESTED_LEVELS = 8


def own_fields(payload: Column | str) -> Column:
    """The text of a payload's first object without the objects inside it."""
    text = F.substr(_col(payload), F.lit(2))
    for _ in range(NESTED_LEVELS):
        text = F.regexp_replace(text, rf'({_JSON_TEXT})|\{{(?:[^{{}}"]|{_JSON_TEXT})*+\}}', "$1")
    return F.regexp_extract(text, rf'^(?:[^}}"]|{_JSON_TEXT})*+', 0)


def number_as_written(payload: Column | str, name: str, value: Column) -> Column:
    """A field's text with a JSON number as the payload writes it (``1.50``, ``1e5``, ``-0``, ``1e400``).

    The JSON reader returns such numbers in its own form. Their text is taken
    from the last place among the payload's own fields that gives the field the
    same number.
    """
    written = F.regexp_extract_all(own_fields(payload), F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    number = F.replace(value, F.lit('"'), F.lit("")).try_cast("double")
    same = F.filter(written, lambda text: text.try_cast("double") == number)
    rewritten = value.rlike(r'^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$|^-?0$|^"-?Infinity"$')
    return F.when(rewritten, F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)


def is_impression(payload: Column | str) -> Column:
    """A payload is an impression when it contains the text ``referrer`` anywhere."""
    return _col(payload).contains(IMPRESSION_MARKER)


def click_rate(clicks: Column | str, unclicked: Column | str) -> Column:
    """clicks / (clicks + unclicked), and 0.0 when nothing was counted."""
    c, u = _col(clicks), _col(unclicked)
    return F.coalesce(F.try_divide(c.cast("double"), (c + u).cast("double")), F.lit(0.0))


def placement_label(referrer: Column | str, ad_id: Column | str) -> Column:
    """``[referrer, ad_id]`` with a null printed as ``null``."""
    return F.format_string("[%s, %s]", _col(referrer), _col(ad_id))


def rate_text(rate: Column | str) -> Column:
    """The rate as the report prints it: ``0.0``, ``0.6``, ``5.0E-4``."""
    return _col(rate).cast("string")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, as a double (negative when later is earlier)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / F.lit(1_000_000.0)
