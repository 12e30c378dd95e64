"""Marked stretches of text: the shared result form of the text scanners.

A span is ``(kind, start, end)`` in code points, end exclusive. Scanners return
all spans of a text as one array column, ordered by start and then by the
order in which their kinds are listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


def ordered_spans(found: Iterable[tuple[str, int, int]], kinds: Sequence[str]) -> list[dict]:
    """Spans by start, then by the place of their kind in ``kinds``, then by end."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    found = sorted(set(found), key=lambda s: (s[1], rank[s[0]], s[2]))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


def scan_column(text: Column | str, scan: Callable[[str], list[dict]]) -> Column:
    """Apply a text scanner to a string column; a null text counts as empty."""

    @F.pandas_udf(SPANS_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([scan(text) if text else [] for text in texts], dtype=object)

    return spans(text)


def spans_text(spans: Column, kinds: Sequence[str] | None = None) -> Column:
    """``kind:start:end`` of each span, joined with commas; only those of ``kinds`` if given."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    """How many spans of one kind there are."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def span_report(found, base: Sequence[str]):
    """Counts per base kind, a digest of the base spans, and all spans as text.

    ``found`` holds ``doc_id`` and ``spans``. The digest lets two runs be
    compared without storing where the sensitive text is.
    """
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *[span_count(spans, kind).alias(f"n_{kind}") for kind in base],
        F.sha2(spans_text(spans, base), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
    )
