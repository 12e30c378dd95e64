"""Table-writing jobs: their rows, their idempotence and the JSON hand-off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from compare import normalized


def test_attribution_round_trip_keeps_nulls_and_odd_characters(spark, scratch):
    from clickindex.sources.sinks import read_attribution, write_attribution

    rows = [
        ("i1", None, "A", 0, False),
        ("i2", "", "", 3, True),
        ("i3", "x}y~5^", None, 2_000_000_000, False),
        ("i4", 'quote " and é', "null", 1, False),
    ]
    df = spark.createDataFrame(rows, "impression_id string, referrer string, ad_id string, clicks bigint, is_orphan boolean")
    path = f"{scratch}/attr"
    write_attribution(df, path)
    back = read_attribution(spark, path)
    assert normalized(back.collect()) == normalized(df.collect())
    assert back.where(F.col("referrer").isNull()).count() == 1
