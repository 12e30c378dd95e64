"""Sinks: ``key<TAB>value`` text files and the JSON-lines attribution hand-off.

Writers never replace existing output: a text report refuses an existing
folder, as the original jobs did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_kv_text(df: DataFrame, key: Column | str, value: Column | str, path: str, order: list[Column | str] | None = None) -> None:
    """Write unquoted ``key<TAB>value`` lines in the order of ``df``.

    Fails if ``path`` exists. Nulls are written as empty text so the tab is
    never lost. With ``order`` all rows are sorted into one part file; otherwise
    each range partition writes its own part, and the part files in name order
    hold the rows in order.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    if order is not None:
        df = df.repartition(1).sortWithinPartitions(*order)
    lines = df.select(F.concat(F.coalesce(k.cast("string"), F.lit("")), F.lit("\t"), F.coalesce(v.cast("string"), F.lit(""))).alias("value"))
    lines.write.mode("errorifexists").text(path)


ATTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("impression_id", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("is_orphan", T.BooleanType()),
    ]
)


def write_attribution(attribution: DataFrame, path: str) -> None:
    """Per-impression attribution as JSON lines, null fields written as ``null``."""
    attribution.select(*[f.name for f in ATTRIBUTION_SCHEMA.fields]).write.mode("errorifexists").option(
        "ignoreNullFields", "false"
    ).json(path)


def read_attribution(spark: SparkSession, path: str) -> DataFrame:
    """The attribution back from JSON lines, with a fixed schema (nothing inferred)."""
    return spark.read.schema(ATTRIBUTION_SCHEMA).option("mode", "FAILFAST").json(path)
