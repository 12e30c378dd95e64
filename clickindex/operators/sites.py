"""Spellings of one site: names that differ in letter case, outer blanks or Unicode form only."""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickindex.functions.adlog import click_rate

# Functions of this module run inside Spark tasks; ship them by value so an
# executor does not need this package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The characters with the Unicode property White_Space.
WHITE_SPACE = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def caseless(text: str) -> str:
    """A key that is equal for texts which match without regard to case and canonical form."""
    folded = unicodedata.normalize("NFD", text.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFD", folded)


def site_key(name: Column | str) -> Column:
    """``caseless`` of a text column."""

    @F.arrow_udf("string")
    def key(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else caseless(n) for n in names.to_pylist()], pa.string())

    return key(name)


def same_sites(report: DataFrame) -> DataFrame:
    """Referrers of sites with several spellings, from ``referrer, clicks, unclicked, rate``.

    ``main_referrer`` is the spelling with the most traffic. The key is computed once for each
    referrer, after its lines are counted.
    """
    keyed = report.where("referrer is not null").withColumn("site", site_key("referrer")).where("site <> ''")
    traffic = F.struct((-(F.col("clicks") + F.col("unclicked"))).alias("least"), "referrer")
    sites = keyed.groupBy("site").agg(
        F.min(traffic)["referrer"].alias("main_referrer"),
        F.count("*").alias("spellings"),
        F.sum("clicks").alias("site_clicks"),
        F.sum("unclicked").alias("site_unclicked"),
    )
    return keyed.join(sites.where("spellings > 1"), "site").select(
        "referrer", "main_referrer", "spellings", "clicks", "unclicked", "rate", "site_clicks", "site_unclicked",
        click_rate("site_clicks", "site_unclicked").alias("site_rate"),
    )
