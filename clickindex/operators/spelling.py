"""The commonest word one letter away from each word.

Words that differ in one character share a form: both with that place blanked
out, or the longer one with a character left out. Only the commonest word of each
form can be a suggestion, so an aggregate finds it and no pairs are listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key(text: Column) -> Column:
    """The text, or a digest if it is long; no word holds a line end, so the two never meet."""
    return F.when(F.length(text) <= 32, text).otherwise(F.concat(F.lit("\n"), F.md5(text)))


def spelling_suggestions(counts: DataFrame) -> DataFrame:
    """``token, occurrences, suggestion, suggestion_occurrences`` from ``token, occurrences``.

    One character is inserted, deleted or replaced; two words of one character each
    are no neighbours. Words without a commoner neighbour have no row, and of equally
    common neighbours the first in byte order is suggested. The work for a word grows
    with the square of its length.
    """
    token = F.col("token")
    offer = F.struct((-F.col("occurrences")).alias("order"), token.alias("word")).alias("own")

    def forms(place: Column) -> Column:
        before, after = F.left(token, place - 1), F.substr(token, place + 1)
        return F.struct(_key(F.concat(before, F.lit("\t"), after)).alias("blanked"), _key(F.concat(before, after)).alias("shorter"))

    rows = counts.where(F.length("token") > 1).select(offer, F.inline(F.transform(F.sequence(F.lit(1), F.length("token")), forms)))
    alike = Window.partitionBy("form")
    # Words are dealt by their forms once, and each meets the commonest word of its form there.
    blanked = rows.select(F.col("blanked").alias("form"), "own").repartition("form")
    replaced = blanked.select("own", F.min("own").over(alike).alias("offer"))
    longer = rows.select(F.col("shorter").alias("form"), "own", F.lit(True).alias("cut"))
    resized = longer.unionByName(counts.select(_key(token).alias("form"), offer, F.lit(False).alias("cut"))).repartition("form")
    whole, cut = (F.min(F.when(F.col("cut") == is_cut, F.col("own"))).over(alike) for is_cut in (False, True))
    resized = resized.select("own", F.when(F.col("cut"), whole).otherwise(cut).alias("offer"))
    commoner = replaced.unionByName(resized).where("offer.order < own.order")
    return commoner.groupBy("own").agg(F.min("offer").alias("offer")).select(
        F.col("own.word").alias("token"), (-F.col("own.order")).alias("occurrences"),
        F.col("offer.word").alias("suggestion"), (-F.col("offer.order")).alias("suggestion_occurrences"),
    )
