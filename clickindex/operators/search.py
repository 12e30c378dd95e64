"""Keyword, ranked and phrase search over the corpus.

Queries are a DataFrame ``(query_id bigint, text string)``; their terms are
split exactly as document tokens are. Every search is a join of query terms
with an index table on the term, followed by an aggregate per (query, file);
no file is compared with every query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickindex.functions.text import tokens
from clickindex.operators.corpus import holding, query_terms, rarest_terms
from clickindex.session import stored

TOP_FILES = 10


def _top_by_score(scored: DataFrame, top: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("path").asc())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def _total(weight: str) -> F.Column:
    """A sum that does not depend on the order of its terms, so equal files score alike."""
    return F.sum(F.col(weight).cast("decimal(38,18)")).cast("double")


def _scores(terms: DataFrame, weights: DataFrame) -> DataFrame:
    return (
        terms.join(weights.select(F.col("token").alias("term"), "path", "tfidf"), "term")
        .groupBy("query_id", "path")
        .agg(_total("tfidf").alias("score"))
        .where(F.col("score") > 0)
    )


def _best(terms: DataFrame, weights: DataFrame, top: int) -> DataFrame:
    """``query_id, path, score`` of every file that can be among the ``top`` of a query, and few others.

    A file scores at least the weight of any one term. So the ``top``-th largest weight
    of each term is a score that ``top`` files reach, and a file that reaches it has a
    term with at least that weight divided by the number of terms.
    """
    held = stored(weights.join(terms.select(F.col("term").alias("token")).distinct(), "token", "left_semi").where("tfidf > 0").select("token", "path", "tfidf"), "weights")
    heaviest = held.withColumn("place", F.row_number().over(Window.partitionBy("token").orderBy(F.desc("tfidf")))).where(F.col("place") <= top)
    reached = heaviest.groupBy("token").agg(F.when(F.count("*") == top, F.min("tfidf")).otherwise(0.0).alias("reached"))
    asked = terms.select("query_id", F.col("term").alias("token")).join(reached, "token")
    # A little less than the exact bound, since scores are rounded.
    least = asked.groupBy("query_id").agg((F.max("reached") / F.count("*") * (1 - 1e-9)).alias("least"))
    asked = stored(asked.select("query_id", "token").join(least, "query_id"), "bounds")
    heavy = held.join(asked.groupBy("token").agg(F.min("least").alias("lowest")), "token").where("tfidf >= lowest").drop("lowest")
    likely = heavy.join(asked, "token").where("tfidf >= least").select("query_id", "path").distinct()
    parts = likely.join(asked.select("query_id", "token"), "query_id").join(held, ["path", "token"])
    return parts.groupBy("query_id", "path").agg(_total("tfidf").alias("score")).where("score > 0")


def ranked_search(queries: DataFrame, weights: DataFrame, top: int = TOP_FILES, prune: bool = False) -> DataFrame:
    """The ``top`` files per query by summed tf-idf of its distinct terms.

    ``weights`` is ``path, token, tfidf``. Only files scoring above 0 are
    ranked; ties go to the smaller path. By default only files are scored in
    which some term weighs enough to reach the query's best ones.

    ``prune`` adds exact max-score pruning, which pays off on large corpora
    whose queries have a rare term: the files holding a query's rarest term
    are scored exactly; any other file can score at most the sum, over the
    remaining terms, of each term's largest weight in any file. When the
    query's ``top``-th exact score is above that bound, those files are the
    answer, and only the queries that fail the check are scored over all
    files. The extra joins cost more than they save on small corpora.
    """
    terms = query_terms(queries)
    if not prune:
        return _top_by_score(_best(stored(terms, "terms"), weights, top), top).select(
            "query_id", F.col("rank").cast("int").alias("rank"), "path", "score"
        )
    stats = weights.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.max("tfidf").alias("max_w"))
    known = terms.join(stats.withColumnRenamed("token", "term"), "term")
    anchors = rarest_terms(terms, stats.select("token", "n")).where(F.col("n") > 0).select("query_id", F.col("term").alias("anchor"))
    bound = (
        known.join(anchors, "query_id")
        .where(F.col("term") != F.col("anchor"))
        .groupBy("query_id")
        .agg(F.sum("max_w").alias("_bound"))
    )
    candidates = anchors.join(
        weights.select(F.col("token").alias("anchor"), "path"), "anchor"
    ).select("query_id", "path")
    exact = (
        candidates.join(terms, "query_id")
        .join(weights.select("path", F.col("token").alias("term"), "tfidf"), ["path", "term"])
        .groupBy("query_id", "path")
        .agg(_total("tfidf").alias("score"))
        .where(F.col("score") > 0)
    )
    best = _top_by_score(exact, top)
    cut = best.groupBy("query_id").agg(F.count(F.lit(1)).alias("_k"), F.min("score").alias("_kth"))
    settled = (
        cut.join(bound, "query_id", "left")
        .where((F.col("_k") == top) & (F.col("_kth") > F.coalesce(F.col("_bound"), F.lit(0.0))))
        .select("query_id")
    )
    pruned = best.join(settled, "query_id", "left_semi")
    rest = terms.join(settled, "query_id", "left_anti")
    full = _top_by_score(_scores(rest, weights), top)
    return pruned.unionByName(full).select("query_id", F.col("rank").cast("int").alias("rank"), "path", "score")


def _grams(words: Column) -> Column:
    """Every two neighbouring words, joined by a blank; a single word stands alone."""
    n = F.greatest(F.size(words) - 1, F.lit(1))
    pairs = F.arrays_zip(F.slice(words, F.lit(1), n).alias("a"), F.slice(words, F.lit(2), n).alias("b"))
    return F.transform(pairs, lambda p: F.concat_ws(" ", p["a"], p["b"]))


def _places(files: DataFrame, grams: DataFrame) -> DataFrame:
    """``path, token_no, gram`` wherever a file holds one of ``grams``: a token, or two neighbouring ones.

    Unless there are very many grams, every task gets their hashes, so that the rest
    of the text is dropped where it is read.
    """
    words = files.select("path", tokens("content").alias("t"))
    zipped = F.arrays_zip(F.col("t").alias("a"), F.slice("t", F.lit(2), F.size("t")).alias("b"))
    places = words.select("path", F.posexplode(zipped).alias("token_no", "p")).select(
        "path", "token_no", F.explode(F.array(F.col("p.a"), F.concat("p.a", F.lit(" "), "p.b"))).alias("gram")
    )
    return holding(places, "gram", grams)


def phrase_search(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Files where the query terms occur as consecutive tokens, with the match count.

    ``files`` is ``path, content``. A query is looked up by its pairs of neighbouring
    terms, since a pair is much rarer than its words. Up to two terms are one
    lookup. A longer query is anchored on its rarest pair: each place of it proposes
    a start, which is a match when every other pair sits at its offset from there.
    Overlapping matches count.
    """
    asked = queries.select("query_id", tokens("text").alias("t")).where(F.size("t") > 0)
    steps = stored(asked.select("query_id", F.size("t").alias("n"), F.posexplode(_grams(F.col("t"))).alias("step", "gram")), "phrases")
    short, long = steps.where("n <= 2"), steps.where("n > 2")
    counts = _places(files, short.select("gram")).groupBy("path", "gram").agg(F.count(F.lit(1)).alias("matches"))
    found = counts.join(short, "gram").select("query_id", "path", "matches")
    if long.isEmpty():
        return found
    frequency = _places(files, long.select("gram")).groupBy(F.col("gram").alias("token")).agg(F.count(F.lit(1)).alias("n"))
    terms = long.select("query_id", F.col("step").alias("term_idx"), F.col("gram").alias("term"))
    anchors = stored(rarest_terms(terms, frequency).where(F.col("n") > 0), "anchors")
    if anchors.isEmpty():
        return found
    long = long.join(anchors, "query_id", "left_semi")
    places = _places(files, long.select("gram"))
    starts = anchors.join(places.withColumnRenamed("gram", "term"), "term").select(
        "query_id", "path", (F.col("token_no") - F.col("term_idx")).alias("start")
    )
    wanted = starts.join(long, "query_id").withColumn("token_no", F.col("start") + F.col("step"))
    hits = wanted.join(places, ["path", "token_no", "gram"], "left_semi").groupBy("query_id", "path", "start", "n").agg(F.count(F.lit(1)).alias("hits"))
    matched = hits.where("hits = n - 1").groupBy("query_id", "path").agg(F.count(F.lit(1)).alias("matches"))
    return found.unionByName(matched)
