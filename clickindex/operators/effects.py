"""Effects of two crossed groupings on a yes-or-no outcome, each with the other's taken out.

The chance of a yes in a cell (left, right) is 1 / (1 + exp(-(common + left effect
+ right effect))). The effects maximise the log-likelihood minus half the sum of
their squares; the common part is free. That maximum is unique.

Newton steps are solved by conjugate gradients. Every vector is a stored table with
one row per effect, and a product with the Hessian is one pass over the cells, so
neither the groups nor their effects ever gather on Spark's driver: it sees a few
sums per pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickindex.session import fresh_work_dir

#: Sides that an effect belongs to.
COMMON, LEFT, RIGHT = 0, 1, 2
#: Norm of the gradient at which the search ends. The error of an effect is at most a few times as large.
TOLERANCE = 1e-4
#: Newton steps, and passes for each, after which a search that has not settled raises an error.
MOST_STEPS, MOST_PASSES = 50, 1000


def _sums(cells: DataFrame, effects: DataFrame) -> DataFrame:
    """``effects`` (``side, id, x, p, ...``) with sums over the cells of each.

    At the effects ``x`` these are the log-likelihood, its gradient ``g``, the
    curvature ``d`` and the Hessian's product ``h`` with the direction ``p``, penalty included.
    """
    seen = cells
    for side in (COMMON, LEFT, RIGHT):
        of_side = effects.where(F.col("side") == side).select(*(F.col(c).alias(f"{c}{side}") for c in ("id", "x", "p")))
        seen = seen.join(F.broadcast(of_side) if side == COMMON else of_side, f"id{side}")  # the common part is one row
    score, direction = (F.col(f"{c}0") + F.col(f"{c}1") + F.col(f"{c}2") for c in "xp")
    seen = seen.select("id0", "id1", "id2", "n", "k", score.alias("score"), direction.alias("along"))
    seen = seen.withColumn("rate", 1 / (1 + F.exp(-F.col("score"))))
    seen = seen.withColumn("w", F.col("n") * F.col("rate") * (1 - F.col("rate")))
    softplus = F.greatest("score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("score")))
    keys = F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"id{side}").alias("id")) for side in (COMMON, LEFT, RIGHT)))
    parts = seen.select(
        F.inline(keys), (F.col("k") * F.col("score") - F.col("n") * softplus).alias("l"),
        (F.col("k") - F.col("n") * F.col("rate")).alias("u"), "w", (F.col("w") * F.col("along")).alias("v"),
    )
    # The effects' own rows join the sums of their cells in one aggregate.
    own = effects.columns[2:]
    rows = parts.unionByName(effects, allowMissingColumns=True)
    sums = rows.groupBy("side", "id").agg(*(F.sum(c).alias(c) for c in "luwv"), *(F.max(c).alias(c) for c in own))
    penalty = F.when(F.col("side") == COMMON, 0.0).otherwise(1.0)
    return sums.select(
        *effects.columns, F.col("l").alias("likelihood"), (F.col("u") - penalty * F.col("x")).alias("g"),
        (F.col("w") + penalty).alias("d"), (F.col("v") + penalty * F.col("p")).alias("h"),
    )


class _Tables:
    """Stored tables of one search, each with sums taken while it is written."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.count = spark, fresh_work_dir(spark, "effects"), 0

    def store(self, table: DataFrame, *values: Column) -> tuple[DataFrame, list[float]]:
        self.count += 1
        path, seen = f"{self.folder}/{self.count}", Observation()
        table.observe(seen, *(F.sum(v).alias(f"v{i}") for i, v in enumerate(values))).write.parquet(path)
        # The layout is known, so no file is opened to find it.
        return self.spark.read.schema(table.schema).parquet(path), [seen.get[f"v{i}"] for i in range(len(values))]


def fit_crossed_effects(cells: DataFrame) -> DataFrame | None:
    """``side, id, x``: the common part (id '') and the effect of every left and right group.

    ``cells`` is ``left, right, n, k``: k times yes in n trials, one row per pair,
    nothing null. Without both a yes and a no there is no maximum, and the result is None.
    """
    spark, tables = cells.sparkSession, _Tables(cells.sparkSession)
    cells, (yes, trials) = tables.store(
        cells.select(F.lit("").alias("id0"), F.col("left").alias("id1"), F.col("right").alias("id2"), "n", "k"), F.col("k"), F.col("n")
    )
    if not yes or yes == trials:
        return None
    keys = [cells.select(F.lit(side).alias("side"), F.col(f"id{side}").alias("id")).distinct() for side in (LEFT, RIGHT)]
    common = spark.range(1).select(F.lit(COMMON).alias("side"), F.lit("").alias("id"))
    start = F.when(F.col("side") == COMMON, math.log(yes / (trials - yes))).otherwise(0.0)
    effects = common.unionByName(keys[0]).unionByName(keys[1]).select("side", "id", start.alias("x"), F.lit(0.0).alias("p"))

    x, g, d, r, p, h = (F.col(c) for c in "xgdrph")
    objective = F.when(F.col("side") == COMMON, F.col("likelihood")).otherwise(-x * x / 2)
    at, (best, slope) = tables.store(_sums(cells, effects), objective, g * g)
    for _ in range(MOST_STEPS):
        if math.sqrt(slope) <= TOLERANCE:
            return at.select("side", "id", "x")
        step = _newton_step(cells, at.select("side", "id", "x", F.lit(0.0).alias("y"), g.alias("r"), (g / d).alias("p")), slope, tables)
        size = 1.0
        while True:
            moved = step.select("side", "id", (x + size * F.col("y")).alias("x"), F.lit(0.0).alias("p"))
            tried, (value, new_slope) = tables.store(_sums(cells, moved), objective, g * g)
            if value >= best - 1e-12 * abs(best) or size < 1e-6:
                break
            size /= 2
        at, best, slope = tried, value, new_slope
    raise ArithmeticError(f"the effects did not settle in {MOST_STEPS} steps")


def _newton_step(cells: DataFrame, search: DataFrame, slope: float, tables: _Tables) -> DataFrame:
    """Solve Hessian * y = gradient closely enough for the next step, by conjugate gradients.

    ``search`` holds the solution ``y``, the residual ``r`` and the direction ``p``.
    A pass stores the product ``h`` and takes all sums that the next one needs.
    """
    r, p, h, d = (F.col(c) for c in "rphd")
    goal = max(TOLERANCE / 4, math.sqrt(slope) * min(0.1, math.sqrt(slope) / 10))
    for _ in range(MOST_PASSES):
        search, (along, rr, hr, hh, r2, hr2, h2) = tables.store(
            _sums(cells, search).drop("likelihood", "g"), p * h, r * r / d, h * r / d, h * h / d, r * r, h * r, h * h
        )
        size = rr / along
        turn = max(0.0, rr - 2 * size * hr + size * size * hh) / rr
        rest = r - size * h
        search = search.select(
            "side", "id", "x", (F.col("y") + size * p).alias("y"), rest.alias("r"), (rest / d + turn * p).alias("p")
        )
        if r2 - 2 * size * hr2 + size * size * h2 <= goal * goal:
            return search
    raise ArithmeticError(f"a step did not settle in {MOST_PASSES} passes")
