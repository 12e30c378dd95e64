"""Crossed effects against an exact dense solver."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickindex.plans.model_reports import ad_quality, adjusted_rates

SCHEMA = "left string, right string, n bigint, k bigint"


def exact_rates(cells: list[tuple]) -> dict[str, float]:
    """Newton's method with the full Hessian and halved steps."""
    lefts, rights = sorted({c[0] for c in cells}), sorted({c[1] for c in cells})
    design = np.zeros((len(cells), 1 + len(lefts) + len(rights)))
    design[:, 0] = 1
    for i, (left, right, _, _) in enumerate(cells):
        design[i, 1 + lefts.index(left)] = design[i, 1 + len(lefts) + rights.index(right)] = 1
    n, k = (np.array([c[j] for c in cells], float) for j in (2, 3))
    penalty = np.ones(design.shape[1])
    penalty[0] = 0

    def value(x):
        return k @ (design @ x) - n @ np.logaddexp(0, design @ x) - penalty @ (x * x) / 2

    x = np.zeros(design.shape[1])
    for _ in range(200):
        rate = 1 / (1 + np.exp(-design @ x))
        slope = design.T @ (k - n * rate) - penalty * x
        step = np.linalg.solve((design.T * (n * rate * (1 - rate))) @ design + np.diag(penalty), slope)
        while value(x + step) < value(x) - 1e-9 * abs(value(x)):
            step /= 2
        x = x + step
    return dict(zip(rights, 1 / (1 + np.exp(-(x[0] + x[1 + len(lefts) :])))))


def crossed(rng: random.Random) -> list[tuple]:
    """Made-up counts: one referrer holds a third of all ids, and most ads run on a few referrers."""
    cells = []
    for ad in range(30):
        for site in {0, *rng.sample(range(1, 12), 3)}:
            n = rng.randint(1, 40) * (20 if site == 0 else 3)
            cells.append((f"site{site}", f"ad{ad}", n, sum(rng.random() < 0.02 * (1 + site) for _ in range(n))))
    return cells


@pytest.mark.parametrize(
    "cells",
    [
        crossed(random.Random(1)),
        # Ads that share no referrer, with very different counts, always or never clicked.
        [("a", "x", 100_000, 99_999), ("b", "y", 50_000, 3), ("c", "z", 1, 1), ("d", "w", 7, 0), ("d", "", 9, 9)],
        [("", "x", 1, 0), ("", "y", 1, 1)],
    ],
)
def test_adjusted_rates_equal_an_exact_solver(spark, cells):
    got = {r.ad_id: r.adjusted_rate for r in adjusted_rates(spark.createDataFrame(cells, SCHEMA)).collect()}
    assert got == pytest.approx(exact_rates(cells), rel=1e-3)


@pytest.mark.parametrize("cells", [[("a", "x", 5, 0), ("b", "x", 2, 0)], [("a", "x", 5, 5)], []])
def test_no_adjusted_rate_without_both_outcomes(spark, cells):
    rows = adjusted_rates(spark.createDataFrame(cells, SCHEMA)).collect()
    assert all(r.adjusted_rate is None for r in rows) and len(rows) == len({c[1] for c in cells})


def test_every_ad_of_the_logs_has_one_row(spark, odd_dir):
    rows = ad_quality(spark, odd_dir).collect()
    assert rows and len({r.ad_id for r in rows}) == len(rows)
    assert all(0 <= r.clicked <= r.impressions and 0 < r.adjusted_rate < 1 for r in rows)
