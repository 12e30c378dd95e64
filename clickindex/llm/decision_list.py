"""Learn an ordered list of readable rules that reject bad rows.

Sequential covering: grow one conjunction of threshold tests on two thirds of
the labelled rows, prune it on the other third, keep it if it is precise enough,
set aside the rows it covers, and repeat. The result is an ordered list, which
becomes one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Test:
    """One threshold test: ``feature >= bound`` if ``above``, else ``feature < bound``."""

    feature: int
    above: bool
    bound: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return (x[:, self.feature] >= self.bound) == self.above


Rule = tuple[Test, ...]


def covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    """Rows for which all tests of a rule hold."""
    out = np.ones(len(x), bool)
    for test in rule:
        out &= test.holds(x)
    return out


def _best_test(x: np.ndarray, bad: np.ndarray, n_bounds: int) -> tuple[float, Test | None]:
    """The test with the largest information gain about the bad rows."""
    p, n = bad.sum(), len(bad)
    best: tuple[float, Test | None] = (0.0, None)
    for feature in range(x.shape[1]):
        column = x[:, feature]
        bounds = np.unique(np.quantile(column, np.linspace(0, 1, n_bounds + 1)[1:], method="higher"))
        order = np.argsort(column)
        below = np.searchsorted(column[order], bounds)
        bad_below = np.concatenate([[0], np.cumsum(bad[order])])[below]
        for above, covered, hits in ((True, n - below, p - bad_below), (False, below, bad_below)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(hits > 0, hits * (np.log2(hits / covered) - np.log2(p / n)), 0.0)
            k = int(np.argmax(gain))
            if gain[k] > best[0] + 1e-9:
                best = (float(gain[k]), Test(feature, above, float(bounds[k])))
    return best


def _grow(x: np.ndarray, bad: np.ndarray, n_bounds: int, max_tests: int) -> Rule:
    rule: Rule = ()
    inside = np.ones(len(x), bool)
    while len(rule) < max_tests and not bad[inside].all():
        _, test = _best_test(x[inside], bad[inside], n_bounds)
        if test is None:
            break
        rule += (test,)
        inside &= test.holds(x)
    return rule


def _prune(rule: Rule, x: np.ndarray, bad: np.ndarray) -> Rule:
    """The shortest beginning of a rule with the best balance of bad over good rows."""

    def worth(part: Rule) -> float:
        hit = bad[covers(part, x)]
        return (2 * hit.sum() - len(hit)) / len(hit) if len(hit) else -1.0

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda part: (worth(part), -len(part)), default=())


def learn_rules(
    x: np.ndarray,
    bad: np.ndarray,
    precision: float = 0.95,
    min_rows: int = 5,
    max_rules: int = 32,
    max_tests: int = 4,
    n_bounds: int = 64,
    seed: int = 7,
) -> list[Rule]:
    """Ordered rules that reject bad rows.

    A rule is kept only if at least ``precision`` of all labelled rows it
    covers are bad and it covers ``min_rows`` new bad ones, so good rows stay.
    Without labels, or without bad rows, the list is empty.
    """
    rng = np.random.default_rng(seed)
    rules: list[Rule] = []
    left = np.ones(len(x), bool)
    while len(rules) < max_rules and (bad & left).sum() >= min_rows:
        grow = rng.random(len(x)) < 2 / 3
        rule = _grow(x[left & grow], bad[left & grow], n_bounds, max_tests)
        rule = _prune(rule, x[left & ~grow], bad[left & ~grow])
        hit = covers(rule, x) & left
        if not rule or (bad & hit).sum() < min_rows or bad[hit].mean() < precision or bad[covers(rule, x)].mean() < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rejected_by(rules: list[Rule], features: list[Column]) -> Column:
    """The number (from 1) of the first rule that holds for a row, 0 if none does."""
    out = F.lit(0)
    for k in range(len(rules), 0, -1):
        holds = F.lit(True)
        for test in rules[k - 1]:
            feature = features[test.feature]
            holds &= (feature >= test.bound) if test.above else (feature < test.bound)
        out = F.when(holds, F.lit(k)).otherwise(out)
    return out


def describe(rules: list[Rule], names: list[str]) -> list[str]:
    """Each rule in words."""
    return [" and ".join(f"{names[t.feature]} {'>=' if t.above else '<'} {t.bound:.4g}" for t in rule) for rule in rules]
