"""Sparse rule ensembles (RuleFit), fitted on a sample and applied as column expressions.

Shallow boosted trees generate conjunctions of threshold conditions, and lasso logistic regression
selects a sparse subset (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_BOOSTING_LEARNING_RATE = 0.15
_NEWTON_STEPS = 12
_MAX_SWEEPS = 40
_TOLERANCE = 1e-4


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a struct column or a mapping of names to arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _rule_applies(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are an intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as built-in expressions over a struct of statistics."""
        terms = [
            when(_rule_applies(rule, statistics), w).otherwise(0.0)
            for rule, w in self.rules
        ]
        terms.append(lit(self.intercept))
        # Sum pairwise to keep the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [
                reduce(operator.add, terms[i : i + 2]) for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    num_trees: int = 30,
    max_depth: int = 3,
    min_noise: float = 0.06,
) -> RuleEnsemble:
    """Fit a rule ensemble to a feature matrix and binary (0 or 1) labels.

    Spurious correlations grow with label noise and the square root of the sample size, so the lasso
    penalty does too. Noise is estimated from an initial fit's residuals, floored at ``min_noise``.
    If either class is missing, the model predicts the smoothed positive rate (0.5 with no examples).
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, ())
    columns = dict(zip(feature_names, features.T, strict=True))
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(
        _tree_paths(features, labels, feature_names, num_trees, max_depth), key=len
    ):
        covered = _rule_applies(rule, columns)
        rules_by_coverage.setdefault(np.packbits(covered ^ covered[0]).tobytes(), rule)
    rules = list(rules_by_coverage.values())
    design = np.column_stack(
        [np.ones(len(labels), bool), *(_rule_applies(r, columns) for r in rules)]
    )
    coefficients = _fit_lasso_logistic(
        design, labels, min_noise * len(labels) ** 0.5, prior
    )
    active = np.flatnonzero(coefficients)
    noise = np.std(
        labels - 1 / (1 + np.exp(-(design[:, active] @ coefficients[active])))
    )
    if noise > min_noise:
        coefficients = _fit_lasso_logistic(
            design, labels, noise * len(labels) ** 0.5, prior
        )
    intercept, *weights = coefficients.tolist()
    weighted_rules = zip(rules, weights, strict=True)
    return RuleEnsemble(
        intercept, tuple((rule, weight) for rule, weight in weighted_rules if weight)
    )


def _tree_paths(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Yield the path to each node of boosted regression trees. Splits sample half the features."""
    rng = np.random.default_rng(0)
    min_samples_leaf = max(2, len(labels) // 400)
    residuals = labels - labels.mean()
    for _ in range(num_trees):
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            if path:
                # Keep only the last condition per feature and direction, as it is the tightest.
                yield tuple({condition[:2]: condition for condition in path}.values())
            feature_subset = rng.permutation(len(feature_names))[
                : (len(feature_names) + 1) // 2
            ]
            split = len(path) < max_depth and _find_best_split(
                features[np.ix_(rows, feature_subset)],
                residuals[rows],
                min_samples_leaf,
            )
            if not split:
                residuals[rows] -= _BOOSTING_LEARNING_RATE * residuals[rows].mean()
                continue
            column = feature_subset[split[0]]
            threshold = split[1]
            for above in (False, True):
                child_rows = rows[(features[rows, column] > threshold) == above]
                nodes.append(
                    (
                        (*path, Condition(feature_names[column], above, threshold)),
                        child_rows,
                    )
                )


def _find_best_split(
    features: np.ndarray, targets: np.ndarray, min_samples_leaf: int
) -> tuple[int, float] | None:
    """Return the column and threshold that most reduce squared error, or None if no split does."""
    num_samples = len(targets)
    if num_samples < 2 * min_samples_leaf:
        return None
    order = np.argsort(features, axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    left_counts = np.arange(1, num_samples)[:, None]
    left_sums = np.cumsum((targets - targets.mean())[order], axis=0)[:-1]
    is_valid = (sorted_values[1:] > sorted_values[:-1]) & (
        np.minimum(left_counts, num_samples - left_counts) >= min_samples_leaf
    )
    gains = is_valid * left_sums**2 / (left_counts * (num_samples - left_counts))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    if gains[row, column] < 1e-12:
        return None
    return int(column), float(sorted_values[row : row + 2, column].mean())


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float, intercept: float
) -> np.ndarray:
    """Fit weights by Newton steps using coordinate descent. Weight 0 (intercept) is unpenalized."""
    packed, pattern_indices = np.unique(
        np.packbits(design, axis=1), axis=0, return_inverse=True
    )
    patterns = np.unpackbits(packed, axis=1, count=design.shape[1]).astype(float)
    totals = np.bincount(pattern_indices)
    positives = np.bincount(pattern_indices, labels)
    # Centring makes the rules nearly independent of the intercept, which speeds up convergence.
    means = totals @ patterns / totals.sum()
    means[0] = 0
    patterns -= means
    weights = np.zeros(design.shape[1])
    weights[0] = intercept
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-patterns @ weights))
        gradient = patterns.T @ (positives - totals * probs)
        # Floor the variance to avoid overshooting when probabilities are close to 0 or 1.
        hessian = (
            patterns.T * totals * np.maximum(probs * (1 - probs), 0.02)
        ) @ patterns
        _run_coordinate_descent(weights, gradient, hessian, penalty)
    weights[0] -= means @ weights
    return weights


def _run_coordinate_descent(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalty: float
) -> None:
    """Minimize an L1-penalized quadratic in place, changing each weight by at most 1."""
    initial_weights = weights.copy()
    for _ in range(_MAX_SWEEPS):
        max_delta = 0.0
        for index, row in enumerate(hessian):
            numerator = weights[index] * row[index] + gradient[index]
            if index:
                numerator -= max(-penalty, min(penalty, numerator))
            new_weight = max(
                initial_weights[index] - 1,
                min(initial_weights[index] + 1, numerator / row[index]),
            )
            if delta := new_weight - weights[index]:
                weights[index] += delta
                gradient -= delta * row
                max_delta = max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            return
