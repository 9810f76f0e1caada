"""A sparse rule ensemble for binary classification, compiled to a Spark expression.

The method is from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Shallow
boosted trees generate one candidate rule for the path to each node, and a lasso logistic regression
selects a sparse subset. Training runs on a bounded in-memory sample; scoring needs no Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_LEAF_ROWS = 3
_LEARNING_RATE = 0.3
_LASSO_STEPS = 400


@dataclass(frozen=True, order=True)
class Condition:
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        rules = (
            f"{w:+.3f} if {' and '.join(map(str, rule))}"
            for rule, w in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])

    @property
    def statistics(self) -> set[str]:
        """The names of the feature columns that the rules reference."""
        return {condition.statistic for rule in self.weights for condition in rule}

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the :attr:`statistics` columns."""
        log_odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            predicates = (
                condition.holds(F.col(condition.statistic)) for condition in rule
            )
            log_odds += F.when(
                reduce(lambda a, b: a & b, predicates), weight
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to named feature columns and 0/1 labels. A higher penalty keeps fewer rules.

    Unless both classes are present, the model has no rules and predicts the smoothed positive
    rate, which is 0.5 for an empty sample.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(set(labels)) < 2:
        return RuleEnsemble(prior, {})
    candidates = set(
        _generate_boosted_rules(features, labels, prior, n_trees, max_depth, seed)
    )
    # Deduplicate rules that split the rows identically. The widest margin sorts last and is kept.
    ordered = sorted(
        candidates, key=lambda rule: (_margin(rule, features), -len(rule), rule)
    )
    masks = (_rule_mask(rule, features) for rule in ordered)
    rules = list(
        {
            (mask ^ mask[0]).tobytes(): rule for mask, rule in zip(masks, ordered)
        }.values()
    )
    if not rules:
        return RuleEnsemble(prior, {})
    design = np.array([_rule_mask(rule, features) for rule in rules]).T
    intercept, weights = _fit_lasso_logistic(design, labels, penalty)
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )


def _rule_mask(rule: Rule, features: dict[str, np.ndarray]) -> np.ndarray:
    return np.all(
        [condition.holds(features[condition.statistic]) for condition in rule], axis=0
    )


def _margin(rule: Rule, features: dict[str, np.ndarray]) -> float:
    """Return the distance from the rule's boundary to the nearest row, in standard deviations."""
    signed_distances = [
        (features[c.statistic] - c.threshold)
        / features[c.statistic].std()
        * (1 if c.above else -1)
        for c in rule
    ]
    return float(np.abs(np.min(signed_distances, axis=0)).min())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield the path to every node of gradient-boosted trees, each fit on half of the features."""
    rng = np.random.default_rng(seed)
    names = sorted(features)
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        probabilities = _sigmoid(log_odds)
        residual = labels - probabilities
        hessian = probabilities * (1 - probabilities)
        feature_subset = rng.permutation(names)[: (len(names) + 1) // 2].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            split = len(path) < max_depth and _find_best_split(
                features, feature_subset, rows, residual, hessian
            )
            if not split:
                newton_step = residual[rows].sum() / (hessian[rows].sum() + 1)
                log_odds[rows] += _LEARNING_RATE * newton_step
                continue
            name, threshold = split
            for above in (False, True):
                condition = Condition(name, above, threshold)
                other_conditions = [
                    c for c in path if (c.statistic, c.above) != (name, above)
                ]
                rule = tuple(sorted([*other_conditions, condition]))
                nodes.append((rule, rows[condition.holds(features[name][rows])]))
                yield rule


def _find_best_split(
    features: dict[str, np.ndarray],
    feature_subset: Sequence[str],
    rows: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[str, float] | None:
    """Return the feature and threshold that reduce the loss most, or None if no split does."""
    best_split, best_gain = None, 1e-6
    for name in feature_subset:
        order = rows[np.argsort(features[name][rows], kind="stable")]
        values = features[name][order]
        cum_resid = residual[order].cumsum()
        cum_hess = hessian[order].cumsum()
        splits = np.flatnonzero(values[:-1] < values[1:])
        splits = splits[
            (splits >= _MIN_LEAF_ROWS - 1) & (splits < len(rows) - _MIN_LEAF_ROWS)
        ]
        gains = (
            cum_resid[splits] ** 2 / (cum_hess[splits] + 1)
            + (cum_resid[-1] - cum_resid[splits]) ** 2
            / (cum_hess[-1] - cum_hess[splits] + 1)
            - cum_resid[-1] ** 2 / (cum_hess[-1] + 1)
        )
        if gains.max(initial=0) > best_gain:
            split_index = splits[gains.argmax()]
            best_gain = gains.max()
            best_split = name, float(values[split_index] + values[split_index + 1]) / 2
    return best_split


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimise mean log-loss plus ``penalty`` times the L1 norm of the weights, using FISTA."""
    means = design.mean(axis=0, dtype=np.float32)
    centred = np.column_stack([np.ones(len(design), np.float32), design - means])
    step = float(4 * len(design) / np.linalg.eigvalsh(centred.T @ centred)[-1])
    shrinkage = np.append(0, np.full(len(means), step * penalty)).astype(np.float32)
    targets = labels.astype(np.float32)
    weights = lookahead = np.zeros(centred.shape[1], np.float32)
    for i in range(_LASSO_STEPS):
        updated = lookahead - step * (
            centred.T @ (_sigmoid(centred @ lookahead) - targets)
        ) / len(design)
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = updated, updated + i / (i + 3) * (updated - weights)
    return float(weights[0] - means @ weights[1:]), weights[1:]
