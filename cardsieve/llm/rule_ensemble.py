"""A sparse rule ensemble (Friedman and Popescu, 2008), small enough to inspect and to run as a Spark expression.

Shallow boosted trees are used only to generate candidate rules: the path to each node is a conjunction of
thresholds on statistics. An L1-regularized logistic regression then weights the rules and selects a small subset.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.llm.learning import sigmoid
from cardsieve.operators.tree_growth import (
    MAX_BINS,
    NO_SPLIT,
    Block,
    BoosterSettings,
    FitSpec,
)

# Candidate L1 penalties, as fractions of the smallest penalty that sets every rule weight to zero.
_PENALTY_PATH = np.geomspace(0.5, 0.001, 13)

_VALIDATION_FOLDS = 5
_MAX_NEWTON_STEPS = 30
_MAX_SWEEPS = 50
_MAX_NEW_RULES_PER_STEP = 20
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class RuleSettings:
    """Rule generation settings: number of ``trees``, maximum ``conditions`` per rule, and ``quantiles`` for binning."""

    trees: int = 60
    conditions: int = 3
    quantiles: int = 128
    seed: int = 7


class Condition(NamedTuple):
    statistic: str
    at_least: bool
    threshold: float

    def holds(
        self, statistics: Mapping[str, np.ndarray] | Column
    ) -> np.ndarray | Column:
        value = statistics[self.statistic]
        return value >= self.threshold if self.at_least else value < self.threshold


@dataclass(frozen=True)
class Rule:
    """Adds ``weight`` to the log-odds when all conditions hold. ``support`` is the fraction of matching examples."""

    conditions: tuple[Condition, ...]
    weight: float = 0.0
    support: float = 0.0

    def holds(
        self, statistics: Mapping[str, np.ndarray] | Column
    ) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(
            f"{name} {'>=' if at_least else '<'} {threshold:.4g}"
            for name, at_least, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...] = ()

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as a native Spark expression over a struct of statistics."""
        terms = [
            F.when(rule.holds(statistics), rule.weight).otherwise(0.0)
            for rule in self.rules
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def objections(self, statistics: Column) -> Column:
        """Describe the matched negative rules and unmatched positive rules, by descending absolute weight."""
        reasons = [
            F.when(
                rule.holds(statistics) == (rule.weight < 0),
                str(rule) if rule.weight < 0 else f"NOT ({rule})",
            )
            for rule in sorted(self.rules, key=lambda rule: -abs(rule.weight))
        ]
        return F.array_compact(F.array(*reasons).cast("array<string>"))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str | bytes) -> "RuleEnsemble":
        data = json.loads(text)
        rules = (
            Rule(
                **fields
                | {"conditions": tuple(map(Condition._make, fields["conditions"]))}
            )
            for fields in data["rules"]
        )
        return cls(data["intercept"], tuple(rules))


def fit_rules(
    statistics: Mapping[str, np.ndarray], labels: np.ndarray, settings: RuleSettings
) -> RuleEnsemble:
    """Fit an ensemble to already shuffled examples. If a class is missing, return a smoothed intercept-only model.

    Every fifth example is held out from the trees for validation. The strongest penalty whose validation loss is
    within one standard error of the best is selected, and the weights are then refitted on all examples.
    """
    if not 0 < labels.sum() < len(labels):
        return RuleEnsemble(_smoothed_log_odds(labels))
    val_mask = np.arange(len(labels)) % _VALIDATION_FOLDS == 0
    candidates = _generate_candidate_rules(
        {name: values[~val_mask] for name, values in statistics.items()},
        labels[~val_mask],
        settings,
    )
    rules = _deduplicate_rules(candidates, statistics)
    if not rules:
        return RuleEnsemble(_smoothed_log_odds(labels))
    rule_matrix = np.array([rule.holds(statistics) for rule in rules])
    penalties = (
        _PENALTY_PATH
        * np.abs(_masked_sums(rule_matrix, labels - labels.mean())).max()
        / len(labels)
    )

    fits = lasso_path(rule_matrix[:, ~val_mask], labels[~val_mask], penalties)
    margins = np.array(
        [_compute_margins(rule_matrix[:, val_mask], *fit) for fit in fits]
    )
    losses = np.logaddexp(0, np.where(labels[val_mask], -margins, margins))
    excess_loss = losses - losses[losses.mean(axis=1).argmin()]
    penalty_index = np.argmax(
        excess_loss.mean(axis=1) <= excess_loss.std(axis=1) / np.sqrt(val_mask.sum())
    )

    *_, (intercept, weights) = lasso_path(
        rule_matrix, labels, penalties[: penalty_index + 1]
    )
    selected_rules = [
        Rule(rules[i].conditions, float(weights[i]), float(rule_matrix[i].mean()))
        for i in np.flatnonzero(weights)
    ]
    selected_rules.sort(
        key=lambda rule: -abs(rule.weight) * (rule.support * (1 - rule.support)) ** 0.5
    )
    return RuleEnsemble(float(intercept), tuple(selected_rules))


def lasso_path(
    rule_matrix: np.ndarray, labels: np.ndarray, penalties: Sequence[float]
) -> Iterator[tuple[float, np.ndarray]]:
    """For each penalty, yield the intercept and weights that minimise mean log loss plus the L1 penalty on the weights.

    Each Newton step is solved by coordinate descent over an active set: the rules with nonzero weights plus those
    with the largest gradients (Friedman, Hastie and Tibshirani, 2010). ``rule_matrix`` has shape (rule, example).
    """
    intercept = _smoothed_log_odds(labels)
    weights = np.zeros(len(rule_matrix))
    for penalty in penalties:
        for _ in range(_MAX_NEWTON_STEPS):
            predicted = sigmoid(_compute_margins(rule_matrix, intercept, weights))
            residuals = (labels - predicted) / len(labels)
            hessians = np.maximum(predicted * (1 - predicted), 1e-5) / len(labels)
            abs_gradients = np.where(
                weights == 0, np.abs(_masked_sums(rule_matrix, residuals)), 0
            )
            candidates = np.argsort(-abs_gradients, stable=True)[
                :_MAX_NEW_RULES_PER_STEP
            ]
            active = np.union1d(
                np.flatnonzero(weights), candidates[abs_gradients[candidates] > penalty]
            )

            # Centre the rule features so the unpenalized intercept can be solved separately.
            means = _masked_sums(rule_matrix[active], hessians) / hessians.sum()
            centred = rule_matrix[active] - means[:, None]
            new_weights = _descend(
                (centred * hessians) @ centred.T,
                centred @ residuals,
                weights[active],
                penalty,
            )
            weight_deltas = new_weights - weights[active]
            intercept_delta = residuals.sum() / hessians.sum() - means @ weight_deltas
            intercept, weights[active] = intercept + intercept_delta, new_weights
            if np.abs(weight_deltas).max(initial=abs(intercept_delta)) < _TOLERANCE:
                break
        yield intercept, weights.copy()


def _descend(
    gram: np.ndarray, neg_gradients: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    weights = weights.copy()
    neg_gradients = neg_gradients.copy()
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for i in np.flatnonzero(gram.diagonal() > 1e-12):
            correlation = neg_gradients[i] + gram[i, i] * weights[i]
            new_weight = (
                np.sign(correlation) * max(abs(correlation) - penalty, 0) / gram[i, i]
            )
            if new_weight != weights[i]:
                neg_gradients -= gram[i] * (new_weight - weights[i])
                weights[i] = new_weight
        if np.abs(weights - prev_weights).max(initial=0) < _TOLERANCE / 10:
            break
    return weights


def _generate_candidate_rules(
    statistics: Mapping[str, np.ndarray], labels: np.ndarray, settings: RuleSettings
) -> Iterator[Rule]:
    names = list(statistics)
    row_indices = np.arange(len(labels))
    bin_edges = [
        _compute_bin_edges(values, settings.quantiles) for values in statistics.values()
    ]
    columns = np.arange(len(names))
    bins = np.column_stack(
        [
            edges.searchsorted(values, "right")
            for edges, values in zip(bin_edges, statistics.values())
        ]
    )
    block = Block(
        row_indices,
        labels,
        np.zeros_like(row_indices),
        *np.unique(columns * MAX_BINS + bins, return_inverse=True),
    )
    # Subsample rows and features to diversify the trees, and therefore the rules.
    booster_settings = BoosterSettings(
        settings.trees,
        settings.conditions,
        0.1,
        0.6,
        0.5,
        min_child_weight=0.25,
        l2=1.0,
        l1=0.0,
        seed=settings.seed,
    )
    fit_spec = FitSpec(booster_settings, positive_weight=1)
    margins = np.zeros(len(labels))
    for round_index in range(settings.trees):
        tree = block.grow(fit_spec, margins, round_index, columns)
        block.advance(margins, fit_spec, [tree], columns)
        paths, node_rows = {0: {}}, {0: row_indices}
        for node in np.flatnonzero(tree["cell"] != NO_SPLIT):
            name = names[tree["cell"][node] // MAX_BINS]
            left, right = block.divide(node_rows[node], tree["cell"][node], columns)
            midpoint = (
                float(statistics[name][left].max() + statistics[name][right].min()) / 2
            )
            for child, at_least, child_rows in (
                (2 * node + 1, False, left),
                (2 * node + 2, True, right),
            ):
                # A deeper split on the same statistic and direction is tighter, so it replaces the earlier threshold.
                paths[child], node_rows[child] = (
                    paths[node] | {(name, at_least): midpoint},
                    child_rows,
                )
                yield Rule(
                    tuple(
                        sorted(
                            Condition(*key, threshold)
                            for key, threshold in paths[child].items()
                        )
                    )
                )


def _compute_bin_edges(values: np.ndarray, quantiles: int) -> np.ndarray:
    """Place bin edges at quantiles and at the widest value gaps, which isolate rare clusters of low-quality text."""
    num_edges = min(quantiles, MAX_BINS // 2) - 1
    distinct_values = np.unique(values)
    gap_edges = distinct_values[1:][
        np.argsort(-np.diff(distinct_values), stable=True)[:num_edges]
    ]
    return np.union1d(
        np.quantile(values, np.linspace(0, 1, num_edges + 2)[1:-1], method="higher"),
        gap_edges,
    )


def _deduplicate_rules(
    rules: Iterator[Rule], statistics: Mapping[str, np.ndarray]
) -> list[Rule]:
    """Keep one rule per distinct split of the examples, preferring fewer conditions and then lower support."""
    rules_by_split = {}
    for rule in sorted(
        dict.fromkeys(rules),
        key=lambda rule: (len(rule.conditions), rule.holds(statistics).sum()),
    ):
        matches = rule.holds(statistics)
        rules_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    return list(rules_by_split.values())


def _compute_margins(
    rule_matrix: np.ndarray, intercept: float, weights: np.ndarray
) -> np.ndarray:
    return intercept + weights[weights != 0] @ rule_matrix[weights != 0]


def _masked_sums(rule_matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.einsum("re,e->r", rule_matrix, values)


def _smoothed_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree, since a chain of hundreds of additions is too deep for Spark's analyzer."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
