import math
import random
from collections import Counter
from statistics import fmean

import pytest

from cardsieve.operators import evaluation
from tests import brute_force
from tests.rows import make_df, collect_tuples

RNG = random.Random(4)
THRESHOLD_GRID = [pct / 100 for pct in range(101)]
SCORES = [
    (int(RNG.random() < p), p)
    for p in 2 * THRESHOLD_GRID + [math.nextafter(p, 0) for p in THRESHOLD_GRID]
]


def make_scores_df(spark, pairs):
    rows = [(user_id, label, score) for user_id, (label, score) in enumerate(pairs)]
    return make_df(spark, rows, "id_user bigint, is_fraud int, fraud_proba double")


def test_f1_curve_is_exact_at_and_just_below_every_threshold(spark):
    def confusion_counts(threshold):
        counts = Counter((label, score >= threshold) for label, score in SCORES)
        return counts[1, True], counts[0, True], counts[1, False], counts[0, False]

    assert collect_tuples(evaluation.f1_curve(make_scores_df(spark, SCORES))) == [
        (
            pct,
            threshold,
            *confusion_counts(threshold),
            brute_force.f1(SCORES, threshold),
        )
        for pct, threshold in enumerate(THRESHOLD_GRID[1:99], 1)
    ]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(0, 0.105), (0, 0.405), (1, 0.355), (1, 0.805)], (0.11, 0.8, 2, 1, 0)),
        ([(0, 0.5)], (0.01, 0.0, 0, 1, 0)),
        ([(1, math.nan)], (0.01, 0.0, 0, 0, 1)),
        ([], (0.01, 0.0, 0, 0, 0)),
    ],
)
def test_best_threshold_breaks_ties_by_lowest_value(spark, pairs, expected):
    assert collect_tuples(evaluation.best_threshold(make_scores_df(spark, pairs))) == [
        expected
    ]


@pytest.mark.parametrize("folds", [(1, 2, 3, 4, 5), (2, 5), (3,), ()])
def test_held_out_fold_is_evaluated_at_threshold_tuned_on_other_folds(spark, folds):
    rng = random.Random(6)
    rows = [(rng.choice(folds), *pair) for pair in SCORES if folds]
    expected = []
    for fold in folds:
        held_out, tuning_set = (
            [
                (label, score)
                for row_fold, label, score in rows
                if (row_fold == fold) == in_fold
            ]
            for in_fold in (True, False)
        )
        if tuning_set:
            best_threshold = max(
                THRESHOLD_GRID[1:99],
                key=lambda threshold: brute_force.f1(tuning_set, threshold),
            )
            counts = Counter(
                (label, score >= best_threshold) for label, score in held_out
            )
            confusion_counts = (
                counts[1, True],
                counts[0, True],
                counts[1, False],
                counts[0, False],
            )
            expected.append(
                (
                    fold,
                    best_threshold,
                    brute_force.f1(tuning_set, best_threshold),
                    brute_force.f1(held_out, best_threshold),
                    *confusion_counts,
                )
            )
    scores_df = make_df(spark, rows, "fold int, is_fraud int, fraud_proba double")
    assert collect_tuples(evaluation.held_out_thresholds(scores_df)) == expected


def test_ranking_quality_matches_pairwise_reference(spark, many_slices):
    precisions = [
        fmean(label for label, score in SCORES if score >= threshold)
        for is_fraud, threshold in SCORES
        if is_fraud
    ]
    expected = (
        len(SCORES),
        len(precisions),
        brute_force.roc_auc(SCORES),
        fmean(precisions),
    )
    assert collect_tuples(
        evaluation.ranking_quality(make_scores_df(spark, SCORES))
    ) == [pytest.approx(expected)]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1, 0.3)], (1, 1, None, 1.0)),
        ([(0, 0.3)], (1, 0, None, None)),
        ([], (0, 0, None, None)),
    ],
)
def test_roc_auc_is_null_without_both_classes(spark, pairs, expected):
    assert collect_tuples(evaluation.ranking_quality(make_scores_df(spark, pairs))) == [
        expected
    ]


def test_empty_cohorts_and_calibration_bins_are_included(spark):
    scores_df = make_scores_df(spark, [(1, 1.0), (1, 0.9), (0, 0.25)])
    assert collect_tuples(
        evaluation.confusion_cohorts(scores_df, {"fixed": 0.9}),
        "cohort",
        "users",
        "mean_proba",
    ) == [
        ("caught", 2, 0.95),
        ("cleared", 1, 0.25),
        ("false_alarm", 0, None),
        ("missed", 0, None),
    ]
    bins = collect_tuples(evaluation.score_calibration(scores_df))
    assert len(bins) == 10
    assert (bins[0], bins[2], bins[9]) == (
        (0, 0, 0, None, None),
        (2, 1, 0, 0.25, 0),
        (9, 2, 2, 0.95, 1),
    )


def test_cohorts_are_ranked_by_score_then_user_id(spark, many_slices):
    scores_df = make_scores_df(
        spark, [(1, 0.6), (1, 0.9), (1, 0.6), (0, 0.5), (1, 0.1), (0, 0.1)]
    )
    assert collect_tuples(
        evaluation.ranked_cohorts(scores_df, 0.5), "cohort", "cohort_rank", "id_user"
    ) == [
        ("caught", 1, 1),
        ("caught", 2, 0),
        ("caught", 3, 2),
        ("false_alarm", 1, 3),
        ("missed", 1, 4),
    ]
