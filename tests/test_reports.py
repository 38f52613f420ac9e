"""Tests for the data quality and profiling reports, using deliberately dirty synthetic data."""

from statistics import fmean, median

import pytest

from cardsieve.operators import profiling, quality
from cardsieve.operators.features.catalog import NUMERIC_FEATURES
from cardsieve.queries import inputs, inputs_sql, insights, insights_sql
from cardsieve.queries.data_folder import DataFolder
from cardsieve.sources.scratch import materialize
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.rows import log, collect_tuples, make_users_df


@pytest.fixture(scope="module")
def labelled(spark, made_up_data):
    return materialize(DataFolder(spark, made_up_data).labelled_features())


@pytest.fixture(scope="module")
def values(labelled):
    """Return the values of each numeric feature, keyed by (feature, label)."""
    users = labelled.toArrow().to_pylist()
    return {
        (feature, label): [user[feature] for user in users if user["is_fraud"] == label]
        for feature in NUMERIC_FEATURES
        for label in (0, 1)
    }


def round_values(numbers):
    return [round(number, 6) for number in numbers]


@pytest.mark.parametrize(
    "analysis, sql",
    [
        (inputs.input_quality_report, inputs_sql.COLUMN_DEFECTS),
        (inputs.user_key_check, inputs_sql.USER_KEY_PROBLEMS),
        (inputs.country_spelling_gaps, inputs_sql.COUNTRY_SPELLING_MISMATCHES),
        (insights.daily_decline_report, insights_sql.DAILY_DECLINES),
    ],
    ids=["columns", "keys", "countries", "declines"],
)
def test_reports_match_reference_sql_on_dirty_data(spark, made_up_data, analysis, sql):
    assert_same_rows(analysis(spark, made_up_data), run_sql(sql, made_up_data))


def test_counts_each_value_under_first_matching_defect_only(spark):
    transactions_df = log(
        spark,
        [
            {"amount": amount}
            for amount in (None, "", "NaN", " \t", "free", " nan", " 5 ")
        ],
    )
    tables = {
        "log": transactions_df.select("amount"),
        "empty": make_users_df(spark, []).select("email"),
    }
    report_df = quality.input_quality_report(tables)
    assert collect_tuples(report_df) == [
        ("empty", "email", 0, 0, 0, 0, 0),
        ("log", "amount", 7, 1, 2, 1, 2),
    ]


def test_medians_are_exact(labelled, values, many_slices):
    assert collect_tuples(profiling.feature_profile(labelled, "is_fraud")) == [
        pytest.approx(
            (
                label,
                feature,
                len(sample),
                fmean(sample),
                median(sample),
                min(sample),
                max(sample),
            )
        )
        for (feature, label), sample in sorted(
            values.items(), key=lambda item: item[0][::-1]
        )
    ]


def test_label_separation_matches_brute_force_roc_auc(labelled, values, many_slices):
    def roc_auc(feature):
        return brute_force.roc_auc(
            [
                (label, value)
                for label in (0, 1)
                for value in round_values(values[feature, label])
            ]
        )

    assert collect_tuples(profiling.feature_label_separation(labelled)) == [
        pytest.approx(
            (
                feature,
                fmean(values[feature, 1]),
                fmean(values[feature, 0]),
                roc_auc(feature),
            )
        )
        for feature in sorted(NUMERIC_FEATURES)
    ]


def test_drift_matches_kolmogorov_smirnov_distance(labelled, values, many_slices):
    def ks_distance(left, right):
        return max(
            abs(fmean(v <= x for v in left) - fmean(v <= x for v in right))
            for x in {*left, *right}
        )

    drift_df = profiling.feature_drift(
        labelled.filter("is_fraud = 0"), labelled.filter("is_fraud = 1")
    )
    assert dict(collect_tuples(drift_df, "feature", "ks_distance")) == pytest.approx(
        {
            name: ks_distance(
                round_values(values[name, 0]), round_values(values[name, 1])
            )
            for name in NUMERIC_FEATURES
        }
    )


def test_drift_is_null_for_all_features_when_test_set_is_empty(labelled):
    drift_df = profiling.feature_drift(labelled, labelled.filter("is_fraud = 2"))
    assert collect_tuples(drift_df, "test_mean", "ks_distance") == [(None, None)] * len(
        NUMERIC_FEATURES
    )
