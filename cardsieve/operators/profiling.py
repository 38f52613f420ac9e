"""Profile and compare feature distributions across groups of users.

The exact statistics share one approach: count users per feature and value, then compute cumulative counts
in value order across range partitions, so that no single task has to process all of a feature's values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import array_sql, string_array_sql, named_exprs
from cardsieve.operators.features.catalog import (
    NUMERIC_FEATURES,
    unpivot_categorical_features,
    unpivot_numeric_features,
)
from cardsieve.operators.ordering import with_cumulative_sums
from cardsieve.sources.scratch import materialize

PERCENTILES = (1, 25, 50, 75, 90, 99)

# Values are compared at this many decimal places, so that floating-point error doesn't break ties.
_DECIMALS = 6


def round_sql(expr: str) -> str:
    """Return SQL that rounds a double for comparison. Whole numbers skip the slow decimal rounding."""
    return f"if({expr} = rint({expr}), {expr}, round({expr}, {_DECIMALS}))"


def fraud_rate_by_category(labelled_df: DataFrame) -> DataFrame:
    """Compute the fraud rate of each category value and its ``lift`` over the rate of all labelled users."""
    by_category = unpivot_categorical_features(labelled_df, ["is_fraud"]).groupBy(
        "feature", "category"
    )
    rates_df = materialize(
        by_category.agg(
            *named_exprs(
                users="count(*)", frauds="sum(is_fraud)", fraud_rate="avg(is_fraud)"
            )
        )
    )
    base_rate = rates_df.selectExpr("sum(frauds) / sum(users)").scalar()
    return rates_df.withColumn("lift", F.try_divide("fraud_rate", base_rate))


def feature_profile(features_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the mean, exact median, min and max of each numeric feature for a few groups, such as cohorts."""

    def value_at_rank(rank_sql: str) -> str:
        return f"min(if(n_so_far >= {rank_sql}, value, NULL))"

    agg_exprs = named_exprs(
        users="sum(n)",
        mean_value="least(greatest(sum(n * value) / sum(n), min(value)), max(value))",
        median_value=f"{value_at_rank('(n_in_all + 1) DIV 2')} / 2 + {value_at_rank('n_in_all DIV 2 + 1')} / 2",
        min_value="min(value)",
        max_value="max(value)",
    )
    counts_df = (
        unpivot_numeric_features(features_df, [group_col])
        .groupBy(group_col, "feature", "value")
        .agg(*named_exprs(n="count(*)"))
    )
    return (
        with_cumulative_sums(counts_df, ["n"], ["value"], keys=[group_col, "feature"])
        .groupBy(group_col, "feature")
        .agg(*agg_exprs)
    )


def feature_label_separation(labelled_df: DataFrame) -> DataFrame:
    """Compute each numeric feature's per-class mean and univariate ROC AUC."""
    return _compare_distributions(
        labelled_df.selectExpr("*", "is_fraud = 1 AS in_a"),
        mean_fraud="try_divide(sum(a_sum), sum(a))",
        mean_other="try_divide(sum(b_sum), sum(b))",
        roc_auc="try_divide(sum(a * (b_so_far - b / 2)), double(sum(a)) * sum(b))",
    )


def feature_drift(train_features: DataFrame, test_features: DataFrame) -> DataFrame:
    """Compute each numeric feature's train and test means and exact Kolmogorov-Smirnov distance."""
    train_df = train_features.selectExpr(*NUMERIC_FEATURES, "true AS in_a")
    test_df = test_features.selectExpr(*NUMERIC_FEATURES, "false AS in_a")
    return _compare_distributions(
        train_df.unionByName(test_df),
        train_mean="try_divide(sum(a_sum), sum(a))",
        test_mean="try_divide(sum(b_sum), sum(b))",
        ks_distance="max(abs(try_divide(a_so_far, a_in_all) - try_divide(b_so_far, b_in_all)))",
    )


def approx_feature_quantiles(
    labelled_df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the percentiles of each numeric feature per class, using mergeable sketches."""
    probabilities_sql = array_sql(f"{pct / 100}D" for pct in percentiles)
    return (
        unpivot_numeric_features(labelled_df, ["is_fraud"])
        .groupBy("feature", "is_fraud")
        .agg(
            *named_exprs(
                users="count(*)",
                estimates=f"percentile_approx(value, {probabilities_sql}, {round(1 / rank_error)})",
            )
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays({array_sql(percentiles)}, estimates)) AS (pct, estimate)",
        )
        .select("feature", "is_fraud", "pct", "users", "estimate")
    )


def _compare_distributions(features_df: DataFrame, **agg_exprs: str) -> DataFrame:
    """Compare users where ``in_a`` is true (sample ``a``) with the rest (``b``), returning one row per numeric feature.

    ``agg_exprs`` aggregate over a feature's distinct values. They can reference each sample's user count for a value
    (``a``, ``b``), and its cumulative count, total count and value sum (suffixes ``_so_far``, ``_in_all``, ``_sum``).
    """
    rounded_value = named_exprs(level=round_sql("value"))
    sample_aggs = named_exprs(
        a="count_if(in_a)",
        b="count_if(NOT in_a)",
        a_sum="sum(if(in_a, value, 0D))",
        b_sum="sum(if(in_a, 0D, value))",
    )
    counts_df = (
        unpivot_numeric_features(features_df, ["in_a"])
        .groupBy("feature", *rounded_value)
        .agg(*sample_aggs)
    )
    feature_names_df = features_df.sparkSession.sql(
        f"SELECT explode({string_array_sql(NUMERIC_FEATURES)}) AS feature"
    )
    cumulative_df = with_cumulative_sums(
        counts_df, ["a", "b"], ["level"], keys=["feature"]
    )
    return (
        cumulative_df.unionByName(feature_names_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*named_exprs(**agg_exprs))
    )
