"""Evaluate scores against labels. ``scored_df`` always has ``is_fraud`` (0 or 1) and ``fraud_proba``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.numbers import apply_threshold
from cardsieve.functions.sql import string_array_sql, named_exprs
from cardsieve.operators.features.catalog import unpivot_categorical_features
from cardsieve.operators.folds import NUM_FOLDS
from cardsieve.operators.ordering import with_cumulative_sums, with_row_number

# Candidate thresholds run from 0.01 up to this percentage, in steps of 0.01.
MAX_THRESHOLD_PCT = 98

# SQL for the score rounded down to a whole percentage.
_ROUNDED_PCT_SQL = "rint(fraud_proba * 100)"
SCORE_PCT_SQL = f"coalesce(nanvl(if(fraud_proba >= {_ROUNDED_PCT_SQL} / 100, {_ROUNDED_PCT_SQL}, {_ROUNDED_PCT_SQL} - 1), 0), 0)"

COHORTS = ("caught", "missed", "false_alarm", "cleared")

_CLASS_COUNT_AGGS = {
    "frauds": "count_if(is_fraud = 1)",
    "others": "count_if(is_fraud = 0)",
}


def cohort(threshold: float | Column) -> Column:
    """Assign a scored user to one of the confusion matrix ``COHORTS`` at the given threshold."""
    is_flagged = apply_threshold(F.col("fraud_proba"), threshold) == 1
    fraud_cohort = F.when(is_flagged, "caught").otherwise("missed")
    return (
        F.when(F.col("is_fraud") == 1, fraud_cohort)
        .when(is_flagged, "false_alarm")
        .otherwise("cleared")
    )


def f1_curve(scored_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix and the F1 of the fraud class at every candidate threshold.

    Users are aggregated once into bins by score, rounded down to a whole percentage. All thresholds
    are then evaluated from those bins, of which there are at most 101.
    """
    return _f1_curves_by_key(
        scored_df.groupBy(*named_exprs(reached=SCORE_PCT_SQL)).agg(
            *named_exprs(**_CLASS_COUNT_AGGS)
        )
    )


def _f1_curves_by_key(bins: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute one ``f1_curve`` per key from the class counts in each score bin (``reached``)."""

    def count_users_sql(count_field: str, comparison: str) -> str:
        return f"aggregate(bins, 0L, (n, bin) -> n + if(bin.reached {comparison} threshold_pct, bin.{count_field}, 0))"

    f1_sql = "coalesce(try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives), 0D)"
    return (
        bins.groupBy(*keys)
        .agg(*named_exprs(bins="collect_list(struct(reached, frauds, others))"))
        .selectExpr("*", f"explode(sequence(1, {MAX_THRESHOLD_PCT})) AS threshold_pct")
        .selectExpr(
            *keys,
            "threshold_pct",
            "threshold_pct / 100 AS threshold",
            f"{count_users_sql('frauds', '>=')} AS true_positives",
            f"{count_users_sql('others', '>=')} AS false_positives",
            f"{count_users_sql('frauds', '<')} AS false_negatives",
            f"{count_users_sql('others', '<')} AS true_negatives",
        )
        .selectExpr("*", f"{f1_sql} AS f1")
    )


def best_threshold(scored_df: DataFrame) -> DataFrame:
    """Return one row for the candidate threshold with the highest F1. Ties go to the lowest threshold."""
    best_df = f1_curve(scored_df).orderBy(F.desc("f1"), "threshold").limit(1)
    return best_df.select(
        "threshold", "f1", "true_positives", "false_positives", "false_negatives"
    )


def tuned_threshold(scored_df: DataFrame) -> float:
    """Return the threshold selected by ``best_threshold`` as a float."""
    return best_threshold(scored_df).first().threshold


def held_out_thresholds(scored_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """For each ``fold``, return the threshold tuned on the other folds, its ``tuning_f1`` and the held-out metrics.

    The F1 from ``best_threshold`` is the maximum over 98 candidates on the same users, so it is optimistically biased.
    Here no user is evaluated at a threshold tuned on their own score, and the variation across folds shows how stable
    the threshold is. A fold gets a row only if it has both held-out and tuning users. All folds share one aggregation.
    """
    bins = scored_df.groupBy(*named_exprs(own_fold="fold", reached=SCORE_PCT_SQL)).agg(
        *named_exprs(**_CLASS_COUNT_AGGS)
    )
    split_bins = bins.selectExpr(
        "*", f"explode(sequence(1, {num_folds})) AS fold"
    ).selectExpr("*", "own_fold = fold AS judged")
    metrics_sql = (
        "struct(f1, true_positives, false_positives, false_negatives, true_negatives)"
    )
    split_aggs = named_exprs(
        tuning_f1="max(f1) FILTER (WHERE NOT judged)",
        own=f"max({metrics_sql}) FILTER (WHERE judged)",
    )
    candidates = (
        _f1_curves_by_key(split_bins, ["fold", "judged"])
        .groupBy("fold", "threshold")
        .agg(*split_aggs)
        .dropna()
    )
    best_agg = named_exprs(
        best="max_by(struct(threshold, tuning_f1, own), struct(tuning_f1, -threshold))"
    )
    return (
        candidates.groupBy("fold")
        .agg(*best_agg)
        .select("fold", "best.threshold", "best.tuning_f1", "best.own.*")
    )


def confusion_cohorts(
    scored_df: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return the size and mean score of all four cohorts at each named threshold, including empty cohorts."""
    threshold_structs = [
        F.struct(F.lit(name).alias("cut"), F.lit(threshold).alias("threshold"))
        for name, threshold in thresholds.items()
    ]
    exploded_thresholds = F.inline(F.array(*threshold_structs))
    user_cohorts = scored_df.select(
        "is_fraud", "fraud_proba", exploded_thresholds
    ).withColumn("cohort", cohort(F.col("threshold")))
    all_cohorts = scored_df.sparkSession.sql(
        f"SELECT explode({string_array_sql(COHORTS)}) AS cohort"
    )
    return (
        user_cohorts.unionByName(
            all_cohorts.select("cohort", exploded_thresholds), allowMissingColumns=True
        )
        .groupBy("cut", "cohort", "threshold")
        .agg(*named_exprs(users="count(is_fraud)", mean_proba="avg(fraud_proba)"))
    )


def ranked_cohorts(
    scored_df: DataFrame, threshold: float, carry: Sequence[str] = ()
) -> DataFrame:
    """Rank users by descending score within the caught, missed and false alarm cohorts, appending the ``carry`` columns."""
    user_cohorts = scored_df.select(
        "id_user", cohort(threshold).alias("cohort"), "fraud_proba", *carry
    )
    review_df = user_cohorts.filter("cohort != 'cleared'")
    ranked_df = with_row_number(
        review_df, "cohort_rank", [F.desc("fraud_proba"), "id_user"], keys=["cohort"]
    )
    return ranked_df.select("id_user", "cohort", "fraud_proba", "cohort_rank", *carry)


def segment_error_rates(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Compute cohort sizes, miss rate and false alarm rate for every value of the categorical features."""
    count_aggs = named_exprs(
        caught="count_if(cohort = 'caught')",
        missed="count_if(cohort = 'missed')",
        false_alarms="count_if(cohort = 'false_alarm')",
        cleared="count_if(cohort = 'cleared')",
    )
    rate_exprs = named_exprs(
        miss_rate="try_divide(missed, caught + missed)",
        false_alarm_rate="try_divide(false_alarms, false_alarms + cleared)",
    )
    unpivoted_df = unpivot_categorical_features(
        scored_df.withColumn("cohort", cohort(threshold)), ["cohort"]
    )
    return (
        unpivoted_df.groupBy("feature", "category")
        .agg(*count_aggs)
        .select("*", *rate_exprs)
    )


def ranking_quality(scored_df: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC and average precision, using cumulative counts over the distinct scores."""
    class_counts = scored_df.groupBy("fraud_proba").agg(
        *named_exprs(**_CLASS_COUNT_AGGS)
    )
    negatives_below_sql = "others_in_all - others_so_far + others / 2"
    precision_sql = "frauds_so_far / (frauds_so_far + others_so_far)"
    return with_cumulative_sums(
        class_counts, list(_CLASS_COUNT_AGGS), [F.desc("fraud_proba")]
    ).selectExpr(
        "coalesce(sum(frauds + others), 0) AS users",
        "coalesce(sum(frauds), 0) AS frauds",
        f"try_divide(sum(frauds * ({negatives_below_sql})), double(sum(frauds)) * sum(others)) AS roc_auc",
        f"try_divide(sum(frauds * ({precision_sql})), sum(frauds)) AS average_precision",
    )


def score_calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean score with the observed fraud rate in equal-width score bins, including empty bins."""
    bin_sql = f"int(least(floor({num_bins} * fraud_proba), {num_bins - 1})) AS band"
    all_bins = scored_df.sparkSession.sql(
        f"SELECT explode(sequence(0, {num_bins - 1})) AS band"
    )
    binned_df = scored_df.selectExpr(bin_sql, "is_fraud", "fraud_proba").unionByName(
        all_bins, allowMissingColumns=True
    )
    return binned_df.groupBy("band").agg(
        *named_exprs(
            users="count(is_fraud)",
            frauds="count_if(is_fraud = 1)",
            mean_proba="avg(fraud_proba)",
            fraud_rate="avg(is_fraud)",
        )
    )


def with_best_round(losses: DataFrame) -> DataFrame:
    """Add ``is_best``, marking the earliest ``round_no`` with the lowest ``logloss`` in each fold."""
    rank = F.row_number().over(
        Window.partitionBy("fold").orderBy("logloss", "round_no")
    )
    return losses.withColumn("is_best", rank == 1)
