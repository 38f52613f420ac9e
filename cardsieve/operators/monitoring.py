"""Payment monitoring reports: declines over time, and sketch-based estimates for cards and users.

Attempts with a null timestamp are excluded by counting non-null timestamps rather than filtering on them.
Spark would push such a filter below the cleaning step and parse every timestamp twice.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.sql import named_exprs
from cardsieve.functions.text import has_value
from cardsieve.functions.times import utc_date, utc_hour
from cardsieve.operators.history import with_outcome_flags

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1.2%.
_SKETCH_BITS = 13

# A top-k sketch tracking this many cards overcounts each by at most 1 / 4,600 of all failures.
_TRACKED_CARDS = 10_000

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_NUM_MERGE_GROUPS = 512


def daily_decline_report(attempts: DataFrame) -> DataFrame:
    """Count failures per UTC day, transaction type and error class, with the affected users and total amount."""
    is_failed = F.col("status") == "fail"
    partition_cols = ["tx_date", "transaction_type"]
    # Non-failed attempts collapse into one row per day and type, used only in the share's denominator.
    per_user_df = attempts.groupBy(
        utc_date(F.col("timestamp_tr")).alias("tx_date"),
        "transaction_type",
        F.when(is_failed, F.col("error_group")).alias("error_group"),
        F.when(is_failed, F.col("id_user")).alias("id_user"),
    ).agg(*named_exprs(dated="count(timestamp_tr)", amount="sum(amount)"))
    per_class_df = (
        per_user_df.filter("dated > 0")
        .groupBy(*partition_cols, "error_group")
        .agg(
            *named_exprs(
                failures="sum(dated)", users="count(*)", failed_amount="sum(amount)"
            )
        )
    )
    share = F.col("failures") / F.sum("failures").over(
        Window.partitionBy(*partition_cols)
    )
    return per_class_df.withColumn("share_of_attempts", share).filter(
        "error_group IS NOT NULL"
    )


def hourly_declines(attempts: DataFrame) -> DataFrame:
    """Count attempts, failures and fraud declines per UTC hour and payment country. Supports streaming input."""
    hourly_df = (
        with_outcome_flags(attempts)
        .groupBy(utc_hour(F.col("timestamp_tr")).alias("hour_start"), "payment_country")
        .agg(
            *named_exprs(
                attempts="count(timestamp_tr)",
                failures="sum(is_fail)",
                fraud_errors="sum(is_fraud_error)",
            )
        )
    )
    return hourly_df.filter("attempts > 0").selectExpr(
        "*", "failures / attempts AS fail_rate"
    )


def approx_distinct_cards(attempts: DataFrame) -> DataFrame:
    """Estimate distinct cards, holders and users per payment country and month, plus an ``all`` months rollup.

    A country's total is the union of its monthly sketches, so the input is scanned only once.
    """
    distinct_cols = {
        "cards": "card_mask_hash",
        "holders": "card_holder_norm",
        "users": "id_user",
    }
    # Hash the values first, because the sketch ignores empty strings.
    sketches = {
        name: f"hll_sketch_agg(xxhash64({column}), {_SKETCH_BITS})"
        for name, column in distinct_cols.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in distinct_cols
    }
    month = F.substring(
        utc_date(F.col("timestamp_tr")).cast("string"), 1, len("yyyy-mm")
    )
    return (
        attempts.groupBy("payment_country", month.alias("tx_month"))
        .agg(*named_exprs(attempts="count(*)", **sketches))
        .withColumn(
            "tx_month", F.expr("explode(array(coalesce(tx_month, 'undated'), 'all'))")
        )
        .groupBy("payment_country", "tx_month")
        .agg(*named_exprs(attempts="sum(attempts)", **estimates))
    )


def approx_top_failing_cards(attempts: DataFrame) -> DataFrame:
    """Find the cards that each account for over 0.1% of all failures, in one pass that shuffles only sketches.

    Counts are never underestimated, so there are no false negatives; a card just under the threshold may be included.
    """
    return (
        attempts.filter(
            (F.col("status") == "fail") & has_value(F.col("card_mask_hash"))
        )
        .selectExpr(
            "card_mask_hash",
            f"pmod(spark_partition_id(), {_NUM_MERGE_GROUPS}) AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            *named_exprs(
                sketch=f"approx_top_k_accumulate(card_mask_hash, {_TRACKED_CARDS})",
                failures="count(*)",
            )
        )
        # Spark cannot combine zero sketches. Grouping by a constant returns no rows for empty input.
        .groupBy(F.lit(True))
        .agg(
            *named_exprs(
                sketch=f"approx_top_k_combine(sketch, {_TRACKED_CARDS})",
                total_failures="sum(failures)",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {_TRACKED_CARDS}))", "total_failures"
        )
        .filter("count * 1000 > total_failures")
        .selectExpr(
            "item AS card_mask_hash", "count AS estimated_failures", "total_failures"
        )
    )
