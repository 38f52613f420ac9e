"""Backtest the benefit and cost of blocking every account the first time it is flagged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import string_array_sql, named_exprs
from cardsieve.operators.evaluation import MAX_THRESHOLD_PCT, SCORE_PCT_SQL
from cardsieve.operators.skew import lookup_join
from cardsieve.sources.scratch import materialize

USER_GROUPS = ("fraud", "honest", "unlabelled")

_GROUP_KEYS = ["threshold_pct", "user_group"]
_EXPLODE_THRESHOLDS_SQL = f"explode(sequence(1, {MAX_THRESHOLD_PCT})) AS threshold_pct"


def blocking_backtest(replayed_scores: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute blocking metrics per threshold and user group from ``replay_attempt_scores`` and the cleaned attempts.

    A user is permanently blocked right after the first attempt whose score reaches the threshold. That attempt still
    passes, and all later ones are stopped. Amounts include only successful attempts.

    This avoids exploding attempts per threshold or sorting full user histories. Each user is reduced to the attempts
    that raise their running maximum score in whole percent (at most 99), and each attempt is aggregated once under
    the running maximum that precedes it.
    """
    scores = replayed_scores.selectExpr(
        "tx_seq",
        "id_user",
        "attempts_so_far",
        "CASE is_fraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'honest' ELSE 'unlabelled' END AS user_group",
        f"int(least({SCORE_PCT_SQL}, {MAX_THRESHOLD_PCT})) AS pct",
    )
    running_maxima = materialize(_running_max_increases(scores))
    user_groups = scores.sparkSession.sql(
        f"SELECT explode({string_array_sql(USER_GROUPS)}) AS user_group"
    )
    user_counts = (
        running_maxima.filter("earlier_pct < 0")
        .groupBy("user_group")
        .agg(*named_exprs(users="count(*)"))
    )
    metric_cols = [
        "users",
        "blocked_users",
        "stopped_attempts",
        "stopped_amount",
        "passed_amount",
    ]
    return (
        user_groups.selectExpr("*", _EXPLODE_THRESHOLDS_SQL)
        .join(user_counts, "user_group", "left")
        .join(_summarize_blocked_users(running_maxima), _GROUP_KEYS, "left")
        .join(
            _summarize_blocked_attempts(scores, running_maxima, attempts),
            _GROUP_KEYS,
            "left",
        )
        .fillna(0, metric_cols)
        .select(*_GROUP_KEYS, *metric_cols, "median_attempts_to_block")
    )


def _running_max_increases(scores: DataFrame) -> DataFrame:
    """Return each attempt number (``place``) where ``pct`` exceeds the user's running max (``earlier_pct``, from -1)."""
    first_attempts = scores.groupBy("id_user", "user_group", "pct").agg(
        *named_exprs(place="min(attempts_so_far)")
    )
    window_sql = "PARTITION BY id_user ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return first_attempts.selectExpr(
        "*", f"coalesce(max(pct) OVER ({window_sql}), -1) AS earlier_pct"
    ).filter("pct > earlier_pct")


def _summarize_blocked_users(running_maxima: DataFrame) -> DataFrame:
    """Compute the number of blocked users and the median attempts to block, per threshold and user group.

    The exact median buffers one value per distinct ``place``. This stays small because n distinct values require
    about n^2 / 2 attempts.
    """
    user_counts = running_maxima.groupBy(
        "user_group", "earlier_pct", "pct", "place"
    ).agg(*named_exprs(users="count(*)"))
    by_threshold = user_counts.selectExpr(
        "*", "explode(sequence(earlier_pct + 1, pct)) AS threshold_pct"
    )
    agg_exprs = named_exprs(
        blocked_users="sum(users)",
        median_attempts_to_block="percentile(place, 0.5, users)",
    )
    return by_threshold.groupBy(*_GROUP_KEYS).agg(*agg_exprs)


def _summarize_blocked_attempts(
    scores: DataFrame, running_maxima: DataFrame, attempts: DataFrame
) -> DataFrame:
    successful_attempts = attempts.filter(
        "status = 'success' AND timestamp_tr IS NOT NULL"
    ).select("tx_seq", "amount")
    maxima_by_user = (
        running_maxima.filter("pct > 0")
        .groupBy("id_user")
        .agg(*named_exprs(highs="collect_list(struct(place, pct))"))
    )
    prev_max_pct = F.expr(
        "coalesce(array_max(filter(highs, high -> high.place < attempts_so_far).pct), 0)"
    )
    with_prev_max = lookup_join(scores, maxima_by_user).select(
        "tx_seq", "user_group", prev_max_pct.alias("earlier_pct")
    )
    agg_exprs = named_exprs(attempts="count(*)", amount="sum(amount)")
    totals = (
        with_prev_max.join(successful_attempts, "tx_seq", "left")
        .groupBy("user_group", "earlier_pct")
        .agg(*agg_exprs)
    )
    return (
        totals.selectExpr("*", _EXPLODE_THRESHOLDS_SQL)
        .groupBy(*_GROUP_KEYS)
        .agg(
            *named_exprs(
                stopped_attempts="sum(attempts) FILTER (WHERE earlier_pct >= threshold_pct)",
                stopped_amount="sum(amount) FILTER (WHERE earlier_pct >= threshold_pct)",
                passed_amount="sum(amount) FILTER (WHERE earlier_pct < threshold_pct)",
            )
        )
    )
