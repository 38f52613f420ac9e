"""Compare sketch-based approximate reports with exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from cardsieve.operators import monitoring, profiling
from cardsieve.operators.features.catalog import NUMERIC_FEATURES
from cardsieve.queries import insights
from cardsieve.queries.data_folder import DataFolder
from tests.rows import collect_tuples


@pytest.fixture(params=["made_up_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_finds_frequent_cards(report_rows, failure_counts):
    total = failure_counts.total()
    estimates = {card: estimate for card, estimate, _ in report_rows}
    assert {
        card for card, count in failure_counts.items() if count > total / 1000
    } <= set(estimates)
    assert all(failure_counts[card] >= total / 2000 for card in estimates)
    assert all(
        abs(estimate - failure_counts[card]) <= total / 2000
        for card, estimate in estimates.items()
    )
    assert {reported_total for *_, reported_total in report_rows} == {total}
    assert len(estimates) == len(report_rows)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in DataFolder(spark, data_dir).attempts().toArrow().to_pylist():
        identifiers = row["card_mask_hash"], row["card_holder_norm"], row["id_user"]
        for month in (
            f"{row['timestamp_tr']:%Y-%m}" if row["timestamp_tr"] else "undated",
            "all",
        ):
            groups[row["payment_country"], month].append(identifiers)

    report_rows = collect_tuples(insights.approx_distinct_cards(spark, data_dir))
    assert [row[:3] for row in report_rows] == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for country, month, _, *estimates in report_rows:
        for estimate, values in zip(estimates, zip(*groups[country, month])):
            assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    users = DataFolder(spark, data_dir).labelled_features().toArrow().to_pylist()
    report_rows = collect_tuples(insights.approx_feature_quantiles(spark, data_dir))
    assert len(report_rows) == len(NUMERIC_FEATURES) * 2 * len(profiling.PERCENTILES)
    for feature, label, pct, count, estimate in report_rows:
        values = sorted(user[feature] for user in users if user["is_fraud"] == label)
        assert count == len(values)
        assert bisect_left(values, estimate) <= (pct / 100 + 0.005) * count + 1
        assert bisect_right(values, estimate) >= (pct / 100 - 0.005) * count - 1


def test_approx_top_failing_cards_are_within_tolerance(spark, data_dir):
    attempts_df = DataFolder(spark, data_dir).attempts()
    failed_df = attempts_df.filter(
        "status = 'fail' AND card_mask_hash NOT IN ('', 'missing')"
    )
    failure_counts = Counter(
        card for (card,) in collect_tuples(failed_df, "card_mask_hash")
    )
    assert_finds_frequent_cards(
        collect_tuples(insights.approx_top_failing_cards(spark, data_dir)),
        failure_counts,
    )


def test_finds_frequent_cards_when_cardinality_exceeds_sketch_capacity(spark):
    card_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 650 < 40 THEN concat('often', id % 650) ELSE string(id) END"
    attempts_df = spark.range(300_000).selectExpr(
        "'fail' AS status", f"{card_expr} AS card_mask_hash"
    )
    failure_counts = Counter(attempts_df.toArrow()["card_mask_hash"].to_pylist())
    assert_finds_frequent_cards(
        collect_tuples(monitoring.approx_top_failing_cards(attempts_df)), failure_counts
    )
    assert (
        monitoring.approx_top_failing_cards(attempts_df.filter("id < 0")).collect()
        == []
    )
