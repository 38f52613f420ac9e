"""Check on synthetic users that a refit task holds about one block of users in memory, regardless of input size."""

from cardsieve.operators import refitting
from cardsieve.sources.array_tables import map_arrow_batches
from tests.rows import make_fail_rate_model, collect_tuples
from tests.test_boosting import make_feature_rows


def measure_max_batch_rows(spark):
    """Return the maximum number of 2 MB rows that a task receives in one Arrow batch."""
    df = spark.range(0, 4, 1, 1).selectExpr(
        "binary(repeat(string(id), 2000000)) AS arrays"
    )
    return max(
        collect_tuples(
            map_arrow_batches(
                df,
                lambda batches: ({"size": [len(batch)]} for batch in batches),
                "size int",
            )
        )
    )[0]


def test_large_rows_use_single_row_batches_only_during_refit(spark, monkeypatch):
    refit_batch_sizes = []
    original_leaf_sums = refitting._leaf_sums
    monkeypatch.setattr(
        refitting,
        "_leaf_sums",
        lambda *args: refit_batch_sizes.append(measure_max_batch_rows(spark))
        or original_leaf_sums(*args),
    )
    users_df = make_feature_rows(spark, 40, fail_count="id % 5", is_fraud="int(id % 2)")
    _, node_stats_df = refitting.refit_model(users_df, make_fail_rate_model(spark))
    assert collect_tuples(node_stats_df.filter("node_pos = 0"), "users") == [(40,)]
    assert refit_batch_sizes == [1] and measure_max_batch_rows(spark) == 4
