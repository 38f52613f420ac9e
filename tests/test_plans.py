"""Test the physical plan properties that determine job performance on a large cluster."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter

from cardsieve.operators.features.snapshots import monthly_snapshots
from cardsieve.operators.features.table import feature_table, user_features
from cardsieve.queries import backtest, features, inputs, scoring
from cardsieve.queries.data_folder import DataFolder
from tests.rows import session_settings

# The JVM never JIT-compiles a method with more bytes of bytecode than this, so it would run several times slower.
JIT_LIMIT = 8000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def explain_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_feature_table_shuffles_each_input_once_without_python_udfs(spark, small_data):
    data = DataFolder(spark, small_data)
    snapshots_df = monthly_snapshots(data.lines(), data.users())
    for df in (
        data.features(),
        feature_table(data.attempts(), data.profiles()),
        snapshots_df,
    ):
        plan = explain_plan(df)
        assert plan.count("Exchange") == 2
        assert plan.count("FileScan") == 2
        assert "Python" not in plan and "Arrow" not in plan


def test_hot_key_requires_one_single_column_scan_and_two_full_scans(
    spark, small_data, many_slices, monkeypatch
):
    data, plans = DataFolder(spark, small_data), []
    transactions_df = data.lines()
    users_df = data.users()
    original_collect = type(transactions_df).collect
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        type(transactions_df), "count", lambda df: df.groupBy().count().first()[0]
    )
    monkeypatch.setattr(
        type(transactions_df),
        "collect",
        lambda df: plans.append(explain_plan(df)) or original_collect(df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(explain_plan(writer._df))
        or original_write(writer, path),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(explain_plan(user_features(transactions_df, users_df)))
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*train_transactions", "".join(plans)
    )
    assert [columns.count(",") > 0 for columns in scans] == [False, True, True]


def test_feature_group_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = explain_plan(features.outcome_features(spark, small_data), "formatted")
    assert "ReadSchema: struct<id_user:bigint,status:string,error_group:string>" in plan
    assert "PushedFilters: [IsNotNull(id_user)]" in plan


@pytest.mark.parametrize(
    "query", [features.recent_activity_features, inputs.clean_users]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_data, query):
    plan = explain_plan(query(spark, small_data))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_scoring_adds_no_shuffle_and_runs_model_once(spark, small_data):
    assert (
        explain_plan(backtest.backtest_scores(spark, small_data)).count("Exchange") == 2
    )
    assert (
        explain_plan(scoring.flagged_user_reasons(spark, small_data)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_codegen_methods_stay_below_jit_limit(spark, small_data, either_path):
    features_df = features.user_feature_table(spark, small_data)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = [
            int(size)
            for size in re.findall(
                r"maxMethodCodeSize:(\d+)", explain_plan(features_df, "codegen")
            )
        ]
    assert 0 < max(method_sizes) < JIT_LIMIT
