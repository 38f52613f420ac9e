"""End-to-end tests that run the jobs through the CLI."""

import json
from datetime import date

import pytest

from cardsieve.cli import main
from cardsieve.operators.features.table import user_features
from cardsieve.plans.refresh import IncrementalStore
from cardsieve.sources.models import load_model, save_model
from cardsieve.sources.sinks import CSV_WRITE_OPTIONS, write_snapshots
from cardsieve.streaming.counters import OutcomeCounters
from tests.comparison import assert_same_rows
from tests.rows import (
    make_fail_rate_model,
    make_df,
    log,
    random_transactions,
    random_users,
    collect_tuples,
    make_users_df,
)


@pytest.fixture(scope="module")
def raw(spark):
    return log(spark, random_transactions(seed=9, count=150)), make_users_df(
        spark, random_users(seed=9)
    )


@pytest.fixture(scope="module")
def exports(spark, raw, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    raw[0].orderBy("tx_seq").drop("tx_seq").write.options(**CSV_WRITE_OPTIONS).csv(
        f"{export_dir}/train_transactions.csv"
    )
    raw[1].write.options(**CSV_WRITE_OPTIONS).csv(f"{export_dir}/train_users.csv")
    raw[0].write.parquet(f"{export_dir}/inbox")
    save_model(make_fail_rate_model(spark), str(export_dir))
    return export_dir


@pytest.fixture
def files(exports, tmp_path):
    return [
        f"--transactions={exports}/train_transactions.csv",
        f"--users={exports}/train_users.csv",
        f"--out={tmp_path}",
    ]


def test_features_job_reads_csv_and_overwrites_partial_output(
    spark, raw, files, tmp_path
):
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "user_features").mkdir()
    (tmp_path / "user_features" / "part-torn.parquet").write_text("half a file")
    main(["features", *files], spark)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/user_features"), user_features(*raw)
    )


def test_scoring_writes_predictions_and_cases(
    spark, raw, exports, files, tmp_path, caplog
):
    main(["score", *files, f"--model={exports}", "--cases-per-batch=2"], spark)
    expected = collect_tuples(
        user_features(*raw).selectExpr(
            "string(id_user)", "string(int(fail_rate >= 0.5))"
        )
    )
    predictions_df = spark.read.csv(f"{tmp_path}/predictions", header=True)
    flagged_count = sum(flag == "1" for _, flag in expected)
    assert (predictions_df.columns, collect_tuples(predictions_df)) == (
        ["id_user", "is_fraud"],
        expected,
    )
    assert len(list(tmp_path.glob("cases/batch=*"))) == (flagged_count + 1) // 2
    assert f"Flagged {flagged_count} users" in caplog.text
    with pytest.raises(ValueError, match="no tuned threshold"):
        main(["score", *files, f"--model={exports}", "--threshold=tuned"], spark)


def test_scoring_accepts_refitted_model(spark, exports, files, tmp_path):
    main(["refit", *files, f"--model={exports}"], spark)
    main(["score", *files, f"--model={tmp_path}/model"], spark)
    scores = {
        score
        for (score,) in collect_tuples(
            spark.read.parquet(f"{tmp_path}/scores"), "fraud_proba"
        )
    }
    assert scores and all(0.4 < score < 0.6 for score in scores)


def test_backfill_overwrites_only_requested_month_partitions(spark, files, tmp_path):
    def list_partition_files(month):
        return sorted(
            file.name
            for file in tmp_path.glob(
                f"feature_snapshots/snapshot_month={month}-01/part-*"
            )
        )

    main(["snapshots", *files], spark)
    original_snapshots = spark.read.parquet(f"{tmp_path}/feature_snapshots").toArrow()
    january_files = list_partition_files("2025-01")
    february_files = list_partition_files("2025-02")
    main(["snapshots", *files, "--month=2025-02"], spark)
    assert (
        list_partition_files("2025-01") == january_files
        and list_partition_files("2025-02") != february_files
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/feature_snapshots"), original_snapshots
    )


@pytest.mark.parametrize("months", [None, [date(2025, 2, 1)]])
def test_rerun_drops_month_partition_that_became_empty(spark, tmp_path, months):
    snapshots_df = make_df(
        spark,
        [(1, date(2025, 1, 1)), (1, date(2025, 2, 1))],
        "id_user bigint, snapshot_month date",
    )
    write_snapshots(snapshots_df, str(tmp_path))
    january_df = snapshots_df.filter("month(snapshot_month) = 1")
    assert collect_tuples(write_snapshots(january_df, str(tmp_path), months)) == [
        (1, date(2025, 1, 1))
    ]


def test_analysis_writes_artifacts_to_output_dir(spark, made_up_data, tmp_path):
    main(
        [
            "analyse",
            "fit_weighted_classifier",
            f"--data={made_up_data}",
            f"--out={tmp_path}",
            "--rounds=2",
        ],
        spark,
    )
    assert (
        load_model(
            spark, f"{tmp_path}/fit_weighted_classifier_files/model"
        ).trees.count()
        == 2
    )
    assert set(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/fit_weighted_classifier"), "rounds"
        )
    ) == {(2,)}


def test_deliver_job_is_idempotent_and_requires_tx_seq(
    spark, raw, exports, tmp_path, capsys
):
    for _ in range(2):
        main(["deliver", f"--transactions={exports}/inbox", f"--out={tmp_path}"], spark)
    assert_same_rows(IncrementalStore(spark, str(tmp_path)).log.read(), raw[0])
    with pytest.raises(SystemExit):
        main(
            [
                "deliver",
                f"--transactions={exports}/train_transactions.csv",
                f"--out={tmp_path}",
            ],
            spark,
        )
    assert "needs the column tx_seq" in capsys.readouterr().err


def test_streaming_counters_match_batch_analysis(spark, exports, tmp_path):
    main(
        ["stream", "outcome-counters", f"--inbox={exports}/inbox", f"--out={tmp_path}"],
        spark,
    )
    main(
        ["analyse", "outcome_features", f"--data={exports}", f"--out={tmp_path}"], spark
    )
    assert_same_rows(
        OutcomeCounters(spark, str(tmp_path)).read(),
        spark.read.parquet(f"{tmp_path}/outcome_features"),
    )
