import csv
import inspect
import json
import math
from statistics import fmean

import pytest

from cardsieve.cli import ANALYSES
from cardsieve.operators.features.catalog import FEATURES
from cardsieve.operators.scoring import out_of_fold_scores, score_users
from cardsieve.plans.training import (
    fit_last_fold,
    train_fraud_model,
    validate_out_of_time,
)
from cardsieve.queries import training
from cardsieve.queries.data_folder import TEST, TRAIN, DataFolder
from cardsieve.sources.models import load_model
from cardsieve.sources.scratch import materialize
from tests import brute_force
from tests.rows import collect_tuples


def read_csv_rows(folder):
    rows = []
    for path in sorted(folder.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.fixture(scope="module")
def labelled(spark, made_up_data):
    return materialize(DataFolder(spark, made_up_data).labelled_features())


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def run(spark, medium_data, out_dir):
    return train_fraud_model(
        spark, *DataFolder(spark, medium_data).paths(TRAIN), str(out_dir)
    )


def test_analyses_default_to_900_boosting_rounds():
    rounds_params = [
        inspect.signature(analysis).parameters.get("rounds")
        for analysis in ANALYSES.values()
    ]
    assert [param.default for param in rounds_params if param] == [900] * 9


def test_training_run_persists_fold_models_curves_and_ranked_cohorts(
    spark, made_up_data, tmp_path
):
    rows = training.training_run_review(
        spark, made_up_data, str(tmp_path), rounds=2
    ).collect()
    assert all(row.reloaded_proba == row.oof_proba for row in rows)
    for fold in range(1, 6):
        group_rows = [row for row in rows if row.fold == fold]
        expected_loss = fmean(
            -math.log(row.oof_proba if row.is_fraud else 1 - row.oof_proba)
            for row in group_rows
        )
        assert [row.fold_logloss for row in group_rows] == pytest.approx(
            [expected_loss] * len(group_rows)
        )
    cohort_by_outcome = {
        (1, True): "caught",
        (1, False): "missed",
        (0, True): "false_alarm",
        (0, False): "cleared",
    }
    for outcome, cohort in cohort_by_outcome.items():
        group_rows = [
            row
            for row in rows
            if (row.is_fraud, row.oof_proba >= row.threshold) == outcome
        ]
        cohort_ranks = [
            (row.cohort, row.cohort_rank)
            for row in sorted(group_rows, key=lambda row: (-row.oof_proba, row.id_user))
        ]
        assert cohort_ranks == [
            (cohort, None if cohort == "cleared" else rank)
            for rank in range(1, len(group_rows) + 1)
        ]
    assert spark.read.parquet(f"{tmp_path}/validation_curve").count() == 10
    assert set(FEATURES) < set(spark.read.parquet(f"{tmp_path}/ranked_cohorts").columns)


def test_out_of_fold_scores_cover_every_user_and_rank_fraud_higher(
    spark, medium_data, run
):
    assert collect_tuples(run.scores, "id_user", "is_fraud", "fold") == collect_tuples(
        training.stratified_folds(spark, medium_data)
    )
    labelled_scores = collect_tuples(run.scores, "is_fraud", "oof_proba")
    assert all(0 <= score <= 1 for _, score in labelled_scores)
    assert brute_force.roc_auc(labelled_scores) >= 0.75
    best_threshold = max(
        (pct / 100 for pct in range(1, 99)),
        key=lambda candidate: brute_force.f1(labelled_scores, candidate),
    )
    assert (run.summary["threshold"], run.summary["f1"]) == (
        best_threshold,
        brute_force.f1(labelled_scores, best_threshold),
    )


def test_saved_curve_has_4500_rows_and_final_logloss_beats_random_baseline(run):
    losses = collect_tuples(run.curve, "round_no", "fold", "logloss")
    assert len(losses) == 4500 and all(
        0 < loss < math.log(2) for *_, loss in losses[-5:]
    )


def test_held_out_thresholds_beat_all_positive_baseline(
    spark, medium_data, run, out_dir
):
    thresholds_df = spark.read.parquet(f"{out_dir}/held_out_thresholds")
    assert collect_tuples(
        training.held_out_thresholds(spark, medium_data, str(out_dir))
    ) == collect_tuples(thresholds_df)
    labelled_scores = collect_tuples(run.scores, "is_fraud", "oof_proba")
    fold_rows = collect_tuples(thresholds_df)
    assert len(fold_rows) == 5 and sum(sum(row[-4:]) for row in fold_rows) == len(
        labelled_scores
    )
    assert all(
        f1 > brute_force.f1(labelled_scores, 0)
        for (f1,) in collect_tuples(thresholds_df, "f1")
    )


def test_saved_outputs_are_consistent_with_scores(run, out_dir):
    predictions = collect_tuples(run.scores, "id_user", "is_fraud", "oof_pred")
    misclassified_ids = [
        user_id for user_id, label, predicted in predictions if label != predicted
    ]
    false_positive_ids = {
        user_id
        for user_id, label, predicted in predictions
        if (label, predicted) == (0, 1)
    }

    (summary_path,) = out_dir.glob("summary/part-*")
    assert json.loads(summary_path.read_text()) == run.summary
    assert (run.summary["false_alarms"], run.summary["missed"]) == (
        len(false_positive_ids),
        len(misclassified_ids) - len(false_positive_ids),
    )
    assert {
        int(row["id_user"]) for row in read_csv_rows(out_dir / "false_alarm_audit")
    } == false_positive_ids
    assert run.misclassified.columns == ["id_user", *FEATURES]
    assert collect_tuples(run.misclassified, "id_user") == [
        (user_id,) for user_id in misclassified_ids
    ]

    gains = [
        float(row["gain_importance"])
        for row in read_csv_rows(out_dir / "feature_importance")
    ]
    assert len(list(out_dir.glob("feature_importance/part-*"))) == 1
    assert gains == sorted(gains, reverse=True) and gains[-1] > 0


def test_all_fold_models_are_saved_and_last_fold_is_used_for_scoring(
    spark, medium_data, run, tmp_path
):
    data = DataFolder(spark, medium_data)
    model = load_model(spark, run.model_dir)
    assert model.tuned_threshold == run.summary["threshold"]
    assert collect_tuples(model.trees, "fold", "round_no") == [
        (fold, round_no) for fold in range(1, 6) for round_no in range(1, 901)
    ]
    scores_by_user = dict(
        collect_tuples(score_users(data.features(), model), "id_user", "fraud_proba")
    )
    assert all(
        scores_by_user[user_id] == score
        for user_id, score in collect_tuples(
            run.scores.filter("fold = 5"), "id_user", "oof_proba"
        )
    )

    last_fold_model = load_model(
        spark, fit_last_fold(spark, *data.paths(TRAIN), str(tmp_path))
    )
    assert dict(
        collect_tuples(
            score_users(data.features(), last_fold_model), "id_user", "fraud_proba"
        )
    ) == pytest.approx(scores_by_user)


def test_new_users_with_fraud_declines_score_higher(spark, medium_data):
    scores_df = training.train_and_score_new_users(spark, medium_data, rounds=3)
    features_df = DataFolder(spark, medium_data).features(TEST)
    rows = collect_tuples(
        scores_df.join(features_df, "id_user"), "antifraud_count", "fraud_proba"
    )
    assert fmean(score for count, score in rows if count >= 2) > fmean(
        score for count, score in rows if count == 0
    )


def test_weighted_classifier_uses_balanced_class_weights(spark, made_up_data):
    scores_df = training.fit_weighted_classifier(spark, made_up_data, rounds=3)
    rows = collect_tuples(scores_df, "is_fraud", "fraud_proba", "positive_weight")
    fraud_count = sum(label for label, *_ in rows)
    assert {weight for *_, weight in rows} == {(len(rows) - fraud_count) / fraud_count}
    assert brute_force.roc_auc([row[:2] for row in rows]) >= 0.8


def test_validation_curve_covers_every_fold_and_round(spark, medium_data):
    rows = collect_tuples(training.cross_validation_curve(spark, medium_data, rounds=2))
    assert [row[:2] for row in rows] == [
        (fold, round_no) for fold in range(1, 6) for round_no in (1, 2)
    ]
    assert {row[2] for row in rows} == {sum(row[3] for row in rows[::2])}
    assert all(0 < row[4] < math.log(2) for row in rows)


def test_top_features_are_in_training_vocabulary(spark, made_up_data):
    rows = collect_tuples(training.trained_top_features(spark, made_up_data, rounds=2))
    vocabulary = {
        name
        for (name,) in collect_tuples(
            training.training_vocabulary(spark, made_up_data), "column_name"
        )
    }
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
    assert all(
        feature in vocabulary and gain > 0 and 1 <= fold_count <= 5
        for _, feature, gain, fold_count in rows
    )


def test_grid_search_selects_one_best_config_and_all_configs_beat_baseline(
    spark, medium_data, run
):
    rows = collect_tuples(training.tune_booster_settings(spark, medium_data))
    assert [row[:4] for row in rows] == [
        (1, 3, 0.035, 900),
        (2, 3, 0.1, 900),
        (3, 5, 0.035, 900),
        (4, 5, 0.1, 900),
    ]
    f1_scores = [row[6] for row in rows]
    assert [row[7] for row in rows] == [
        index == f1_scores.index(max(f1_scores)) for index in range(4)
    ]
    assert min(f1_scores) >= 2 * brute_force.f1(
        collect_tuples(run.scores, "is_fraud", "oof_proba"), 0
    )
