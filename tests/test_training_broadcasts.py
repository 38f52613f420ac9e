"""Tables that scale with the user count must not be auto-broadcast based on file size. Tests use synthetic users."""

import re
from cardsieve.queries.data_folder import DataFolder
from cardsieve.queries.training import training_vectors
from tests.plans import get_query_plan, capture_write_plans


def test_labelled_features_do_not_broadcast_profiles(spark, made_up_data):
    plan = get_query_plan(DataFolder(spark, made_up_data).labelled_features())
    assert re.findall(r"(\w+Join) \[id_user", plan) == ["SortMergeJoin"]


def test_training_vector_pipeline_does_not_broadcast_users(
    spark, made_up_data, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    plans.append(get_query_plan(training_vectors(spark, made_up_data)))
    assert re.findall(r"(\w+Join) \[id_user", "".join(plans)) == ["SortMergeJoin"] * 2
