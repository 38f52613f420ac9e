"""Per-user tables must never be collected to the driver for a broadcast, regardless of Spark's size estimate."""

import re
from cardsieve.operators.encoding import input_vectors, build_vocabulary
from cardsieve.sources.scratch import materialize
from tests.plans import get_query_plan
from tests.test_boosting import make_feature_rows


def test_input_vectors_do_not_broadcast_per_user_tables(spark):
    features_df = materialize(make_feature_rows(spark, 50, gender="string(id % 3)"))
    plan = get_query_plan(
        input_vectors(features_df, materialize(build_vocabulary(features_df)))
    )
    assert re.findall(r"(\w+Join) \[id_user", plan) == ["SortMergeJoin"]
