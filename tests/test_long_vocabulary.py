"""Test that a vocabulary that grows with the user count is joined without being collected to the driver."""

import re

import pytest

from cardsieve.operators.encoding import input_cells, input_vectors, build_vocabulary
from cardsieve.settings import HOT_KEY_ROWS
from cardsieve.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.plans import get_query_plan
from tests.rows import session_settings
from tests.test_boosting import make_feature_rows

NUM_USERS = 60_000


@pytest.fixture(scope="module")
def own_domains(spark):
    """Return synthetic users, each with a unique email domain, and their vocabulary."""
    users_df = materialize(
        make_feature_rows(spark, NUM_USERS, email_domain="concat(id, '.test')")
    )
    return users_df, materialize(build_vocabulary(users_df))


def get_broadcast_row_counts(executed_df, capsys):
    """Return the row count of each broadcast stage in an executed query."""
    executed_df.explain("formatted")
    return [
        float(row_count)
        for row_count in re.findall(
            r"BroadcastQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
    ]


@pytest.mark.parametrize(
    ("encode", "position"),
    [(input_vectors, "explode(positions)"), (input_cells, "column_pos")],
)
def test_large_vocabulary_broadcasts_only_hot_keys(
    spark, own_domains, capsys, encode, position
):
    with session_settings(spark, {HOT_KEY_ROWS: "1000"}):
        positions_df = encode(*own_domains).selectExpr(f"{position} AS column_pos")
        counts_df = positions_df.selectExpr(
            "count(column_pos)", "count(DISTINCT column_pos)"
        )
        assert counts_df.collect() == [(72 * NUM_USERS, 71 + NUM_USERS)]
    assert max(get_broadcast_row_counts(counts_df, capsys)) <= 71


@pytest.mark.parametrize("encode", [input_vectors, input_cells])
def test_large_vocabulary_is_not_broadcast_despite_small_file_size(
    spark, own_domains, encode
):
    with session_settings(spark, {HOT_KEY_ROWS: str(NUM_USERS)}):
        assert "Broadcast" not in get_query_plan(encode(*own_domains))


@pytest.mark.parametrize("encode", [input_vectors, input_cells])
def test_encoding_matches_broadcast_join_for_common_rare_and_unseen_categories(
    spark, either_path, monkeypatch, encode
):
    # Synthetic data: one common domain, many rare ones and nulls. The vocabulary omits a common gender and some domains.
    domain_expr = (
        "CASE WHEN id < 20 THEN 'common.test' WHEN id < 38 THEN concat(id, '.test') END"
    )
    users_df = materialize(
        make_feature_rows(spark, 40, gender="string(id % 3)", email_domain=domain_expr)
    )
    vocabulary_df = materialize(build_vocabulary(users_df.filter("gender != '0'")))
    expected = encode(users_df, vocabulary_df).toArrow()
    monkeypatch.setattr("cardsieve.operators.skew.MAX_BROADCAST_BYTES", 0)
    assert_same_rows(encode(users_df, vocabulary_df), expected)
