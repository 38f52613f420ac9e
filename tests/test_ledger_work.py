from cardsieve.plans.refresh import IncrementalStore
from tests.plans import capture_write_plans
from tests.rows import log, make_users_df
from tests.test_refresh import EXISTING_TRANSACTIONS


def test_range_partition_sampling_does_not_recompute_transaction_cleaning(
    spark, tmp_path, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    IncrementalStore(
        spark, str(tmp_path), make_users_df(spark, [{"id_user": 2}])
    ).start(log(spark, EXISTING_TRANSACTIONS))
    assert [
        "rangepartitioning" in plan for plan in plans if "regexp_extract_all" in plan
    ] == [False]
