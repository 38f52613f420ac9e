from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardsieve.operators.features.table import user_features
from cardsieve.plans.refresh import LINES_PER_RANGE, IncrementalStore
from tests.comparison import assert_same_rows
from tests.rows import (
    timestamp_at,
    make_fail_rate_model,
    log,
    collect_tuples,
    make_users_df,
)


def make_transaction(tx_seq, id_user, status, seconds=0):
    return {
        "tx_seq": tx_seq,
        "id_user": id_user,
        "status": status,
        "timestamp_tr": timestamp_at(seconds),
    }


EXISTING_TRANSACTIONS = [
    make_transaction(1, 1, "fail"),
    make_transaction(2, 2, "success"),
    make_transaction(3, 3, "fail"),
    make_transaction(4, 4, "fail"),
    make_transaction(5, 5, "fail"),
]

# User 1's transaction is updated, user 2 gets a late-arriving transaction, user 3's only transaction is
# reassigned to new user 6, user 4's transaction is redelivered, and user 5 is unchanged.
INCOMING_TRANSACTIONS = [
    make_transaction(1, 1, None),
    make_transaction(6, 2, "fail", -50),
    make_transaction(3, 6, "pending"),
    make_transaction(4, 4, "fail"),
    make_transaction(7, None, "fail"),
]

EXPECTED_TRANSITIONS = [
    (1, "cleared"),
    (2, "newly_flagged"),
    (3, "cleared"),
    (4, "still_flagged"),
    (6, "not_flagged"),
]


@pytest.fixture
def ledger(spark, tmp_path):
    users_df = make_users_df(
        spark, [{"id_user": 2, "timestamp_reg": timestamp_at(-60)}]
    )
    incremental_store = IncrementalStore(
        spark, str(tmp_path), users_df, make_fail_rate_model(spark)
    )
    incremental_store.start(log(spark, EXISTING_TRANSACTIONS))
    return incremental_store


def assert_up_to_date(spark, incremental_store):
    merged_df = log(
        spark,
        list(
            {
                tx["tx_seq"]: tx for tx in EXISTING_TRANSACTIONS + INCOMING_TRANSACTIONS
            }.values()
        ),
    )
    assert_same_rows(incremental_store.log.read(), merged_df)
    assert_same_rows(
        incremental_store.features.read(),
        user_features(merged_df, incremental_store.users),
    )
    assert collect_tuples(
        incremental_store.predictions.read(), "id_user", "is_fraud"
    ) == [(1, 0), (2, 1), (4, 1), (5, 1), (6, 0)]


def test_apply_updates_all_tables_and_is_idempotent(spark, ledger):
    report = ledger.apply(log(spark, INCOMING_TRANSACTIONS + INCOMING_TRANSACTIONS[:2]))
    expected_actions = {
        1: "updated",
        3: "updated",
        4: "unchanged",
        6: "inserted",
        7: "inserted",
    }
    assert collect_tuples(report.lines, "tx_seq", "merge_action") == list(
        expected_actions.items()
    )
    assert (
        collect_tuples(report.transitions, "id_user", "transition")
        == EXPECTED_TRANSITIONS
    )
    assert_up_to_date(spark, ledger)

    rerun_report = ledger.apply(log(spark, INCOMING_TRANSACTIONS))
    assert set(collect_tuples(rerun_report.lines, "merge_action")) == {("unchanged",)}
    assert_up_to_date(spark, ledger)


def test_interrupted_batch_does_not_affect_later_batches_and_can_be_retried(
    spark, ledger, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ledger.predictions, "upsert", interrupt)
        ledger.apply(log(spark, INCOMING_TRANSACTIONS))
    assert_same_rows(ledger.log.read(), log(spark, EXISTING_TRANSACTIONS))

    assert collect_tuples(
        ledger.apply(log(spark, EXISTING_TRANSACTIONS[-1:])).transitions,
        "id_user",
        "transition",
    ) == [(5, "still_flagged")]
    assert collect_tuples(ledger.transitions.read(), "delivery", "id_user") == [(2, 5)]
    assert collect_tuples(ledger.features.read(), "id_user", "fail_count") == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 1),
    ]

    assert (
        collect_tuples(
            ledger.apply(log(spark, INCOMING_TRANSACTIONS)).transitions,
            "id_user",
            "transition",
        )
        == EXPECTED_TRANSITIONS
    )
    assert_up_to_date(spark, ledger)


def test_small_batch_scans_and_rewrites_only_affected_partitions(
    spark, tmp_path, scanned_files, small_partitions
):
    def get_partition_dirs(files):
        return {Path(file).parent for file in files}

    incremental_store = IncrementalStore(spark, str(tmp_path), make_users_df(spark, []))
    incremental_store.start(
        log(
            spark,
            [
                make_transaction(seq * LINES_PER_RANGE // 20, seq % 50, "fail")
                for seq in range(200)
            ],
        )
    )
    dirs_by_table = {
        table: get_partition_dirs(table.read().inputFiles())
        for table in (
            incremental_store.log,
            incremental_store.attempts,
            incremental_store.features,
        )
    }
    scanned_files.clear()
    incremental_store.apply(
        log(
            spark,
            [
                make_transaction(0, 0, "success"),
                make_transaction(10 * LINES_PER_RANGE, 0, "fail"),
            ],
        )
    )
    assert [
        len(dirs & get_partition_dirs(scanned_files)) for dirs in dirs_by_table.values()
    ] == [1, 1, 1]
    for table, dirs in dirs_by_table.items():
        assert (
            len(dirs - get_partition_dirs(table.read().inputFiles())) == 1
            and len(dirs) >= 4
        )
    assert collect_tuples(
        incremental_store.features.read().filter("id_user = 0"),
        "success_count",
        "fail_count",
    ) == [(1, 4)]


def test_rejects_batch_that_would_leave_derived_tables_stale(spark, ledger, tmp_path):
    with pytest.raises(ValueError, match="needs the user file"):
        IncrementalStore(spark, str(tmp_path)).apply(log(spark, INCOMING_TRANSACTIONS))
    with pytest.raises(ValueError, match="needs the model"):
        IncrementalStore(spark, str(tmp_path), ledger.users).apply(
            log(spark, INCOMING_TRANSACTIONS)
        )


def test_rejects_batch_with_conflicting_duplicate_keys(spark, tmp_path):
    incremental_store = IncrementalStore(spark, str(tmp_path))
    incremental_store.start(log(spark, EXISTING_TRANSACTIONS))
    with pytest.raises(ValueError, match="share it with a different line"):
        incremental_store.apply(
            log(
                spark,
                [make_transaction(9, 1, "fail"), make_transaction(9, 1, "success")],
            )
        )
    assert incremental_store.store.version == 1


def test_schema_evolves_when_batch_adds_column(spark, tmp_path):
    incremental_store = IncrementalStore(spark, str(tmp_path))
    incremental_store.start(log(spark, EXISTING_TRANSACTIONS[:1]))
    incremental_store.apply(log(spark, EXISTING_TRANSACTIONS[1:2]))
    incremental_store.apply(
        log(spark, EXISTING_TRANSACTIONS[2:3]).withColumn("shop", F.lit("web"))
    )
    assert collect_tuples(incremental_store.log.read(), "tx_seq", "shop") == [
        (1, None),
        (2, None),
        (3, "web"),
    ]
