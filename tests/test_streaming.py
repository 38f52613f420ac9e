"""Streaming jobs must match their batch operators despite out-of-order records and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardsieve.operators.cleaning import clean_transactions, clean_users
from cardsieve.operators.features import families
from cardsieve.operators.features.table import user_features
from cardsieve.operators.monitoring import hourly_declines
from cardsieve.operators.scoring import predict
from cardsieve.operators.velocity import rolling_peaks
from cardsieve.sources.layouts import TRANSACTIONS, USERS
from cardsieve.streaming.arrivals import arriving_transactions, arriving_users
from cardsieve.streaming.cleaning import CleanedLog
from cardsieve.streaming.counters import HourlyDeclines, OutcomeCounters
from cardsieve.streaming.histories import (
    FirstSessions,
    FraudScores,
    RecentActivity,
    RollingPeaks,
)
from tests.comparison import assert_same_rows
from tests.rows import (
    make_arrow_table,
    timestamp_at,
    make_fail_rate_model,
    log,
    random_transactions,
    random_users,
    collect_tuples,
    make_users_df,
)

TRANSACTION_ROWS = random_transactions(seed=6, count=300)


class Inbox:
    def __init__(self, spark, folder, layout, read_stream):
        folder.mkdir()
        self.folder = folder
        self.schema = layout.schema(spark)
        self.stream = read_stream(spark, str(folder), files_per_batch=1)

    def receive(self, rows):
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "lines", TRANSACTIONS, arriving_transactions)


@pytest.fixture
def user_inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "users", USERS, arriving_users)


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


def fail_next_batch(job, *streams, after_commit):
    """Run the job with a failure injected just before or just after it commits to its result table."""
    original_upsert = job.table.upsert

    def failing_upsert(*args, **kwargs):
        if after_commit:
            original_upsert(*args, **kwargs)
        raise InterruptedError

    job.table.upsert = failing_upsert
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.run(*streams)


@pytest.mark.parametrize(
    "job, operator",
    [
        (OutcomeCounters, families.outcome_features),
        (HourlyDeclines, hourly_declines),
        (RecentActivity, families.recent_activity_features),
        (RollingPeaks, rolling_peaks),
    ],
)
def test_records_are_processed_exactly_once_across_restarts(
    spark, inbox, folder, job, operator
):
    inbox.receive(TRANSACTION_ROWS[:200])
    fail_next_batch(job(spark, folder), inbox.stream, after_commit=True)
    job(spark, folder).run(inbox.stream)
    inbox.receive(TRANSACTION_ROWS[200:290])
    fail_next_batch(job(spark, folder), inbox.stream, after_commit=False)
    inbox.receive([])
    inbox.receive(TRANSACTION_ROWS[290:])

    result_df = job(spark, folder).drain(inbox.stream)
    assert_same_rows(
        result_df, operator(clean_transactions(log(spark, TRANSACTION_ROWS)))
    )


def test_late_record_updates_rolling_peak_across_midnight(
    spark, inbox, folder, either_path
):
    def make_failed_transactions(*offset_seconds):
        return [
            {
                "tx_seq": offset,
                "id_user": 1,
                "status": "fail",
                "timestamp_tr": timestamp_at(offset),
            }
            for offset in offset_seconds
        ]

    inbox.receive(make_failed_transactions(-1800, 1800, 86400 - 1800, 9_000_000))
    job = RollingPeaks(spark, folder)
    assert collect_tuples(
        job.drain(inbox.stream), "max_fails_in_1h", "max_fails_in_24h"
    ) == [(2, 3)]
    inbox.receive(make_failed_transactions(-1))
    assert collect_tuples(
        job.drain(inbox.stream), "max_fails_in_1h", "max_fails_in_24h"
    ) == [(3, 4)]


def test_first_sessions_handle_registrations_arriving_before_or_after_attempts(
    spark, inbox, user_inbox, folder
):
    user_rows = random_users(seed=6)
    streams = inbox.stream, user_inbox.stream
    user_inbox.receive(user_rows[10:])
    assert FirstSessions(spark, folder).drain(*streams).collect() == []
    inbox.receive(TRANSACTION_ROWS[:150])
    fail_next_batch(FirstSessions(spark, folder), *streams, after_commit=False)
    inbox.receive(TRANSACTION_ROWS[150:])
    FirstSessions(spark, folder).run(*streams)
    user_inbox.receive(user_rows[:10])

    attempts_df = clean_transactions(log(spark, TRANSACTION_ROWS))
    profiles_df = clean_users(make_users_df(spark, user_rows))
    expected_df = families.first_session_features(attempts_df, profiles_df)
    assert_same_rows(FirstSessions(spark, folder).drain(*streams), expected_df)


def test_fraud_flag_is_cleared_when_later_attempts_lower_the_score(
    spark, inbox, folder
):
    users_df = make_users_df(spark, random_users(seed=6))
    model = make_fail_rate_model(spark)
    statuses = ["fail", "success", "success"]
    user_transactions = [
        {"tx_seq": -seq, "id_user": 77, "status": status}
        for seq, status in enumerate(statuses, 1)
    ]

    inbox.receive(TRANSACTION_ROWS[:280] + user_transactions[:1])
    scores_df = FraudScores(spark, folder, users_df, model).drain(inbox.stream)
    assert collect_tuples(scores_df.filter("id_user = 77"), "is_fraud") == [(1,)]
    inbox.receive(TRANSACTION_ROWS[280:] + user_transactions[1:])
    fail_next_batch(
        FraudScores(spark, folder, users_df, model), inbox.stream, after_commit=False
    )

    scores_df = FraudScores(spark, folder, users_df, model).drain(inbox.stream)
    assert collect_tuples(
        scores_df.filter("id_user = 77"), "transaction_number", "is_fraud"
    ) == [(3, 0)]
    assert_same_rows(
        scores_df,
        predict(
            user_features(log(spark, TRANSACTION_ROWS + user_transactions), users_df),
            model,
        ).select(scores_df.columns),
    )


def get_history_partitions(files):
    return {Path(file).parent for file in files if "/history/" in file}


def test_late_record_scans_only_adjacent_day_partitions(
    spark, inbox, folder, scanned_files, small_partitions
):
    def make_transactions(*days):
        return [
            {"tx_seq": seq, "id_user": 1, "timestamp_tr": timestamp_at(86400 * day)}
            for seq, day in enumerate(days)
        ]

    inbox.receive(make_transactions(*list(range(30)) * 11))
    RollingPeaks(spark, folder).run(inbox.stream)
    inbox.receive(make_transactions(3, 30))
    RollingPeaks(spark, folder).run(inbox.stream)
    assert len(get_history_partitions(scanned_files)) == len([2, 3, 4, 29])


def test_rescoring_scans_one_partition_without_rewriting_history(
    spark, inbox, folder, scanned_files, small_partitions
):
    job = FraudScores(
        spark, folder, make_users_df(spark, []), make_fail_rate_model(spark)
    )
    inbox.receive([{"tx_seq": user_id, "id_user": user_id} for user_id in range(80)])
    job.run(inbox.stream)
    initial_files = set(job.history.read().inputFiles())
    scanned_files.clear()
    inbox.receive([{"tx_seq": 80, "id_user": 7}])
    assert collect_tuples(
        job.drain(inbox.stream).filter("transaction_number > 1"), "id_user"
    ) == [(7,)]
    assert (
        len(get_history_partitions(initial_files & scanned_files)),
        len(get_history_partitions(initial_files)),
    ) == (1, 8)
    assert initial_files < set(job.history.read().inputFiles())


def test_first_sessions_evict_unneeded_attempts_from_history(
    spark, inbox, user_inbox, folder
):
    job = FirstSessions(spark, folder)
    inbox.receive(
        [
            {"tx_seq": seq, "id_user": 1, "timestamp_tr": timestamp_at(600 * seq)}
            for seq in range(40)
        ]
    )
    for registered_at, session_tx_count, history_count in [
        (None, 5, 40),
        (timestamp_at(600), 8, 8),
        (timestamp_at(-86400), 5, 5),
    ]:
        user_inbox.receive([{"id_user": 1, "timestamp_reg": registered_at}])
        assert collect_tuples(
            job.drain(inbox.stream, user_inbox.stream), "fs_transactions_count"
        ) == [(session_tx_count,)]
        assert job.history.read().count() == history_count


def test_missing_required_column_fails_stream_and_reports_file_name(
    spark, inbox, folder
):
    pq.write_table(
        make_arrow_table([(1, 1)], "tx_seq bigint, id_user bigint"),
        inbox.folder / "timeless.parquet",
    )
    with pytest.raises(
        StreamingQueryException, match=r"timeless\.parquet lacks one of the columns"
    ):
        OutcomeCounters(spark, folder).run(inbox.stream)


def test_null_tx_seq_fails_stream(spark, inbox, folder):
    inbox.receive([{"id_user": 1}])
    with pytest.raises(StreamingQueryException, match="needs a tx_seq"):
        CleanedLog(spark, folder).run(inbox.stream)
    assert not spark.streams.active


def test_each_record_is_written_once_to_table_or_quarantine(spark, inbox, folder):
    for batch in (TRANSACTION_ROWS[:100], TRANSACTION_ROWS[100:]):
        inbox.receive(batch)
        attempts_df = CleanedLog(spark, folder).drain(inbox.stream)
    assert_same_rows(attempts_df, clean_transactions(log(spark, TRANSACTION_ROWS)))
    assert_same_rows(
        CleanedLog(spark, folder).quarantined(),
        log(spark, TRANSACTION_ROWS).filter("id_user IS NULL"),
    )
