import pytest

from cardsieve.operators.cleaning import clean_transactions
from cardsieve.operators.velocity import (
    WINDOW_DURATIONS,
    rolling_peaks,
    velocity_per_attempt,
)
from tests import brute_force
from tests.rows import (
    timestamp_at,
    collect_by_key,
    log,
    random_transactions,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("either_path")


def reference_window_counts(history, spans):
    counts = {}
    for span, seconds in spans.items():
        for seq, rows in brute_force.trailing_windows(history, seconds).items():
            counts.setdefault(seq, {})[f"fails_{span}"] = sum(
                row["status"] == "fail" for row in rows
            )
            counts[seq][f"cards_{span}"] = len({row["card_mask_hash"] for row in rows})
    return counts


@pytest.mark.parametrize(
    "seed, spans", [(1, WINDOW_DURATIONS), (2, {"1s": 1, "10m": 600, "3d": 3 * 86400})]
)
def test_window_counts_and_peaks_match_brute_force(spark, seed, spans):
    attempts_df = clean_transactions(log(spark, random_transactions(seed)))
    counts_by_user = {
        user_id: reference_window_counts(history, spans)
        for user_id, history in brute_force.group_attempts_by_user(attempts_df).items()
    }

    assert collect_by_key(velocity_per_attempt(attempts_df, spans), "tx_seq") == {
        seq: {"id_user": user_id, **counts}
        for user_id, counts_by_seq in counts_by_user.items()
        for seq, counts in counts_by_seq.items()
    }
    assert collect_by_key(rolling_peaks(attempts_df, spans)) == {
        user_id: {
            f"max_{peak_metric}_in_{span}": max(
                (counts[f"{metric}_{span}"] for counts in counts_by_seq.values()),
                default=0,
            )
            for span in spans
            for metric, peak_metric in (("fails", "fails"), ("cards", "unique_cards"))
        }
        for user_id, counts_by_seq in counts_by_user.items()
    }


def test_windows_use_whole_seconds_and_inclusive_bounds(spark):
    timestamps_by_user = {
        1: [timestamp_at(0.1), timestamp_at(3600.9)],
        2: [timestamp_at(0.9), timestamp_at(3601)],
        3: ["1969-12-31 23:00:00.5", "1970-01-01"],
        4: [],
    }
    rows = [
        {
            "id_user": user_id,
            "timestamp_tr": timestamp,
            "status": "fail",
            "card_mask_hash": str(timestamp),
        }
        for user_id, timestamps in timestamps_by_user.items()
        for timestamp in timestamps + [None] * 4
    ]
    peaks_df = rolling_peaks(clean_transactions(log(spark, rows)))
    assert collect_tuples(
        peaks_df, "id_user", "max_fails_in_1h", "max_unique_cards_in_1h"
    ) == [
        (1, 2, 2),
        (2, 1, 1),
        (3, 2, 2),
        (4, 0, 0),
    ]


def test_windows_exclude_later_records_with_same_timestamp(spark):
    rows = [
        {
            "id_user": 1,
            "timestamp_tr": timestamp_at(0),
            "status": "fail",
            "card_mask_hash": card,
        }
        for card in "aabacbda"
    ]
    counts_df = velocity_per_attempt(clean_transactions(log(spark, rows)))
    assert collect_tuples(counts_df, "tx_seq", "fails_1h", "cards_24h") == [
        (seq, seq, card_count)
        for seq, card_count in enumerate([1, 1, 2, 2, 3, 3, 4, 4], 1)
    ]
