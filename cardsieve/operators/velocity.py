"""Compute exact counts of failures and distinct cards over trailing time windows in linear time.

A sliding window frame would be recomputed for every attempt, which is quadratic for the users who
matter most: those with dense bursts. Instead, a window's count is its cumulative entries minus its
cumulative exits. A card enters when it is used after a gap longer than the window, and exits once
its last use before such a gap falls out of the window.

Times are whole seconds and window bounds are inclusive. Attempts without a timestamp are not counted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sql import array_sql, named_exprs
from cardsieve.functions.times import DAY, HOUR
from cardsieve.operators.history import (
    USER_KEYS,
    history_order,
    with_outcome_flags,
    with_tx_second,
)
from cardsieve.operators.ordering import RunningColumns, range_partition
from cardsieve.operators.skew import HotKeys
from cardsieve.sources.layouts import union_by_name
from cardsieve.sources.scratch import materialize

WINDOW_DURATIONS = {"1h": HOUR, "6h": 6 * HOUR, "24h": DAY}

FAILS = "fails"
CARDS = "cards"
_PEAK_NAME_PREFIXES = {FAILS: "max_fails_in", CARDS: "max_unique_cards_in"}


def velocity_per_attempt(
    attempts: DataFrame, spans: Mapping[str, int] = WINDOW_DURATIONS
) -> DataFrame:
    """Count the user's failures and distinct cards in each window up to and including each timestamped attempt."""
    windowed = WindowedCounts(spans=spans)
    distributed = DistributedCounts(spans=spans)
    columns = [
        "tx_seq",
        "id_user",
        *(f"{kind}_{span}" for kind in (FAILS, CARDS) for span in spans),
    ]

    def process_regular_users(df: DataFrame) -> DataFrame:
        return windowed.add_to(df).filter("tx_second IS NOT NULL").select(columns)

    def process_hot_users(df: DataFrame) -> DataFrame:
        return distributed.per_attempt(materialize(df)).select(columns)

    return HotKeys.of(attempts).route(
        _prepare_count_inputs(attempts), process_regular_users, process_hot_users
    )


def rolling_peaks(
    attempts: DataFrame,
    spans: Mapping[str, int] = WINDOW_DURATIONS,
    kinds: Sequence[str] = (FAILS, CARDS),
) -> DataFrame:
    """Return each user's maximum rolling counts of failures and distinct cards for each window duration."""
    windowed = WindowedCounts(spans=spans, kinds=kinds)
    distributed = DistributedCounts(spans=spans, kinds=kinds)

    def process_regular_users(df: DataFrame) -> DataFrame:
        return (
            windowed.add_to(df)
            .groupBy("id_user")
            .agg(*named_exprs(**windowed.peak_measures))
        )

    def process_hot_users(df: DataFrame) -> DataFrame:
        df = materialize(df)
        return distributed.add_peaks(df.select("id_user").distinct(), df)

    return HotKeys.of(attempts).route(
        _prepare_count_inputs(attempts), process_regular_users, process_hot_users
    )


@dataclass(frozen=True)
class TrailingCounts:
    """Base configuration for trailing counts: the partition ``keys``, window durations and kinds of count.

    Both implementations expect attempts with ``tx_second`` and ``is_fail`` columns.
    """

    keys: Sequence[str] = USER_KEYS
    spans: Mapping[str, int] = field(default_factory=WINDOW_DURATIONS.copy)
    kinds: Sequence[str] = (FAILS, CARDS)

    @property
    def peak_of(self) -> dict[str, str]:
        """Mapping from each count column, such as ``fails_1h``, to the column name for its maximum."""
        return {
            f"{kind}_{span}": f"{_PEAK_NAME_PREFIXES[kind]}_{span}"
            for span in self.spans
            for kind in self.kinds
        }

    def _window(self, *extra_keys: str, order: str) -> str:
        return f"PARTITION BY {', '.join([*self.keys, *extra_keys])} ORDER BY {order}"


class WindowedCounts(TrailingCounts):
    """Trailing counts using window functions, for histories that are small enough for one task."""

    @property
    def peak_measures(self) -> dict[str, str]:
        """Aggregate expressions that reduce the output of ``add_to`` to its maxima."""
        return {
            peak: f"max(if(tx_second IS NULL, 0L, {count}))"
            for count, peak in self.peak_of.items()
        }

    def add_to(
        self, attempts: DataFrame, alongside: RunningColumns = RunningColumns()
    ) -> DataFrame:
        """Add the counts to every attempt, computing the running columns of ``alongside`` in the same pass."""
        card_window = self._window(
            "card_mask_hash", order="timestamp_tr NULLS LAST, tx_seq"
        )
        # Partitioning by user alone lets all the windows here share one shuffle.
        with_gaps = attempts.repartition("id_user").selectExpr(
            "*",
            f"tx_second - lag(tx_second) OVER ({card_window}) AS pause_before",
            f"lead(tx_second) OVER ({card_window}) - tx_second AS pause_after",
        )
        time_window = self._window(order="tx_second NULLS LAST")
        running_sums, counts = dict(alongside.sums), {}
        for span, seconds in self.spans.items():
            expired_window = f"{time_window} RANGE BETWEEN UNBOUNDED PRECEDING AND {seconds + 1} PRECEDING"
            for kind in self.kinds:
                name = f"{kind}_{span}"
                running_sums[name] = _window_entry_sql(kind, seconds)
                counts[name] = F.expr(
                    f"{name} - coalesce(sum({_window_exit_sql(kind, seconds)}) OVER ({expired_window}), 0)"
                )
        return (
            replace(alongside, sums=running_sums)
            .in_windows(with_gaps, self.keys, history_order())
            .withColumns(counts)
        )


class DistributedCounts(TrailingCounts):
    """Trailing counts using a distributed sweep line, for a bounded number of histories of any length.

    An *interval* is one failure, or the uses of one card within a short time bucket. Each interval emits
    events that increment a count on entering the window and decrement it on exit. Simultaneous events are
    summed into a *delta* (the ``_step`` columns), and a count is the running sum of its deltas.
    """

    def per_attempt(self, attempts: DataFrame) -> DataFrame:
        """Return ``tx_seq``, the keys and the counts for every timestamped attempt."""
        deltas = self._steps(attempts, line="struct(timestamp_tr, tx_seq)")
        running = RunningColumns(sums={name: f"{name}_step" for name in self.peak_of})
        # Exit events have a null ``line``, so they sort before the attempts in the same second.
        counts = running.across_slices(
            range_partition(deltas, self.keys, ["tx_second", "line"]), self.keys
        )
        return counts.filter("line IS NOT NULL").select(
            "line.tx_seq", *self.keys, *self.peak_of
        )

    def add_peaks(self, histories: DataFrame, attempts: DataFrame) -> DataFrame:
        """Join the maximum counts over ``attempts`` to ``histories``, which has one row per history.

        Deltas are aggregated per second and then per day, so no window partition holds more than the
        seconds of one day or the days of one history.
        """
        intraday_window = self._window(
            "day", order="tx_second ROWS UNBOUNDED PRECEDING"
        )
        prior_days_window = self._window(
            order="day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )

        def format_per_count(template: str) -> list[str]:
            return [
                template.format(count=count, peak=peak)
                for count, peak in self.peak_of.items()
            ]

        daily = (
            self._steps(attempts, line="NULL")
            .selectExpr("*", f"floor(tx_second / {DAY}) AS day")
            .selectExpr(
                "*",
                *format_per_count(
                    "sum({count}_step) OVER (" + intraday_window + ") AS {count}_rise"
                ),
            )
            .groupBy(*self.keys, "day")
            .agg(
                *map(F.expr, format_per_count("sum({count}_step) AS {count}_step")),
                *map(F.expr, format_per_count("max({count}_rise) AS {count}_rise")),
            )
        )
        peaks = (
            daily.selectExpr(
                "*",
                *format_per_count(
                    "sum({count}_step) OVER ("
                    + prior_days_window
                    + ") AS {count}_start"
                ),
            )
            .groupBy(*self.keys)
            .agg(
                *map(
                    F.expr,
                    format_per_count(
                        "max(coalesce({count}_start, 0) + {count}_rise) AS {peak}"
                    ),
                )
            )
        )
        return histories.join(peaks, list(self.keys), "left").fillna(
            0, list(self.peak_of.values())
        )

    def _steps(self, attempts: DataFrame, line: str) -> DataFrame:
        """Return the deltas per key, second and ``line``, a SQL expression that orders attempts within a second."""
        timestamped = attempts.filter("tx_second IS NOT NULL").selectExpr(
            "*", f"{line} AS line"
        )
        intervals = {
            FAILS: timestamped.selectExpr("*", "tx_second AS last_second"),
            CARDS: self._card_stays(timestamped),
        }
        events = union_by_name(
            self._moves(intervals[kind], kind) for kind in self.kinds
        )
        delta_exprs = {f"{name}_step": f"sum({name})" for name in self.peak_of}
        return events.groupBy(*self.keys, "tx_second", "line").agg(
            *named_exprs(**delta_exprs)
        )

    def _card_stays(self, timestamped: DataFrame) -> DataFrame:
        """Return one interval per card and time bucket. No gap within a bucket can exceed the shortest window."""
        bucket = named_exprs(block=f"floor(tx_second / {min(self.spans.values()) + 1})")
        bounds = named_exprs(
            tx_second="min(tx_second)", last_second="max(tx_second)", line="min(line)"
        )
        card_window = self._window("card_mask_hash", order="block")
        intervals = timestamped.groupBy(*self.keys, "card_mask_hash", *bucket).agg(
            *bounds
        )
        return intervals.selectExpr(
            "*",
            f"tx_second - lag(last_second) OVER ({card_window}) AS pause_before",
            f"lead(tx_second) OVER ({card_window}) - last_second AS pause_after",
        )

    def _moves(self, intervals: DataFrame, kind: str) -> DataFrame:
        """Explode each interval into one entry event and up to one exit event per window duration."""

        def build_event_sql(second: str, line: str, deltas: dict[str, str]) -> str:
            delta_fields = ", ".join(
                f"{deltas.get(name, 0)} AS {name}" for name in self.peak_of
            )
            return f"struct({second} AS tx_second, {line} AS line, {delta_fields})"

        entry_deltas = {
            f"{kind}_{span}": _window_entry_sql(kind, seconds)
            for span, seconds in self.spans.items()
        }
        events = [build_event_sql("tx_second", "line", entry_deltas)]
        for span, seconds in self.spans.items():
            exit_event = build_event_sql(
                f"last_second + {seconds + 1}", "NULL", {f"{kind}_{span}": "-1"}
            )
            events.append(
                f"if({_window_exit_sql(kind, seconds)} = 1, {exit_event}, NULL)"
            )
        exploded = intervals.selectExpr(
            *self.keys, f"explode({array_sql(events)}) AS move"
        )
        return exploded.filter("move IS NOT NULL").select(*self.keys, "move.*")


def _prepare_count_inputs(attempts: DataFrame) -> DataFrame:
    flagged = with_outcome_flags(attempts)
    return with_tx_second(
        flagged.select("tx_seq", "id_user", "timestamp_tr", "card_mask_hash", "is_fail")
    )


def _window_entry_sql(kind: str, seconds: int) -> str:
    return "is_fail" if kind == FAILS else f"if(pause_before <= {seconds}, 0, 1)"


def _window_exit_sql(kind: str, seconds: int) -> str:
    return "is_fail" if kind == FAILS else f"if(pause_after <= {seconds}, 0, 1)"
