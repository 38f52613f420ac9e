"""Feature definitions as SQL expressions.

A family's ``measures`` aggregate a user's attempts, and its ``formulas`` derive further features from
those aggregates. The full feature table and the single-family operators share these definitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cardsieve.functions.numbers import UNDEFINED
from cardsieve.functions.sql import named_exprs
from cardsieve.functions.text import MISSING
from cardsieve.operators.history import COUNTRY_FLAGS, USER_KEYS, FirstSession

RECENT_WINDOW_SIZES = (10, 20)

DISTINCT_COUNT_SOURCES = {
    "unique_card_mask_hash_count": "card_mask_hash",
    "unique_card_holder_norm_count": "card_holder_norm",
    "unique_error_group_count": "error_group",
}
MODE_SOURCES = {
    "top_error_group": "error_group",
    "top_transaction_type": "transaction_type",
    "top_payment_country": "payment_country",
    "top_card_country": "card_country",
}
CHANGE_COUNT_SOURCES = {
    "holder_norm_change_count": "card_holder_norm",
    "transaction_type_change_count": "transaction_type",
    "payment_country_change_count": "payment_country",
}
RECENT_SUMS = {
    "transactions_count": "1",
    "fail_count": "is_fail",
    "success_count": "is_success",
    "fraud_error_count": "is_fraud_error",
}
RECENT_DISTINCT_SOURCES = {
    "unique_cards": "card_mask_hash",
    "unique_holders": "card_holder_norm",
    "unique_transactions_types": "transaction_type",
}
PROFILE_CATEGORIES = ("traffic_type", "gender", "reg_country", "email_domain")


@dataclass(frozen=True)
class Family:
    """A group of related features. Measures with a leading underscore are intermediate values for the formulas."""

    measures: Mapping[str, str] = field(default_factory=dict)
    formulas: Mapping[str, str] = field(default_factory=dict)

    def __add__(self, other: "Family") -> "Family":
        return Family(
            {**self.measures, **other.measures}, {**self.formulas, **other.formulas}
        )

    @property
    def names(self) -> list[str]:
        return [
            name
            for name in {**self.measures, **self.formulas}
            if not name.startswith("_")
        ]

    def measure(
        self, attempts: DataFrame, keys: Sequence[str] = USER_KEYS
    ) -> DataFrame:
        """Aggregate the measures, returning one row per key."""
        return attempts.groupBy(*keys).agg(*named_exprs(**self.measures))

    def derive(
        self,
        aggregated_df: DataFrame,
        keys: Sequence[str] = USER_KEYS,
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Apply the formulas and select the named features (all of them by default)."""
        feature_exprs = [
            f"{self.formulas.get(name, name)} AS {name}" for name in names or self.names
        ]
        return aggregated_df.selectExpr(*keys, *feature_exprs)

    def compute(self, attempts: DataFrame) -> DataFrame:
        """Aggregate the measures and apply the formulas, returning one row per user."""
        return self.derive(self.measure(attempts))


def finite_or_sentinel(value_sql: str) -> str:
    """Return SQL that replaces a null or non-finite value with the sentinel -1."""
    return f"if(abs({value_sql}) < double('inf'), {value_sql}, {UNDEFINED}D)"


def _per_success(count: str) -> str:
    return f"coalesce(try_divide({count}, success_count), 0D)"


_COUNTRY_MISMATCH_SQL = (
    "(" + " + ".join(f"(1 - {flag}_rate)" for flag in COUNTRY_FLAGS) + ") / 3"
)

OUTCOMES = Family(
    measures={
        "transaction_number": "count(*)",
        "success_count": "sum(is_success)",
        "fail_count": "sum(is_fail)",
        "antifraud_count": "sum(is_fraud_error)",
    },
    formulas={
        "fail_rate": "fail_count / transaction_number",
        "success_rate": "success_count / transaction_number",
        "fraud_error_rate": "antifraud_count / transaction_number",
    },
)

AMOUNTS = Family(
    measures={
        "amount_mean": finite_or_sentinel("avg(amount)"),
        "amount_std": f"if(count(*) > 1 AND min(amount) = max(amount), 0D, {finite_or_sentinel('stddev_samp(amount)')})",
        "amount_min": "min(amount)",
        "amount_max": "max(amount)",
    }
)

# These two families keep a user's distinct values in one aggregation buffer. See families.aggregate_value_counts for large histories.
CARDINALITY = Family(
    measures={
        name: f"bigint(size(collect_set({column})))"
        for name, column in DISTINCT_COUNT_SOURCES.items()
    },
    formulas={
        "holder_per_card_ratio": "unique_card_holder_norm_count / unique_card_mask_hash_count",
        "card_per_holder_ratio": "unique_card_mask_hash_count / unique_card_holder_norm_count",
    },
)
TOP_CATEGORIES = Family(
    measures={name: f"mode({column}, true)" for name, column in MODE_SOURCES.items()}
)

COUNTRY_MATCHES = Family(
    measures={f"{flag}_rate": f"avg({flag})" for flag in COUNTRY_FLAGS},
    formulas={"country_contradiction_score": _COUNTRY_MISMATCH_SQL},
)

# Consecutive intervals sum to the time between the first and last attempt, so their mean requires no sort.
TIMING = Family(
    measures={
        "_first": "unix_micros(min(timestamp_tr))",
        "_last": "unix_micros(max(timestamp_tr))",
        "_dated": "count(timestamp_tr)",
        "_failures": "sum(is_fail)",
    },
    formulas={
        "first_transactions_after_reg_sec": finite_or_sentinel(
            "(_first - unix_micros(timestamp_reg)) / 1e6"
        ),
        "last_transactions_after_reg_sec": finite_or_sentinel(
            "(_last - unix_micros(timestamp_reg)) / 1e6"
        ),
        "from_last_transaction_mean": finite_or_sentinel(
            "try_divide((_last - _first) / 1e6, _dated - 1)"
        ),
        "fails_per_hour_active": "_failures * 3600 / greatest(nvl2(timestamp_reg, _last - _first, NULL) / 1e6, 1D)",
    },
)

CHANGES = Family(
    measures={
        name: f"count_if({column} != prev_{column})"
        for name, column in CHANGE_COUNT_SOURCES.items()
    }
)

PRESSURE = Family(
    formulas={
        "fail_before_success_pressure": _per_success("fail_count"),
        "card_pressure_contradiction": _per_success("unique_card_mask_hash_count"),
        "geo_card_fail_interaction": f"{_COUNTRY_MISMATCH_SQL} * {_per_success('fail_count')}",
        "geo_holder_interaction": f"{_COUNTRY_MISMATCH_SQL} * unique_card_holder_norm_count",
        "transaction_type_fail_interaction": f"transaction_type_change_count * {_per_success('fail_count')}",
    }
)

PROFILE = Family(
    formulas={
        **{name: f"coalesce({name}, '{MISSING}')" for name in PROFILE_CATEGORIES},
        # The misspelling is kept for compatibility with saved models.
        "is_orgainc": "traffic_type <=> 'organic'",
    }
)


def first_session_family(session: FirstSession = FirstSession()) -> Family:
    """Define counts and rates over the first session. Requires ``transactions_order`` and ``timestamp_reg``."""
    return Family(
        measures={
            "fs_transactions_count": f"count_if({session.includes})",
            "fs_fail_count": f"sum(if({session.includes}, is_fail, 0))",
            "fs_fraud_error_count": f"sum(if({session.includes}, is_fraud_error, 0))",
        },
        formulas={
            "fs_fail_rate": "fs_fail_count / fs_transactions_count",
            "fs_fraud_error_rate": "fs_fraud_error_count / fs_transactions_count",
        },
    )


def recent_family(count: int) -> Family:
    """Define counts and rates over the last ``count`` attempts. Requires ``order_from_end``."""
    prefix = f"last{count}"
    in_window = f"order_from_end <= {count}"

    def count_distinct_sql(column: str) -> str:
        return f"bigint(size(collect_set(if({in_window}, {column}, NULL))))"

    return Family(
        measures={
            **{
                f"{prefix}_{name}": f"sum(if({in_window}, {term}, 0))"
                for name, term in RECENT_SUMS.items()
            },
            **{
                f"{prefix}_{name}": count_distinct_sql(column)
                for name, column in RECENT_DISTINCT_SOURCES.items()
            },
        },
        formulas={
            f"{prefix}_fail_rate": f"{prefix}_fail_count / {prefix}_transactions_count",
            f"{prefix}_fraud_error_rate": f"{prefix}_fraud_error_count / {prefix}_transactions_count",
        },
    )


def burst_family(count: int) -> Family:
    """Define burst pressure, a weighted sum of failures, fraud declines and distinct cards. Requires ``recent_family(count)``."""
    prefix = f"last{count}"
    return Family(
        formulas={
            f"{prefix}_burst_pressure": f"{prefix}_fail_count + 2D * {prefix}_fraud_error_count + {prefix}_unique_cards"
        }
    )
