"""Input schemas for the payment log and the user file."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.sql import quoted
from cardsieve.functions.text import trim_whitespace, nullify_null_markers
from cardsieve.functions.times import format_iso_utc, parse_utc
from cardsieve.settings import (
    LOG_TIME_FORMAT,
    USER_ID_TYPE,
    USER_TIME_FORMAT,
    get_user_id_type,
)

# RFC 4180: quotes inside a quoted field are escaped by doubling, and there is no other escape character.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


class MalformedInputError(ValueError):
    """An input cannot be read without losing or mixing up values."""


class MissingColumnError(MalformedInputError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True)
class Layout:
    """An input schema: column names, their SQL types, and which columns are required."""

    name: str
    columns: dict[str, str]
    required: tuple[str, ...]
    time_column: str
    time_format_setting: str

    def types(self, spark: SparkSession) -> dict[str, str]:
        return {**self.columns, "id_user": get_user_id_type(spark)}

    def schema(self, spark: SparkSession) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.types(spark).items()
        )

    def as_found_in(self, columns: Sequence[str]) -> "Layout":
        """Return the layout each file must match, given all files' columns. ``tx_seq`` must be in all files or none."""
        require_tx_seq = (
            "tx_seq" in columns
            and "tx_seq" in self.columns
            and "tx_seq" not in self.required
        )
        return (
            replace(self, required=("tx_seq", *self.required))
            if require_tx_seq
            else self
        )

    def with_iso_times(
        self, df: DataFrame, time_format: str | None = None
    ) -> DataFrame:
        """Normalize timestamps from a configured format to the ISO 8601 strings that all jobs expect.

        ``time_format`` is a Spark datetime pattern such as ``MM/dd/yyyy HH:mm:ss``, and defaults to the
        session config for this input type. Values that do not match the pattern become null.
        """
        time_format = time_format or df.sparkSession.conf.get(
            self.time_format_setting, None
        )
        if not time_format or dict(df.dtypes)[self.time_column] != "string":
            return df
        timestamp = parse_utc(trim_whitespace(F.col(self.time_column)), time_format)
        return df.withColumn(self.time_column, format_iso_utc(timestamp))

    def check(self, actual_columns: Sequence[str], source: str = "the input") -> None:
        missing_columns = [name for name in self.required if name not in actual_columns]
        if missing_columns:
            raise MissingColumnError(
                f"A {self.name} needs the column {' and '.join(missing_columns)}, but {source} has only: {', '.join(actual_columns)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, cast to their declared types, followed by any extra columns.

        Missing optional columns are filled with nulls. Values in declared string columns are not cleaned.
        """
        actual_types = dict(df.dtypes)
        self.check(list(actual_types))
        expected_types = self.types(df.sparkSession)
        if list(actual_types.items())[: len(expected_types)] == list(
            expected_types.items()
        ):
            return df
        cast_columns = [
            _cast_column(name, actual_types.get(name), sql_type).alias(name)
            for name, sql_type in expected_types.items()
        ]
        return df.select(
            *cast_columns,
            *[quoted(name) for name in actual_types if name not in expected_types],
        )


TRANSACTIONS = Layout(
    name="payment log",
    columns={
        "tx_seq": "bigint",
        "id_user": "bigint",
        "timestamp_tr": "string",
        "amount": "string",
        "status": "string",
        "error_group": "string",
        "card_mask_hash": "string",
        "card_holder": "string",
        "transaction_type": "string",
        "card_country": "string",
        "payment_country": "string",
        "device": "string",
    },
    required=("tx_seq", "id_user", "timestamp_tr"),
    time_column="timestamp_tr",
    time_format_setting=LOG_TIME_FORMAT,
)

# tx_seq is optional in files because the readers can derive it from line order.
TRANSACTION_FILES = replace(TRANSACTIONS, required=("id_user", "timestamp_tr"))

USERS = Layout(
    name="user file",
    columns={
        "id_user": "bigint",
        "timestamp_reg": "string",
        "traffic_type": "string",
        "gender": "string",
        "reg_country": "string",
        "email": "string",
        "device": "string",
        "is_fraud": "int",
    },
    required=("id_user", "timestamp_reg"),
    time_column="timestamp_reg",
    time_format_setting=USER_TIME_FORMAT,
)

LABELLED_USERS = replace(
    USERS, name="labelled user file", required=(*USERS.required, "is_fraud")
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _cast_column(name: str, source_type: str | None, target_type: str) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    column = F.col(name)
    if source_type == target_type:
        return column
    if source_type == "timestamp":
        return format_iso_utc(column)
    if target_type == "string" or source_type == "boolean":
        return column.cast(target_type)
    if source_type in ("float", "double"):
        column = column.try_cast("decimal(38, 6)")
    return _parse_integer(name, column.cast("string"), target_type)


def _parse_integer(name: str, text: Column, sql_type: str) -> Column:
    """Parse ``7`` or ``7.0``. Invalid labels become null; invalid keys raise an error to avoid losing rows."""
    digits = F.regexp_replace(
        trim_whitespace(nullify_null_markers(text)), r"\.0+\z", ""
    )
    number = digits.try_cast(sql_type)
    if name == "is_fraud":
        return number
    hint = (
        f". Set {USER_ID_TYPE}=string to read ids as text." if name == "id_user" else ""
    )
    error_message = F.concat(
        F.lit(f"{name} must be a whole number, not "), text, F.lit(hint)
    )
    return F.when(digits != "", F.coalesce(number, F.raise_error(error_message)))
