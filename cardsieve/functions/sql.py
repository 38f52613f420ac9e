"""Helpers for defining columns in SQL, which is more readable than chained calls for lists of formulas."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, e.g. ``agg(*named_exprs(users="count(*)"))``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def array_sql(expressions: Iterable[object]) -> str:
    """Build the SQL for an array of the given expressions."""
    return f"array({', '.join(map(str, expressions))})"


def string_array_sql(names: Iterable[str]) -> str:
    """Build the SQL for an array of string literals. Values are not escaped, so pass only library-defined names."""
    return array_sql(f"'{name}'" for name in names)


def quoted(name: str) -> str:
    """Backtick-quote a column name, since names read from files may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
