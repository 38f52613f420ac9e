"""Parse amounts and handle null, NaN and infinite values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for a feature that cannot be computed. The model treats it as an ordinary number.
UNDEFINED = -1.0

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above every number."""
    return F.abs(number) <= sys.float_info.max


def parse_decimal(trimmed: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent; return null for anything else."""
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def coerce_amount(trimmed: Column) -> Column:
    """Parse a payment amount, defaulting to 0 if it is missing or malformed."""
    return F.coalesce(parse_decimal(trimmed), F.lit(0.0))


def apply_threshold(probability: Column, threshold: float | Column) -> Column:
    """Return 1 if the probability is at or above the threshold, else 0 (including for null and NaN)."""
    return F.when((probability >= threshold) & ~F.isnan(probability), 1).otherwise(0)
