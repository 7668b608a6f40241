"""Parse numeric strings and detect missing or non-finite values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.sql import is_finite, quoted, string

# Spark's casts alone are too lenient: they accept "NaN", "Infinity", "1d" and hexadecimal floats.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def finite(column: str) -> Column:
    """Cast the column to double, mapping NaN and infinities to NULL and -0.0 to 0.0."""
    value = f"double({quoted(column)})"
    return F.expr(f"CASE WHEN {is_finite(value)} THEN {value} + 0D END")


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all the columns hold finite numbers."""
    return F.expr(
        " AND ".join(["true", *(is_finite(f"double({quoted(c)})") for c in columns)])
    )


def is_binary(column: str) -> Column:
    """Check whether the column is 0 or 1."""
    # Adding zero prevents predicate pushdown to Parquet, which treats -0.0 and 0 as different.
    return F.expr(f"{quoted(column)} + 0D IN (0D, 1D)")


def parse_decimal(column: str, sentinel: str | None = None) -> Column:
    """Parse a string as a double. Invalid decimals and the ``sentinel`` value become NULL."""
    text = quoted(column)
    is_valid = f"{text} RLIKE {string(DECIMAL_PATTERN)}"
    if sentinel is not None:
        is_valid = f"{text} != {string(sentinel)} AND {is_valid}"
    return F.expr(f"CASE WHEN {is_valid} THEN try_cast({text} AS double) END")


def parse_integer(column: str, data_type: str = "bigint") -> Column:
    """Parse a string as an integer. Return NULL if it is invalid or overflows ``data_type``."""
    text = quoted(column)
    return F.expr(
        f"CASE WHEN {text} RLIKE {string(INTEGER_PATTERN)} THEN try_cast({text} AS {data_type}) END"
    )
