"""Indicator flags and labels derived from categorical columns."""

from __future__ import annotations

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.sql import is_finite, quoted, string, string_literals

MISSING = "missing"

# Enough decimal places for the smallest double, so distinct numbers format differently.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 339


def membership_flag(column: str, values: Iterable[str]) -> Column:
    """Return 1 if the column is in ``values`` and 0 otherwise, preserving NULLs."""
    return F.expr(f"int({quoted(column)} IN ({string_literals(values)}))")


def like_flags(
    column: str, patterns: Iterable[str], match_substring: bool = False
) -> dict[str, Column]:
    """Build a 0/1 indicator per LIKE pattern, named after it with whitespace and slashes removed.

    A pattern must match the whole value unless ``match_substring`` is set.
    """
    flags = {}
    for pattern in patterns:
        name = column + "_" + re.sub(r"[\s/]", "", pattern)
        like_pattern = f"%{pattern}%" if match_substring else pattern
        flags[name] = F.expr(f"int({quoted(column)} LIKE {string(like_pattern)})")
    return flags


def first_word(column: str) -> Column:
    """Extract the leading ASCII letters, digits and underscores, or an empty string if none."""
    return F.regexp_extract(quoted(column), r"^\w+", 0)


def tidy_level(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters to normalize variants of the same level."""
    return F.translate(F.trim(quoted(column)), ascii_uppercase, ascii_lowercase)


def number_to_category(column: str, prefix: str) -> Column:
    """Format a finite number as a level such as ``cyl_6.0``, so models treat it as categorical."""
    value = f"(double({quoted(column)}) + 0D)"
    return F.expr(
        f"""concat({string(prefix)}, CASE
        WHEN abs({value}) < 1e15D AND {value} = rint({value}) THEN concat(bigint({value}), '.0')
        WHEN {is_finite(value)} THEN format_number({value}, '{_PLAIN_NUMBER_FORMAT}') END)"""
    )


def display_label(column: str) -> Column:
    """Format a level as a chart label by replacing underscores with spaces."""
    return F.translate(quoted(column), "_", " ")


def numbered_label(column: str, prefix: str, width: int = 1) -> Column:
    """Format an integer as a zero-padded label such as ``Fold01``, preserving NULLs."""
    number = quoted(column)
    label = f"format_string('%s%0{width}d', {string(prefix)}, {number})"
    return F.expr(f"CASE WHEN {number} IS NOT NULL THEN {label} END")
