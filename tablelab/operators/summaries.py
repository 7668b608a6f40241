"""Counts, shares, rates and column summaries. Each uses one scan with map-side aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablelab.frames import aggregate, derive, create_local_dataframe, project
from tablelab.functions.numbers import DECIMAL_PATTERN, finite
from tablelab.functions.sql import double, quoted, stack_expr, string, string_literals

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def preview(df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return each column's ordinal, name, type and first ``n_rows`` values without a full scan."""
    first_rows = df.selectExpr(
        *(f"string({quoted(column)})" for column in df.columns)
    ).take(n_rows)
    return create_local_dataframe(
        df.sparkSession,
        [
            (index + 1, name, data_type, [row[index] for row in first_rows])
            for index, (name, data_type) in enumerate(df.dtypes)
        ],
        "ordinal int, column_name string, data_type string, first_values array<string>",
    )


def column_totals(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, name, type, row count, non-null count and, if numeric, sum."""
    sum_exprs = [
        (
            f"sum(double({quoted(field.name)}))"
            if isinstance(field.dataType, NumericType)
            else "NULL"
        )
        for field in df.schema
    ]
    count_exprs = [f"count({quoted(column)})" for column in df.columns]
    n_rows, *stats = df.selectExpr("count(*)", *count_exprs, *sum_exprs).first()
    rows = [
        (index + 1, *column, n_rows, stats[index], stats[len(count_exprs) + index])
        for index, column in enumerate(df.dtypes)
    ]
    metadata_schema = "ordinal int, column_name string, data_type string"
    schema = f"{metadata_schema}, n_rows bigint, n_values bigint, total double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def tally(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` of each group, or of the whole table."""
    return aggregate(df, by, n="count(*)")


def shares(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's row count ``n`` and its fraction ``frac`` of all rows."""
    counts_df = tally(df, by)
    return counts_df.withColumn(
        "frac", F.col("n") / counts_df.selectExpr("sum(n)").scalar()
    )


def aggregate_columns(
    df: DataFrame,
    function: str,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply a Spark aggregate function, such as ``avg``, to the finite values of each column."""
    columns = (
        [column for column in df.columns if column not in by]
        if columns is None
        else columns
    )
    finite_df = df.withColumns({column: finite(column) for column in columns})
    return aggregate(finite_df, by, **{c: f"{function}({quoted(c)})" for c in columns})


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min and max of the finite values per group and column."""
    summary_structs = ", ".join(
        f"struct({string(column)} AS column_name, count({name}) AS n, avg({name}) AS mean,"
        f" stddev_samp({name}) AS sd, min({name}) AS minimum, max({name}) AS maximum)"
        for column, name in zip(columns, map(quoted, columns))
    )
    finite_df = df.withColumns({column: finite(column) for column in columns})
    return aggregate(finite_df, by, _summaries=f"array({summary_structs})").selectExpr(
        *map(quoted, by), "inline(_summaries)"
    )


def compute_rates(df: DataFrame, by: Sequence[str], flag: str) -> DataFrame:
    """Compute the proportion ``prop`` of each group's ``n`` rows whose flag is 1, with a 95% CI.

    The interval uses the normal approximation and is not clipped. Supports streaming DataFrames.
    """
    return _with_confidence_interval(_count_flagged(df, by, flag), by)


def compute_rates_with_pooled(df: DataFrame, by: Sequence[str], flag: str) -> DataFrame:
    """Extend ``compute_rates`` with the ``pooled`` rate, derived from the same shuffled counts."""
    counts_df = _count_flagged(df, by, flag)
    pooled_rate = counts_df.selectExpr("try_divide(sum(_flagged), sum(n))").scalar()
    return _with_confidence_interval(counts_df, by).withColumn("pooled", pooled_rate)


def compute_rates_by_factor(
    df: DataFrame, factors: Sequence[str], flag: str
) -> DataFrame:
    """Apply ``compute_rates_with_pooled`` to each ``level`` of each ``factor`` in one scan."""
    unpivot_expr = stack_expr(
        [(name, f"string({quoted(name)})") for name in factors], "factor", "level"
    )
    return compute_rates_with_pooled(
        df.selectExpr(quoted(flag), unpivot_expr), ["factor", "level"], flag
    )


def audit_values(
    df: DataFrame,
    placeholders: Mapping[str, Sequence[str]],
    numeric_text: Sequence[str] = (),
) -> DataFrame:
    """Count the NULL, placeholder, unparsable and usable values in each column.

    ``placeholders`` maps a column to the strings that mark missing values. ``numeric_text`` names
    the string columns expected to contain decimal numbers.
    """
    count_structs = []
    for column in df.columns:
        name = quoted(column)
        placeholder_values = placeholders.get(column)
        is_placeholder = (
            f"{name} IN ({string_literals(placeholder_values)})"
            if placeholder_values
            else "false"
        )
        is_parsable = (
            f"{name} RLIKE {string(DECIMAL_PATTERN)}"
            if column in numeric_text
            else "true"
        )
        count_structs.append(
            f"struct({string(column)} AS column_name, count(*) - count({name}) AS n_null,"
            f" count_if({is_placeholder}) AS n_placeholder,"
            f" count_if(NOT ({is_placeholder} OR {is_parsable})) AS n_unparsable)"
        )
    totals_df = aggregate(
        df, [], n="count(*)", counts=f"array({', '.join(count_structs)})"
    )
    return derive(
        totals_df.selectExpr("n", "inline(counts)"),
        n_usable="n - n_null - n_placeholder - n_unparsable",
    ).drop("n")


def _count_flagged(df: DataFrame, by: Sequence[str], flag: str) -> DataFrame:
    return aggregate(
        df, by, n=f"count({quoted(flag)})", _flagged=f"sum({quoted(flag)})"
    )


def _with_confidence_interval(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return project(
        counts_df,
        [*by, "n"],
        prop="try_divide(_flagged, n)",
        se="sqrt(try_divide(prop * (1 - prop), n))",
        ci_low=f"prop - {double(Z_95)} * se",
        ci_high=f"prop + {double(Z_95)} * se",
    )
