"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelab.functions.sql import quoted


def project(df: DataFrame, columns: Sequence[str], /, **expressions: str) -> DataFrame:
    """Select ``columns``, followed by one column per named SQL expression."""
    return df.selectExpr(*map(quoted, columns), *_alias_expressions(expressions))


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per named SQL expression."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(df: DataFrame, by: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by the ``by`` columns and compute one column per named SQL aggregate."""
    if not by:
        return df.selectExpr(*_alias_expressions(expressions))
    return df.groupBy(*map(quoted, by)).agg(
        *map(F.expr, _alias_expressions(expressions))
    )


def collect_at_most(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows of ``df``, or return None if there are more than ``limit``."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]
