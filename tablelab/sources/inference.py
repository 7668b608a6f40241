"""Schema inference for CSV files."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablelab.frames import create_local_dataframe
from tablelab.functions.numbers import DECIMAL_PATTERN
from tablelab.functions.sql import string, string_literals
from tablelab.sources.csv import read_records
from tablelab.sources.dialect import Dialect

_TYPES_BY_WIDTH = ("int", "bigint", "double", "string")
_SIGNED_DIGITS = r"\A[+-]?[0-9]++\z"


@dataclass(frozen=True)
class InferredSchema:
    """Column names and types, plus the values treated as NULL in addition to the empty string."""

    names: Sequence[str]
    types: Sequence[str]
    nulls: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        path: str,
        width: int | None = None,
        nulls: Sequence[str] = (),
        dialect: Dialect = Dialect(),
    ) -> InferredSchema:
        """Infer a schema by scanning the CSV files at ``path``.

        Each column gets the narrowest of int, bigint, double and string that fits its values across
        all files. ``width`` is the number of columns to inspect. It defaults to the header's column
        count, which gives an empty schema if no file has a header.
        """
        header = _read_header(spark, path, dialect)
        fields = _default_column_names(width or len(header))
        if not fields:
            return cls([], [], nulls)
        max_rank_exprs = [f"max({_type_rank_expr(field, nulls)})" for field in fields]
        max_ranks = (
            read_records(spark, path, fields, dialect)
            .selectExpr(*max_rank_exprs)
            .first()
        )
        types = [
            "string" if rank is None else _TYPES_BY_WIDTH[rank] for rank in max_ranks
        ]
        return cls([*header[: len(fields)], *fields[len(header) :]], types, nulls)

    @property
    def fields(self) -> list[str]:
        """Positional column names that ``apply`` expects in its input."""
        return _default_column_names(len(self.names))

    def apply(self, records: DataFrame) -> DataFrame:
        """Rename and cast batch or streaming columns. Values too wide for the type become NULL."""
        cast_exprs = [
            f"CASE WHEN {_type_rank_expr(field, self.nulls)} <= {_TYPES_BY_WIDTH.index(data_type)}"
            f" THEN try_cast({field} AS {data_type}) END"
            for field, data_type in zip(self.fields, self.types)
        ]
        return records.selectExpr(*cast_exprs).toDF(*self.names)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one ``(ordinal, column_name, data_type)`` row per column."""
        rows = zip(range(1, len(self.names) + 1), self.names, self.types)
        return create_local_dataframe(
            spark, rows, "ordinal int, column_name string, data_type string"
        )


def read_with_inferred_types(
    spark: SparkSession,
    path: str,
    width: int | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Infer a schema with ``InferredSchema.of``, then apply it to a second scan of the files."""
    schema = InferredSchema.of(spark, path, width, dialect=dialect)
    if not schema.names:
        raise ValueError(f"No file at {path} has a header.")
    return schema.apply(read_records(spark, path, schema.fields, dialect))


def _default_column_names(width: int) -> list[str]:
    return [f"_c{position}" for position in range(width)]


def _read_header(spark: SparkSession, path: str, dialect: Dialect) -> list[str]:
    """Parse column names from the first non-blank line of any file, without reading further."""
    line = (
        spark.read.text(path)
        .where("_metadata.file_block_start = 0 AND value != ''")
        .first()
    )
    escape = None if dialect.escape == '"' else dialect.escape
    return (
        next(csv.reader(line, delimiter=dialect.separator, escapechar=escape))
        if line
        else []
    )


def _type_rank_expr(field: str, nulls: Sequence[str]) -> str:
    """Build SQL for the index in ``_TYPES_BY_WIDTH`` of the narrowest type that fits a value."""
    return f"""CASE
        WHEN {field} IS NULL OR {field} IN ({string_literals(["", *nulls])}) THEN NULL
        WHEN NOT {field} RLIKE {string(DECIMAL_PATTERN)} THEN 3
        WHEN NOT {field} RLIKE {string(_SIGNED_DIGITS)} OR try_cast({field} AS bigint) IS NULL
            THEN 2
        WHEN try_cast({field} AS bigint) NOT BETWEEN {-(2**31)} AND {2**31 - 1} THEN 1
        ELSE 0 END"""
