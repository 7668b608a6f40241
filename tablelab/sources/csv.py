"""Read and write CSV whose quoted fields may contain separators, line breaks and quotes.

``read_records`` reads external files as-is, with all fields as strings.
``read_csv`` reads the output of ``write_csv`` for a lossless round trip.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablelab.functions.sql import quoted
from tablelab.sources.dialect import Dialect
from tablelab.sources.large_csv import (
    split_files_sequential,
    split_files_parallel,
    is_large,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_records(
    spark: SparkSession, path: str, columns: Sequence[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Read the CSV files at ``path`` with all fields as strings.

    Fields are matched by position. Headers and blank lines are skipped, empty and missing fields
    are NULL, and extra fields are dropped. Records may end in LF or CRLF, and quoted fields keep
    every CR and LF. Large files are read in parallel chunks, with the same result.
    """
    if not dialect.multi_line:
        return spark.read.options(header=True, **dialect.options).csv(
            path, _string_schema(columns)
        )
    records = _parse_small_files(
        spark.read.text(path, wholetext=True), columns, dialect
    )
    large_files = spark.read.format("binaryFile").load(path).where(is_large())
    if large_files.isEmpty():
        return records
    return records.union(
        _fields(split_files_parallel(large_files, dialect), columns, dialect)
    )


def stream_records(
    reader: DataStreamReader,
    path: str,
    columns: Sequence[str],
    partition_columns: Sequence[str] = (),
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Stream CSV like ``read_records``. Each large file is split by one task and parsed in parallel.

    ``partition_columns`` names the ``key=value`` directory levels under ``path``, read as strings.
    """
    if not dialect.multi_line:
        schema = _string_schema([*columns, *partition_columns])
        return reader.options(header=True, **dialect.options).csv(path, schema)
    partition_ddl = "".join(f", {quoted(name)} string" for name in partition_columns)
    text_files = reader.schema(f"value string{partition_ddl}").text(
        path, wholetext=True
    )
    large_files = (
        reader.format("binaryFile")
        .schema(f"{_BINARY_FILE_SCHEMA}{partition_ddl}")
        .load(path)
        .where(is_large())
    )
    large_file_records = _fields(
        split_files_sequential(large_files, dialect, partition_columns),
        columns,
        dialect,
        partition_columns,
    )
    return _parse_small_files(text_files, columns, dialect, partition_columns).union(
        large_file_records
    )


def split_records(column: str, dialect: Dialect = Dialect()) -> Column:
    """Split a string or binary column of CSV content into an array of non-blank records."""
    return F.regexp_extract_all(F.col(column).cast("string"), F.lit(dialect.record), 0)


def write_options(dialect: Dialect = Dialect()) -> dict[str, str]:
    """Return CSV writer options that include a header and preserve values exactly."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return {"header": "true", "lineSep": "\n", **whitespace_options, **dialect.options}


def write_csv(df: DataFrame, path: str, dialect: Dialect = Dialect()) -> None:
    """Write ``df`` as CSV with headers, failing if ``path`` already exists.

    NULL is written as an empty field and the empty string as ``""``, so no string is mistaken for
    NULL. In single-line dialects, each CR and LF inside a string is replaced with a space.
    """
    if not dialect.multi_line:
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        df = df.withColumns(
            {name: F.translate(quoted(name), "\r\n", "  ") for name in string_columns}
        )
    df.write.mode("errorifexists").options(**write_options(dialect)).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # Spark reads both empty fields and fields equal to nullValue as NULL. A random sentinel
    # prevents quoted empty strings from matching nullValue.
    null_options = {"nullValue": uuid.uuid4().hex, "emptyValue": ""}
    # Without an explicit line separator, Spark normalizes CRLF inside quoted fields.
    line_options = {"header": True, "multiLine": dialect.multi_line, "lineSep": "\n"}
    return (
        spark.read.options(**null_options, **line_options, **dialect.options)
        .schema(schema)
        .csv(path)
    )


def _parse_small_files(
    text_files: DataFrame,
    columns: Sequence[str],
    dialect: Dialect,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    small_files = text_files.where(f"NOT {is_large()}").withColumnRenamed(
        "value", "content"
    )
    return _fields(small_files, columns, dialect, keep_columns, has_header=True)


def _fields(
    files: DataFrame,
    columns: Sequence[str],
    dialect: Dialect,
    keep_columns: Sequence[str] = (),
    has_header: bool = False,
) -> DataFrame:
    """Split ``content`` into records and parse each one with ``from_csv``.

    Spark's multi-line reader cannot distinguish a line-ending CR from one that ends a quoted field.
    """
    passthrough = [quoted(column) for column in keep_columns]
    # For an inner generator Spark adds a filter on the array size, which would run the split twice.
    exploded = F.posexplode_outer(split_records("content", dialect)).alias(
        "_number", "_record"
    )
    records = files.select(exploded, *passthrough).where(
        f"_number >= {int(has_header)}"
    )
    fields = F.from_csv("_record", _string_schema(columns), dialect.options)
    return records.select(F.inline_outer(F.array(fields)), *passthrough)


def _string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{quoted(column)} string" for column in columns)
