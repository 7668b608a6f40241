"""Read and write Parquet tables and register temporary views."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablelab.execution import run_concurrently
from tablelab.workspace import new_scratch_path

# Spark zero-pads part file numbers to five digits.
MAX_ORDERED_FILES = 100_000


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Passing a schema avoids the schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table. Fails if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write rows that are already sorted by ``key`` so that file name order matches key order."""
    if df.rdd.getNumPartitions() > MAX_ORDERED_FILES:
        df = df.repartitionByRange(MAX_ORDERED_FILES, key).sortWithinPartitions(key)
    df.write.mode("errorifexists").option("maxRecordsPerFile", 0).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared folder and return that table.

    Unlike a cache, the table uses no executor memory and survives executor loss. Unlike a
    checkpoint, it supports column pruning and predicate pushdown.
    """
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


def write_tables(
    spark: SparkSession, folder: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build independent tables concurrently and write each to ``<folder>/<name>``."""

    def write_report(name: str) -> DataFrame:
        return write_table(reports[name](), f"{folder}/{name}")

    return dict(
        zip(
            reports,
            run_concurrently(spark, [partial(write_report, name) for name in reports]),
        )
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in the shared folder and register it as the temporary view ``name``."""
    return register_view(materialize_to_parquet(df, name), name)


def run_sql(
    spark: SparkSession, text: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``tables`` as temporary views and run the SQL query ``text``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
