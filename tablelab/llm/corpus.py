"""Shared helpers for corpus operators: whitespace, NULL text handling and unique ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.operators.lookup import LookupTable

WHITESPACE = " \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch ends with the row that exceeds this size, so most stay within 4 MiB.
_ARROW_BATCH_BYTES = 4_000_000


def limit_arrow_batches(df: DataFrame) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With whole documents each task would hold hundreds of
    megabytes off-heap. The setting does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace NULL with an empty string, keeping the column name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value between 0 and 1."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def total_bytes(df: DataFrame, column: str = "text") -> int:
    """Return the total size of a text column in UTF-8 bytes."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per ``key``, so that results can use it as a unique row identifier.

    Rows with a NULL key are dropped. Among rows that share a key, the one with the greatest
    ``order_by`` value is kept. Only the keys are shuffled, unless there are duplicates.
    """
    keyed = df.where(F.col(key).isNotNull())
    duplicate_keys = keyed.groupBy(key).count().where("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return keyed
    duplicate_keys = LookupTable(duplicate_keys, key)
    duplicates = duplicate_keys.join(keyed, key, "left_semi").select(
        F.struct("*").alias("row")
    )
    row = F.col("row")
    # Spark also applies the limit of one row per key before the shuffle.
    window = Window.partitionBy(row[key]).orderBy(row[order_by].desc(), F.to_json(row))
    deduplicated = duplicates.withColumn("place", F.row_number().over(window)).where(
        "place = 1"
    )
    return duplicate_keys.join(keyed, key, "left_anti").union(
        deduplicated.select("row.*")
    )
