"""Spark execution helpers for parallelism, caching and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

MAX_CONCURRENT_ACTIONS = 12
_SALT_BUCKETS_PER_PARTITION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return a hot key's salt bucket count: several per partition to even out hash collisions."""
    return _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores for expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for repeated reads, such as an iterative fit, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, object]
) -> SparkSession:
    """Clone the session and apply config overrides, leaving the original unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in conf_overrides.items():
        session.conf.set(key, str(value))
    return session


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each thread inherits a copy of the caller's job group, so cancelling it also cancels the actions.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
