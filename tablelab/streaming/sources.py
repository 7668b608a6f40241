"""Streaming file sources that watch a folder for new files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tablelab.execution import SHUFFLE_PARTITIONS, clone_session, get_shuffle_partitions

# Enough state partitions for a streaming aggregation of a few thousand rows.
SMALL_STATE_PARTITIONS = 16

# Spark lists a micro-batch's files in a job with one task per file, capped by this setting.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class FileSourceOptions:
    """Options for a streaming source that ingests each file in a folder exactly once.

    The source tracks each file name until the file is ``max_file_age_days`` older than the newest
    one, and ignores files whose timestamps are already that old on arrival. With None, late files
    are never ignored, and the set of tracked names grows for the lifetime of the stream.

    A backlog is processed ``files_per_batch`` files at a time, so a failure repeats only one batch.
    """

    max_file_age_days: int | None = 366
    files_per_batch: int = 100_000


def build_stream_reader(
    spark: SparkSession,
    source_options: FileSourceOptions = FileSourceOptions(),
    max_partitions: int | None = None,
) -> DataStreamReader:
    """Build a stream reader on a cloned session so that its settings do not affect other jobs.

    Each state partition of an aggregation commits a file per micro-batch. Use ``max_partitions`` to
    size the partition count for the aggregation state rather than the input.
    """
    num_partitions = min(filter(None, [get_shuffle_partitions(spark), max_partitions]))
    num_cores = spark.sparkContext.defaultParallelism
    session = clone_session(
        spark, {SHUFFLE_PARTITIONS: num_partitions, _LISTING_TASKS: num_cores}
    )
    max_age_days = (
        10**6
        if source_options.max_file_age_days is None
        else source_options.max_file_age_days
    )
    options = {
        "maxFileAge": f"{max_age_days}d",
        "maxFilesPerTrigger": source_options.files_per_batch,
    }
    return session.readStream.options(**options)
