"""Replay stored data through a stream to backfill its output or test restart behavior.

Deliveries are idempotent, so rerunning a replay on the same folders is safe and processes only
new data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablelab.operators.sampling import assign_fold
from tablelab.sources.archive import unpack
from tablelab.sources.files import make_folder
from tablelab.streaming.sinks import Sink

Delivery = Callable[[], object]

DEFAULT_NUM_DELIVERIES = 2


def replay(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    build_stream: Callable[[], DataFrame],
    sink: Sink,
    while_running: bool = False,
) -> DataFrame:
    """Run the stream once per delivery until it has caught up, then return the sink's output.

    Each run rebuilds the stream, as a restarted application would, and recovers earlier progress
    only from the sink's checkpoint. With ``while_running``, every delivery after the first is made
    once the query has started.
    """
    for index, deliver in enumerate(deliveries):
        follow = while_running and index > 0
        if not follow:
            deliver()
        stream = build_stream()
        query = sink.start(stream, follow)
        try:
            if follow:
                deliver()
                query.processAllAvailable()
            else:
                query.awaitTermination()
        finally:
            query.stop()
    return sink.read(spark, stream.schema)


def archive_deliveries(
    archive_df: DataFrame,
    folder: str,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
    by_day: bool = False,
) -> list[Delivery]:
    """Build deliveries that unpack an archive into ``folder`` in equal arrival-time intervals."""
    arrival_seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', arrived_at)"
    bounds_df = archive_df.selectExpr(
        f"ifnull(min({arrival_seconds}), 0)", f"ifnull(max({arrival_seconds}), 0)"
    )
    earliest, latest = bounds_df.first()
    bucket = f"({arrival_seconds} - {earliest}) * {num_deliveries} div {latest - earliest + 1}"
    return [
        partial(unpack, archive_df.where(f"{bucket} = {i}"), folder, by_day)
        for i in range(num_deliveries)
    ]


def table_deliveries(
    df: DataFrame, key: str, folder: str, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[Delivery]:
    """Build deliveries that together copy ``df`` into ``folder`` as Parquet files.

    Rows whose ``key`` already exists in ``folder`` are skipped. Keys must be unique and non-NULL.
    """
    spark = df.sparkSession
    bucketed_df = assign_fold(df, key, num_deliveries, name="_wave")

    def deliver(bucket: int) -> None:
        existing_df = spark.read.schema(df.schema).parquet(make_folder(spark, folder))
        new_df = bucketed_df.where(f"_wave = {bucket}").join(
            existing_df, key, "left_anti"
        )
        new_df.drop("_wave").write.mode("append").parquet(folder)

    return [partial(deliver, bucket) for bucket in range(1, num_deliveries + 1)]
