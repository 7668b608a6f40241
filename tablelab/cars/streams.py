"""Streams over incoming car CSV files. Each function defines a stream for a sink to start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tablelab.cars.records import NUMERIC_COLUMNS, parse_cars
from tablelab.cars.regression import recode_for_model
from tablelab.frames import aggregate, derive
from tablelab.models.linear import LinearModel
from tablelab.sources.archive import DAY_PARTITION
from tablelab.sources.csv import stream_records
from tablelab.streaming.sources import (
    SMALL_STATE_PARTITIONS,
    FileSourceOptions,
    build_stream_reader,
)


def engine_figures(
    spark: SparkSession, inbox: str, watch: FileSourceOptions = FileSourceOptions()
) -> DataFrame:
    """Stream each record's mpg, cylinder count and displacement."""
    return _read_car_stream(build_stream_reader(spark, watch), inbox).select(
        "mpg", "cyl", "disp"
    )


def scored_cars(
    spark: SparkSession,
    inbox: str,
    model: LinearModel,
    watch: FileSourceOptions = FileSourceOptions(),
) -> DataFrame:
    """Stream each record's mpg, horsepower and weight, with the mpg predicted by ``model``."""
    cars = recode_for_model(
        model, _read_car_stream(build_stream_reader(spark, watch), inbox)
    )
    return cars.select("mpg", "hp", "wt", model.prediction().alias("prediction"))


def daily_totals(
    spark: SparkSession, inbox: str, watch: FileSourceOptions = FileSourceOptions()
) -> DataFrame:
    """Count records and sum mpg by day and cylinder count, from ``written_day=<date>`` partitions.

    There is no watermark, since late-arriving files must always count toward their day. The state
    holds one row per day and cylinder count.
    """
    cars = _read_car_stream(
        build_stream_reader(spark, watch, SMALL_STATE_PARTITIONS),
        inbox,
        [DAY_PARTITION],
    )
    dated_df = derive(cars, **{DAY_PARTITION: f"date({DAY_PARTITION})"})
    return aggregate(dated_df, [DAY_PARTITION, "cyl"], n="count(*)", mpg_sum="sum(mpg)")


def _read_car_stream(
    reader: DataStreamReader, inbox: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    return parse_cars(stream_records(reader, inbox, NUMERIC_COLUMNS, partition_cols))
