"""Streaming DataFrames of incoming profiles. Callers attach a sink and start the query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.models.linear import LinearModel
from tablelab.operators.summaries import compute_rates
from tablelab.profiles.exploration import with_religion_name
from tablelab.profiles.records import (
    COLUMNS,
    ESSAY_COLUMNS,
    LABEL,
    RAW_SCHEMA,
    clean_profiles,
    parse_profiles,
    with_essay_length,
)
from tablelab.sources.csv import stream_records
from tablelab.streaming.sources import (
    SMALL_STATE_PARTITIONS,
    FileSourceOptions,
    build_stream_reader,
)


def cleaned_profiles(
    spark: SparkSession, inbox: str, watch: FileSourceOptions = FileSourceOptions()
) -> DataFrame:
    """Stream cleaned profiles from CSV files in ``inbox``, replacing essays with their length."""
    profiles = parse_profiles(
        stream_records(build_stream_reader(spark, watch), inbox, COLUMNS)
    )
    return with_essay_length(profiles).drop(*ESSAY_COLUMNS)


def scored_profiles(
    spark: SparkSession,
    inbox: str,
    model: LinearModel,
    watch: FileSourceOptions = FileSourceOptions(),
) -> DataFrame:
    """Stream the predicted not-working ``probability`` for each CSV record in ``inbox``."""
    probability = model.prediction().alias("probability")
    return cleaned_profiles(spark, inbox, watch).select("profile_id", probability)


def running_religion_rates(
    spark: SparkSession, inbox: str, watch: FileSourceOptions = FileSourceOptions()
) -> DataFrame:
    """Compute running not-working rates by religion from raw profile Parquet files in ``inbox``.

    The state is only two counts per religion, so late data is never dropped.
    """
    reader = build_stream_reader(spark, watch, SMALL_STATE_PARTITIONS)
    profiles = clean_profiles(reader.schema(RAW_SCHEMA).parquet(inbox))
    return compute_rates(with_religion_name(profiles), ["religion"], LABEL)
