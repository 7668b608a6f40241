"""Jobs that replay stored data through streaming queries and return the final sink contents.

Data arrives in batches, and each query is stopped and restarted between them. The input directory
is also under ``output``, so rerunning a job with the same ``output`` resumes it: only new files
are processed, and the saved model or schema is reused.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablelab.cars import streams as car_streams
from tablelab.cars.records import NA_VALUE, read_cars
from tablelab.cars.regression import fit_mpg_model
from tablelab.frames import project
from tablelab.operators.summaries import column_totals
from tablelab.profiles import streams as profile_streams
from tablelab.profiles.classifiers import fit_classifier, select_model_inputs
from tablelab.profiles.records import read_profiles, read_raw_profiles
from tablelab.sources.archive import find_first_nonempty_file_id, read_archive, unpack
from tablelab.sources.csv import stream_records
from tablelab.sources.inference import InferredSchema
from tablelab.streaming.pinning import load_or_fit_model, load_or_infer_schema
from tablelab.streaming.replay import archive_deliveries, replay, table_deliveries
from tablelab.streaming.sinks import CsvSink, ParquetSink, Sink, SnapshotSink
from tablelab.streaming.sources import build_stream_reader
from tablelab.workspace import new_scratch_path


def cars_stream_copy(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append the mpg, cyl and disp columns of incoming car files to a CSV sink."""
    sink = CsvSink(output or new_scratch_path(spark, "engine-figures"))
    deliveries = archive_deliveries(
        read_archive(spark, tables, "car_files"), _input_path(sink)
    )
    build_stream = partial(car_streams.engine_figures, spark, _input_path(sink))
    return replay(spark, deliveries, build_stream, sink, while_running=True)


def cars_stream_inferred_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append incoming files to a table with an inferred schema, and return per-column statistics.

    The first file containing a record is staged before the stream starts and fixes the schema for
    all later files. "NA" and any later value that does not match its column's type become NULL.
    """
    sink = ParquetSink(output or new_scratch_path(spark, "typed-cars"))
    archive = read_archive(spark, tables, "car_files")
    input_dir = _input_path(sink)
    first_file_id = find_first_nonempty_file_id(archive)
    if first_file_id is None:
        return column_totals(archive.select())

    def build_stream() -> DataFrame:
        infer_schema = partial(InferredSchema.of, spark, input_dir, nulls=[NA_VALUE])
        schema = load_or_infer_schema(spark, sink, infer_schema)
        return schema.apply(
            stream_records(build_stream_reader(spark), input_dir, schema.fields)
        )

    deliver_first_file = partial(
        unpack, archive.where(archive.file_id == first_file_id), input_dir
    )
    deliveries = [deliver_first_file, *archive_deliveries(archive, input_dir)]
    return column_totals(
        replay(spark, deliveries, build_stream, sink, while_running=True)
    )


def cars_stream_daily_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain daily counts and mpg totals by cylinder count, including all late-arriving files."""
    sink = SnapshotSink(output or new_scratch_path(spark, "daily-totals"))
    archive = read_archive(spark, tables, "car_files")
    deliveries = archive_deliveries(archive, _input_path(sink), by_day=True)
    return replay(
        spark,
        deliveries,
        partial(car_streams.daily_totals, spark, _input_path(sink)),
        sink,
    )


def cars_stream_scoring(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Add predicted mpg to each incoming car record, using a model fitted on the tested cars."""
    sink = ParquetSink(output or new_scratch_path(spark, "scored-cars"))

    def build_stream() -> DataFrame:
        model = load_or_fit_model(
            spark, sink, lambda: fit_mpg_model(read_cars(spark, tables))
        )
        return car_streams.scored_cars(spark, _input_path(sink), model)

    deliveries = archive_deliveries(
        read_archive(spark, tables, "car_files"), _input_path(sink)
    )
    return replay(spark, deliveries, build_stream, sink)


def profiles_stream_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean and label profile files as they arrive, and append them to a Parquet table."""
    sink = ParquetSink(output or new_scratch_path(spark, "cleaned-profiles"))
    deliveries = archive_deliveries(
        read_archive(spark, tables, "profile_files"), _input_path(sink)
    )
    build_stream = partial(profile_streams.cleaned_profiles, spark, _input_path(sink))
    return replay(spark, deliveries, build_stream, sink)


def profiles_stream_scoring(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score incoming profile files with a classifier fitted on the existing profiles."""
    sink = ParquetSink(output or new_scratch_path(spark, "scored-profiles"))

    def build_stream() -> DataFrame:
        model_inputs = select_model_inputs(read_profiles(spark, tables))
        model = load_or_fit_model(spark, sink, lambda: fit_classifier(model_inputs))
        return profile_streams.scored_profiles(spark, _input_path(sink), model)

    deliveries = archive_deliveries(
        read_archive(spark, tables, "profile_files"), _input_path(sink)
    )
    return replay(spark, deliveries, build_stream, sink)


def religion_rates_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain the running not-working rate by religion over a stream of profiles."""
    sink = SnapshotSink(output or new_scratch_path(spark, "religion-rates"))
    profiles = project(
        read_raw_profiles(spark, tables), ["profile_id", "job", "religion"]
    )
    deliveries = table_deliveries(profiles, "profile_id", _input_path(sink))
    build_stream = partial(
        profile_streams.running_religion_rates, spark, _input_path(sink)
    )
    return replay(spark, deliveries, build_stream, sink)


def _input_path(sink: Sink) -> str:
    return f"{sink.folder}/inbox"
