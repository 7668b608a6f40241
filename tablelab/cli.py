"""Command-line interface. See ``python -m tablelab --help``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelab.cars import streams as car_streams
from tablelab.cars.study import run_car_study
from tablelab.models.linear import LinearModel
from tablelab.plans.catalog import JOBS
from tablelab.profiles import streams as profile_streams
from tablelab.profiles.study import run_profile_study
from tablelab.session import build_session
from tablelab.sources.tables import write_table
from tablelab.streaming.pinning import load_or_fit_model
from tablelab.streaming.sinks import CsvSink, ParquetSink, SnapshotSink
from tablelab.streaming.sources import FileSourceOptions

_STREAMS = {
    "engine-figures": (car_streams.engine_figures, CsvSink),
    "daily-totals": (car_streams.daily_totals, SnapshotSink),
    "scored-cars": (car_streams.scored_cars, ParquetSink),
    "cleaned-profiles": (profile_streams.cleaned_profiles, ParquetSink),
    "scored-profiles": (profile_streams.scored_profiles, ParquetSink),
    "religion-rates": (profile_streams.running_religion_rates, SnapshotSink),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "watch" and args.stream.startswith("scored") != bool(args.model):
        parser.error("the scored streams need --model, and the others take none")
    result = args.action(build_session(args.cores), args)
    if args.save:
        result = write_table(result, args.save)
    result.show(args.rows)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return JOBS[args.job](spark, args.tables, **dict(args.parameters))


def _run_profile_study_command(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    stop_words = spark.read.parquet(args.stop_words) if args.stop_words else None
    return run_profile_study(
        spark, args.inbox, args.output, stop_words, args.topic_iterations
    )


def _run_car_study_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_car_study(spark.read.parquet(args.cars), args.output)


def _run_watch_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    build_stream, sink_cls = _STREAMS[args.stream]
    sink = sink_cls(args.output)
    source_options = FileSourceOptions(args.max_file_age)
    if args.model:
        model = load_or_fit_model(
            spark, sink, lambda: LinearModel.load(spark, args.model)
        )
        stream = build_stream(spark, args.inbox, model, source_options)
    else:
        stream = build_stream(spark, args.inbox, source_options)
    sink.start(stream, follow=not args.once).awaitTermination()
    return sink.read(spark, stream.schema)


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--cores", type=int, help="run on this machine with that many threads"
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the whole result as Parquet"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    parser = argparse.ArgumentParser(
        "tablelab", description="Explore and model tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the named jobs")

    run = subparsers.add_parser("run", parents=[common], help="run a named job")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("tables", help="folder that holds <table>.parquet")
    run.add_argument(
        "parameters", nargs="*", type=_parse_parameter, metavar="name=value"
    )
    run.set_defaults(action=_run)

    profiles = subparsers.add_parser(
        "profile-study", parents=[common], help="study profile files"
    )
    profiles.add_argument("inbox", help="profile CSV file, or a folder of them")
    profiles.add_argument("output", help="new folder for the result tables")
    profiles.add_argument(
        "--stop-words", metavar="PATH", help="Parquet table with a column 'word'"
    )
    profiles.add_argument("--topic-iterations", type=int, default=1)
    profiles.set_defaults(action=_run_profile_study_command)

    cars = subparsers.add_parser(
        "car-study", parents=[common], help="study a table of road tests"
    )
    cars.add_argument("cars", help="Parquet table with the eleven measures")
    cars.add_argument("output", help="new folder for the result tables")
    cars.set_defaults(action=_run_car_study_command)

    watch = subparsers.add_parser(
        "watch", parents=[common], help="run a stream over a folder"
    )
    watch.add_argument("stream", choices=_STREAMS)
    watch.add_argument("inbox", help="folder that the files arrive in")
    watch.add_argument(
        "output", help="folder for results and progress; use it again to resume"
    )
    watch.add_argument(
        "--model", metavar="PATH", help="stored model for a scored stream"
    )
    watch.add_argument(
        "--once", action="store_true", help="stop after the files now present"
    )
    watch.add_argument(
        "--max-file-age",
        type=int,
        default=FileSourceOptions().max_file_age_days,
        metavar="DAYS",
        help="forget and ignore files that are this much older than the newest one",
    )
    watch.set_defaults(action=_run_watch_command)
    return parser
