"""Jobs that read and write profiles as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.models.network import NetworkSettings
from tablelab.operators.sampling import DEFAULT_SEED, sample_rows
from tablelab.profiles.essays import PREVIEW_ITERATIONS, read_stop_words
from tablelab.profiles.features import filter_training_profiles, write_training_table
from tablelab.profiles.records import (
    COLUMNS,
    ESSAY_COLUMNS,
    read_profile_dump,
    read_profile_files,
    read_raw_profiles,
)
from tablelab.profiles.study import run_profile_study
from tablelab.sources.archive import read_archive, unpack
from tablelab.sources.csv import read_csv, read_records, write_csv
from tablelab.sources.dialect import Dialect
from tablelab.sources.files import require_path_absent
from tablelab.sources.inference import InferredSchema, read_with_inferred_types
from tablelab.sources.tables import materialize_to_parquet
from tablelab.workspace import new_scratch_path


def profile_study_run(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    topic_iterations: int = PREVIEW_ITERATIONS,
    network_iterations: int = NetworkSettings.iterations,
) -> DataFrame:
    """Write the study's EDA, features, classifiers and topics, and return summary metrics."""
    return run_profile_study(
        spark,
        _unpack_profile_files(spark, tables),
        output or new_scratch_path(spark, "profile-study"),
        read_stop_words(spark, tables),
        topic_iterations,
        NetworkSettings(iterations=network_iterations),
    )


def profiles_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load the multi-line profile files into a typed, cleaned and labelled table.

    Returns one row per record, including duplicates. Unparsable numbers and the income sentinel
    "-1" become NULL, unanswered categorical fields become "missing", and other text is unchanged.
    """
    return read_profile_files(spark, _unpack_profile_files(spark, tables))


def profiles_large_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load, clean and label a multi-line profile file that is too large for a single task.

    The file is reassembled from the chunks in ``profile_dump`` and read in parallel. Splitting it
    does not affect parsing, even if fields contain stray quotes or lines that look like records.
    """
    return read_profile_dump(spark, tables)


def profiles_csv_dialect_conversion(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    separator: str = ";",
    escape: str = "\\",
    multi_line: bool = False,
) -> DataFrame:
    """Convert the profile files to another CSV dialect and read them back as string columns.

    By default the output has one line per record, so tools without multi-line support can split
    it. In that mode, embedded line breaks are replaced with spaces; values are otherwise unchanged.
    """
    output = output or new_scratch_path(spark, "converted-profiles")
    dialect = Dialect(separator, escape, multi_line)
    write_csv(
        read_records(spark, _unpack_profile_files(spark, tables), COLUMNS),
        output,
        dialect,
    )
    return read_records(spark, output, COLUMNS, dialect)


def profiles_csv_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the schema of the profile files.

    Inference scans every value in every file, so one non-numeric value makes a column a string.
    """
    return InferredSchema.of(
        spark, _unpack_profile_files(spark, tables), width=len(COLUMNS)
    ).table(spark)


def profiles_csv_inferred_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the raw profile files with an inferred schema, for initial exploration."""
    return read_with_inferred_types(
        spark, _unpack_profile_files(spark, tables), width=len(COLUMNS)
    )


def training_table_from_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write training features from the profile files to Parquet; return them without free text.

    The table contains the training split with scaled age, exact-match ethnicity flags and essay
    length. Fails if the output path already exists.
    """
    output = output or new_scratch_path(spark, "training")
    require_path_absent(spark, output)
    training = materialize_to_parquet(
        filter_training_profiles(profiles_csv_ingest(spark, tables)), "profiles"
    )
    return write_training_table(training, output).drop("town", *ESSAY_COLUMNS)


def profiles_sample_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export a random sample of raw profile records as one small CSV extract and read it back."""
    output = output or new_scratch_path(spark, "profile-extract")
    records = read_records(spark, _unpack_profile_files(spark, tables), COLUMNS)
    write_csv(sample_rows(records, size, seed), output)
    return read_csv(spark, output, records.schema)


def profiles_csv_round_trip(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export all profiles as CSV and read them back unchanged.

    Used to verify that the export is lossless: NULLs, empty strings and literals such as "NA"
    remain distinct.
    """
    output = output or new_scratch_path(spark, "profile-export")
    profiles = read_raw_profiles(spark, tables)
    write_csv(profiles, output)
    return read_csv(spark, output, profiles.schema)


def _unpack_profile_files(spark: SparkSession, tables: str) -> str:
    return unpack(
        read_archive(spark, tables, "profile_files"),
        new_scratch_path(spark, "profile-files"),
    )
