"""Validate the records in archived car files and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.cars.records import NUMERIC_COLUMNS
from tablelab.execution import get_shuffle_partitions
from tablelab.frames import aggregate, derive, project
from tablelab.functions.numbers import DECIMAL_PATTERN
from tablelab.functions.sql import string
from tablelab.sources.csv import split_records
from tablelab.sources.dialect import Dialect
from tablelab.sources.tables import materialize_to_parquet, write_tables

# Parse with regexes because Spark's CSV reader silently pads or truncates records and cannot
# return their raw text. Line breaks and commas inside quotes are not delimiters.
_FIELD_PATTERN = f'((?:"{Dialect().quoted_text}")?+[^,]*+),'
_OUTER_QUOTES_PATTERN = r'(?s)\A *"(.*)" *\z'

_RECORDS_PER_CHUNK = 1000


def validate_car_files(archive: DataFrame, output_dir: str) -> DataFrame:
    """Count each file's records by validation result. Files with no records get zero counts.

    Valid records are written to ``<output_dir>/good`` as typed rows. Invalid records are written
    unchanged to ``<output_dir>/quarantine`` with their file id, record number and ``reason``.
    """
    checked_df = materialize_to_parquet(
        _validate_records(_split_records(archive)), "checked-records"
    )
    key_cols = ["file_id", "record_number"]
    casts = {
        name: f"try_cast(fields[{i}] AS double)"
        for i, name in enumerate(NUMERIC_COLUMNS)
    }
    valid_df = project(checked_df.where("finding = 'good'"), key_cols, **casts)
    invalid_df = project(
        checked_df.where("finding != 'good'"),
        key_cols,
        reason="finding",
        record="record",
    )
    write_tables(
        archive.sparkSession,
        output_dir,
        {"good": lambda: valid_df, "quarantine": lambda: invalid_df},
    )
    findings = ("wrong_width", "bad_number", "good")
    counts = {
        f"n_{finding}": f"count_if(finding = '{finding}')" for finding in findings
    }
    return aggregate(checked_df, ["file_id"], n_records="count(finding)", **counts)


def _split_records(archive: DataFrame) -> DataFrame:
    """Explode files into one row per non-blank line (header at 0), or one row for an empty file.

    Validating a record costs far more than shuffling it, so large files are split across partitions.
    """
    exploded = F.posexplode_outer(split_records("csv_text")).alias(
        "record_number", "record"
    )
    records = archive.select("file_id", exploded)
    chunk_id = F.expr(f"record_number div {_RECORDS_PER_CHUNK}")
    return records.repartition(
        get_shuffle_partitions(archive.sparkSession), "file_id", chunk_id
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Add trimmed, unquoted ``fields`` and a ``finding`` (NULL for headers and empty files)."""
    unquoted = f"regexp_replace(field, {string(_OUTER_QUOTES_PATTERN)}, '$1')"
    fields = (
        f"transform(regexp_extract_all(concat(record, ','), {string(_FIELD_PATTERN)}, 1),"
        f""" field -> trim(if(contains(field, '"'), {unquoted}, field)))"""
    )
    is_valid_field = f"field IN ('', 'NA') OR field RLIKE {string(DECIMAL_PATTERN)}"
    return derive(
        derive(records, fields=fields),
        finding=f"""CASE
            WHEN coalesce(record_number, 0) = 0 THEN NULL
            WHEN size(fields) != {len(NUMERIC_COLUMNS)} THEN 'wrong_width'
            WHEN forall(fields, field -> {is_valid_field}) THEN 'good'
            ELSE 'bad_number' END""",
    )
