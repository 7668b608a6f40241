"""Archive tables that store ingested files as text, either one per row or one in many chunks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.frames import project
from tablelab.functions.sql import string
from tablelab.operators.lookup import join_lookup
from tablelab.operators.ordering import add_running_totals, slice_by_sort
from tablelab.sources.csv import split_records
from tablelab.sources.files import make_folder, make_marker
from tablelab.sources.tables import read_table, materialize_to_parquet
from tablelab.sources.task_files import (
    is_mounted,
    write_files,
    write_in_place,
    write_joined,
)

ARCHIVE_SCHEMA = "file_id bigint, written_at timestamp_ntz, arrived_at timestamp_ntz, csv_text string"
DAY_PARTITION = "written_day"


def read_archive(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the archive table ``name`` from ``tables_dir``."""
    return read_table(spark, tables_dir, name, ARCHIVE_SCHEMA)


def unpack(archive: DataFrame, folder: str, by_day: bool = False) -> str:
    """Extract each archived file byte for byte into ``folder``, and return ``folder``.

    Writes run on the executors and are idempotent, so task retries are safe. With ``by_day``, the
    files are partitioned into ``written_day=<date>`` subdirectories.
    """
    root_literal = string(make_folder(archive.sparkSession, folder))
    partition_expr = (
        f"concat('{DAY_PARTITION}=', date(written_at))" if by_day else "NULL"
    )
    uri_expr = f"concat_ws('/', {root_literal}, {partition_expr}, concat('file_', file_id, '.csv'))"
    archive.selectExpr(uri_expr, "binary(csv_text)").foreachPartition(write_files)
    return folder


def find_first_nonempty_file_id(archive: DataFrame) -> int | None:
    """Return the ID of the earliest-arriving file with data rows, breaking ties by lowest ID."""
    nonempty = archive.where(F.size(split_records("csv_text")) > 1)
    return nonempty.selectExpr("min(struct(arrived_at, file_id)).file_id").first()[0]


def read_dump(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, which stores one file as numbered chunks, from ``tables_dir``."""
    return read_table(spark, tables_dir, name, "piece_id bigint, csv_text string")


def restore_dump(dump: DataFrame, folder: str) -> str:
    """Reassemble a dump's chunks byte for byte into one file in ``folder``, and return its path.

    On a mounted file system, tasks write chunks at their byte offsets in parallel. Other stores
    allow only one writer per file, so a single task streams the chunks in bounded memory.
    """
    uri = f"{make_folder(dump.sparkSession, folder)}/dump.csv"
    chunks = project(dump, ["piece_id"], content="binary(csv_text)")
    if is_mounted(uri):
        sizes = materialize_to_parquet(
            project(chunks, ["piece_id"], size="length(content)"), "piece-sizes"
        )
        cumulative_sizes = add_running_totals(
            slice_by_sort(sizes, ["piece_id"]), [], "piece_id", ["size"]
        )
        offsets = project(cumulative_sizes, ["piece_id"], offset="size_so_far - size")
        chunks_with_offsets = join_lookup(chunks, offsets, "piece_id").select(
            "offset", "content"
        )
        chunks_with_offsets.foreachPartition(partial(write_in_place, uri))
    else:
        sorted_chunks = (
            chunks.repartition(1).sortWithinPartitions("piece_id").select("content")
        )
        sorted_chunks.foreachPartition(partial(write_joined, uri))
    # An empty dump may not launch any tasks, so ensure the file exists.
    make_marker(dump.sparkSession, uri)
    return uri
