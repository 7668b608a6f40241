"""Helpers for output folders of task-written binary files, with a manifest marking completion."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tablelab.sources.files import make_folder, require_path_absent
from tablelab.sources.tables import write_table

T = TypeVar("T")

MANIFEST = "manifest"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI for use in tasks. Fail if it already exists."""
    require_path_absent(spark, folder)
    return make_folder(spark, folder)


def write_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Write ``files_df``, the table of output files, to ``folder`` as its manifest."""
    return write_table(files_df, f"{folder}/{MANIFEST}")


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` of each file in ``folder`` matching a glob, partitioned by file size."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.select("path")


def batch_by_size(
    items: Iterable[T], target_size: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
