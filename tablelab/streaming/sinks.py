"""Sinks with exactly-once output across stream stops, failures and restarts."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablelab.sources.csv import read_csv, write_options
from tablelab.sources.files import exists, make_marker, list_folder

_FINISHED = "_FINISHED"


@dataclass(frozen=True)
class Sink(ABC):
    """Base sink that writes to ``<folder>/data`` and checkpoints to ``<folder>/checkpoint``.

    Starting a stream on a previously used folder resumes from its checkpoint.
    """

    folder: str

    @property
    def data(self) -> str:
        return f"{self.folder}/data"

    def start(self, stream: DataFrame, follow: bool = True) -> StreamingQuery:
        """Start the query. Without ``follow``, it stops after processing the available files."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer if follow else writer.trigger(availableNow=True)).start()

    @abstractmethod
    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the output committed so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that saves the stream's micro-batches to ``data``."""


class ParquetSink(Sink):
    """Appends rows to a Parquet table."""

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.data)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option("path", self.data)


class CsvSink(Sink):
    """Appends rows to a folder of CSV files with headers."""

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return read_csv(spark, self.data, schema)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("csv").options(
            path=self.data, **write_options()
        )


@dataclass(frozen=True)
class SnapshotSink(Sink):
    """Writes a full snapshot of a streaming aggregation after each micro-batch.

    Each batch attempt writes to its own folder, and readers use the latest completed snapshot.
    Readers never see a partial write, and a batch retried after a failure overwrites nothing.
    Older snapshots may be deleted at any time.
    """

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        for name in reversed(list_folder(spark, self.data)):
            if exists(spark, f"{self.data}/{name}/{_FINISHED}"):
                return spark.read.schema(schema).parquet(f"{self.data}/{name}")
        return spark.createDataFrame([], schema)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.outputMode("complete").foreachBatch(
            self._write_snapshot
        )

    def _write_snapshot(self, table: DataFrame, batch_id: int) -> None:
        snapshot_path = f"{self.data}/batch-{batch_id:012d}-{uuid.uuid4().hex}"
        table.write.parquet(snapshot_path)
        make_marker(table.sparkSession, f"{snapshot_path}/{_FINISHED}")
