"""Find CSV record boundaries in raw bytes. This module is pickled by value to run on executors."""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

from tablelab.sources.task_files import open_file, open_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]


class QuoteScanner:
    """Tracks a CSV dialect's quote state across complete lines."""

    def __init__(self, opening_quote: str, quoted_text: str):
        closed_pattern = (
            f'(?:[^"]++|{opening_quote}{quoted_text}"|(?!{opening_quote})")*+'
        )
        self._closed = re.compile(closed_pattern.encode())

    def ends_inside(self, lines: bytes, starts_in_quotes: bool) -> bool:
        """Return whether ``lines`` ends inside a quoted field."""
        return not self._closed.fullmatch(b'"' * starts_in_quotes + lines)

    def rest_of_record(self, file: BinaryIO, in_quotes: bool) -> bytes:
        """Starting at a line boundary, read lines until no quoted field is open."""
        lines = []
        while in_quotes and (line := file.readline()):
            lines.append(line)
            in_quotes = self.ends_inside(line, True)
        return b"".join(lines)

    def skip_header(self, file: BinaryIO) -> None:
        """Advance past the first non-blank record."""
        while (line := file.readline()) in (b"\n", b"\r\n"):
            pass
        self.rest_of_record(file, self.ends_inside(line, False))


def range_endings(quoting: QuoteScanner, ranges: Batches) -> Iterator[pa.RecordBatch]:
    """Flag whether each byte range's lines end inside a quoted field, for both starting states."""
    for row in _iter_rows(ranges):
        with io.BufferedReader(open_file(row["path"])) as file:
            stop, start = (
                _seek_next_line(file, row[offset_key])
                for offset_key in ("stop", "start")
            )
            lines = file.read(stop - start)
        from_outside, from_inside = (
            int(quoting.ends_inside(lines, state)) for state in (False, True)
        )
        yield pa.RecordBatch.from_pylist(
            [{**row, "from_outside": from_outside, "from_inside": from_inside}]
        )


def range_records(quoting: QuoteScanner, ranges: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the records that start in each byte range, with no gaps or overlap between ranges."""
    for row in _iter_rows(ranges):
        with io.BufferedReader(open_file(row["path"])) as file:
            quoting.skip_header(file)
            offsets = [file.tell()]
            for offset_key, state_key in (
                ("start", "starts_inside"),
                ("stop", "ends_inside"),
            ):
                _seek_next_line(file, row[offset_key])
                quoting.rest_of_record(file, row[state_key])
                offsets.append(max(file.tell(), offsets[0]))
            file.seek(offsets[1])
            yield pa.record_batch({"content": [file.read(offsets[2] - offsets[1])]})


def file_records(
    quoting: QuoteScanner, piece_bytes: int, files: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield record-aligned chunks of about ``piece_bytes`` from files, which may be compressed."""
    for row in (batch.slice(i, 1) for batch in files for i in range(len(batch))):
        with io.BufferedReader(open_stream(row["path"][0].as_py())) as file:
            quoting.skip_header(file)
            while lines := file.read(piece_bytes) + file.readline():
                remainder = quoting.rest_of_record(
                    file, quoting.ends_inside(lines, False)
                )
                yield row.append_column(
                    "content", pa.array([lines + remainder])
                ).drop_columns("path")


def _seek_next_line(file: BinaryIO, offset: int) -> int:
    """Seek to the first line start at or after ``offset``, or to EOF, and return the position."""
    file.seek(max(min(offset, file.seek(0, io.SEEK_END)) - 1, 0))
    if offset:
        file.readline()
    return file.tell()


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
