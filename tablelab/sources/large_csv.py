"""Split large multi-line CSV files into chunks of complete records for parallel parsing.

A line break in such a file is not necessarily a record boundary. However, a line can start in only
two states: inside or outside a quoted field (Ge et al., 2019). A first parallel pass computes the
end state of each range of lines for both start states, a cumulative window resolves each range's
actual start state, and a second parallel pass reads its records.

Both split functions take a ``binaryFile`` listing and return the files' records, without headers,
in a ``content`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tablelab.execution import get_shuffle_partitions
from tablelab.frames import derive, project
from tablelab.functions.sql import over, string
from tablelab.sources import csv_pieces
from tablelab.sources.dialect import Dialect

PIECE_BYTES = 2**22

_COMPRESSED = r"\.(bz2|gz|zst)$"
# Only Spark's built-in readers decode Hadoop's codec framing, so these files are never split.
_HADOOP_FRAMED = r"\.(deflate|lz4|snappy)$"


def is_large() -> str:
    """Return a metadata-only SQL predicate for files that may be too large to load as one value."""
    file_name = "_metadata.file_name"
    may_be_large = f"_metadata.file_size > {2 * PIECE_BYTES} OR {file_name} RLIKE {string(_COMPRESSED)}"
    return f"(({may_be_large}) AND NOT {file_name} RLIKE {string(_HADOOP_FRAMED)})"


def split_files_parallel(files_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Split each file using parallel tasks. Compressed files fall back to a sequential read."""
    num_partitions = get_shuffle_partitions(files_df.sparkSession)
    scanner = _build_quote_scanner(dialect)
    is_compressed = f"path RLIKE {string(_COMPRESSED)}"
    offsets_df = files_df.where(f"NOT {is_compressed}").selectExpr(
        "path", f"explode(sequence(0L, length - 1, {PIECE_BYTES})) AS start"
    )
    ranges_df = derive(offsets_df, stop=f"start + {PIECE_BYTES}").repartition(
        num_partitions
    )
    end_states_df = ranges_df.mapInArrow(
        partial(csv_pieces.range_endings, scanner),
        "path string, start long, stop long, from_outside long, from_inside long",
    )
    # A range preserves the quote state, flips it, or resets it to a fixed value. Its end state is
    # therefore the value of the latest reset, toggled once for each flip since then.
    window = over(["path"], "start")
    flip_counts_df = derive(
        end_states_df, flips=f"count_if(from_outside > from_inside) {window}"
    )
    last_reset = f"last(if(from_outside = from_inside, from_inside - flips, NULL), true) {window}"
    states_df = project(
        derive(
            flip_counts_df, ends_inside=f"(coalesce({last_reset}, 0) + flips) % 2 = 1"
        ),
        ["path", "start", "stop", "ends_inside"],
        starts_inside=f"lag(ends_inside, 1, false) {window}",
    )
    read_records = partial(csv_pieces.range_records, scanner)
    chunks_df = states_df.repartition(num_partitions).mapInArrow(
        read_records, "content binary"
    )
    return chunks_df.union(
        split_files_sequential(files_df.where(is_compressed), dialect)
    )


def split_files_sequential(
    files_df: DataFrame, dialect: Dialect, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Split each file sequentially in one task, then repartition the chunks. Supports streaming.

    Each chunk carries the ``keep_cols`` columns of its source file.
    """
    read_records = partial(
        csv_pieces.file_records, _build_quote_scanner(dialect), PIECE_BYTES
    )
    schema = project(files_df, [*keep_cols, "content"]).schema
    chunks_df = project(files_df, [*keep_cols, "path"]).mapInArrow(read_records, schema)
    return chunks_df.repartition(get_shuffle_partitions(files_df.sparkSession))


def _build_quote_scanner(dialect: Dialect) -> csv_pieces.QuoteScanner:
    return csv_pieces.QuoteScanner(dialect.opening_quote, dialect.quoted_text)
