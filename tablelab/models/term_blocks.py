"""Executor-side sparse NumPy matrices for document blocks. This module is pickled by value."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Token indices and counts are int32 arrays stored as binary, so Spark copies them in bulk.
BLOCK_COLUMNS = (
    "_block int, _places binary, _counts binary,"
    " _listing array<struct<term string, n_documents long>>"
)

# This byte never occurs in UTF-8, so it cannot appear in a token.
TOKEN_SEPARATOR = b"\xff"

_INT_DTYPE = np.dtype("<i4")

# Limits on total cells and padding cells per batch. A single long document may exceed the total.
_STACK_CELLS = 2**16
_BATCH_PADDING = 2**12


class PaddedBatch(NamedTuple):
    """Dense counts with one column per document, padded with its last term and a count of 0."""

    documents: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class SparseCounts(NamedTuple):
    """Term counts in CSR format: the entries of document ``d`` start at ``offsets[d]``."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, documents: pa.Table, terms: pa.Table) -> SparseCounts:
        """Build a block's counts for the given terms, indexed by row position in ``terms``."""
        (offsets, token_ids, counts), known_ids = (
            cls.of_tokens(documents),
            terms["_place"].to_numpy(),
        )
        token_to_row = np.full(token_ids.max(initial=0) + 1, -1, np.int32)
        token_to_row[known_ids] = np.arange(len(known_ids))
        term_counts = cls(offsets, token_to_row[token_ids], counts)
        return term_counts.entries(term_counts.terms >= 0)

    @classmethod
    def of_tokens(cls, documents: pa.Table) -> SparseCounts:
        """Build a block's counts for all tokens, indexed by position in the block vocabulary."""
        return cls(
            *_decode_int_lists(documents["_places"]),
            _decode_int_lists(documents["_counts"])[1],
        )

    @property
    def sizes(self) -> np.ndarray:
        """Number of entries per document."""
        return np.diff(self.offsets)

    @property
    def totals(self) -> np.ndarray:
        """Total term count per document."""
        return np.diff(np.append(0, self.counts.cumsum())[self.offsets])

    def entries(self, mask: np.ndarray) -> SparseCounts:
        """Filter entries by a boolean mask, keeping all documents."""
        offsets = self.offsets - np.flatnonzero(~mask).searchsorted(self.offsets)
        return SparseCounts(offsets, self.terms[mask], self.counts[mask])

    def stacks(self, mask: np.ndarray | bool = True) -> Iterator[PaddedBatch]:
        """Yield padded batches of the non-empty documents in ``mask``, bucketed by length."""
        sizes = self.sizes
        order = np.flatnonzero(sizes * mask)
        order = order[np.argsort(-sizes[order], kind="stable")]
        while len(order):
            max_size = sizes[order[0]]
            padding = np.cumsum(
                max_size - sizes[order[: max(1, _STACK_CELLS // max_size)]]
            )
            doc_indices, order = np.split(order, [padding.searchsorted(_BATCH_PADDING)])
            rows = np.arange(max_size)[:, None]
            last_rows = sizes[doc_indices] - 1
            entry_indices = np.minimum(rows, last_rows)
            entry_indices += self.offsets[doc_indices]
            counts = self.counts.take(entry_indices)
            counts *= rows <= last_rows
            yield PaddedBatch(doc_indices, self.terms.take(entry_indices), counts)


def into_blocks(
    n_partitions: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the nullable, ``TOKEN_SEPARATOR``-delimited ``tokens`` with ``BLOCK_COLUMNS``.

    The first row of each block stores the block vocabulary, and every row stores its token counts
    by index into that vocabulary.
    """
    block_id = TaskContext.get().partitionId()
    buffer = []
    buffered_bytes = 0
    for batch in batches:
        if buffered_bytes >= block_bytes:
            yield from _block(block_id, buffer)
            block_id = block_id + n_partitions
            buffer = []
            buffered_bytes = 0
        buffer.append(_with_split_tokens(batch))
        buffered_bytes += buffer[-1].nbytes
    if buffer:
        yield from _block(block_id, buffer)
    # The Python worker is reused across tasks and would otherwise hold a block's memory while idle.
    buffer.clear()
    pa.default_memory_pool().release_unused()


def carried(documents: pa.Table) -> dict[str, pa.ChunkedArray]:
    """Return a block's passthrough columns: all original columns except ``tokens``."""
    internal_cols = ("_block", "_places", "_counts")
    return {
        name: documents[name]
        for name in documents.column_names
        if name not in internal_cols
    }


def list_term_indices(documents: pa.Table, terms: pa.Table) -> pa.Table:
    """Return each document with its sorted term ``_indices``, looked up in ``terms["index"]``."""
    term_counts = SparseCounts.of(documents, terms)
    indices = terms["index"].to_numpy()[term_counts.terms]
    order = np.lexsort([indices, np.arange(len(documents)).repeat(term_counts.sizes)])
    index_lists = pa.ListArray.from_arrays(term_counts.offsets, indices[order])
    return pa.table({**carried(documents), "_indices": index_lists})


def _with_split_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = pc.split_pattern(batch["tokens"], TOKEN_SEPARATOR)
    return batch.drop_columns(["tokens"]).append_column("tokens", tokens)


def _block(block_id: int, batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    documents = pa.Table.from_batches(batches)
    tokens, n = documents["tokens"], len(documents)
    encoded = pc.list_flatten(tokens).dictionary_encode().combine_chunks()
    vocab_size = len(encoded.dictionary)
    flat_indices = (vocab_size * np.arange(n)).repeat(
        pc.list_value_length(tokens).fill_null(0).to_numpy()
    )
    flat_indices += encoded.indices.to_numpy()
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    offsets = np.searchsorted(flat_indices, vocab_size * np.arange(n + 1))
    token_ids = flat_indices % max(vocab_size, 1)
    vocab_arrays = [
        encoded.dictionary.cast(pa.string()),
        np.bincount(token_ids, minlength=vocab_size),
    ]
    vocab = pa.StructArray.from_arrays(vocab_arrays, ["term", "n_documents"])
    columns = {
        name: documents[name] for name in documents.column_names if name != "tokens"
    }
    columns |= {
        "_block": np.full(n, block_id, np.int32),
        "_places": _encode_int_lists(offsets, token_ids),
        "_counts": _encode_int_lists(offsets, counts),
        "_listing": pa.ListArray.from_arrays(
            np.append(0, np.full(n, vocab_size)), vocab
        ),
    }
    return pa.table(columns).to_batches()


def _encode_int_lists(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    arrays = (offsets * _INT_DTYPE.itemsize).astype(np.int64), values.astype(_INT_DTYPE)
    buffers = [None, *map(pa.py_buffer, arrays)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _decode_int_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets and flattened integers of a list or binary-encoded column."""
    rows = column.combine_chunks()
    if pa.types.is_list(rows.type):
        offsets = rows.offsets.to_numpy()
        return offsets - offsets[0], rows.flatten().to_numpy()
    offsets = (
        np.append(0, pc.binary_length(rows).to_numpy().cumsum()) // _INT_DTYPE.itemsize
    )
    single_list = pa.ListArray.from_arrays([0, len(rows)], rows)
    [joined] = pc.binary_join(single_list, pa.scalar(b"", rows.type))
    return offsets, np.frombuffer(joined.as_buffer(), _INT_DTYPE)
