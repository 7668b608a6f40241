"""Helpers for viewing a task's Arrow batches as flat NumPy arrays of bytes and words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablelab.llm.corpus import WHITESPACE


def build_byte_class(members: Iterable[int]) -> bytes:
    """Build a lookup table for ``in_byte_class`` from the given byte values."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


_NOT_SPACE = build_byte_class(set(range(256)) - set(WHITESPACE.encode()))


def in_byte_class(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a class from ``build_byte_class``."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def hash_to_bucket(values: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Distribute 64-bit values evenly across up to 2**31 buckets using Fibonacci hashing."""
    return (values.astype(np.uint64) * 0x9E3779B97F4A7C15 >> 32).view(
        np.int64
    ) * n_buckets >> 32


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield segment ranges of at most ``max_size`` elements. An oversized segment gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating NULL as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray | list[int]) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of text each. An oversized text gets its own batch."""
    for batch in batches:
        for start, stop in iter_chunk_ranges(
            flatten_to_bytes(batch[column])[1], max_bytes
        ):
            yield batch.slice(start, stop - start)


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch of texts. Text ``i`` starts at word ``offsets[i]``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = _NOT_SPACE) -> WordSpans:
        """Find maximal runs of ``word_bytes``, by default any byte except ASCII whitespace."""
        data, text_offsets = flatten_to_bytes(texts)
        in_word = in_byte_class(data, word_bytes)
        word_before = np.append(False, in_word)
        word_after = np.append(in_word, False)
        boundary = word_before != word_after
        boundary[text_offsets] = True
        starts = np.flatnonzero(boundary & word_after)
        ends = np.flatnonzero(boundary & word_before)
        return cls(data, in_word, starts, ends, np.searchsorted(starts, text_offsets))

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )


def iter_text_chunks(
    texts: pa.Array, max_bytes: int, overlap: int = 0
) -> Iterator[tuple[int, pa.Array]]:
    """Yield the texts of a ``split_batches_by_bytes`` batch, splitting a long one into bounded chunks.

    Each chunk is yielded with the index of its first word. It starts with the last ``overlap`` words
    of the previous chunk and adds at least one more, so every n-gram of ``overlap + 1`` words falls
    in exactly one chunk. With no overlap, the chunks concatenate to the original text byte for byte.
    """
    if len(texts) != 1:
        yield 0, texts
        return
    remaining = flatten_to_bytes(texts)[0]
    word_offset = 0
    chunk_size = max_bytes
    while chunk_size < len(remaining):
        starts = WordSpans.of(to_binary_array(remaining, [0, chunk_size])).starts
        # The last word may cross the chunk boundary, so defer it to the next chunk.
        stride = len(starts) - 1 - overlap
        if stride > 0:
            yield word_offset, to_binary_array(remaining, [0, starts[-1]])
            remaining = remaining[starts[stride] :]
            word_offset = word_offset + stride
            chunk_size = max_bytes
        else:
            chunk_size *= 2
    yield word_offset, to_binary_array(remaining, [0, len(remaining)])
