"""Rabin-Karp hashes of word windows, and a compact serialization for shuffling windows.

A corpus has about as many windows as words, so one Spark row per window would be several times the
size of the corpus. Instead, each task packs its windows into one row (a packet) per bucket with two
binary columns: eight bytes per window for the hash, and about three for document ID and position.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tablelab.llm.arrays import (
    WordSpans,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

PACKET_SCHEMA = "bucket long, keys binary, places binary"

_HASH_BASE = 0x9E3779B97F4A7C15
_VARINT_LIMITS = np.array([2**bits for bits in range(7, 64, 7)], np.uint64)


class Windows(NamedTuple):
    """Parallel arrays with each window's document ID, starting word position and hash."""

    doc_id: np.ndarray
    position: np.ndarray
    key: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Windows]) -> Windows:
        """Concatenate several batches of windows."""
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, selection: np.ndarray) -> Windows:
        """Select windows by index array or boolean mask."""
        return Windows(*(column[selection] for column in self))


def rolling_hashes(words: WordSpans, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and two independent hashes of every window within a single text.

    Each hash is a polynomial over the word hashes with a fixed odd base, modulo 2**64. It is
    computed from prefix sums, so the cost per window does not depend on the window length.
    """
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - length + 1, 0)
    )
    encoded = words.values().dictionary_encode()
    digests = b"".join(
        map(xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    powers = np.full(len(encoded), _HASH_BASE, np.uint64).cumprod()
    inv_powers = np.full(len(encoded), pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()
    hashes = np.empty((2, len(starts)), np.uint64)
    for row, word_hashes in zip(hashes, np.frombuffer(digests, "<u8").reshape(-1, 2).T):
        sums = np.append(
            np.uint64(0), (word_hashes.take(encoded.indices) * inv_powers).cumsum()
        )
        row[:] = ((sums[length:] - sums[:-length]) * powers[length - 1 :])[starts]
    return starts, hashes


def pack_windows(
    windows: Windows, bucket: np.ndarray, with_keys: bool
) -> pa.RecordBatch:
    """Serialize windows into one packet per bucket.

    Document IDs are delta-encoded, so packets are smallest when the input is sorted by ID.
    """
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    windows = windows.take(order)
    bucket = bucket[order]
    bucket_offsets = run_offsets(bucket)
    values = np.column_stack([np.diff(windows.doc_id, prepend=0), windows.position])
    values[bucket_offsets[:-1], 0] = windows.doc_id[bucket_offsets[:-1]]
    data, byte_offsets = _to_varints(values.ravel().view(np.uint64))
    return pa.record_batch(
        {
            "bucket": bucket[bucket_offsets[:-1]].astype(np.int64),
            "keys": to_binary_array(windows.key, 8 * with_keys * bucket_offsets),
            "places": to_binary_array(data, byte_offsets[2 * bucket_offsets]),
        }
    )


def unpack(packets: pa.RecordBatch) -> Windows:
    """Deserialize packets into windows.

    Either all packets must have keys or none of them, in which case the keys default to zero.
    """
    data, byte_offsets = flatten_to_bytes(packets["places"])
    values, ends = _from_varints(data)
    deltas, position = values.view(np.int64).reshape(-1, 2).T
    packet_offsets = np.searchsorted(ends, byte_offsets) // 2
    prefix_sums = lengths_to_offsets(deltas)
    doc_id = prefix_sums[1:] - prefix_sums[packet_offsets[:-1]].repeat(
        np.diff(packet_offsets)
    )
    keys = flatten_to_bytes(packets["keys"])[0].view(np.uint64)
    return Windows(
        doc_id, position, keys if len(keys) else np.zeros(len(doc_id), np.uint64)
    )


def _to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints and return the bytes and their offsets.

    Each byte holds seven bits, least significant first. The continuation (top) bit is set on all
    but the last byte of a value.
    """
    offsets = lengths_to_offsets(1 + np.searchsorted(_VARINT_LIMITS, values, "right"))
    data = np.empty(offsets[-1], np.uint8)
    write_pos = offsets[:-1]
    while len(values):
        data[write_pos] = values.astype(np.uint8) | 128
        pending = np.flatnonzero(values > 127)
        values = values[pending] >> 7
        write_pos = write_pos[pending] + 1
    data[offsets[1:] - 1] &= 127
    return data, offsets


def _from_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints and return the values and the index of each value's last byte."""
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.uint64)
    lengths = np.diff(ends, prepend=-1)
    pending = np.flatnonzero(lengths > 1)
    for i in range(1, lengths.max(initial=1)):
        values[pending] = values[pending] << 7 | data[ends[pending] - i] & 127
        pending = pending[lengths[pending] > i + 1]
    return values, ends
