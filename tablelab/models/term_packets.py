"""Executor-side serialization of terms shuffled between document blocks and term buckets.

All terms with the same block and bucket are shuffled as one row, so Spark sorts, copies and
converts a single packet instead of individual terms. This module is pickled by value.
"""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKET_COLUMNS = "_block int, _bucket int, packet binary"

_PACKET_KEYS = ["_block", "_bucket"]


def pack(terms: pa.Table) -> pa.Table:
    """Serialize terms into one ``PACKET_COLUMNS`` row per ``(_block, _bucket)`` key."""
    sorted_terms, starts = _sort_by_packet_key(terms)
    packets = [
        _serialize_terms(sorted_terms[start:end])
        for start, end in pairwise([*starts, len(terms)])
    ]
    keys = sorted_terms.select(_PACKET_KEYS).take(starts)
    return keys.append_column("packet", pa.array(packets, pa.binary()))


def unpack(packets: pa.Table) -> pa.Table:
    """Deserialize one or more packets into terms, sorted by packet key for determinism."""
    sorted_packets, _ = _sort_by_packet_key(packets)
    tables = (
        pa.ipc.open_stream(packet.as_buffer()).read_all()
        for packet in sorted_packets["packet"]
    )
    return pa.concat_tables(tables).combine_chunks()


def _sort_by_packet_key(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the table sorted by block and bucket, and the start offset of each group."""
    keys = (
        table["_block"].to_numpy().astype(np.int64) << 32 | table["_bucket"].to_numpy()
    )
    order = np.argsort(keys, kind="stable")
    return table.take(order), np.flatnonzero(np.diff(keys[order], prepend=-1))


def _serialize_terms(terms: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, terms.schema) as stream:
        stream.write_table(terms)
    return sink.getvalue().to_pybytes()
