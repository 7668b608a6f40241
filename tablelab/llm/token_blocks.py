"""Token file format: a sequence of blocks that can be validated and decoded independently.

All numbers are little-endian. Each block contains:

- the magic bytes ``TLK1``, then as uint32: document count, symbol count, encoded size in bytes,
  and the CRC-32 of the token ids serialized as uint32
- each document's id as int64, then each document's token count as uint32
- the range-coded token ids
- the CRC-32 of all the above, as uint32
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tablelab.llm.range_coder import decode, encode

ID_TYPE = "<u4"

_MAGIC = b"TLK1"
_HEADER_FORMAT = "<4s4I"
_BYTES_PER_DOCUMENT = 12


class TokenBlock(NamedTuple):
    """A block of complete documents: their ids, token counts and concatenated token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def pack_block(block: TokenBlock, n_symbols: int) -> bytes:
    """Serialize a block. All token ids must be less than ``n_symbols``."""
    encoded = encode(block.ids, n_symbols)
    ids_checksum = zlib.crc32(block.ids.astype(ID_TYPE))
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(block.doc_ids),
        n_symbols,
        len(encoded),
        ids_checksum,
    )
    body = b"".join(
        [header, block.doc_ids.astype("<i8"), block.lengths.astype("<u4"), encoded]
    )
    return body + _pack_checksum(body)


def unpack_blocks(content: bytes) -> Iterator[TokenBlock]:
    """Yield a file's blocks, validating each before decoding it. Raise on corruption."""
    remaining = memoryview(content)
    header_size = struct.calcsize(_HEADER_FORMAT)
    while remaining:
        if len(remaining) < header_size or remaining[: len(_MAGIC)] != _MAGIC:
            raise ValueError("A token block has no valid header.")
        _, n_docs, n_symbols, encoded_size, ids_checksum = struct.unpack_from(
            _HEADER_FORMAT, remaining
        )
        size = header_size + _BYTES_PER_DOCUMENT * n_docs + encoded_size
        body = remaining[:size]
        body_checksum = remaining[size : size + 4]
        remaining = remaining[size + 4 :]
        if body_checksum != _pack_checksum(body):
            raise ValueError("A token block is damaged or cut short.")
        doc_ids = np.frombuffer(body, "<i8", n_docs, header_size)
        lengths = np.frombuffer(
            body, "<u4", n_docs, header_size + doc_ids.nbytes
        ).astype(np.int64)
        token_ids = decode(
            bytes(body[size - encoded_size :]), lengths.sum(), n_symbols
        ).astype(ID_TYPE)
        if zlib.crc32(token_ids) != ids_checksum:
            raise ValueError(
                "A token block does not decode to the ids that were written."
            )
        yield TokenBlock(doc_ids.copy(), lengths, token_ids)


def _pack_checksum(body: bytes) -> bytes:
    return struct.pack("<I", zlib.crc32(body))
