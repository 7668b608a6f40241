"""Tokenize text with the ``tokenizers`` library, caching the token ids of repeated words."""

from __future__ import annotations

import string
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tablelab.llm.arrays import (
    to_binary_array,
    build_byte_class,
    flatten_to_bytes,
    in_byte_class,
    lengths_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
)

_LETTER = build_byte_class(string.ascii_letters.encode())
_ASCII_NON_LETTER = build_byte_class(
    set(range(128)) - set(string.ascii_letters.encode())
)
# Every non-ASCII whitespace character starts with one of the four UTF-8 lead bytes excluded here.
_DEFINITE_NON_SPACE = build_byte_class(set(range(0x21, 256)) - {0xC2, 0xE1, 0xE2, 0xE3})

# Text that the byte-level pre-tokenizer never splits: Latin letters with an optional leading space.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"

# The byte-level alphabet maps printable bytes to themselves and the rest sequentially from U+0100.
_UNPRINTABLE = ~np.isin(
    np.arange(256), list(map(ord, pre_tokenizers.ByteLevel.alphabet()))
)
_BYTE_TO_UNICODE = np.where(
    _UNPRINTABLE, 255 + _UNPRINTABLE.cumsum(), np.arange(256)
).astype("<u2")

_MAX_CACHE_BYTES = 32 * 2**20
_BYTES_AT_ONCE = 4 * 2**20


class Encoder:
    """Encode texts without truncation, matching the tokenizer defined by ``tokenizer_json``.

    No special tokens are added, and special token strings in the input are treated as plain text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_symbols = max(vocabulary.values()) + 1
        self._by_pieces = _is_plain_byte_level(self._tokenizer, vocabulary)
        self._token_bytes = np.zeros(self.n_symbols, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. NULL is treated as empty."""
        if not self._by_pieces:
            encoded = [self._ids_of(text or "") for text in texts.to_pylist()]
            ids = np.concatenate([np.zeros(0, np.int32), *encoded])
            return ids, lengths_to_offsets(list(map(len, encoded)))
        data, text_offsets = flatten_to_bytes(texts)
        boundaries = _find_pretoken_boundaries(data, text_offsets)
        ids = [np.zeros(0, np.int32)]
        lengths = np.zeros(len(boundaries) - 1, np.int32)
        for start, stop in iter_chunk_ranges(boundaries, _BYTES_AT_ONCE):
            pieces = to_binary_array(
                data, boundaries[start : stop + 1]
            ).dictionary_encode()
            cache_idx = self._entries(pieces.dictionary)
            piece_idx = pieces.indices.to_numpy()
            cache_offsets = self._offsets[cache_idx]
            lengths[start:stop] = (self._offsets[cache_idx + 1] - cache_offsets)[
                piece_idx
            ]
            ids.append(
                self._ids[concat_ranges(cache_offsets[piece_idx], lengths[start:stop])]
            )
        return (
            np.concatenate(ids),
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_idx = np.full(len(pieces), -1)
        piece_idx = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_idx[piece_idx[piece_idx >= 0]] = np.flatnonzero(piece_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._pieces) + np.arange(len(misses))
        self._remember(pieces.take(misses))
        return cache_idx

    def _remember(self, pieces: pa.Array) -> None:
        """Encode and cache new pieces. Plain words are passed directly to the BPE model."""
        data, piece_offsets = flatten_to_bytes(pieces)
        texts = pieces.cast(pa.string())
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        non_plain_idx = np.flatnonzero(
            pc.invert(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
        )
        inner_boundaries = [
            boundary
            for start, text in zip(
                piece_offsets[non_plain_idx].tolist(),
                texts.take(non_plain_idx).to_pylist(),
            )
            for boundary in accumulate(
                (len(word) for word, _ in pre_tokenize(text)), initial=start
            )
        ]
        boundaries = np.sort(
            np.append(piece_offsets, np.array(inner_boundaries, np.int64))
        ).tolist()
        chars = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        word_tokens = map(
            self._tokenizer.model.tokenize,
            [chars[a:b] for a, b in pairwise(boundaries)],
        )
        ids = np.array([token.id for word in word_tokens for token in word], np.int32)
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), piece_offsets[1:]
        )
        self._offsets = np.append(self._offsets, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)
        self._pieces = pa.concat_arrays([self._pieces, pieces])

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _ids_of(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)


def _find_pretoken_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer splits regardless of context.

    These fall between an ASCII letter and an ASCII non-letter, and before a word's leading space.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        in_byte_class(data, _LETTER)[:-1] & in_byte_class(data, _ASCII_NON_LETTER)[1:]
    )
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & in_byte_class(
        data, _DEFINITE_NON_SPACE
    )[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE with the standard split regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(char in vocabulary for char in pre_tokenizer.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
