"""Substring deduplication: remove passages that already occur in an earlier document.

A window is a fixed number of consecutive words, delimited by ASCII whitespace. It is a duplicate
if a document with a smaller id contains the same word sequence. Windows are hashed and shuffled so
that equal ones share a bucket. Duplicates are then grouped by document and merged into maximal
intervals. Duplicates are detected on the original input, not on the text left after removal.

Each batch emits every distinct window once, and buckets are processed in chunks, so a passage may
occur any number of times. The bucket count scales with the corpus, and a second hash selects the
bucket. This keeps the false-match probability per window near 1 in 10**13 at any corpus size.
Texts larger than a batch are hashed and deduplicated chunk by chunk.

NULL text is treated as empty. Rows with a NULL id are dropped, and rows that share an id are
deduplicated to one document (``deduplicate_by_key``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.execution import get_shuffle_partitions, spread
from tablelab.llm.arrays import (
    WordSpans,
    to_binary_array,
    hash_to_bucket,
    flatten_to_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    split_batches_by_bytes,
    iter_text_chunks,
)
from tablelab.llm.corpus import (
    limit_arrow_batches,
    deduplicate_by_key,
    text_or_empty,
    total_bytes,
)
from tablelab.llm.outputs import batch_by_size
from tablelab.llm.windows import (
    PACKET_SCHEMA,
    Windows,
    pack_windows,
    rolling_hashes,
    unpack,
)
from tablelab.operators.lookup import join_lookup

BATCH_BYTES = 4 * 2**20
_BUCKET_BYTES = 4 * 2**20

_RUNS_SCHEMA = "doc_id long, starts array<long>, ends array<long>"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>,"
    " text string"
)

# Word intervals as parallel arrays: the text each belongs to, its start, and its end.
_Intervals = tuple[np.ndarray, np.ndarray, np.ndarray]


def remove_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove passages that already occur in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and the remaining ``text`` for each
    document. ``removed`` lists zero-based word intervals with an exclusive ``end``. Each interval
    is removed along with its trailing whitespace; all other whitespace is preserved. Passages that
    repeat only within a single document are kept.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    limit_arrow_batches(docs)
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), text_or_empty())
    )
    min_buckets = get_shuffle_partitions(docs.sparkSession)
    n_buckets = max(math.ceil(total_bytes(texts) / _BUCKET_BYTES), min_buckets)
    texts = spread(texts)

    def emit_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            yield from _partition_windows(
                batch.sort_by("doc_id"), window_words, n_buckets
            )

    def find_duplicates(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_duplicate_windows(packets, n_buckets)

    def remove_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            has_duplicates = batch["starts"].is_valid()
            yield _remove_duplicate_spans(batch.filter(has_duplicates), window_words)
            yield _remove_duplicate_spans(
                batch.filter(pc.invert(has_duplicates)), window_words
            )

    duplicates = (
        texts.mapInArrow(emit_windows, PACKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_duplicates, PACKET_SCHEMA)
    )
    runs = duplicates.groupBy("bucket").applyInArrow(_runs_by_document, _RUNS_SCHEMA)
    return join_lookup(texts, runs, "doc_id").mapInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


def _partition_windows(
    batch: pa.RecordBatch, length: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield bucketed packets of the batch's distinct windows and of duplicates found locally."""
    for word_offset, chunk in iter_text_chunks(
        batch["text"], BATCH_BYTES, overlap=length - 1
    ):
        words = WordSpans.of(chunk)
        window_starts, (keys, bucket_hashes) = rolling_hashes(words, length)
        text_idx = offsets_to_segment_ids(words.offsets)[window_starts]
        positions = word_offset + window_starts - words.offsets[text_idx]
        windows = Windows(batch["doc_id"].to_numpy()[text_idx], positions, keys)
        is_duplicate = _duplicate_mask(windows)
        candidate_idx = np.flatnonzero(~is_duplicate)
        distinct_idx = candidate_idx[~pd.Index(keys[candidate_idx]).duplicated()]
        yield pack_windows(
            windows.take(distinct_idx),
            hash_to_bucket(bucket_hashes[distinct_idx], n_buckets),
            with_keys=True,
        )
        yield _pack_by_document(windows.take(is_duplicate), n_buckets)


def _find_duplicate_windows(
    packets: Iterable[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate windows. Keyless packets are known duplicates and pass through."""
    candidates = []
    for batches in batch_by_size(
        packets, 2 * _BUCKET_BYTES, lambda batch: batch.nbytes
    ):
        for batch in batches:
            is_known_duplicate = pc.equal(batch["keys"], b"")
            yield batch.filter(is_known_duplicate)
            candidates.append(unpack(batch.filter(pc.invert(is_known_duplicate))))
        windows = Windows.joined(candidates)
        is_duplicate = _duplicate_mask(windows)
        duplicates = windows.take(is_duplicate)
        candidates = [windows.take(~is_duplicate)]
        yield _pack_by_document(
            duplicates.take(np.argsort(duplicates.doc_id)), n_buckets
        )


def _duplicate_mask(windows: Windows) -> np.ndarray:
    """Return a mask of windows whose hash also occurs in a document with a smaller id."""
    group_ids, unique_keys = pd.factorize(windows.key)
    min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, windows.doc_id)
    return windows.doc_id > min_doc_ids[group_ids]


def _pack_by_document(duplicates: Windows, n_buckets: int) -> pa.RecordBatch:
    return pack_windows(
        duplicates, hash_to_bucket(duplicates.doc_id, n_buckets), with_keys=False
    )


def _runs_by_document(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the start positions of a bucket's duplicate windows into runs for each document."""
    duplicates = map(unpack, packets)
    doc_ids, starts, ends = _merge_intervals(
        _merge_intervals([(ids, pos, pos + 1)]) for ids, pos, _ in duplicates
    )
    list_offsets = run_offsets(doc_ids)
    yield pa.record_batch(
        {
            "doc_id": doc_ids[list_offsets[:-1]],
            "starts": pa.ListArray.from_arrays(list_offsets, starts),
            "ends": pa.ListArray.from_arrays(list_offsets, ends),
        }
    )


def _merge_intervals(interval_batches: Iterable[_Intervals]) -> _Intervals:
    """Sort and merge overlapping or adjacent intervals per text. Intervals must not be nested."""
    text_ids, starts, ends = map(np.concatenate, zip(*interval_batches))
    order = np.lexsort([starts, text_ids])
    text_ids = text_ids[order]
    starts = starts[order]
    ends = ends[order]
    is_run_start = (text_ids != np.roll(text_ids, 1)) | (starts > np.roll(ends, 1))
    offsets = run_offsets(is_run_start.cumsum())
    return text_ids[offsets[:-1]], starts[offsets[:-1]], ends[offsets[1:] - 1]


def _clip_intervals_to_chunk(
    intervals: _Intervals, words: WordSpans, word_offset: int
) -> _Intervals:
    """Clip intervals to a text chunk and convert them to indices into the chunk's ``words``."""
    text_idx, *bounds = intervals
    starts, ends = np.clip(
        np.array(bounds) - word_offset, 0, np.diff(words.offsets)[text_idx]
    )
    in_chunk = starts < ends
    text_offsets = words.offsets[text_idx]
    return (
        text_idx[in_chunk],
        (text_offsets + starts)[in_chunk],
        (text_offsets + ends)[in_chunk],
    )


def _iter_duplicate_intervals(
    batch: pa.RecordBatch, length: int
) -> Iterator[_Intervals]:
    """Yield the word intervals covered by duplicate windows, chunk by chunk.

    If a window occurs several times in a chunk, only one occurrence may have been shuffled to its
    bucket. When that one is a duplicate, the others in the same text are marked too.
    """
    parent_idx = pc.list_parent_indices(batch["starts"]).to_numpy()
    runs = parent_idx, *(
        batch[name].flatten().to_numpy() for name in ("starts", "ends")
    )
    if not len(parent_idx):
        yield runs
        return
    for word_offset, chunk in iter_text_chunks(
        batch["text"], BATCH_BYTES, overlap=length - 1
    ):
        words = WordSpans.of(chunk)
        window_starts, (keys, _) = rolling_hashes(words, length)
        text_idx = offsets_to_segment_ids(words.offsets)[window_starts]
        _, starts, ends = _clip_intervals_to_chunk(runs, words, word_offset)
        is_known_duplicate = np.zeros(len(words.starts), bool)
        is_known_duplicate[concat_ranges(starts, ends - starts)] = True
        per_text_keys = keys + text_idx.astype(np.uint64)
        is_duplicate = pd.Index(per_text_keys).isin(
            per_text_keys[is_known_duplicate[window_starts]]
        )
        positions = (word_offset + window_starts - words.offsets[text_idx])[
            is_duplicate
        ]
        yield _merge_intervals(
            [(text_idx[is_duplicate], positions, positions + length)]
        )


def _remove_duplicate_spans(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    removed = text_idx, starts, ends = _merge_intervals(
        _iter_duplicate_intervals(batch, length)
    )
    n_words, cleaned_chunks = 0, []
    for word_offset, chunk in iter_text_chunks(batch["text"], BATCH_BYTES):
        words = WordSpans.of(chunk)
        n_words += np.diff(words.offsets)
        cleaned_chunks.append(
            _remove_intervals(
                chunk, words, _clip_intervals_to_chunk(removed, words, word_offset)
            )
        )
    list_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[list_offsets]),
            "removed": pa.ListArray.from_arrays(
                list_offsets,
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
            ),
            "text": pc.binary_join_element_wise(*cleaned_chunks, b"").view(pa.string()),
        }
    )


def _remove_intervals(
    texts: pa.Array, words: WordSpans, intervals: _Intervals
) -> pa.Array:
    (data, text_offsets), (text_idx, starts, ends) = flatten_to_bytes(texts), intervals
    next_word_starts = np.append(words.starts, len(data))[ends]
    removed_spans = np.column_stack(
        [words.starts[starts], np.minimum(next_word_starts, text_offsets[text_idx + 1])]
    )
    sizes = np.diff(removed_spans.ravel(), prepend=0, append=len(data))
    retained_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    n_spans_before = np.searchsorted(text_idx, np.arange(len(text_offsets)))
    return to_binary_array(
        retained_bytes, text_offsets - lengths_to_offsets(sizes[1::2])[n_spans_before]
    )
