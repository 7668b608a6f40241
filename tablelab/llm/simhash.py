"""Near-duplicate detection by transitively grouping SimHash fingerprints within a Hamming distance.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The top levels of a
vantage-point tree partition the distinct fingerprints into shards. Each is also sent as a remote
query (a ``guest`` row) to the other shards its search radius overlaps. Each shard builds the rest of
the tree, runs an exact radius search, and emits only enough edges to keep its groups connected.
Connected components are then computed from those edges.

Rows with a NULL id are dropped, and the rest are deduplicated by id (``deduplicate_by_key``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablelab.execution import spread
from tablelab.frames import aggregate
from tablelab.llm.arrays import (
    WordSpans,
    hash_to_bucket,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    split_batches_by_bytes,
    iter_text_chunks,
)
from tablelab.llm.components import DisjointSets, connected_components
from tablelab.llm.corpus import (
    limit_arrow_batches,
    deduplicate_by_key,
    text_or_empty,
    uniform_hash,
)
from tablelab.llm.vp_tree import VantagePointTree, bit_field_masks
from tablelab.operators.lookup import join_lookup
from tablelab.sources.tables import materialize_to_parquet

HASH_SEED = 42

_BATCH_BYTES = 2**20
_SHINGLES_PER_BATCH = 2**15
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)

# Number of fingerprints sampled per shard to choose the shard boundaries. This affects only
# how balanced the shards are, never the results.
_SAMPLE_PER_SHARD = 64
_MIN_SHARD_SIZE = 2048
_GUESTS_PER_POINT = 16

_ROUTED_SCHEMA = "fingerprint long, node long, part long, bound short, guest boolean"


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's ``doc_id`` and 64-bit SimHash ``fingerprint`` as a long.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words``
    consecutive words is joined with spaces and hashed with XXH64; a shorter text is one shingle.
    A bit is set if it is set in more than half of the hashes. NULL or blank text yields zero.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            values = _compute_fingerprints(batch["text"], shingle_words)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": values})

    limit_arrow_batches(docs)
    texts_df = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), text_or_empty())
    )
    return spread(texts_df).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, shard_size: int = 1_000_000
) -> DataFrame:
    """Add ``component_id``, the component's smallest id, to ``(doc_id, fingerprint)`` rows.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each task
    holds about ``shard_size`` distinct fingerprints.
    """
    fingerprints_df = materialize_to_parquet(
        fingerprints_df.select("doc_id", "fingerprint"), "fingerprints"
    )
    points = materialize_to_parquet(
        aggregate(fingerprints_df, ["fingerprint"], node="min(doc_id)", n="count(*)"),
        "points",
    )
    roots_df = connected_components(
        _find_edges(points.drop("n"), max_distance, shard_size)
    )
    duplicates_df = join_lookup(points, roots_df, "node").where(
        "n > 1 OR root IS NOT NULL"
    )
    components_df = duplicates_df.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    joined_df = join_lookup(
        fingerprints_df, components_df, "fingerprint", spread_by="doc_id"
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id)."""
    return group_fingerprints(fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Blank texts form one group."""
    components_df = find_near_duplicates(docs, shingle_words, max_distance)
    duplicates_df = components_df.where("doc_id != component_id").select("doc_id")
    return join_lookup(deduplicate_by_key(docs), duplicates_df, "doc_id", "left_anti")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    chunks = iter_text_chunks(
        pc.ascii_lower(texts), _BATCH_BYTES, overlap=shingle_words - 1
    )
    majority = sum(_bit_vote_margins(chunk, shingle_words) for _, chunk in chunks) > 0
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _bit_vote_margins(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return, per text and bit, the number of shingle hashes with the bit set minus those without."""
    words = WordSpans.of(texts)
    word_list = pa.ListArray.from_arrays([0, len(words.starts)], words.values())
    joined_text = pc.binary_join(word_list, b" ")[0].as_py()
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)

    n_words = np.diff(words.offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = (n_words - width + 1) * (n_words > 0)
    text_idx = offsets_to_segment_ids(lengths_to_offsets(n_shingles))
    first_word = concat_ranges(words.offsets[:-1], n_shingles)
    starts = word_starts[first_word]
    ends = word_starts[first_word + width[text_idx]] - 1

    votes = np.zeros((len(texts), 64))
    for offset in range(0, len(text_idx), _SHINGLES_PER_BATCH):
        batch_slice = slice(offset, offset + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [
                xxh64_intdigest(joined_text[start:end], HASH_SEED)
                for start, end in spans
            ],
            "<u8",
        )
        segment_offsets = run_offsets(text_idx[batch_slice])
        votes[text_idx[batch_slice][segment_offsets[:-1]]] += _bit_counts(
            hashes, segment_offsets
        )
    return 2 * votes - n_shingles[:, None]


def _bit_counts(hashes: np.ndarray, segment_offsets: np.ndarray) -> np.ndarray:
    """Count the hashes with each bit set in each segment, using one histogram per byte position."""
    bin_offsets = 256 * offsets_to_segment_ids(segment_offsets)
    n_bins = 256 * (len(segment_offsets) - 1)
    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = [
        np.bincount(bin_offsets + byte, minlength=n_bins).astype(float)
        for byte in byte_columns
    ]
    return np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )


def _find_edges(points: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Return edges ``(a, b)`` that give the same components as all pairs within ``max_distance``."""
    n_points = points.count()
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_points / shard_size), min(2 * n_cores, n_points // _MIN_SHARD_SIZE)
    )
    sample_fraction = _SAMPLE_PER_SHARD * n_shards / n_points if n_shards > 1 else 0.0
    sample_df = points.where(uniform_hash("fingerprint") < sample_fraction).select(
        "fingerprint"
    )
    router = _ShardRouter(
        np.sort(_fingerprints_as_uint64(sample_df.toArrow())),
        bit_field_masks(n_points),
        max_distance,
    )
    routed_df = (
        spread(points)
        .mapInArrow(router.route, _ROUTED_SCHEMA)
        .repartition(router.n_parts, "part")
    )
    sorted_df = routed_df.sortWithinPartitions("part", "guest", "node")
    return sorted_df.mapInArrow(router.search, "a long, b long")


class _ShardRouter:
    """Routes points to shards, which are the leaves of the top-level tree.

    A shard with many remote queries in the sample is split into several partitions. Each gets all
    of the shard's local points and a subset of the queries, so task size does not grow with the corpus.
    """

    def __init__(self, sample: np.ndarray, fields: list[int], max_distance: int):
        self._fields = fields
        self._max_distance = max_distance
        self._top = VantagePointTree(sample, fields, _SAMPLE_PER_SHARD)
        n_visits = np.zeros(len(self._top.leaf_depths), np.int64)
        for visits in self._top.leaves_near(sample, max_distance):
            np.add.at(n_visits, visits.node, 1)
        self._part_offsets = lengths_to_offsets(
            1 + n_visits // (_GUESTS_PER_POINT * _SAMPLE_PER_SHARD)
        )
        self.n_parts = int(self._part_offsets[-1])

    def route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each point to all partitions of its shard and one partition of each overlapping shard."""
        for batch in batches:
            points = _fingerprints_as_uint64(batch)
            for query_idx, shard_ids, bounds, is_remote in self._top.leaves_near(
                points, self._max_distance
            ):
                start = self._part_offsets[shard_ids]
                stop = self._part_offsets[shard_ids + 1]
                n_replicas = np.where(is_remote, 1, stop - start)
                partition_ids = concat_ranges(
                    start + is_remote * hash_to_bucket(points[query_idx], stop - start),
                    n_replicas,
                )
                visit_idx = np.arange(len(query_idx)).repeat(n_replicas)
                point_columns = {
                    name: batch[name].take(query_idx[visit_idx])
                    for name in ("fingerprint", "node")
                }
                routing_columns = {
                    "part": partition_ids,
                    "bound": bounds[visit_idx],
                    "guest": is_remote[visit_idx],
                }
                yield pa.record_batch(point_columns | routing_columns)

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each partition's edges. Rows must be sorted by ``part``, with remote queries last."""
        for partition_id, rows in groupby(
            _split_batches_by_part_and_role(batches),
            lambda batch: batch["part"][0].as_py(),
        ):
            shard_id = np.searchsorted(self._part_offsets, partition_id, "right") - 1
            shard = None
            for is_remote, role_batches in groupby(
                rows, lambda batch: batch["guest"][0].as_py()
            ):
                if not is_remote:
                    local_points = pa.Table.from_batches(role_batches)
                    depth = self._top.leaf_depths[shard_id]
                    shard = _Shard(
                        local_points, self._fields, depth, self._max_distance
                    )
                elif shard:
                    yield from map(shard.receive, role_batches)
            if shard:
                if partition_id == self._part_offsets[shard_id]:
                    shard.compare_own_points()
                yield shard.own_links()


class _Shard:
    """A shard's local points and their disjoint sets, which merge when remote queries connect them."""

    def __init__(
        self, local_points: pa.Table, fields: list[int], depth: int, max_distance: int
    ):
        self._nodes = local_points["node"].to_numpy()
        self._points = _fingerprints_as_uint64(local_points)
        self._tree = VantagePointTree(self._points, fields, depth=depth)
        self._groups = DisjointSets(len(local_points))
        self._max_distance = max_distance

    def compare_own_points(self) -> None:
        """Union local points that are within ``max_distance`` of each other."""
        for left, right in self._tree.pairs(self._points, self._max_distance):
            self._groups.unite(left, right)

    def receive(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Union the local points matching each remote query, and return one edge per matched query."""
        matches = np.full(len(queries), -1)
        bounds = queries["bound"].to_numpy()
        for query_idx, point_idx in self._tree.pairs(
            _fingerprints_as_uint64(queries), self._max_distance, bounds
        ):
            self._groups.unite(
                point_idx,
                np.where(matches[query_idx] < 0, point_idx, matches[query_idx]),
            )
            matches[query_idx] = point_idx
            self._groups.unite(point_idx, matches[query_idx])
        has_match = matches >= 0
        return pa.record_batch(
            {
                "a": queries["node"].filter(has_match),
                "b": self._nodes[matches[has_match]],
            }
        )

    def own_links(self) -> pa.RecordBatch:
        """Return an edge from each non-root local point to its root, the first point in its set."""
        roots = self._nodes[self._groups.roots(np.arange(len(self._nodes)))]
        is_non_root = roots != self._nodes
        return pa.record_batch({"a": self._nodes[is_non_root], "b": roots[is_non_root]})


def _split_batches_by_part_and_role(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches so each has only local points, or only remote queries, of one partition."""
    for batch in batches:
        group_keys = 2 * batch["part"].to_numpy() + batch["guest"].to_numpy(
            zero_copy_only=False
        )
        for start, stop in pairwise(run_offsets(group_keys)):
            yield batch.slice(start, stop - start)


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
