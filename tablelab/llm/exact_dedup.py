"""Incremental exact deduplication of a corpus ingested in batches.

Two texts are duplicates if they are identical after removing all ASCII whitespace; NULL counts as
empty. Each batch becomes an immutable snapshot with binary fuse filters over its digests. Later
batches probe these filters, and only the positives are joined to the snapshot's buckets and
compared byte by byte. Duplicates within a batch are grouped separately.

The filters grow with the corpus, so they are sharded by digest and never broadcast: digests are
shuffled to their shard. Only texts that share a bucket with another text are compared.

Rows with a NULL id are dropped, and rows that share an id count as one document (see
``deduplicate_by_key``). An id must not be reused in a later batch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.execution import get_shuffle_partitions
from tablelab.llm.corpus import WHITESPACE, deduplicate_by_key, text_or_empty
from tablelab.llm.fuse_filter import FuseFilter
from tablelab.operators.lookup import join_lookup
from tablelab.sources.tables import materialize_to_parquet, write_table
from tablelab.workspace import new_scratch_path

KEYS_PER_FILTER = 1_000_000
# Texts are bucketed by this many leading hex digits of their SHA-256 digest.
BUCKET_DIGITS = 15

_FILTER_SCHEMA = (
    "shard long, n_shards long, seed long, segment_length long, slots binary"
)


@dataclass(frozen=True)
class Snapshot:
    """One ingested batch: its documents, which must not change, and their persisted index.

    ``members`` has a row per document with ``doc_id``, ``n_chars``, ``text_sha256``, ``bucket``
    and ``class_id``, the id of the first document with this text in any snapshot. ``filters`` has
    a row per shard, and covers the buckets of the texts first seen in this batch.
    """

    documents: DataFrame
    members: DataFrame
    filters: DataFrame

    @classmethod
    def load(cls, documents: DataFrame, folder: str) -> Snapshot:
        """Load the snapshot that ``ingest_batch`` wrote to ``folder`` for these documents."""
        read = documents.sparkSession.read.parquet
        return cls(
            _select_texts(documents),
            read(f"{folder}/members"),
            read(f"{folder}/filters"),
        )

    def screen(self, buckets: DataFrame) -> DataFrame:
        """Filter the distinct ``buckets`` to those that may be in this snapshot."""
        layout = self.filters.select("n_shards").first()
        if layout is None:
            return buckets.where(F.lit(False))
        shards = _with_shard(buckets, layout.n_shards).groupBy("shard")
        return shards.cogroup(self.filters.groupBy("shard")).applyInArrow(
            _probe_filter, "bucket long"
        )

    def classes_in(self, buckets: DataFrame) -> DataFrame:
        """Return ``bucket``, ``content`` and ``class_id`` for the stored texts in ``buckets``."""
        matches = join_lookup(
            _select_representatives(self.members),
            self.screen(buckets),
            "bucket",
            "left_semi",
        )
        return _select_normalized_content(self.documents, matches).withColumnRenamed(
            "doc_id", "class_id"
        )


def ingest_batch(
    batch: DataFrame,
    prior_snapshots: Sequence[Snapshot] = (),
    folder: str | None = None,
) -> Snapshot:
    """Find duplicates within a batch and against ``prior_snapshots``, and write a new snapshot."""
    folder = folder or new_scratch_path(batch.sparkSession, "snapshot")
    documents = _select_texts(batch)
    digests = materialize_to_parquet(_compute_digests(documents), "digests")
    bucket_counts = digests.groupBy("bucket").count()
    candidate_buckets = bucket_counts.where("count > 1").select("bucket")
    existing = None
    if prior_snapshots:
        matches = [
            snapshot.classes_in(bucket_counts.select("bucket"))
            for snapshot in prior_snapshots
        ]
        existing = materialize_to_parquet(
            reduce(DataFrame.union, matches), "known-texts"
        )
        candidate_buckets = candidate_buckets.union(
            existing.select("bucket")
        ).distinct()
    candidates = join_lookup(
        digests, candidate_buckets, "bucket", "left_semi", spread_by="doc_id"
    )
    classes = _verify_candidates(
        _select_normalized_content(documents, candidates), existing
    )
    members = join_lookup(digests, classes, "doc_id")
    members = members.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    members = write_table(members, f"{folder}/members")
    return Snapshot(
        documents, members, write_table(_build_filters(members), f"{folder}/filters")
    )


def find_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id.
    """
    members = reduce(
        DataFrame.unionByName, [snapshot.members for snapshot in snapshots]
    )
    groups = members.groupBy("class_id").agg(
        F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    grouped = join_lookup(
        members, groups.where("group_size > 1"), "class_id", spread_by="doc_id"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def select_new_documents(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the rows of an ingested batch that are the first occurrence of their text."""
    duplicate_ids = snapshot.members.where("doc_id != class_id").select("doc_id")
    return join_lookup(deduplicate_by_key(batch), duplicate_ids, "doc_id", "left_anti")


def _select_texts(documents: DataFrame) -> DataFrame:
    return deduplicate_by_key(documents.select("doc_id", text_or_empty()))


def _normalized_content() -> Column:
    stripped = reduce(
        lambda text, space: F.replace(text, F.lit(space)), WHITESPACE, F.col("text")
    )
    return stripped.cast("binary")


def _compute_digests(documents: DataFrame) -> DataFrame:
    digests = documents.select(
        "doc_id",
        F.length("text").alias("n_chars"),
        F.sha2(_normalized_content(), 256).alias("text_sha256"),
    )
    prefix = F.substring("text_sha256", 1, BUCKET_DIGITS)
    return digests.withColumn("bucket", F.conv(prefix, 16, 10).cast("long"))


def _select_normalized_content(documents: DataFrame, selected: DataFrame) -> DataFrame:
    texts = join_lookup(
        documents, selected.select("doc_id", "bucket"), "doc_id", "inner"
    )
    return texts.select("doc_id", "bucket", _normalized_content().alias("content"))


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.where("doc_id = class_id").select("doc_id", "bucket")


def _verify_candidates(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Give each candidate the ``class_id`` of an equal existing text, else its group's minimum id.

    Duplicates are first grouped by a salted key, and only one representative per group reaches the
    second stage. This keeps a heavily duplicated text from overloading a single task.
    """
    salt = F.pmod(
        F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(candidates.sparkSession))
    )
    min_id = F.min("doc_id")
    is_representative = F.col("doc_id") == F.col("part")
    salted_window = Window.partitionBy("bucket", salt, "content")
    salted = candidates.withColumn("part", min_id.over(salted_window))
    salted = materialize_to_parquet(
        salted.withColumn("content", F.when(is_representative, F.col("content"))),
        "copies",
    )
    representatives = salted.where(is_representative)
    class_id = min_id.over(Window.partitionBy("bucket", "content"))
    if existing is not None:
        representatives = representatives.join(
            existing.hint("merge"), ["bucket", "content"], "left"
        )
        class_id = F.coalesce("class_id", class_id)
    classes = representatives.select("part", class_id.alias("class_id"))
    return salted.select("doc_id", "part").join(classes, "part").drop("part")


def _build_filters(members: DataFrame) -> DataFrame:
    buckets = _select_representatives(members).select("bucket")
    min_shards = get_shuffle_partitions(members.sparkSession)
    n_shards = max(math.ceil(members.count() / KEYS_PER_FILTER), min_shards)

    def build_shard_filter(shard: pa.Table) -> pa.Table:
        fuse_filter = FuseFilter.build(shard["bucket"].to_numpy())
        shard_metadata = {"shard": shard["shard"][0].as_py(), "n_shards": n_shards}
        return pa.Table.from_pylist([shard_metadata | fuse_filter._asdict()])

    return (
        _with_shard(buckets, n_shards)
        .groupBy("shard")
        .applyInArrow(build_shard_filter, _FILTER_SCHEMA)
    )


def _with_shard(buckets: DataFrame, n_shards: int) -> DataFrame:
    return buckets.withColumn("shard", F.pmod("bucket", F.lit(n_shards)))


def _probe_filter(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    buckets = incoming.select(["bucket"])
    if not len(filters) or not len(buckets):
        return buckets.slice(0, 0)
    fuse_filter = FuseFilter(**filters.select(FuseFilter._fields).to_pylist()[0])
    return buckets.filter(fuse_filter.may_contain(buckets["bucket"].to_numpy()))
