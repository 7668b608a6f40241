import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tablelab.llm import exact_dedup
from tablelab.llm.exact_dedup import (
    Snapshot,
    find_duplicate_groups,
    ingest_batch,
    select_new_documents,
)
from tablelab.llm.fuse_filter import FuseFilter
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words
from tests.support import assert_same_rows


def brute_force_duplicate_groups(texts_by_id):
    ids_by_content = defaultdict(list)
    for doc_id, text in texts_by_id.items():
        ids_by_content["".join(split_words(text))].append(doc_id)
    for content, ids in ids_by_content.items():
        keep_id = min(ids, key=lambda doc_id: (-len(texts_by_id[doc_id]), doc_id))
        digest = hashlib.sha256(content.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 0, n_keys)
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(np.arange(100_000)).mean() == pytest.approx(
        1 / 256, rel=0.3
    )
    assert len(fuse_filter.slots) <= 1.2 * n_keys + 300


def test_resolves_bucket_collisions_by_comparing_bytes(
    monkeypatch, texts, without_broadcasts
):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGITS", 1)
    rng = random.Random(1)
    values = ["".join(rng.choices("abé \n\t", k=rng.randint(0, 6))) for _ in range(400)]
    docs_df = texts([*values, *["hot"] * 200])
    snapshots = []
    for batch_id in (2, 0, 1):
        snapshots.append(
            ingest_batch(docs_df.where(f"doc_id % 3 = {batch_id}"), snapshots)
        )
    expected = brute_force_duplicate_groups(dict(docs_df.collect()))
    assert_same_rows(find_duplicate_groups(snapshots), expected)


def test_deduplicates_new_batch_against_saved_snapshot(spark, texts, tmp_path):
    docs_df = texts(["old one", "old two", "oldone", "new", "n e w", "other"])
    old_df = docs_df.where("doc_id < 2")
    new_df = docs_df.where("doc_id >= 2")
    ingest_batch(old_df, folder=str(tmp_path / "old"))
    snapshot = Snapshot.load(old_df, str(tmp_path / "old"))
    assert snapshot.screen(spark.range(10_000).toDF("bucket")).count() < 100
    assert_same_rows(
        select_new_documents(new_df, ingest_batch(new_df, [snapshot])),
        [(3, "new"), (5, "other")],
    )


def test_handles_edge_case_rows(odd):
    assert_same_rows(
        find_duplicate_groups([ingest_batch(odd)]),
        brute_force_duplicate_groups(EDGE_CASE_TEXTS),
    )
