import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tablelab.llm import jobs, simhash
from tablelab.llm.components import connected_components
from tablelab.llm.vp_tree import VantagePointTree, bit_field_masks
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, split_words
from tests.support import assert_same_rows


def fingerprint_of(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(points, max_distance):
    return np.argwhere(
        np.bitwise_count(points[:, None] ^ points) <= max_distance
    ).tolist()


def brute_force_components(fingerprints, max_distance=4):
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    labels = np.array(list(fingerprints))
    left, right = np.array(
        close_pairs(np.array(list(fingerprints.values()), "u8"), max_distance)
    ).T
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
    return dict(zip(fingerprints, labels.tolist()))


def make_clustered_fingerprints():
    """Generate isolated points, pairs 1 to 6 bits apart, a long chain, a dense cluster and duplicates."""
    rng = random.Random(4)

    def flip_bits(point, distance):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    points = [rng.getrandbits(64) for _ in range(1500)]
    points += [flip_bits(point, 1 + i % 6) for i, point in enumerate(points[:900])]
    for _ in range(60):
        points.append(flip_bits(points[-1], 4))
    points += [flip_bits(points[0], rng.randint(0, 5)) for _ in range(700)] + [
        2**64 - 1
    ] * 500
    rng.shuffle(points)
    return np.array(points, "u8")


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
@pytest.mark.parametrize("planned_size", [1, 3000, 10**9])
def test_vp_tree_pairs_match_brute_force(max_distance, planned_size):
    points = np.unique(make_clustered_fingerprints())
    tree = VantagePointTree(points, bit_field_masks(planned_size))
    actual = {
        frozenset(pair)
        for pairs in tree.pairs(points, max_distance)
        for pair in zip(*pairs)
    }
    assert actual == set(map(frozenset, close_pairs(points, max_distance)))


def test_query_visits_small_fraction_of_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 100_000, "u8")
    tree = VantagePointTree(points, bit_field_masks(len(points)))
    n_visits = sum(len(visits.query) for visits in tree.leaves_near(points[:200], 4))
    assert n_visits / 200 < 0.08 * len(tree.leaf_depths)


def test_groups_span_shards_and_subshards(monkeypatch, table):
    monkeypatch.setattr(simhash, "_GUESTS_PER_POINT", 8)
    points = make_clustered_fingerprints()
    fingerprints = table(
        "doc_id long, fingerprint long", enumerate(points.view("i8").tolist())
    )
    actual = simhash.group_fingerprints(fingerprints, shard_size=100).select(
        "doc_id", "component_id"
    )
    assert dict(actual.collect()) == brute_force_components(
        dict(enumerate(points.tolist()))
    )


def test_connected_components_of_path_and_star_graphs(table, without_broadcasts):
    path = random.Random(5).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (50, 50),
    ]
    expected = [(node, 0) for node in range(1, 20)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]
    assert_same_rows(connected_components(table("a long, b long", edges)), expected)


def test_job_matches_brute_force(spark, sample, documents):
    fingerprints = {row["doc_id"]: fingerprint_of(row["text"]) for row in documents}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints).items()
    ]
    assert_same_rows(jobs.near_duplicate_groups(spark, sample), expected)


def test_handles_edge_case_rows(odd):
    fingerprints = {
        doc_id: fingerprint_of(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {
        doc_id: value % 2**64 for doc_id, value in simhash.fingerprints(odd).collect()
    } == fingerprints
    deduplicated = simhash.drop_near_duplicates(odd)
    assert deduplicated.dtypes == odd.dtypes
    canonical_ids = set(brute_force_components(fingerprints).values())
    assert_same_rows(
        deduplicated.select("doc_id", "text").fillna(""),
        [(k, EDGE_CASE_TEXTS[k]) for k in canonical_ids],
    )


def test_chunking_does_not_change_fingerprints(monkeypatch, texts):
    monkeypatch.setattr(simhash, "_BATCH_BYTES", 16)
    values = [
        random_text(n_words, n_words).title() + " " * n_words for n_words in range(40)
    ]
    actual = {
        doc_id: value % 2**64
        for doc_id, value in simhash.fingerprints(texts(values)).collect()
    }
    assert actual == dict(enumerate(map(fingerprint_of, values)))
