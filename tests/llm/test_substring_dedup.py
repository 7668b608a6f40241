import random
from itertools import groupby

import numpy as np
import pytest

from tablelab.llm import substring_dedup
from tablelab.llm.substring_dedup import remove_repeated_passages
from tablelab.llm.windows import Windows, pack_windows, unpack
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words
from tests.support import setting


def brute_force_substring_dedup(texts_by_id, length):
    seen = set()
    for doc_id in sorted(texts_by_id):
        words = split_words(texts_by_id[doc_id])
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        removed = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(length)
        }
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        yield doc_id, len(words), len(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_words


def run_substring_dedup(docs, length):
    rows = sorted(remove_repeated_passages(docs, length).collect())
    return [
        (*row[:3], list(map(tuple, row.removed)), split_words(row.text)) for row in rows
    ]


def test_window_packing_round_trips_extreme_ids_and_positions():
    doc_id = np.array([-(2**63), 2**63 - 1, 0, 127, 128, -1, 5])
    windows = Windows(doc_id, 130 ** np.arange(7) - 1, np.arange(7, dtype="u8") << 60)
    bucket = np.array([3, 3, 0, 70_000, 0, 3, 0])
    expected = windows.take(np.argsort(bucket, kind="stable"))
    assert all(
        map(
            np.array_equal,
            unpack(pack_windows(windows, bucket, with_keys=True)),
            expected,
        )
    )


@pytest.mark.parametrize("length", [1, 6, 13])
def test_dedup_matches_brute_force_with_small_batches(
    monkeypatch, spark, table, without_broadcasts, length
):
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", 600)
    monkeypatch.setattr(substring_dedup, "_BUCKET_BYTES", 4000)
    rng = random.Random(length)
    values = [
        " ".join(rng.choices("aAé", [9, 2, 1], k=rng.randint(0, 70)))
        for _ in range(200)
    ]
    values += ["hot " * 40] * 100
    texts_by_id = dict(zip(rng.sample(range(-1000, 1000), len(values)), values))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 16):
        actual = run_substring_dedup(
            table("doc_id long, text string", texts_by_id.items()), length
        )
    assert actual == list(brute_force_substring_dedup(texts_by_id, length))


@pytest.mark.parametrize("length", [1, 5])
def test_chunking_long_texts_does_not_change_results(monkeypatch, spark, texts, length):
    rng = random.Random(length)
    fragments = ["a ", "b\n\n", "é ", "c" * 90, " " * 90]
    weights = [30, 10, 10, 1, 1]
    values = [
        "".join(rng.choices(fragments, weights, k=rng.randint(0, 300)))
        for _ in range(30)
    ]
    # Put the smallest IDs last to force each bucket to update the first occurrences it has recorded.
    docs = texts(values).coalesce(1).sortWithinPartitions("doc_id", ascending=False)
    unchunked = sorted(remove_repeated_passages(docs, length).collect())
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", 40)
    monkeypatch.setattr(substring_dedup, "_BUCKET_BYTES", 500)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 8):
        assert sorted(remove_repeated_passages(docs, length).collect()) == unchunked
    assert run_substring_dedup(docs, length) == list(
        brute_force_substring_dedup(dict(enumerate(values)), length)
    )


def test_preserves_whitespace_outside_removed_intervals(texts):
    docs = texts(["a b c a b c", " x\n\na  b\tc y\nz a b c\n", "b c y"])
    actual = remove_repeated_passages(docs, 3).orderBy("doc_id").collect()
    assert [row.text for row in actual] == ["a b c a b c", " x\n\ny\nz ", ""]


def test_handles_edge_case_rows(odd):
    assert run_substring_dedup(odd, 13) == list(
        brute_force_substring_dedup(EDGE_CASE_TEXTS, 13)
    )
