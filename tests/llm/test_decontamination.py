import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablelab.llm import bm25, jobs
from tablelab.llm.arrays import lengths_to_offsets
from tablelab.llm.decontamination import (
    LeakThresholds,
    split_question_answer,
    drop_leaks,
    find_leaks,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, random_text
from tests.support import assert_same_rows, final_plan

ITEMS_SCHEMA = "item_id string, question string, answer string"
# A synthetic benchmark item.
QUESTION = random_text(101, 30)
ANSWER = random_text(102, 12)


def brute_force_bm25_scores(items, queries):
    doc_freqs = Counter(t for item in items for t in set(item))
    avg_length = np.mean(list(map(len, items)))
    for item_idx, item in enumerate(items):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / avg_length)
        weights = {
            t: math.log(1 + (len(items) - doc_freqs[t] + 0.5) / (doc_freqs[t] + 0.5))
            * tf
            / (tf + length_norm)
            for t, tf in Counter(item).items()
        }
        for query_idx, query in enumerate(queries if item else []):
            yield query_idx, item_idx, sum(weights.get(t, 0) for t in query) / sum(
                weights.values()
            )


@pytest.mark.parametrize("threshold", [0.07, 0.41, 0.9])
def test_block_max_wand_matches_brute_force(threshold):
    rng = random.Random(1)
    frequencies = [1 / rank for rank in range(1, 301)]
    items = [
        rng.choices(range(300), frequencies, k=rng.randint(0, 25)) for _ in range(150)
    ]
    items += [items[0], list(range(300))]
    queries = [set(rng.choices(range(300), frequencies, k=n % 90)) for n in range(200)]

    def flatten(term_lists):
        return np.array([t for terms in term_lists for t in terms]), lengths_to_offsets(
            list(map(len, term_lists))
        )

    expected = [
        row for row in brute_force_bm25_scores(items, queries) if row[2] >= threshold
    ]
    assert expected
    doc_freqs = np.bincount([term for item in items for term in set(item)])
    stats = bm25.CollectionStats(len(items), np.mean(list(map(len, items))), doc_freqs)
    actual = bm25.ItemIndex(*flatten(items), threshold, stats).search(*flatten(queries))
    assert_same_rows(actual, expected, tolerance=1e-6)


def test_flags_copies_without_false_positives(table, texts):
    item_words = f"{QUESTION} {ANSWER}".split()
    edited_words = [
        word if i % 14 != 9 else "changed" for i, word in enumerate(item_words)
    ]
    cases = {
        f"{random_text(1, 300)} “{QUESTION.upper()}?”\nAnswer: {ANSWER.replace(' ', ',  ')}": True,
        " ".join(edited_words): True,
        QUESTION: True,
        ANSWER: False,
        " ".join(sorted(item_words)): False,
        " ".join(item_words[:12]): False,
        random_text(2, 2000): False,
    }
    leaks_df = find_leaks(
        texts(cases), table(ITEMS_SCHEMA, [("q", QUESTION, ANSWER)])
    ).orderBy("doc_id")
    rows = leaks_df.collect()
    assert [bool(row.leaks) for row in rows] == list(cases.values())
    assert rows[0].leaks[0][:4] == ("q", 1.0, 1.0, 1.0)
    assert rows[2].leaks[0].answer_overlap == 0


def test_matches_full_item_at_every_offset(table, texts):
    docs_df = texts(
        f"{random_text(n, n)} {QUESTION} {ANSWER} {random_text(n, n % 7)}"
        for n in range(130)
    )
    leaks_df = find_leaks(docs_df, table(ITEMS_SCHEMA, [("q", QUESTION, ANSWER)]))
    assert {row.leaks[0][:4] for row in leaks_df.collect()} == {("q", 1.0, 1.0, 1.0)}
    assert "Exchange" not in final_plan(leaks_df)


def test_searches_large_benchmark_in_shards(table, texts):
    rows = [
        (f"item{n}", random_text(n, 20), random_text(-n - 50, 5)) for n in range(10)
    ]
    rows.append(("chinese", "地球到月亮有多远", "三十八万公里"))
    docs_df = texts(
        [" ".join(text for row in rows for text in row[1:]), random_text(99, 200)]
    )
    thresholds = LeakThresholds(index_bytes=800)
    leaks_by_doc = dict(
        find_leaks(docs_df, table(ITEMS_SCHEMA, rows), thresholds).collect()
    )
    assert ([leak.item_id for leak in leaks_by_doc[0]], leaks_by_doc[1]) == (
        sorted(row[0] for row in rows),
        [],
    )
    assert [
        row.doc_id
        for row in drop_leaks(docs_df, table(ITEMS_SCHEMA, rows), thresholds).collect()
    ] == [1]


def test_scores_are_independent_of_benchmark_sharding(table, texts):
    rows = [
        (f"item{n}", f"{random_text(7, n)} {random_text(n, 20 + 9 * n)}", ANSWER)
        for n in range(10)
    ]
    docs_df = texts(f"{random_text(99, 150)} {question}" for _, question, _ in rows)
    unsharded, sharded = (
        sorted(
            find_leaks(
                docs_df, table(ITEMS_SCHEMA, rows), LeakThresholds(index_bytes=size)
            ).collect()
        )
        for size in (2**20, 2000)
    )
    assert all(0.4 < row.leaks[0].score < 1 for row in unsharded)
    assert sharded == unsharded


def test_matches_long_item_without_widening_passages_for_other_items(table, texts):
    essay = random_text(103, 3000)
    items_df = table(ITEMS_SCHEMA, [("q", QUESTION, ANSWER), ("essay", essay, ANSWER)])
    docs_df = texts(
        f"{random_text(1, 5000)} {question} {ANSWER}" for question in (QUESTION, essay)
    )
    [short_leak], [long_leak] = (
        row.leaks for row in find_leaks(docs_df, items_df).orderBy("doc_id").collect()
    )
    assert (short_leak[:4], long_leak[:4]) == (
        ("q", 1.0, 1.0, 1.0),
        ("essay", 1.0, 1.0, 1.0),
    )
    assert 5000 - 128 < short_leak.first_word <= 5000


def test_job_flags_documents_containing_benchmark_items(spark, sample, documents):
    items = pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    expected = []
    for row in documents:
        matched_ids = [
            str(item["item_id"])
            for item in items
            if item["text"].upper() in row["text"].upper()
        ]
        expected.append((row["doc_id"], bool(matched_ids), ",".join(matched_ids)))
    assert any(contaminated for _, contaminated, _ in expected)
    actual_df = jobs.benchmark_leaks(spark, sample).select(
        "doc_id", "contaminated", "items"
    )
    assert_same_rows(actual_df, expected)


def test_handles_edge_case_rows(table, odd):
    rows = [(1, None), (2, ""), (3, "the"), *[(None, LONG_TEXT[-200:])] * 2]
    items_df = split_question_answer(table("item_id long, text string", rows))
    clean_df = drop_leaks(odd, items_df)
    assert clean_df.dtypes == odd.dtypes
    assert_same_rows(
        clean_df.select("doc_id"),
        [row[:1] for row in EDGE_CASE_DOCUMENTS if row[0] != 4],
    )
    for empty_items_df in (items_df.where("item_id < 3"), items_df.where("false")):
        assert_same_rows(
            find_leaks(odd, empty_items_df),
            [(row[0], []) for row in EDGE_CASE_DOCUMENTS],
        )


def test_leaks_are_independent_of_text_chunking(monkeypatch, table, texts):
    question = random_text(1, 20)
    answer = random_text(2, 10)
    items_df = table(
        "item_id long, question string, answer string", [(1, question, answer)]
    )
    docs_df = texts(
        [
            f"{random_text(n, n)} {question} {answer} {random_text(3, 200)}"
            for n in range(4, 400, 37)
        ]
    )
    expected = sorted(find_leaks(docs_df, items_df).collect())
    assert all(len(row.leaks) == 1 for row in expected)
    monkeypatch.setattr("tablelab.llm.decontamination._BATCH_BYTES", 50)
    monkeypatch.setattr("tablelab.llm.decontamination._WORDS_AT_ONCE", 300)
    assert sorted(find_leaks(docs_df, items_df).collect()) == expected
