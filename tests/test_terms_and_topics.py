import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablelab.models import term_blocks, term_matrix, topic_steps
from tablelab.models.term_matrix import TermMatrix
from tablelab.models.text_classifier import TextClassifier
from tablelab.operators import lookup, terms
from tablelab.profiles.essays import default_stop_words
from tests.support import assert_same_rows, final_plan, to_pandas, pairwise_auc, setting

THEMES = ("sea", "sky", "soil")


@pytest.fixture(scope="module")
def rows():
    """Return single-theme documents that each include a shared token and a unique token.

    An empty document and a document with only an out-of-vocabulary token are appended.
    """
    rng = random.Random(6)
    themed_rows = [
        (
            key,
            [
                "hot",
                f"rare{key}",
                *(f"{THEMES[key % 3]}{rng.randrange(12)}" for _ in range(25)),
            ],
        )
        for key in range(240)
    ]
    return [*themed_rows, (-1, []), (-2, ["unheard"])]


@pytest.fixture(scope="module")
def documents(table, rows):
    return table("key int, tokens array<string>", rows)


@pytest.mark.parametrize("most_inline, most_broadcast", [(100, 0), (0, 1000), (0, 0)])
def test_stop_word_removal_matches_across_inline_and_join_strategies(
    monkeypatch, table, most_inline, most_broadcast
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", most_broadcast)
    monkeypatch.setattr(terms, "MAX_INLINE_STOP_WORDS", most_inline)
    texts_df = table(
        "key int, text string",
        [(1, "Zebra about don't cats ZEBRA cat"), (1, "about"), (2, "")],
    )
    stop_words_df = table("word string", zip(["About", "about", "don't"]))
    actual = terms.tokenize(texts_df, "text", stop_words_df).collect()
    assert sorted(actual) == [(1, []), (1, ["zebra", "cats", "zebra"]), (2, [])]


def test_default_stop_words_include_function_words_and_essay_words(spark):
    assert {"about", "movies"} <= {
        row.word for row in default_stop_words(spark).collect()
    }


@pytest.mark.parametrize("most_broadcast", [1000, 30])
def test_term_counts_are_independent_of_broadcast_threshold(
    monkeypatch, documents, rows, most_broadcast
):
    monkeypatch.setattr(terms, "MAX_BROADCAST_TERMS", most_broadcast)
    doc_freq = Counter(token for _, tokens in rows for token in set(tokens))
    term_counts = [
        (key, *pair) for key, tokens in rows for pair in Counter(tokens).items()
    ]
    actual_df = terms.term_counts(documents)
    assert_same_rows(actual_df, [row for row in term_counts if doc_freq[row[1]] >= 5])
    assert ("SortMergeJoin" in final_plan(actual_df)) == (most_broadcast == 30)


def term_topic_matrix(model):
    return to_pandas(model.term_weights()).pivot(
        index="term", columns="topic", values="beta"
    )


def test_blocks_are_evenly_partitioned_for_skewed_input(monkeypatch, spark):
    monkeypatch.setattr(term_matrix, "BLOCK_BYTES", 1)
    skewed_df = spark.range(0, 1, 1, 1).union(spark.range(1, 12, 1, 1))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
        matrix = TermMatrix.of(
            skewed_df.selectExpr("id", "array(string(id)) AS tokens")
        )
    assert matrix.rows.rdd.glom().map(len).collect() == [3, 3, 3, 3]
    term_by_block = dict(matrix.listings.select("_block", "term").collect())
    assert term_by_block == dict(
        matrix.rows.selectExpr("_block", "string(id)").collect()
    )


def test_tokens_are_serialized_losslessly_as_one_binary_value_per_document(
    monkeypatch, table
):
    original_into_blocks = term_matrix.into_blocks

    def checked_into_blocks(n_partitions, block_bytes, batches):
        received_batches = list(batches)
        assert all(
            pa.types.is_binary(batch["tokens"].type) for batch in received_batches
        )
        return original_into_blocks(n_partitions, block_bytes, received_batches)

    monkeypatch.setattr(term_matrix, "into_blocks", checked_into_blocks)
    cases = [["a b", "\0", "ÿ", "", "ÿ", "😀"], [""], [], None, ["", ""]]
    matrix = TermMatrix.of(
        table("key int, tokens array<string>", enumerate(cases)).coalesce(1)
    )
    term_by_index = dict(matrix.listings.select("_place", "term").collect())
    for key, tokens in enumerate(cases):
        sparse = term_blocks.SparseCounts.of_tokens(
            matrix.rows.where(f"key = {key}").toArrow()
        )
        assert dict(
            zip(map(term_by_index.get, sparse.terms), sparse.counts)
        ) == Counter(tokens)


def test_batched_topic_inference_matches_per_document_inference(monkeypatch):
    monkeypatch.setattr(term_blocks, "_STACK_CELLS", 500)
    rng = np.random.default_rng(3)
    sizes = np.append(rng.integers(0, 30, 200), 900)
    entries = rng.integers(0, 50, sizes.sum()), rng.integers(1, 4, sizes.sum())
    sparse = term_blocks.SparseCounts(np.append(0, sizes.cumsum()), *entries)
    weights = rng.uniform(0.7, 1.3, (4, 50))

    def infer_document(idx):
        counts = np.ones(4)
        for _ in range(100 if len(idx) else 0):
            joint = (
                topic_steps._exp_digamma(counts)[:, None]
                * weights[:, sparse.terms[idx]]
            )
            assigned_counts = joint / joint.sum(axis=0) @ sparse.counts[idx]
            prev_counts = counts
            counts = topic_steps.DOCUMENT_PRIOR + assigned_counts
            if np.abs(counts - prev_counts).mean() < 0.01:
                break
        return counts

    expected = [
        infer_document(ix)
        for ix in np.split(np.arange(sizes.sum()), sparse.offsets[1:-1])
    ]
    actual = topic_steps._infer_topic_counts(sparse, sparse.stacks(), weights)
    assert actual.T == pytest.approx(np.array(expected))


def test_block_peak_memory_is_below_dense_entry_topic_matrix_size():
    n_entries, n_terms, n_topics = 1_000_000, 50, 12
    offsets = np.arange(0, n_entries + 1, n_terms)
    term_indices = np.arange(n_entries) % n_terms
    columns = {"_places": term_indices, "_counts": np.ones_like(term_indices)}
    block = pa.table(
        {name: pa.ListArray.from_arrays(offsets, v) for name, v in columns.items()}
    )
    block_vocabulary = pa.table(
        {
            "_place": [*range(n_terms), None],
            "term": [*map(str, range(n_terms)), None],
            "mass": [[1.0] * n_topics] * (n_terms + 1),
        }
    )
    tracemalloc.start()
    result = topic_steps.expected_counts([n_topics], block, block_vocabulary)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(result["mass"][-1].as_py()) == pytest.approx(n_entries)
    assert peak_bytes < 8 * n_entries * n_topics


def test_text_classifier_learns_synthetic_theme(documents):
    df = documents.selectExpr("*", "int(key % 3 = 0) AS label")
    classifier = TextClassifier.fit(TermMatrix.of(df.where("key >= 60")), "label")
    scores = to_pandas(classifier.score(TermMatrix.of(df.where("key < 60")))).set_index(
        "key"
    )
    assert pairwise_auc(scores.label, scores.probability) == 1
    assert scores.probability[-1] == scores.probability[-2]


def test_text_classifier_converges_to_zero_gradient(documents, rows):
    matrix = TermMatrix.of(
        documents.selectExpr("*", "int(key % 3 = 0 OR key % 7 = 0) AS label")
    )
    classifier = TextClassifier.fit(matrix, "label", penalty=0.1)
    scores = to_pandas(classifier.score(matrix)).set_index("key")
    index_by_term = dict(classifier.terms.collect())
    gradient = 0.1 * classifier.model.coefficients.toArray()
    for key, tokens in rows:
        if indices := [
            index_by_term[token] for token in set(tokens) & set(index_by_term)
        ]:
            gradient[indices] += (scores.probability[key] - scores.label[key]) / len(
                indices
            ) ** 0.5
    assert len(gradient) == 37
    assert np.abs(gradient).max() / len(rows) < 1e-5


def test_text_classifier_trained_on_single_class_predicts_that_class(documents):
    matrix = TermMatrix.of(documents.selectExpr("*", "1 AS label"))
    assert set(
        to_pandas(TextClassifier.fit(matrix, "label").score(matrix)).probability
    ) == {1}
