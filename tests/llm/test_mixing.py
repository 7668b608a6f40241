import random
import re
from collections import Counter

import pytest

from tablelab.execution import SHUFFLE_PARTITIONS
from tablelab.llm import jobs
from tablelab.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, split_words
from tests.support import assert_same_rows, final_plan, to_pandas, setting


@pytest.fixture(scope="module")
def corpus(table):
    """Build a skewed corpus: one source of 9,000 words and others of 100, 700, 0 and 200."""
    rng, rows = random.Random(3), []
    for source, remaining in {"B": 100, "a": 700, "b": 9000, "é": 0, None: 200}.items():
        rows.append((len(rows), source, None))
        while remaining:
            size = min(rng.randint(1, 40), remaining)
            rows.append(
                (
                    len(rows),
                    source,
                    "\n " + random_text(len(rows), size).replace(" ", "\t ", 3),
                )
            )
            remaining -= size
    return table("doc_id long, source string, text string", rows)


def test_shortfall_of_capped_sources_is_redistributed(corpus, without_broadcasts):
    plan = to_pandas(plan_mix(corpus, cyclic_weights([5, 2, 1]))).fillna(
        {"source": "none"}
    )
    # With weights 5, 2, 1, 5, 2, sources "B", "é" and NULL are capped first, then "a".
    expected = {"B": 300, "a": 2100, "b": 7000, "é": 0, "none": 600}
    assert plan.groupby("source").target.first().to_dict() == pytest.approx(expected)
    assert plan.groupby("source").taken.sum().to_dict() == expected
    assert (plan.taken <= 3 * plan["size"]).all()


def test_sampling_follows_hash_order_regardless_of_partitioning(spark, corpus):
    weighting = named_weights({"b": 7, None: 0.2}, others=0.1)
    with setting(spark, SHUFFLE_PARTITIONS, 13):
        plan = plan_mix(corpus.repartition(3), weighting, share=1.5, seed=5).collect()
    remaining = {row.source: round(row.target) for row in plan}
    expected = Counter()
    for row in (
        corpus.selectExpr("*", "xxhash64(5, doc_id) AS draw").orderBy("draw").collect()
        * 3
    ):
        n_words = min(len(split_words(row.text)), remaining[row.source])
        expected[row.doc_id] += n_words
        remaining[row.source] -= n_words
    assert {row.doc_id: row.taken for row in plan} == dict(expected)
    assert expected.total() == pytest.approx(15_000, abs=2)


def test_mixed_corpus_matches_planned_word_counts(corpus):
    plan = plan_mix(corpus, named_weights({"a": 1, "b": 5}))
    mixed = apply_mix(corpus, plan).collect()
    originals = {r.doc_id: r for r in corpus.collect()}
    word_counts = Counter()
    for row in mixed:
        assert originals[row.doc_id].text.startswith(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert_same_rows(
        plan.where("taken > 0").select("doc_id", "taken"), word_counts.items()
    )
    assert sum(row != originals[row.doc_id] for row in mixed) <= 2


def test_job_allocates_full_word_budget_without_python_udfs(spark, sample, documents):
    plan = jobs.source_mix(spark, sample)
    assert not re.search("Python|Pandas|Arrow", final_plan(plan))
    actual = to_pandas(plan).set_index("doc_id")
    assert actual["size"].to_dict() == {
        row["doc_id"]: len(split_words(row["text"])) for row in documents
    }
    sources = actual.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(actual["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= 0.5


def test_handles_edge_case_rows(odd):
    plan = plan_mix(odd, cyclic_weights([1]))
    word_counts = {
        doc_id: len(split_words(text)) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert_same_rows(plan.select("doc_id", "size"), word_counts.items())
    mixed = apply_mix(odd, plan)
    assert mixed.dtypes == odd.dtypes
    rows = mixed.collect()
    assert sum(len(split_words(row.text)) for row in rows) == sum(word_counts.values())
    assert [row.n_chars == len(row.text) for row in rows if row.doc_id == 4] == [True]
