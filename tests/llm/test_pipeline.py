from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablelab.sources.tables import materialize_to_parquet
from tests.llm.corpora import DOCUMENTS_SCHEMA, random_text, split_words


@pytest.fixture(scope="module")
def stages(spark, table, odd, tmp_path_factory):
    """Run the pipeline on edge-case and synthetic documents and return each stage's output rows."""
    folder = tmp_path_factory.mktemp("pipeline")
    benchmark_text = random_text(20, 30)
    base_text = random_text(21, 4000)
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        folder / "benchmark.parquet",
    )
    synthetic_texts = {
        20: base_text,
        21: f"{base_text} ouea",
        22: f"{random_text(22, 50)} {benchmark_text}",
        23: "Это не тот язык.",
        **{doc_id: random_text(doc_id, 100) for doc_id in range(30, 60)},
    }
    rows = [
        (doc_id, text, "en" if text.isascii() else None, "a", 0)
        for doc_id, text in synthetic_texts.items()
    ]
    docs = odd.unionByName(table(DOCUMENTS_SCHEMA, rows), allowMissingColumns=True)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_to_parquet(stage(spark, docs, str(folder)), name)
        results.append(docs)
    assert all(result.dtypes == odd.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_filter_drops_only_expected_documents(stages):
    language_filtered, deduplicated, decontaminated = map(ids, stages[:3])
    assert not language_filtered.keys() & {1, 2, 3, 23}
    assert language_filtered.keys() >= {None, 4, 5, 6, 7, 20, 21, 22, *range(30, 60)}
    assert language_filtered.keys() - deduplicated.keys() == {None, 5, 21}
    assert set(deduplicated.values()) == {1}
    assert deduplicated - decontaminated == {22: 1}


def test_mix_preserves_word_count_and_upsamples_small_sources(stages):
    decontaminated, mixed = stages[2:4]
    assert sum(len(split_words(row.text)) for row in mixed) == sum(
        len(split_words(row.text)) for row in decontaminated
    )
    assert ids(mixed) == dict.fromkeys(ids(decontaminated), 3) | {4: 1}


def test_all_mixed_rows_are_written_with_contiguous_offsets(stages):
    mixed, written = stages[3], sorted(stages[4])
    assert ids(written) == ids(mixed)
    end_offsets = [row.start + row.n_tokens for row in written]
    assert [row.start for row in written] == [0, *end_offsets[:-1]]
