"""Test jobs against their reference SQL where available, and all jobs on empty tables."""

import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablelab.llm import jobs, jobs_sql
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def no_rows(sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no-rows")
    for name in ("documents.parquet", "pages.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{sample}/{name}").slice(0, 0), folder / name)
    return str(folder)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES),
        (jobs.page_archive, jobs_sql.PAGE_ARCHIVE),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES),
    ],
    ids=["duplicates", "archive", "passages"],
)
def test_job_matches_reference_sql(spark, sample, duck, job, sql):
    assert_matches_sql(job(spark, sample).toArrow(), duck, sql)


@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_duplicates,
        jobs.document_languages,
        jobs.source_mix,
        jobs.page_main_texts,
        jobs.document_tokens,
        jobs.near_duplicate_groups,
        jobs.page_archive,
        jobs.document_secrets,
        jobs.benchmark_leaks,
        jobs.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_job_returns_no_rows_for_empty_input(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_readme_example_runs(spark, sample, tmp_path):
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    [example] = re.findall(
        r"## Preparing a text corpus.*?```python\n(.*?)```", readme, re.DOTALL
    )
    namespace = {"spark": spark, "tables": sample, "out": tmp_path}
    exec(
        example,
        namespace
        | {
            "tokenizer_file": f"{os.environ['TOKENIZER_DIR']}/{jobs.DEFAULT_TOKENIZER_FILE}"
        },
    )
    assert list((tmp_path / "tokens").glob("*.tokens"))
