"""Five-stage pipeline that turns raw documents into token files for a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Every stage but the last preserves its input columns,
including any extra ones. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablelab.llm.decontamination import split_question_answer, drop_leaks
from tablelab.llm.jobs import SOURCE_WEIGHTS, export_tokens
from tablelab.llm.language_id import fit_language_model, filter_by_language
from tablelab.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tablelab.llm.simhash import drop_near_duplicates
from tablelab.session import build_session
from tablelab.sources.tables import read_table, materialize_to_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep confidently classified rows.

    Rows are not dropped for a NULL ``lang``, but are dropped if the text is NULL or has no letters.
    If no documents are labelled, there are no known languages and the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Drop rows with a NULL id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table. Keep rows with NULL text."""
    return drop_leaks(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including NULL, to its target share of words.

    Rows with a NULL id or no words are dropped. Rows with the same id count as one document.
    """
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row of the mix as token ids and return its location and checksum.

    Duplicate rows are all written, NULL text is treated as empty, and NULL ids are skipped.
    """
    return export_tokens(docs, output)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory.

    Token files are written to the new directory ``output``, by default under the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"output": output} if stage is write_tokens else {}
        docs = materialize_to_parquet(stage(spark, docs, sf_dir, **options), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    parser.add_argument(
        "--cores", type=int, help="run on this machine with that many threads"
    )
    args = parser.parse_args()
    written = run(build_session(args.cores), args.tables, args.output)
    written.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()
