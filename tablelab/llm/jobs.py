"""Named jobs that apply each corpus operator to a full table in a directory of Parquet tables.

Jobs read ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text). When an operator produces text, spans or files, the job reports
counts and digests so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    mixing,
    secret_scan,
    simhash,
    substring_dedup,
    token_files,
    warc,
)
from tablelab.llm.corpus import WHITESPACE_PATTERN
from tablelab.sources.tables import read_table, materialize_to_parquet
from tablelab.workspace import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group.

    Ingests the lower half of the id range, then deduplicates the upper half against that snapshot.
    """
    docs = read_table(spark, tables, "documents")
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    in_first_batch = F.col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2
    first_snapshot = exact_dedup.ingest_batch(docs.where(in_first_batch))
    second_snapshot = exact_dedup.ingest_batch(
        docs.where(~in_first_batch), [first_snapshot]
    )
    return exact_dedup.find_duplicate_groups([first_snapshot, second_snapshot])


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the number of words to sample per document, cycling source weights 5, 2 and 1."""
    docs = read_table(spark, tables, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's article as plain text, using a labeller trained on the same table."""
    pages = read_table(spark, tables, "pages")
    texts = html_extraction.extract_main_text(
        pages, html_extraction.fit_block_labeller(pages)
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_tokens(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and summarize each."""
    return export_tokens(read_table(spark, tables, "documents"), output)


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files and read back each document's offset, token count and CRC-32.

    Defaults to the byte-level tokenizer in the ``TOKENIZER_DIR`` directory.
    """
    output = output or new_scratch_path(docs.sparkSession, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE
    )
    token_files.write_token_files(docs, output, tokenizer_file)
    tokens = token_files.read_token_files(docs.sparkSession, output)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, tables, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def page_archive(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, read them back and resolve revisit records."""
    output = output or new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, tables, "pages"), output)
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    headers = (
        warc.read_archives(spark, output).withColumns(payload_stats).drop("payload")
    )
    resolved = warc.resolve_revisits(
        materialize_to_parquet(headers, "warc-headers"), restore=list(payload_stats)
    )
    return resolved.select("page_id", *payload_stats, "record_type", "refers_to")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Report secrets per document: counts, a digest of the pattern-matched spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.scan_secrets(read_table(spark, tables, "documents")).select(
        "doc_id",
        *map(count_secrets, secret_scan.SHAPE_KINDS),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SHAPE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("weak"),
        count_secrets("strong"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaked items."""
    items = decontamination.split_question_answer(
        read_table(spark, tables, "benchmark")
    )
    return decontamination.find_leaks(
        read_table(spark, tables, "documents"), items
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    deduped = substring_dedup.remove_repeated_passages(
        read_table(spark, tables, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)
