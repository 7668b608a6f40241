"""Text tokenization, vocabulary building and term counts.

A *documents* DataFrame has one row per document, with its tokens in the array column ``tokens``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.frames import (
    aggregate,
    collect_at_most,
    derive,
    create_local_dataframe,
    project,
)
from tablelab.functions.arrays import item_counts
from tablelab.functions.sql import quoted, string_literals
from tablelab.functions.text import WORD_CHARACTERS, tokenize_words
from tablelab.operators.lookup import join_lookup
from tablelab.operators.ordering import add_row_numbers
from tablelab.operators.ranking import top_n
from tablelab.sources.tables import materialize_to_parquet
from tablelab.workspace import materialize

MIN_TOKEN_LENGTH = 4
MIN_DOCUMENTS = 5

MAX_INLINE_STOP_WORDS = 10_000
MAX_BROADCAST_TERMS = 500_000
MAX_BROADCAST_TERM_LENGTH = 64


def english_stop_words(spark: SparkSession, extra: Sequence[str] = ()) -> DataFrame:
    """Return MLlib's English stop words plus ``extra`` as a DataFrame with a ``word`` column."""
    words = [*StopWordsRemover.loadDefaultStopWords("english"), *extra]
    return create_local_dataframe(spark, zip(words), "word string")


def tokenize(
    df: DataFrame,
    text: str,
    stop_words: DataFrame,
    min_length: int = MIN_TOKEN_LENGTH,
    word_chars: str = WORD_CHARACTERS,
) -> DataFrame:
    """Replace the ``text`` column with an ordered ``tokens`` array, excluding stop words.

    Small stop word lists are inlined in the query plan to avoid a shuffle. Larger lists use an
    anti join.
    """
    documents = df.withColumn(
        "tokens", tokenize_words(text, min_length, word_chars)
    ).drop(text)
    stop_tokens = project(
        stop_words.where(f"length(word) >= {min_length}"), [], _token="lower(word)"
    )
    stop_word_rows = collect_at_most(stop_tokens, MAX_INLINE_STOP_WORDS)
    if stop_word_rows is None:
        return _remove_stop_words_by_join(documents, stop_tokens)
    if not stop_word_rows:
        return documents
    stop_words_sql = string_literals(sorted({word for (word,) in stop_word_rows}))
    return derive(
        documents, tokens=f"filter(tokens, token -> token NOT IN ({stop_words_sql}))"
    )


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Explode ``tokens`` into a ``term`` column with one row per occurrence."""
    return _explode(documents, [], "explode_outer(tokens) AS term")


def compute_term_frequencies(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count documents (``n_documents``) and occurrences (``n_tokens``) per group and token.

    Each document's distinct tokens are prepended to its full token array, so both counts are
    simple sums and (document, token) pairs are never shuffled.
    """
    combined_tokens = project(
        derive(documents, _distinct="array_distinct(tokens)"),
        by,
        _n_distinct="size(_distinct)",
        _both="concat(_distinct, tokens)",
    )
    return aggregate(
        _explode(
            combined_tokens,
            [*by, "_n_distinct"],
            "posexplode_outer(_both) AS (_place, term)",
        ),
        [*by, "term"],
        n_documents="count_if(_place < _n_distinct)",
        n_tokens="count_if(_place >= _n_distinct)",
    )


def frequent_terms(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return term frequencies for tokens that appear in at least ``min_documents`` documents."""
    return compute_term_frequencies(documents).where(f"n_documents >= {min_documents}")


def build_vocabulary(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Add a zero-based ``term_index`` to ``frequent_terms``, by descending count then code point."""
    terms = frequent_terms(documents, min_documents)
    return add_row_numbers(terms, [F.desc("n_tokens"), "term"], "term_index", start=0)


def term_counts(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Build the sparse document-term matrix: each document's other columns plus ``(term, n)``."""
    key_cols = [column for column in documents.columns if column != "tokens"]
    bag_of_words = materialize_to_parquet(
        documents.withColumn("tokens", item_counts("tokens")), "term-counts"
    )
    counts = _explode(bag_of_words, key_cols, "inline_outer(tokens) AS (term, n)")
    frequencies = aggregate(counts, ["term"], n_documents="count(*)", n_tokens="sum(n)")
    vocabulary = materialize(
        frequencies.where(f"n_documents >= {min_documents}").drop("n_documents")
    )
    matched_counts = join_terms(counts, vocabulary).where("n_tokens IS NOT NULL")
    return project(matched_counts, [*key_cols, "term"], n="bigint(n)")


def top_terms(
    documents: DataFrame, by: Sequence[str], n: int, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``(term, n, term_rank)`` for the top ``n`` frequent terms per group, including ties."""
    frequencies = materialize(compute_term_frequencies(documents, by))
    doc_frequencies = aggregate(frequencies, ["term"], n_documents="sum(n_documents)")
    # Each term has one row per group regardless of its frequency, so the join has no hot keys.
    vocabulary = doc_frequencies.where(f"n_documents >= {min_documents}").hint(
        "shuffle_hash"
    )
    counts = project(
        frequencies.join(vocabulary, "term", "left_semi"), [*by, "term"], n="n_tokens"
    )
    return top_n(counts, by, "n", n, "term_rank")


def join_terms(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Left-join ``rows`` on ``term`` to a materialized table of distinct terms and ``n_tokens``.

    The vocabulary is broadcast if its measured size is small enough. Otherwise only the most
    frequent terms are broadcast, using a cutoff that admits at most ``MAX_BROADCAST_TERMS``.
    These are the hot keys, so the shuffle join on the remaining terms is not skewed.
    """
    stats = vocabulary.selectExpr("count(*)", "sum(length(term))", "sum(n_tokens)")
    n_terms, n_chars, n_tokens = stats.first()
    if max(n_terms, (n_chars or 0) / MAX_BROADCAST_TERM_LENGTH) <= MAX_BROADCAST_TERMS:
        return rows.join(F.broadcast(vocabulary), "term", "left")
    is_frequent = f"n_tokens > {n_tokens // MAX_BROADCAST_TERMS}"
    is_hot = f"{is_frequent} AND length(term) <= {MAX_BROADCAST_TERM_LENGTH}"
    hot_terms = F.broadcast(vocabulary.where(is_hot))
    remaining_terms = vocabulary.where(f"NOT ({is_hot})").hint("merge")
    broadcast_joined = rows.join(hot_terms, "term", "left").where(
        "n_tokens IS NOT NULL OR term IS NULL"
    )
    remaining_rows = rows.where("term IS NOT NULL").join(hot_terms, "term", "left_anti")
    return broadcast_joined.unionByName(
        remaining_rows.join(remaining_terms, "term", "left")
    )


def _explode(
    df: DataFrame, keep_cols: Sequence[str], outer_generator: str
) -> DataFrame:
    """Explode with an outer generator and drop the NULL rows produced for empty arrays.

    With an inner generator, Spark infers an array size filter that tokenizes every text twice.
    """
    return df.selectExpr(*map(quoted, keep_cols), outer_generator).where(
        "term IS NOT NULL"
    )


def _remove_stop_words_by_join(
    documents: DataFrame, stop_tokens: DataFrame
) -> DataFrame:
    """Remove stop words with an anti join, preserving token order.

    Common words are hot keys, so the join is salted when the list is too large to broadcast.
    """
    docs_with_id = materialize_to_parquet(
        derive(documents, _document="monotonically_increasing_id()"), "tokens"
    )
    exploded = docs_with_id.selectExpr(
        "_document", "posexplode(tokens) AS (_place, _token)"
    )
    filtered_tokens = aggregate(
        join_lookup(
            exploded,
            stop_tokens.distinct(),
            "_token",
            "left_anti",
            spread_by="_document",
        ),
        ["_document"],
        _kept="sort_array(collect_list(struct(_place, _token)))._token",
    )
    joined = docs_with_id.drop("tokens").join(filtered_tokens, "_document", "left")
    return derive(joined, tokens="coalesce(_kept, array())").drop("_document", "_kept")
