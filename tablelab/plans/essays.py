"""Text analysis jobs for profile essays. A term is a token found in at least five profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelab.execution import spread
from tablelab.frames import derive, project
from tablelab.functions.categories import MISSING
from tablelab.functions.text import clean_text
from tablelab.models.term_matrix import TermMatrix
from tablelab.models.text_classifier import TextClassifier
from tablelab.models.topics import (
    DEFAULT_ITERATIONS,
    TopicModel,
    compare_topic_counts,
    leading_terms,
)
from tablelab.operators import terms
from tablelab.operators.sampling import DEFAULT_SEED
from tablelab.operators.sketches import approximate_distinct, frequent_items
from tablelab.operators.summaries import compute_rates_with_pooled
from tablelab.profiles.essays import (
    NUM_TOP_TERMS,
    PREVIEW_ITERATIONS,
    NUM_TOPICS,
    tokenize_essays,
    concat_essays,
    read_stop_words,
)
from tablelab.profiles.features import IS_TESTING, IS_TRAINING, with_split
from tablelab.profiles.records import (
    CATEGORICAL_COLUMNS,
    LABEL,
    read_profile_dump,
    read_profiles,
    read_raw_profiles,
)
from tablelab.sources.tables import write_table
from tablelab.workspace import materialize, new_scratch_path

# Minimum support (fraction of all tokens) and error tolerance for stop word candidates.
_FREQUENT_TERM_SUPPORT = 0.0015
_FREQUENT_TERM_ERROR = 0.0003


def essay_clean_text(spark: SparkSession, tables: str) -> DataFrame:
    """Concatenate each profile's essays, replacing tags, line breaks and non-letters with spaces."""
    essays = spread(concat_essays(read_raw_profiles(spark, tables), ["profile_id"]))
    return essays.select("profile_id", clean_text("essay").alias("words"))


def essay_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return each profile's lowercase tokens, excluding short words and stop words."""
    return derive(
        _read_documents(spark, tables, ["profile_id"]), n_tokens="size(tokens)"
    )


def essay_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Build the essay vocabulary, indexed by descending term frequency."""
    vocabulary = terms.build_vocabulary(_read_documents(spark, tables))
    return project(
        vocabulary,
        ["term", "term_index"],
        n_profiles="n_documents",
        n_tokens="n_tokens",
    )


def essay_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Build the sparse document-term matrix of the profiles.

    The result has one row per observed (profile, term) pair and is the usual topic model input.
    """
    return terms.term_counts(_read_documents(spark, tables, ["profile_id"]))


def top_terms_by_town(
    spark: SparkSession, tables: str, n: int = NUM_TOP_TERMS
) -> DataFrame:
    """Return the ``n`` most frequent terms per town, including ties."""
    documents = _read_documents(spark, tables, ["town"]).fillna(MISSING, ["town"])
    return terms.top_terms(documents, ["town"], n)


def essay_frequent_terms_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find words frequent enough to be stop word candidates, with approximate counts.

    Only English stop words are removed, so stop words added by analysts are reported again if
    they meet the threshold.
    """
    english_stop_words = read_stop_words(spark, tables).where("origin = 'english'")
    tokens = terms.explode_tokens(
        tokenize_essays(read_raw_profiles(spark, tables), english_stop_words)
    )
    return frequent_items(tokens, "term", _FREQUENT_TERM_SUPPORT, _FREQUENT_TERM_ERROR)


def profiles_distinct_values_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the cardinality of each categorical column and the number of distinct tokens.

    Estimates are within a few percent, which is enough to size crosstabs, encodings and the
    vocabulary in advance.
    """
    columns = [*CATEGORICAL_COLUMNS, "town"]
    profiles = read_raw_profiles(spark, tables).fillna(MISSING, columns)
    cardinalities = approximate_distinct(profiles, columns)
    tokens = terms.explode_tokens(_read_documents(spark, tables)).toDF("tokens")
    return cardinalities.unionByName(approximate_distinct(tokens, ["tokens"]))


def essay_topic_top_terms(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    iterations: int = PREVIEW_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Preview a six-topic model: write all term weights and return the top ten terms per topic.

    One iteration is enough to smoke-test the pipeline. Increase ``iterations`` for meaningful
    topics.
    """
    model = TopicModel.fit(
        TermMatrix.of(_read_documents(spark, tables)), NUM_TOPICS, iterations, seed
    )
    weights = write_table(
        model.term_weights(), output or new_scratch_path(spark, "topic-terms")
    )
    return leading_terms(weights, NUM_TOP_TERMS)


def essay_topic_term_weights(
    spark: SparkSession,
    tables: str,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all per-topic term weights from a fully trained six-topic model."""
    matrix = TermMatrix.of(_read_documents(spark, tables))
    return TopicModel.fit(matrix, NUM_TOPICS, iterations, seed).term_weights()


def essay_topic_mixtures(
    spark: SparkSession,
    tables: str,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each profile's distribution over six topics and its dominant topic."""
    matrix = TermMatrix.of(_read_documents(spark, tables, ["profile_id"]))
    return (
        TopicModel.fit(matrix, NUM_TOPICS, iterations, seed)
        .mixtures(matrix)
        .drop("n_unknown")
    )


def stored_topic_model_scoring(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a six-topic model on the profile dump, save and reload it, then score member profiles.

    The vocabulary covers every term in the dump. Each member's out-of-vocabulary tokens are
    counted in ``n_unknown``.
    """
    output = output or new_scratch_path(spark, "topic-model")
    training_docs = tokenize_essays(
        read_profile_dump(spark, tables), read_stop_words(spark, tables)
    )
    TopicModel.fit(TermMatrix.of(training_docs), NUM_TOPICS, iterations, seed).save(
        output
    )
    model = TopicModel.load(spark, output)
    member_docs = derive(
        _read_documents(spark, tables, ["profile_id"]), n_terms=f"{model.n_terms}L"
    )
    return model.mixtures(TermMatrix.of(member_docs))


def not_working_rates_by_topic(
    spark: SparkSession,
    tables: str,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the not-working rate by dominant topic, with a 95% confidence interval."""
    matrix = TermMatrix.of(_read_documents(spark, tables, [LABEL]))
    mixtures = TopicModel.fit(matrix, NUM_TOPICS, iterations, seed).mixtures(matrix)
    topic_assignments = materialize(project(mixtures, ["main_topic", LABEL]))
    return compute_rates_with_pooled(topic_assignments, ["main_topic"], LABEL)


def essay_topic_count_selection(
    spark: SparkSession,
    tables: str,
    candidates: Sequence[int] = (2, 4, 6, 8, 10),
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select the number of topics by perplexity on the test set."""
    train_matrix, test_matrix = _build_train_test_matrices(spark, tables)
    return compare_topic_counts(train_matrix, test_matrix, candidates, iterations, seed)


def essay_not_working_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train a not-working classifier on essay terms only, and score the test set."""
    train_matrix, test_matrix = _build_train_test_matrices(
        spark, tables, ["profile_id", LABEL]
    )
    return TextClassifier.fit(train_matrix, LABEL).score(test_matrix)


def _build_train_test_matrices(
    spark: SparkSession, tables: str, keep: Sequence[str] = ()
) -> list[TermMatrix]:
    """Build document-term matrices for the training and test splits."""
    profiles = with_split(read_profiles(spark, tables))
    stop_words = read_stop_words(spark, tables)
    splits = [profiles.where(predicate) for predicate in (IS_TRAINING, IS_TESTING)]
    return [TermMatrix.of(tokenize_essays(split, stop_words, keep)) for split in splits]


def _read_documents(
    spark: SparkSession, tables: str, keep: Sequence[str] = ()
) -> DataFrame:
    return tokenize_essays(
        read_profiles(spark, tables), read_stop_words(spark, tables), keep
    )
