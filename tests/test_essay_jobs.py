"""Test the text jobs that have no SQL equivalent against exact counts and fit-quality metrics."""

import numpy as np
import pandas as pd
import pytest

from tablelab.plans import essays, essays_sql, profile_files_sql
from tablelab.plans.common_sql import CATEGORIES, PROFILES
from tests.support import JobResults, query_to_pandas, to_pandas, pairwise_auc

JOB_NAMES = [
    "essay_topic_term_weights",
    "essay_topic_mixtures",
    "not_working_rates_by_topic",
    "essay_topic_count_selection",
    "stored_topic_model_scoring",
    "essay_frequent_terms_approx",
    "profiles_distinct_values_approx",
]


@pytest.fixture(scope="module")
def results(spark, sample):
    return JobResults(spark, sample, JOB_NAMES)


@pytest.fixture(scope="module")
def counts(duck):
    return query_to_pandas(duck, essays_sql.ESSAY_TERM_COUNTS)


def relative_perplexity(counts, term_probs):
    """Return the perplexity of ``counts`` under ``term_probs`` divided by the unigram baseline."""
    unigram_probs = counts.groupby("term").n.transform("sum") / counts.n.sum()
    return np.exp(np.average(np.log(unigram_probs / term_probs), weights=counts.n))


def perplexity_within_topics(counts, main_topics):
    labeled = counts.assign(topic=counts.profile_id.map(main_topics))
    topic_term_counts = labeled.groupby(["topic", "term"]).n.transform("sum")
    return relative_perplexity(
        counts, topic_term_counts / labeled.groupby("topic").n.transform("sum")
    )


def test_topic_model_beats_unigram_perplexity(results, counts):
    betas = results["essay_topic_term_weights"].pivot(
        index="term", columns="topic", values="beta"
    )
    assert set(betas.index) == set(counts.term)
    assert (betas > 0).all(axis=None)
    assert betas.sum().to_dict() == pytest.approx(dict.fromkeys(range(6), 1))

    weights = betas.loc[counts.term].reset_index(drop=True)
    mixtures = 1 / 6
    for _ in range(10):
        joint_probs = weights * mixtures
        topic_counts = joint_probs.mul(counts.n / joint_probs.sum(axis=1), axis=0)
        topic_counts = topic_counts.groupby(counts.profile_id).transform("sum")
        mixtures = topic_counts.div(topic_counts.sum(axis=1), axis=0)
    assert relative_perplexity(counts, (weights * mixtures).sum(axis=1)) < 0.7


def test_main_topics_cluster_essays_with_similar_terms(results, duck, counts):
    mixtures = results["essay_topic_mixtures"].set_index("profile_id")
    assert len(mixtures) == len(
        query_to_pandas(duck, "SELECT profile_id FROM member_profiles")
    )
    assert (
        mixtures[mixtures.n_tokens == 0][["weights", "main_topic"]]
        .isna()
        .all(axis=None)
    )
    scored = mixtures[mixtures.n_tokens > 0]
    assert scored.n_tokens.to_dict() == counts.groupby("profile_id").n.sum().to_dict()
    topic_weights = np.stack(scored.weights)
    assert topic_weights.sum(axis=1) == pytest.approx(1)
    assert (topic_weights.argmax(axis=1) == scored.main_topic).all()
    assert perplexity_within_topics(counts, scored.main_topic) < 0.7


def test_topic_model_trained_on_large_file_scores_member_profiles(results, duck):
    ingest_sql = f"({profile_files_sql.PROFILES_LARGE_CSV_INGEST})"
    train_tokens = query_to_pandas(
        duck, essays_sql.ESSAY_TOKENS.replace("member_profiles", ingest_sql)
    ).tokens
    doc_freq = train_tokens.map(set).explode().value_counts()
    vocabulary = doc_freq.index[doc_freq >= 5]
    tokens = query_to_pandas(duck, essays_sql.ESSAY_TOKENS).set_index("profile_id")
    terms = tokens.tokens.explode().rename("term")
    counts = (
        terms[terms.isin(vocabulary)]
        .reset_index()
        .value_counts()
        .rename("n")
        .reset_index()
    )

    scored = results["stored_topic_model_scoring"].set_index("profile_id")
    assert set(scored.n_terms) == {len(vocabulary)}
    assert (scored.n_tokens + scored.n_unknown).to_dict() == tokens.n_tokens.to_dict()
    in_vocab_counts = scored.n_tokens[scored.n_tokens > 0]
    assert in_vocab_counts.to_dict() == counts.groupby("profile_id").n.sum().to_dict()
    assert perplexity_within_topics(counts, scored.main_topic) < 0.7


def test_selects_smallest_topic_count_near_best_perplexity(results):
    candidates = results["essay_topic_count_selection"].set_index("n_topics")
    assert candidates.index.tolist() == [2, 4, 6, 8, 10]
    assert candidates.n_heldout_tokens.nunique() == 1
    assert candidates.perplexity[6] < 0.9 * candidates.perplexity[2]
    near_best = candidates.index[
        candidates.perplexity <= 1.01 * candidates.perplexity.min()
    ]
    assert candidates.index[candidates.chosen].tolist() == [near_best.min()]


def test_rates_by_topic_cover_all_profiles_and_differ(results, duck):
    labels = query_to_pandas(duck, f"SELECT not_working FROM {PROFILES}").not_working
    rates = results["not_working_rates_by_topic"]
    assert rates.n.sum() == len(labels)
    assert (rates.n * rates.prop).sum() == pytest.approx(labels.sum())
    assert (rates.ci_low > rates.pooled).any()


def test_top_terms_match_highest_saved_weights(spark, sample, tmp_path):
    top_terms = to_pandas(
        essays.essay_topic_top_terms(spark, sample, str(tmp_path / "weights"))
    )
    weights = pd.read_parquet(tmp_path / "weights")
    weights["term_rank"] = weights.groupby("topic").beta.rank(
        method="min", ascending=False
    )
    expected = weights[weights.term_rank <= 10]
    term_order = expected.groupby("term").beta.mean().rank(method="first")
    expected = expected.assign(term_order=expected.term.map(term_order))
    assert sorted(top_terms.itertuples(index=False)) == sorted(
        expected.itertuples(index=False)
    )


def test_approximate_frequent_terms_are_within_error_bound(results, duck):
    stop_words_sql = "(SELECT * FROM stop_words WHERE origin = 'english')"
    tokens = query_to_pandas(
        duck, essays_sql.ESSAY_TOKENS.replace("stop_words", stop_words_sql)
    ).tokens
    exact = tokens.explode().value_counts()
    actual = results["essay_frequent_terms_approx"].set_index("term")
    assert set(actual.n_total) == {exact.sum()}
    frequencies = exact / exact.sum()
    assert set(frequencies[frequencies >= 0.002].index) <= set(actual.index)
    assert frequencies[actual.index].min() >= 0.001
    assert (actual.estimate - exact[actual.index]).abs().max() <= 0.0005 * exact.sum()


def test_approximate_distinct_counts_are_within_error_bound(results, duck):
    levels = query_to_pandas(
        duck, f"SELECT town, {', '.join(CATEGORIES)} FROM member_profiles"
    )
    exact = levels.fillna("missing").nunique().to_dict()
    exact["tokens"] = (
        query_to_pandas(duck, essays_sql.ESSAY_TOKENS).tokens.explode().nunique()
    )
    assert dict(results.rows("profiles_distinct_values_approx")) == pytest.approx(
        exact, rel=0.05
    )


def test_essay_classifier_predicts_not_working(spark, large_sample):
    scores = to_pandas(essays.essay_not_working_classifier(spark, large_sample))
    assert scores.profile_id.is_unique
    assert scores.probability.between(0, 1).all()
    assert pairwise_auc(scores.not_working, scores.probability) >= 0.64
