"""End-to-end profile study pipeline, from CSV input to output tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablelab.execution import run_concurrently, get_salt_bucket_count, clone_session
from tablelab.frames import create_local_dataframe
from tablelab.models.network import NetworkSettings
from tablelab.models.term_matrix import TermMatrix
from tablelab.models.topics import TopicModel, leading_terms
from tablelab.operators.binning import histogram, standardized_histogram
from tablelab.operators.contingency import crosstab
from tablelab.operators.summaries import describe, shares, tally
from tablelab.profiles import classifiers, essays, exploration
from tablelab.profiles.features import with_folds, write_training_table
from tablelab.profiles.records import LABEL, read_profile_files
from tablelab.sources.files import require_path_absent
from tablelab.sources.tables import write_table, write_tables
from tablelab.workspace import new_scratch_path

_EXPLORATION_QUERIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "label_balance": partial(shares, by=[LABEL]),
    "summaries": partial(describe, columns=["age", "income"]),
    "income_histogram": partial(histogram, column="income"),
    "scaled_age_histogram": partial(standardized_histogram, column="age"),
    "essay_length_histogram": exploration.essay_lengths,
    "ethnicity_counts": partial(tally, by=["ethnicity"]),
    "religion_rates": exploration.religion_rates,
    "drinks_drugs_crosstab": partial(crosstab, row="drinks", column="drugs"),
    "drinks_drugs_mosaic": exploration.habits_mosaic,
    "drinks_drugs_correspondence": exploration.habits_correspondence,
}

_OVERVIEW_SCHEMA = (
    "n_records bigint, n_training bigint, training_rate double,"
    " n_terms bigint, mean_cv_auc double, net_auc double"
)


def run_profile_study(
    spark: SparkSession,
    inbox: str,
    output: str,
    stop_words: DataFrame | None = None,
    topic_iterations: int = essays.PREVIEW_ITERATIONS,
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Run ``study_profiles`` on the CSV files in ``inbox``.

    The files are parsed once and staged as Parquet so that each step reads only what it needs.
    """
    require_path_absent(spark, output)
    profiles = _stage_as_parquet(spark, inbox)
    return study_profiles(profiles, output, stop_words, topic_iterations, network)


def study_profiles(
    profiles: DataFrame,
    output: str,
    stop_words: DataFrame | None = None,
    topic_iterations: int = essays.PREVIEW_ITERATIONS,
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Explore and model a stored table of cleaned profiles, and return one row of summary metrics.

    Each result is written as a Parquet table under ``output``, which must not already exist.
    Exploration and classifiers use only the training split; the topic model uses all records.
    """
    spark = profiles.sparkSession
    require_path_absent(spark, output)
    if stop_words is None:
        stop_words = essays.default_stop_words(spark)
    n_terms, result_tables = run_concurrently(
        spark,
        [
            partial(_write_topics, profiles, stop_words, topic_iterations, output),
            partial(_write_training_results, profiles, network, output),
        ],
    )
    label_counts = {
        row[LABEL]: row.n for row in result_tables["label_balance"].collect()
    }
    n_training = sum(label_counts.values())
    prediction_row = result_tables["network_predictions"].first()
    overview = (
        profiles.count(),
        n_training,
        label_counts.get(1, 0) / n_training if n_training else None,
        n_terms,
        result_tables["fold_auc"].first().mean_auc,
        prediction_row and prediction_row.auc,
    )
    return create_local_dataframe(spark, [overview], _OVERVIEW_SCHEMA)


def _stage_as_parquet(spark: SparkSession, inbox: str) -> DataFrame:
    """Stage the CSV input as Parquet, capping partitions to avoid many small tasks and files."""
    max_partitions = max(
        get_salt_bucket_count(spark), spark.sparkContext.defaultParallelism
    )
    read_session = clone_session(
        spark, {"spark.sql.files.maxPartitionNum": max_partitions}
    )
    parsed = read_profile_files(read_session, inbox)
    staging_path = new_scratch_path(spark, "profiles")
    write_table(parsed, staging_path)
    return spark.read.schema(parsed.schema).parquet(staging_path)


def _write_training_results(
    profiles: DataFrame, network: NetworkSettings, output: str
) -> dict[str, DataFrame]:
    spark = profiles.sparkSession
    training = write_training_table(profiles, f"{output}/training")
    folded = with_folds(classifiers.select_model_inputs(training))

    def write_cv_reports() -> dict[str, DataFrame]:
        cv = classifiers.CrossValidation(folded)
        cv_reports = {"fold_auc": cv.areas, "fold_roc_curves": cv.curves}
        return write_tables(spark, output, cv_reports)

    other_reports = {
        "network_predictions": partial(classifiers.network_scores, folded, network),
        "coefficients": partial(classifiers.binomial_coefficients, folded),
        **{
            name: partial(query, training)
            for name, query in _EXPLORATION_QUERIES.items()
        },
    }
    write_other_reports = partial(write_tables, spark, output, other_reports)
    cv_tables, other_tables = run_concurrently(
        spark, [write_cv_reports, write_other_reports]
    )
    return cv_tables | other_tables


def _write_topics(
    profiles: DataFrame, stop_words: DataFrame, iterations: int, output: str
) -> int:
    matrix = TermMatrix.of(essays.tokenize_essays(profiles, stop_words))
    model = TopicModel.fit(matrix, essays.NUM_TOPICS, iterations)
    weights = write_table(model.term_weights(), f"{output}/topic_term_weights")
    write_table(
        leading_terms(weights, essays.NUM_TOP_TERMS), f"{output}/topic_top_terms"
    )
    return model.n_terms
