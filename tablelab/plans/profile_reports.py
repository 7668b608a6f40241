"""Jobs that explore the member profiles and prepare them for modelling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelab.frames import project
from tablelab.functions.categories import MISSING, tidy_level
from tablelab.models.folds import compute_fold_scaling
from tablelab.models.scaling import Scaler
from tablelab.operators import summaries
from tablelab.operators.binning import histogram, standardized_histogram
from tablelab.operators.contingency import (
    compute_associations,
    cell_counts,
    get_pivot_levels,
    pivot_counts,
)
from tablelab.operators.correlation import pairwise_correlations
from tablelab.operators.correspondence import correspondence_analysis
from tablelab.operators.levels import add_level_ranks
from tablelab.operators.ranking import order_by_mean
from tablelab.operators.reshape import columns_starting_with, map_columns
from tablelab.operators.sampling import DEFAULT_SEED
from tablelab.profiles import exploration, features
from tablelab.profiles.records import (
    CATEGORICAL_COLUMNS,
    LABEL,
    TEXT_COLUMNS,
    UNKNOWN_INCOME,
    read_profiles,
    read_raw_profiles,
    with_essay_length,
)
from tablelab.sources.tables import read_table, write_table
from tablelab.workspace import materialize, new_scratch_path

_NUMERIC_COLUMNS = ("age", "height", "income", "essay_length", LABEL)
_FACTOR_COLUMNS = ("sex", "drinks", "drugs", "religion", "ethnicity", "town")


def religion_not_working_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the not-working rate by religion, with a 95% confidence interval and the pooled rate.

    Students, the unemployed and the retired count as not working. Religion is the first word of
    the answer. A religion differs significantly if its interval excludes the pooled rate.
    """
    return exploration.religion_rates(read_profiles(spark, tables))


def not_working_rates_by_factor(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the not-working rate for each level of six categorical columns in a single scan.

    Used for feature screening: candidate levels have an interval that excludes the pooled rate.
    """
    profiles = read_profiles(spark, tables).fillna(MISSING, ["town"])
    return summaries.compute_rates_by_factor(profiles, _FACTOR_COLUMNS, LABEL)


def profiles_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return each column's name, type and first few values."""
    return summaries.preview(read_table(spark, tables, "member_profiles"))


def profiles_missing_value_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count NULLs, placeholders and unparsable numbers per column, before cleaning masks them."""
    placeholders = {column: [MISSING] for column in TEXT_COLUMNS}
    placeholders["income"].append(UNKNOWN_INCOME)
    raw_profiles = read_raw_profiles(spark, tables).drop("profile_id")
    return summaries.audit_values(
        raw_profiles, placeholders, numeric_text=["height", "income"]
    )


def label_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Return the counts and proportions of working and not-working profiles.

    The majority class proportion is the baseline accuracy for a classifier.
    """
    return summaries.shares(read_profiles(spark, tables), [LABEL])


def ethnicity_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count profiles by ethnicity value.

    Each list of ethnicities counts as one value, showing why the column needs multi-hot encoding.
    """
    return summaries.tally(read_profiles(spark, tables), ["ethnicity"])


def ethnicity_mention_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Return nine flags per profile, indicating which ethnicities it mentions."""
    flagged = features.with_ethnicity_flags(read_profiles(spark, tables), anywhere=True)
    return project(
        flagged, ["profile_id", *columns_starting_with(flagged, "ethnicity")]
    )


def profiles_describe(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of age and income."""
    return summaries.describe(read_profiles(spark, tables), ["age", "income"])


def jobs_ordered_by_income(spark: SparkSession, tables: str) -> DataFrame:
    """Rank jobs by ascending mean income, for ordering a chart axis."""
    ranked_jobs = order_by_mean(read_profiles(spark, tables), "job", "income")
    return ranked_jobs.toDF("job", "n_incomes", "mean_income", "job_rank")


def profiles_pairwise_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Correlate the numeric features and the label using pairwise-complete observations."""
    return pairwise_correlations(
        with_essay_length(read_profiles(spark, tables)), _NUMERIC_COLUMNS
    )


def income_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 30-bin histogram of non-null incomes.

    Bins are equal-width and span the observed range. As in all histograms, empty bins are omitted.
    """
    return histogram(read_profiles(spark, tables), "income")


def scaled_age_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 30-bin histogram of standardized age."""
    return standardized_histogram(read_raw_profiles(spark, tables), "age")


def essay_length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 100-bin histogram of total essay length."""
    return exploration.essay_lengths(
        with_essay_length(read_raw_profiles(spark, tables))
    )


def drinks_drugs_crosstab(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return a fixed-schema crosstab of drinks by drugs, and write the full crosstab.

    The written table has one column per observed level. If the levels exceed the pivot column
    limit, the counts are written in long format instead, with one row per cell.
    """
    counts = materialize(
        cell_counts(read_raw_profiles(spark, tables), "drinks", "drugs")
    )
    levels = get_pivot_levels(counts)
    full_crosstab = (
        counts if levels is None else pivot_counts(counts, "drinks_drugs", levels)
    )
    write_table(full_crosstab, output or new_scratch_path(spark, "crosstab"))
    return pivot_counts(
        counts, "drinks_drugs", sorted(exploration.DRUGS_ORDER), rest="other_levels"
    )


def profiles_level_ranks(
    spark: SparkSession,
    tables: str,
    orders: Mapping[str, Sequence[str]] = exploration.LEVEL_ORDERS,
) -> DataFrame:
    """Return each profile's drinks, drugs and town with level ranks for sorting and chart axes.

    ``orders`` maps each column to the levels that sort first. Other levels follow by code point.
    """
    profiles = project(read_raw_profiles(spark, tables), ["profile_id", *orders])
    return add_level_ranks(profiles, orders, "profile_id")


def drinks_drugs_mosaic(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the tiles for a mosaic plot of drinking by drug use.

    Each tile's area is its proportion of all profiles. Levels appear in their natural order.
    """
    return exploration.habits_mosaic(read_raw_profiles(spark, tables))


def drinks_drugs_correspondence(spark: SparkSession, tables: str) -> DataFrame:
    """Project the drinking and drug use levels onto the first two correspondence analysis axes.

    Levels that tend to co-occur lie in the same direction from the origin.
    """
    return exploration.habits_correspondence(read_raw_profiles(spark, tables))


def town_job_correspondence(spark: SparkSession, tables: str) -> DataFrame:
    """Run correspondence analysis on the large, sparse contingency table of town by job.

    Case is normalized and spaces are trimmed first, since rare spelling variants would otherwise
    dominate the axes.
    """
    normalized = map_columns(
        read_raw_profiles(spark, tables), tidy_level, ["town", "job"]
    )
    return correspondence_analysis(normalized, "town", "job")


def category_association(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the association between each pair of categorical columns.

    Pairs with high inertia are good candidates for a mosaic plot or correspondence analysis.
    """
    return compute_associations(read_raw_profiles(spark, tables), CATEGORICAL_COLUMNS)


def profiles_split_and_folds(
    spark: SparkSession,
    tables: str,
    weights: Mapping[str, float] = features.SPLIT_WEIGHTS,
    folds: int = features.NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split profiles into training and test sets, and assign the training profiles to folds.

    Both assignments use a hash of the seed and profile ID, so they are deterministic across
    clusters.
    """
    profile_ids = project(read_raw_profiles(spark, tables), ["profile_id"])
    return features.with_split_and_folds(profile_ids, weights, folds, seed)


def train_test_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the training and test sets to check that the split is balanced."""
    profiles = features.with_split(with_essay_length(read_profiles(spark, tables)))
    return summaries.describe(profiles, _NUMERIC_COLUMNS, by=["split"])


def age_scaler_fit_apply(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit the age scaler on the training set, save it, and apply it to all profiles."""
    profiles = features.with_split(read_raw_profiles(spark, tables))
    scaler = Scaler.fit(profiles.where(features.IS_TRAINING), "age")
    scaler.save(spark, output or new_scratch_path(spark, "age-scaler"))
    return project(scaler.transform(profiles), ["profile_id", "split", scaler.output])


def fold_scaling_parameters(spark: SparkSession, tables: str) -> DataFrame:
    """For each fold, compute the row count and age mean and standard deviation of the other nine.

    Cross-validation uses these parameters to scale age when that fold is held out.
    """
    training = features.filter_training_profiles(read_raw_profiles(spark, tables))
    return compute_fold_scaling(
        features.with_folds(training), "age", features.NUM_FOLDS
    )
