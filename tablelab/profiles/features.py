"""Train/test splitting, fold assignment and feature engineering for the training table."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame

from tablelab.frames import derive
from tablelab.functions.categories import like_flags, numbered_label
from tablelab.models.scaling import Scaler
from tablelab.operators.sampling import DEFAULT_SEED, assign_fold, assign_split
from tablelab.profiles.records import with_essay_length
from tablelab.sources.files import require_path_absent
from tablelab.sources.tables import write_table

SPLIT_WEIGHTS = MappingProxyType({"training": 0.8, "testing": 0.2})
NUM_FOLDS = 10
IS_TRAINING = "split = 'training'"
IS_TESTING = "split = 'testing'"

# Answer options for the ethnicity question.
ETHNICITIES = (
    "asian",
    "middle eastern",
    "black",
    "native american",
    "indian",
    "pacific islander",
    "hispanic / latin",
    "white",
    "other",
)


def with_split(
    profiles: DataFrame,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column, assigned deterministically from ``profile_id``."""
    return assign_split(profiles, "profile_id", weights, seed)


def with_folds(
    training: DataFrame, folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, assigned deterministically from ``profile_id`` and independent of the split."""
    return assign_fold(training, "profile_id", folds, seed)


def with_split_and_folds(
    profiles: DataFrame,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` to all profiles, plus ``fold`` and ``fold_name`` for training profiles."""
    assigned = with_folds(with_split(profiles, weights, seed), folds, seed)
    assigned = derive(assigned, fold=f"CASE WHEN {IS_TRAINING} THEN fold END")
    return assigned.withColumn("fold_name", numbered_label("fold", "fold"))


def filter_training_profiles(profiles: DataFrame) -> DataFrame:
    """Return the training split, for use in exploration and modelling."""
    return with_split(profiles).where(IS_TRAINING).drop("split")


def with_ethnicity_flags(profiles: DataFrame, anywhere: bool = False) -> DataFrame:
    """Add one flag per ethnicity. With ``anywhere``, multi-value answers set all matching flags."""
    return profiles.withColumns(like_flags("ethnicity", ETHNICITIES, anywhere))


def write_training_table(profiles: DataFrame, path: str) -> DataFrame:
    """Write the training profiles with scaled age, ethnicity flags and essay length as Parquet."""
    require_path_absent(profiles.sparkSession, path)
    training = filter_training_profiles(profiles)
    scaled = Scaler.fit(training, "age").transform(training)
    return write_table(with_essay_length(with_ethnicity_flags(scaled)), path)
