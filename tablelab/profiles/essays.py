"""Concatenate and tokenize a profile's ten essays as a single document."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablelab.execution import spread
from tablelab.frames import project
from tablelab.functions.categories import MISSING
from tablelab.functions.text import blank_out, concat_text
from tablelab.operators.reshape import map_columns
from tablelab.operators.terms import english_stop_words, tokenize
from tablelab.profiles.records import ESSAY_COLUMNS
from tablelab.sources.tables import read_table

NUM_TOPICS = 6
NUM_TOP_TERMS = 10
PREVIEW_ITERATIONS = 1

# These words appear in nearly every essay, so they do not help distinguish topics.
COMMON_ESSAY_WORDS = (
    "like",
    "love",
    "good",
    "music",
    "friends",
    "people",
    "life",
    "time",
    "things",
    "food",
    "really",
    "also",
    "movies",
)


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``stop_words`` table."""
    return read_table(spark, tables_dir, "stop_words", "word string, origin string")


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Return the default stop words: English function words plus the common essay words."""
    return english_stop_words(spark, COMMON_ESSAY_WORDS)


def concat_essays(profiles: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Concatenate non-missing essays into an ``essay`` column, retaining ``keep_columns``."""
    cleaned = map_columns(
        profiles, partial(blank_out, placeholder=MISSING), ESSAY_COLUMNS
    )
    return project(
        cleaned.withColumn("essay", concat_text(ESSAY_COLUMNS)),
        [*keep_columns, "essay"],
    )


def tokenize_essays(
    profiles: DataFrame, stop_words: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Tokenize each profile's essays into a ``tokens`` column, retaining ``keep_columns``."""
    return tokenize(spread(concat_essays(profiles, keep_columns)), "essay", stop_words)
