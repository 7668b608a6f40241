"""Exploratory queries for the profile study's charts. All functions expect cleaned profiles."""

from __future__ import annotations

from types import MappingProxyType

from pyspark.sql import DataFrame

from tablelab.frames import project
from tablelab.functions.categories import display_label, first_word
from tablelab.operators.binning import histogram
from tablelab.operators.contingency import compute_mosaic_tiles
from tablelab.operators.correspondence import DIMENSIONS, correspondence_analysis
from tablelab.operators.summaries import compute_rates_with_pooled, tally
from tablelab.profiles.records import LABEL
from tablelab.workspace import materialize

# Display order of category levels in charts. Unlisted levels sort last.
DRINKS_ORDER = (
    "missing",
    "not at all",
    "rarely",
    "socially",
    "very often",
    "desperately",
)
DRUGS_ORDER = ("missing", "never", "sometimes", "often")
LEVEL_ORDERS = MappingProxyType(
    {"drinks": DRINKS_ORDER, "drugs": DRUGS_ORDER, "town": ["missing"]}
)

ESSAY_LENGTH_BINS = 100


def with_religion_name(profiles: DataFrame) -> DataFrame:
    """Keep the first word of ``religion``, dropping the qualifier that often follows the name."""
    return profiles.withColumn("religion", first_word("religion"))


def religion_rates(profiles: DataFrame) -> DataFrame:
    """Compute each religion's not-working rate and 95% confidence interval, and the pooled rate."""
    return compute_rates_with_pooled(with_religion_name(profiles), ["religion"], LABEL)


def habits_mosaic(profiles: DataFrame) -> DataFrame:
    """Compute mosaic plot tiles with ``drugs`` on the x-axis and ``drinks`` stacked vertically."""
    return compute_mosaic_tiles(profiles, "drugs", "drinks", DRUGS_ORDER, DRINKS_ORDER)


def habits_correspondence(profiles: DataFrame) -> DataFrame:
    """Return labelled 2D correspondence analysis points for ``drinks`` and ``drugs`` levels."""
    points = correspondence_analysis(profiles, "drinks", "drugs").withColumn(
        "label", display_label("level")
    )
    return project(points, ["variable", "level", "label", *DIMENSIONS])


def essay_lengths(profiles: DataFrame) -> DataFrame:
    """Compute the ``essay_length`` histogram, pre-aggregating to scan the essays only once."""
    length_counts = materialize(tally(profiles, ["essay_length"]))
    return histogram(length_counts, "essay_length", ESSAY_LENGTH_BINS, weight="n")
