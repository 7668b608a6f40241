"""Encoding of predictor columns as numeric model features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.sql import double, is_finite, quoted, string_literals

# Fitting solves a dense system with one row and column per feature. MLlib has the same limit.
MAX_FITTED_FEATURES = 4096


@dataclass(frozen=True)
class NumericPredictor:
    """A numeric column encoded as the single feature ``(value - center) / scale``."""

    column: str
    name: str
    center: float = 0.0
    scale: float = 1.0

    @property
    def names(self) -> list[str]:
        return [self.name]

    @property
    def features(self) -> str:
        return f"array(({quoted(self.column)} - {double(self.center)}) / {double(self.scale)})"

    @property
    def encodable(self) -> str:
        return is_finite(f"double({quoted(self.column)})")


@dataclass(frozen=True)
class CategoricalPredictor:
    """A dummy-encoded column: one indicator per level except the last, the reference level."""

    column: str
    levels: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [f"{self.column}_{level}" for level in self.levels[:-1]]

    @property
    def features(self) -> str:
        """SQL for the indicator array.

        Slicing an array of zeros with a 1 in the middle takes one lookup for any number of levels.
        """
        width = len(self.names)
        zeros = f"array_repeat(0D, {width})"
        return f"slice(concat({zeros}, array(1D), {zeros}), {width + 2} - {self.place}, {width})"

    @property
    def encodable(self) -> str:
        return f"{self.place} > 0"

    @property
    def value(self) -> str:
        return f"string({quoted(self.column)})"

    @property
    def place(self) -> str:
        """SQL for the 1-based index of a row's level, or 0 for an unseen level."""
        return (
            f"int(array_position(array({string_literals(self.levels)}), {self.value}))"
        )


@dataclass(frozen=True)
class Design:
    """The feature encoding of a formula's predictors, fitted by ``SummaryStats.design``.

    It is applied as a stateless, row-wise projection, so it also works on streaming DataFrames.
    """

    terms: tuple[NumericPredictor | CategoricalPredictor, ...]

    @classmethod
    def from_dict(cls, data: dict) -> Design:
        return cls(
            tuple(
                (
                    CategoricalPredictor(term["column"], tuple(term["levels"]))
                    if "levels" in term
                    else NumericPredictor(**term)
                )
                for term in data["terms"]
            )
        )

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [name for term in self.terms for name in term.names]

    def for_fitting(self) -> Design:
        """Return this design, or raise ``ValueError`` if it has too many features for a dense fit.

        The limit applies only to fitting, not to encoding.
        """
        if len(self.names) > MAX_FITTED_FEATURES:
            columns = [term.column for term in self.terms]
            raise ValueError(
                f"{columns} encode to more than {MAX_FITTED_FEATURES} features."
            )
        return self

    def encodable(self) -> Column:
        """Return a predicate for rows with only finite numeric values and known levels."""
        return F.expr(" AND ".join(["true", *(term.encodable for term in self.terms)]))

    def encode(self, df: DataFrame) -> DataFrame:
        """Filter to encodable rows and add a ``features`` array with ``names`` in its metadata."""
        features = self._features().alias("features", metadata={"names": self.names})
        return df.where(self.encodable()).select("*", features)

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Filter to encodable rows and add ``features`` as an MLlib vector."""
        return df.where(self.encodable()).withColumn(
            "features", array_to_vector(self._features())
        )

    def _features(self) -> Column:
        features = [
            "CAST(array() AS array<double>)",
            *(term.features for term in self.terms),
        ]
        return F.expr(f"concat({', '.join(features)})")
