"""Column standardization with statistics fitted on one DataFrame and applied to any other."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tablelab.frames import derive
from tablelab.functions.numbers import finite
from tablelab.functions.sql import double, quoted
from tablelab.models.store import load_document, save_document


@dataclass(frozen=True)
class Scaler:
    """A column's mean and sample standard deviation; None where there were too few values."""

    column: str
    mean: float | None
    sd: float | None

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Scaler:
        values_df = df.select(finite(column).alias("x"))
        min_value, max_value, mean, sd = values_df.selectExpr(
            "min(x)", "max(x)", "avg(x)", "stddev(x)"
        ).first()
        return cls(column, mean, 0.0 if sd and min_value == max_value else sd)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        return cls(**load_document(spark, path))

    @property
    def output(self) -> str:
        return f"scaled_{self.column}"

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``scaled_<column>``, which is all NULL if ``sd`` is 0 or undefined."""
        scaled_expr = (
            f"({quoted(self.column)} - {double(self.mean)}) / {double(self.sd or None)}"
        )
        return derive(df, **{self.output: scaled_expr})

    def save(self, spark: SparkSession, path: str) -> None:
        save_document(spark, path, asdict(self))
