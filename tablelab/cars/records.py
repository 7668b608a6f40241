"""Read the road test and car design tables, and parse car CSV records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelab.functions.numbers import parse_decimal
from tablelab.operators.reshape import map_columns
from tablelab.sources.tables import read_table

PREDICTORS = ("cyl", "disp", "hp", "drat", "wt", "qsec", "vs", "am", "gear", "carb")
NUMERIC_COLUMNS = ("mpg", *PREDICTORS)
# Missing value marker in the car files. A missing field may also be left empty.
NA_VALUE = "NA"


def read_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``cars`` table, which has one row per road test."""
    schema = f"car_id bigint, model_name string, {_double_schema_ddl(NUMERIC_COLUMNS)}"
    return read_table(spark, tables_dir, "cars", schema)


def read_designs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``car_designs`` table of planned cars, which have no mpg yet."""
    schema = f"design_id bigint, model_name string, {_double_schema_ddl(PREDICTORS)}"
    return read_table(spark, tables_dir, "car_designs", schema)


def parse_cars(records: DataFrame) -> DataFrame:
    """Parse the numeric columns of a batch or streaming DataFrame. Invalid decimals become NULL."""
    return map_columns(records, parse_decimal, NUMERIC_COLUMNS)


def _double_schema_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"{column} double" for column in columns)
