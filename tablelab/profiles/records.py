"""Read, clean and label profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.functions.categories import MISSING, membership_flag
from tablelab.functions.numbers import parse_decimal, parse_integer
from tablelab.functions.text import concat_text_length
from tablelab.sources.archive import read_dump, restore_dump
from tablelab.sources.csv import read_records
from tablelab.sources.tables import read_table
from tablelab.workspace import new_scratch_path

CATEGORICAL_COLUMNS = ("sex", "drinks", "drugs", "job", "religion", "ethnicity")
ESSAY_COLUMNS = tuple(f"essay{i}" for i in range(10))
TEXT_COLUMNS = ("height", "income", *CATEGORICAL_COLUMNS, "town", *ESSAY_COLUMNS)
COLUMNS = ("profile_id", "age", *TEXT_COLUMNS)
RAW_SCHEMA = "profile_id bigint, age int, " + ", ".join(
    f"{name} string" for name in TEXT_COLUMNS
)

LABEL = "not_working"
# The "job" values labelled as not working, and the sentinel value for an unknown "income".
NOT_WORKING_JOBS = ("student", "unemployed", "retired")
UNKNOWN_INCOME = "-1"


def read_raw_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw ``member_profiles`` table."""
    return read_table(spark, tables_dir, "member_profiles", RAW_SCHEMA)


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read, clean and label the ``member_profiles`` table."""
    return clean_profiles(read_raw_profiles(spark, tables_dir))


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """Read, clean and label profiles from a CSV file or a directory of CSV files."""
    return parse_profiles(read_records(spark, path, COLUMNS))


def read_profile_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reassemble the large CSV file in ``profile_dump`` and return cleaned, labelled profiles."""
    dump = read_dump(spark, tables_dir, "profile_dump")
    return read_profile_files(
        spark, restore_dump(dump, new_scratch_path(spark, "profile-dump"))
    )


def parse_profiles(records: DataFrame) -> DataFrame:
    """Cast, clean and label a batch or streaming DataFrame of all-string profile records."""
    integer_columns = {
        "profile_id": parse_integer("profile_id"),
        "age": parse_integer("age", "int"),
    }
    return clean_profiles(records.withColumns(integer_columns))


def clean_profiles(raw: DataFrame) -> DataFrame:
    """Parse height and income as numbers, fill missing categorical values, and add the label."""
    return raw.fillna(MISSING, CATEGORICAL_COLUMNS).withColumns(
        {
            "height": parse_decimal("height"),
            "income": parse_decimal("income", sentinel=UNKNOWN_INCOME),
            LABEL: membership_flag("job", NOT_WORKING_JOBS),
        }
    )


def with_essay_length(profiles: DataFrame) -> DataFrame:
    """Add ``essay_length``, the code point count of the non-missing essays joined by spaces."""
    return profiles.withColumn("essay_length", concat_text_length(ESSAY_COLUMNS))
