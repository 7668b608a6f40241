"""DuckDB reference queries for the ``profile_files`` jobs."""

from tablelab.plans.common_sql import (
    CATEGORIES,
    ETHNICITY_FLAGS,
    FILE_PROFILES,
    PROFILE_FIELDS,
    csv_fields,
    file_profiles,
    is_decimal,
    raw_file_profiles,
)

_EXACT_FLAGS = ", ".join(
    f"(ethnicity = '{name}')::INT AS {flag}" for flag, name in ETHNICITY_FLAGS.items()
)

PROFILES_CSV_INGEST = (
    f"SELECT {', '.join(PROFILE_FIELDS)}, not_working FROM {FILE_PROFILES}"
)

_DUMP_AS_ARCHIVE = """(
    SELECT 0 AS file_id, NULL AS written_at, string_agg(csv_text, '' ORDER BY piece_id) AS csv_text
    FROM profile_dump)"""

PROFILES_LARGE_CSV_INGEST = f"""
SELECT {", ".join(PROFILE_FIELDS)}, not_working FROM {file_profiles(_DUMP_AS_ARCHIVE)}
"""

PROFILES_CSV_DIALECT_CONVERSION = rf"""
SELECT regexp_replace(COLUMNS(*), '[\r\n]', ' ', 'g') FROM {raw_file_profiles("profile_files")}
"""

PROFILES_CSV_SCHEMA = rf"""
WITH header AS (
    SELECT min(regexp_extract(csv_text, '^[^\r\n]+')) FILTER (csv_text != '') AS line
    FROM profile_files),
names AS (
    SELECT ordinal, coalesce(trim(string_split(line, ',')[ordinal], '"'), '_c' || (ordinal - 1))
           AS column_name
    FROM (SELECT line, unnest(range(1, 22))::INT AS ordinal FROM header)),
found AS (
    SELECT unnest(fields) AS value, generate_subscripts(fields, 1) AS ordinal
    FROM ({csv_fields("profile_files")})),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(value, '[+-]?\d+') THEN value END AS digits
    FROM found WHERE value IS NOT NULL)
SELECT ordinal, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(try_cast(digits AS INT)) = count(value) THEN 'int'
            WHEN count(try_cast(digits AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and({is_decimal("value")}) THEN 'double'
            ELSE 'string' END AS data_type
FROM names LEFT JOIN typed USING (ordinal) GROUP BY ordinal, column_name
"""

TRAINING_TABLE_FROM_CSV = f"""
SELECT profile_id, age, height, income, {", ".join(CATEGORIES)}, not_working,
       (age - avg(age) OVER ()) / nullif(stddev_samp(age) OVER (), 0) AS scaled_age,
       {_EXACT_FLAGS}, essay_length
FROM {FILE_PROFILES} WHERE split = 'training'
"""

PROFILES_CSV_ROUND_TRIP = "SELECT * FROM member_profiles"
