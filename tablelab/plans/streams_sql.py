"""DuckDB batch reference queries for the final sink contents of the ``streams`` jobs."""

from tablelab.plans.common_sql import (
    CATEGORIES,
    FILE_PROFILES,
    PROFILES,
    RATE_WITH_INTERVAL,
    RELIGION_WORD,
    csv_fields,
    parse_decimal,
    is_decimal,
)

_FILE_CARS = f"""(
    SELECT written_at, {parse_decimal("fields[1]")} AS mpg, {parse_decimal("fields[2]")} AS cyl,
           {parse_decimal("fields[3]")} AS disp
    FROM ({csv_fields("car_files")}))"""

CARS_STREAM_COPY = f"SELECT mpg, cyl, disp FROM {_FILE_CARS}"

CARS_STREAM_INFERRED_INGEST = rf"""
WITH records AS MATERIALIZED ({csv_fields("car_files")}),
start AS (
    SELECT file_id, string_split(regexp_extract(csv_text, '[^\r\n]+'), ',') AS header
    FROM car_files SEMI JOIN records USING (file_id) ORDER BY arrived_at, file_id LIMIT 1),
names AS (
    SELECT generate_subscripts(header, 1)::INT AS ordinal, trim(unnest(header), '"') AS column_name
    FROM start),
found AS (
    SELECT file_id, unnest(fields) AS value, generate_subscripts(fields, 1) AS ordinal
    FROM records),
sized AS (
    SELECT *, CASE WHEN regexp_full_match(value, '[+-]?\d+') THEN value END AS digits,
           CASE WHEN try_cast(digits AS INT) IS NOT NULL THEN 1
                WHEN try_cast(digits AS BIGINT) IS NOT NULL THEN 2
                WHEN {is_decimal("value")} THEN 3 ELSE 4 END AS width
    FROM found WHERE value != 'NA'),
typed AS (
    SELECT ordinal, column_name, coalesce(max(width), 4) AS widest
    FROM names LEFT JOIN (FROM sized SEMI JOIN start USING (file_id)) USING (ordinal) GROUP BY ALL)
SELECT typed.ordinal, column_name, ['int', 'bigint', 'double', 'string'][widest] AS data_type,
       (SELECT count(*) FROM records) AS n_rows, count(value) AS n_values,
       sum({parse_decimal("value")}) FILTER (widest < 4) AS total
FROM typed LEFT JOIN sized ON sized.ordinal = typed.ordinal AND width <= widest
GROUP BY typed.ordinal, column_name, widest
"""

CARS_STREAM_DAILY_TOTALS = f"""
SELECT written_at::DATE AS written_day, cyl, count(*) AS n, sum(mpg) AS mpg_sum
FROM {_FILE_CARS} GROUP BY ALL
"""

PROFILES_STREAM_INGEST = f"""
SELECT profile_id, age, height, income, {", ".join(CATEGORIES)}, town, not_working, essay_length
FROM {FILE_PROFILES}
"""

RELIGION_RATES_STREAM = f"""
SELECT {RELIGION_WORD} AS religion, {RATE_WITH_INTERVAL} FROM {PROFILES} GROUP BY 1
"""
