"""DuckDB reference queries for the ``profile_reports`` jobs."""

from tablelab.plans.common_sql import (
    CATEGORIES,
    ETHNICITY_FLAGS,
    PROFILE_FIELDS,
    PROFILES,
    RATE_WITH_INTERVAL,
    RELIGION_WORD,
    format_each,
    histogram_sql,
    is_decimal,
    pairwise_correlation_sql,
    unpivot_sql,
)

_NUMERIC_COLUMNS = ("age", "height", "income", "essay_length", "not_working")
_FACTOR_COLUMNS = ("sex", "drinks", "drugs", "religion", "ethnicity", "town")
_VALUE_CLASSES = ("null", "placeholder", "unparsable", "usable")
_POOLED_RATE = f"(SELECT avg(not_working) FROM {PROFILES}) AS pooled"
_FINITE_VALUE = "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END"
_SUMMARY = """count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
              min(value) AS minimum, max(value) AS maximum"""
_MENTION_FLAGS = ", ".join(
    f"contains(ethnicity, '{name}')::INT AS {flag}"
    for flag, name in ETHNICITY_FLAGS.items()
)

RELIGION_NOT_WORKING_RATES = f"""
SELECT {RELIGION_WORD} AS religion, {RATE_WITH_INTERVAL}, {_POOLED_RATE} FROM {PROFILES} GROUP BY 1
"""

NOT_WORKING_RATES_BY_FACTOR = f"""
WITH profiles AS {PROFILES}
SELECT name AS factor, coalesce(value, 'missing') AS level, {RATE_WITH_INTERVAL}, {_POOLED_RATE}
FROM ({unpivot_sql("profiles", _FACTOR_COLUMNS, "not_working,")}) GROUP BY 1, 2
"""

PROFILES_MISSING_VALUE_REPORT = f"""
WITH classed AS (
    SELECT name,
           CASE WHEN value IS NULL THEN 'null'
                WHEN value = 'missing' OR (name = 'income' AND value = '-1') THEN 'placeholder'
                WHEN name IN ('height', 'income') AND NOT {is_decimal("value")} THEN 'unparsable'
                ELSE 'usable' END AS class
    FROM ({unpivot_sql("member_profiles", PROFILE_FIELDS[1:], value="{0}::VARCHAR")}))
SELECT name AS column_name,
       {format_each("count(*) FILTER (class = '{0}') AS n_{0}", _VALUE_CLASSES)}
FROM (SELECT unnest({list(PROFILE_FIELDS[1:])}) AS name) LEFT JOIN classed USING (name)
GROUP BY name
"""

LABEL_BALANCE = f"""
SELECT not_working, count(*) AS n, count(*) / sum(count(*)) OVER () AS frac
FROM {PROFILES} GROUP BY not_working
"""

ETHNICITY_COUNTS = f"SELECT ethnicity, count(*) AS n FROM {PROFILES} GROUP BY ethnicity"

ETHNICITY_MENTION_FLAGS = (
    f"SELECT profile_id, ethnicity, {_MENTION_FLAGS} FROM {PROFILES}"
)

PROFILES_DESCRIBE = f"WITH profiles AS {PROFILES}" + format_each(
    f" SELECT '{{0}}' AS column_name, {_SUMMARY}"
    f" FROM (SELECT {_FINITE_VALUE} AS value FROM profiles)",
    ("age", "income"),
    " UNION ALL",
)

JOBS_ORDERED_BY_INCOME = f"""
SELECT job, count(value) AS n_incomes, avg(value) AS mean_income,
       row_number() OVER (ORDER BY avg(value) NULLS LAST, job)::INT AS job_rank
FROM (SELECT job, {_FINITE_VALUE.format("income")} AS value FROM {PROFILES}) GROUP BY job
"""

PROFILES_PAIRWISE_CORRELATION = f"""
SELECT x, y, n, if(x = y, NULL, r) AS r FROM ({pairwise_correlation_sql(PROFILES, _NUMERIC_COLUMNS)})
"""

INCOME_HISTOGRAM = histogram_sql(f"SELECT income AS x FROM {PROFILES}", 30)

ESSAY_LENGTH_HISTOGRAM = histogram_sql(
    f"SELECT essay_length::DOUBLE AS x FROM {PROFILES}", 100
)

SCALED_AGE_HISTOGRAM = """
WITH ages AS (
    SELECT age::BIGINT AS x, min(x) OVER () AS low, max(x) OVER () AS high,
           avg(x) OVER () AS mean, stddev_samp(x) OVER () AS sd
    FROM member_profiles WHERE age IS NOT NULL),
binned AS (
    SELECT least(30 * (x - low) // (high - low), 29)::INT AS bin,
           (low + bin * (high - low) / 30 - mean) / sd AS lower_edge
    FROM ages WHERE low < high)
SELECT bin, any_value(lower_edge) AS lower_edge, count(*) AS n FROM binned GROUP BY bin
"""

DRINKS_DRUGS_CROSSTAB = f"""
SELECT drinks AS drinks_drugs,
       {format_each("count(*) FILTER (drugs = '{0}') AS {0}", ("missing", "never", "often", "sometimes"))},
       count(*) FILTER (drugs NOT IN ('missing', 'never', 'often', 'sometimes')) AS other_levels
FROM {PROFILES} GROUP BY drinks
"""

DRINKS_DRUGS_MOSAIC = f"""
WITH cells AS (SELECT drinks, drugs, count(*) AS n FROM {PROFILES} GROUP BY ALL),
drinking AS (
    SELECT drinks, row_number() OVER (ORDER BY list_position(
               ['missing', 'not at all', 'rarely', 'socially', 'very often', 'desperately'], drinks
           ) NULLS LAST, drinks)::INT AS drinks_rank
    FROM cells GROUP BY drinks),
drug_use AS (
    SELECT drugs, row_number() OVER (ORDER BY list_position(
               ['missing', 'never', 'sometimes', 'often'], drugs
           ) NULLS LAST, drugs)::INT AS drugs_rank
    FROM cells GROUP BY drugs),
tiles AS (
    SELECT drinks, drugs, coalesce(n, 0) AS n, drinks_rank, drugs_rank
    FROM drinking JOIN drug_use ON true LEFT JOIN cells USING (drinks, drugs)),
summed AS (
    SELECT *, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY drugs) AS bar,
           sum(n) OVER (ORDER BY drugs_rank) AS rightwards,
           sum(n) OVER (PARTITION BY drugs ORDER BY drinks_rank) AS upwards
    FROM tiles)
SELECT drinks, drugs, n, drinks_rank, drugs_rank,
       (rightwards - bar) / total AS x_min, rightwards / total AS x_max,
       (upwards - n) / bar AS y_min, upwards / bar AS y_max
FROM summed
"""

CATEGORY_ASSOCIATION = f"""
WITH profiles AS {PROFILES},
answers AS ({unpivot_sql("profiles", CATEGORIES, "profile_id,")}),
margins AS (SELECT name, place, value, count(*) AS n FROM answers GROUP BY ALL),
observed AS (
    SELECT p.name AS x, q.name AS y, p.value AS a, q.value AS b, count(*) AS n
    FROM answers p JOIN answers q ON p.profile_id = q.profile_id AND p.place < q.place
    GROUP BY ALL),
expected AS (
    SELECT p.name AS x, q.name AS y, p.value AS a, q.value AS b,
           p.n * q.n / (SELECT count(*) FROM profiles) AS e
    FROM margins p JOIN margins q ON p.place < q.place)
SELECT x, y, count(DISTINCT a) AS x_levels, count(DISTINCT b) AS y_levels,
       sum(pow(coalesce(n, 0) - e, 2) / e) AS chi_square, chi_square / sum(n) AS inertia
FROM expected LEFT JOIN observed USING (x, y, a, b) GROUP BY x, y
"""

PROFILES_SPLIT_AND_FOLDS = f"""
SELECT profile_id, split, dealt AS fold, 'fold' || dealt AS fold_name
FROM (SELECT profile_id, split, CASE WHEN split = 'training' THEN fold END AS dealt FROM {PROFILES})
"""

TRAIN_TEST_COMPARISON = f"""
WITH profiles AS {PROFILES}
SELECT split, name AS column_name, {_SUMMARY}
FROM ({unpivot_sql("profiles", _NUMERIC_COLUMNS, "split,", _FINITE_VALUE)}) GROUP BY split, name
"""

AGE_SCALER_FIT_APPLY = f"""
SELECT profile_id, split,
       (age - avg(known) OVER ()) / nullif(stddev_samp(known) OVER (), 0) AS scaled_age
FROM (SELECT *, CASE WHEN split = 'training' THEN age END AS known FROM {PROFILES})
"""

FOLD_SCALING_PARAMETERS = f"""
WITH training AS (SELECT age, fold AS own FROM {PROFILES} WHERE split = 'training')
SELECT fold::INT AS fold, (SELECT count(*) FROM training) - count(own) AS n_assessment,
       count(own) AS n_analysis, avg(age) AS mean_age, stddev_samp(age) AS sd_age
FROM range(1, 11) AS folds(fold) LEFT JOIN training ON own != fold GROUP BY fold
"""

PROFILES_LEVEL_RANKS = f"""
SELECT *,
       dense_rank() OVER (ORDER BY list_position(['missing', 'not at all', 'rarely', 'socially',
           'very often', 'desperately'], drinks) NULLS LAST, drinks)::INT AS drinks_rank,
       dense_rank() OVER (ORDER BY list_position(['missing', 'never', 'sometimes', 'often'], drugs)
           NULLS LAST, drugs)::INT AS drugs_rank,
       dense_rank() OVER (ORDER BY town != 'missing', town)::INT AS town_rank
FROM (SELECT profile_id, {format_each("coalesce({0}, 'missing') AS {0}", ("drinks", "drugs", "town"))}
      FROM member_profiles)
"""
