"""DuckDB reference queries for the jobs in ``car_reports``."""

from tablelab.plans.common_sql import (
    FINITE_CARS,
    MEASURES,
    csv_fields,
    format_each,
    is_decimal,
    pairwise_correlation_sql,
    unpivot_sql,
)

_COMPLETE_CARS = (
    f"(SELECT * FROM cars WHERE {format_each('isfinite({0})', MEASURES, ' AND ')})"
)

CARS_SQL_COUNT = "SELECT count(*) AS n FROM cars"

CARS_COLUMN_MEANS = (
    f"SELECT {format_each('avg({0}) AS {0}', MEASURES)} FROM {FINITE_CARS}"
)

MPG_SUM_BY_CYLINDER = f"SELECT cyl, sum(mpg) AS mpg FROM {FINITE_CARS} GROUP BY cyl"

MPG_QUARTILES = format_each(
    f"SELECT {{0}}::DOUBLE AS p, quantile_cont(mpg, {{0}}) AS mpg_percentile FROM {FINITE_CARS}",
    ("0.25", "0.5", "0.75"),
    " UNION ALL ",
)

MPG_QUARTILES_BY_MODEL = f"""
SELECT model_name, count(mpg) AS n, quantile_cont(mpg, [0.25, 0.5, 0.75]) AS quartiles
FROM {FINITE_CARS} GROUP BY model_name
"""

CARS_CORRELATION_MATRIX = f"""
SELECT x, y, if(x = y, 1, r) AS r FROM ({pairwise_correlation_sql(_COMPLETE_CARS, MEASURES)})
"""

CARS_CORRELATION_TRIANGLE = f"""
SELECT x, y, n, r FROM ({pairwise_correlation_sql("cars", MEASURES)}) WHERE x_place > y_place
"""

MPG_HISTOGRAM = """
SELECT bin, low + 3 * bin AS lower_edge, count(*) AS n
FROM (SELECT low, least(floor((mpg - low) / 3), greatest(ceil((high - low) / 3), 1) - 1)::INT AS bin
      FROM (SELECT mpg, min(mpg) OVER () AS low, max(mpg) OVER () AS high
            FROM cars WHERE isfinite(mpg)))
GROUP BY bin, low
"""

MPG_WEIGHT_RASTER = """
WITH ranged AS (
    SELECT mpg, min(mpg) OVER () AS mpg_low, (max(mpg) OVER () - mpg_low) / 16 AS mpg_width,
           wt, min(wt) OVER () AS wt_low, (max(wt) OVER () - wt_low) / 16 AS wt_width
    FROM cars WHERE isfinite(mpg) AND isfinite(wt)),
cells AS (
    SELECT if(mpg_width = 0, 0, least(floor((mpg - mpg_low) / mpg_width), 15))::INT AS mpg_bin,
           if(wt_width = 0, 0, least(floor((wt - wt_low) / wt_width), 15))::INT AS wt_bin,
           mpg_low + mpg_bin * mpg_width AS mpg_lower, wt_low + wt_bin * wt_width AS wt_lower
    FROM ranged)
SELECT *, count(*) AS n FROM cells GROUP BY ALL
"""

TOP_MPG_PER_MODEL = """
SELECT model_name, car_id, mpg,
       rank() OVER (PARTITION BY model_name ORDER BY mpg DESC)::INT AS mpg_rank
FROM cars WHERE isfinite(mpg) QUALIFY mpg_rank <= 10
"""

CARS_UNPIVOT = f"""
SELECT car_id, name AS measure, value AS reading FROM ({unpivot_sql("cars", MEASURES, "car_id,")})
"""

CARS_NEST_BY_CYLINDER = f"""
SELECT cyl, piece, list({{'hp': hp}} ORDER BY hp NULLS FIRST) AS data
FROM (SELECT cyl, hp,
             (row_number() OVER (PARTITION BY cyl ORDER BY hp NULLS FIRST) - 1) // 100000 + 1
             AS piece
      FROM {FINITE_CARS})
GROUP BY cyl, piece
"""

CARS_SORTED_EXPORT = f"""
SELECT row_number() OVER (ORDER BY cyl NULLS LAST, mpg DESC NULLS LAST, car_id) AS ordinal,
       cyl, mpg, car_id
FROM {FINITE_CARS}
"""

CARS_DESIGNS_FULL_JOIN = f"""
SELECT model_name, cyl, hp, design_id, n_cars, mean_mpg
FROM (SELECT model_name, cyl, hp, count(*) AS n_cars, avg(mpg) AS mean_mpg
      FROM {FINITE_CARS} GROUP BY ALL)
FULL JOIN (SELECT design_id, model_name, CASE WHEN isfinite(cyl) THEN cyl END AS cyl,
                  CASE WHEN isfinite(hp) THEN hp END AS hp
           FROM car_designs) USING (model_name, cyl, hp)
"""

CAR_FILES_VALIDATION = f"""
WITH checked AS (
    SELECT file_id, len(fields) != 11 AS wrong_width,
           len([f FOR f IN fields IF trim(f, ' ') NOT IN ('', 'NA') AND NOT {is_decimal("f")}]) > 0
           AS bad_number
    FROM ({csv_fields("car_files")}))
SELECT file_id, count(wrong_width) AS n_records,
       count(*) FILTER (wrong_width) AS n_wrong_width,
       count(*) FILTER (NOT wrong_width AND bad_number) AS n_bad_number,
       count(*) FILTER (NOT wrong_width AND NOT bad_number) AS n_good
FROM car_files LEFT JOIN checked USING (file_id) GROUP BY file_id
"""
