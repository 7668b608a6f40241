"""DuckDB reference queries for the single-predictor jobs in ``car_models``."""

MPG_FORECAST_OVERLAY = """
WITH line AS (
    SELECT regr_intercept(mpg, hp) AS intercept,
           CASE WHEN min(hp) < max(hp) THEN regr_slope(mpg, hp) END AS slope
    FROM cars WHERE isfinite(mpg) AND isfinite(hp)),
forecasts AS (
    SELECT hp, intercept + slope * hp AS mpg
    FROM (SELECT unnest(range(260, 351, 10))::DOUBLE AS hp, * FROM line))
SELECT hp, mpg FROM forecasts FULL JOIN (SELECT hp, mpg FROM cars) USING (hp, mpg)
"""

MPG_REGRESSION_BY_MODEL = """
SELECT model_name, n, if(abs(a) < 1e-9, 0, a) AS intercept, if(abs(b) < 1e-9, 0, b) AS slope,
       if(r * r < 1e-9, 0, r * r) AS r2
FROM (SELECT model_name, count(*) AS n,
             CASE WHEN min(hp) < max(hp) THEN regr_intercept(mpg, hp) END AS a,
             CASE WHEN min(hp) < max(hp) THEN regr_slope(mpg, hp) END AS b,
             CASE WHEN min(hp) < max(hp) AND min(mpg) < max(mpg) THEN corr(mpg, hp) END AS r
      FROM cars WHERE isfinite(mpg) AND isfinite(hp) GROUP BY model_name)
"""
