"""Run the car study end to end, from the input table to the output reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tablelab.cars import exploration, regression
from tablelab.sources.files import require_path_absent
from tablelab.sources.tables import register_view, write_tables

_REPORTS = {
    "category_regression": regression.category_summary,
    "numeric_regression": regression.numeric_summary,
    "means": exploration.means,
    "quartiles": exploration.quartiles,
    "correlation_matrix": exploration.correlations,
    "correlation_triangle": exploration.correlation_triangle,
    "histogram": exploration.mpg_bins,
    "raster": exploration.mpg_weight_grid,
}

_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM {cars}) AS n_cars,
       (SELECT mpg FROM {means}) AS mean_mpg,
       (SELECT mpg_percentile FROM {quartiles} WHERE p = 0.5) AS median_mpg,
       (SELECT r FROM {correlation_triangle} WHERE x = 'wt' AND y = 'mpg') AS corr_mpg_wt,
       (SELECT coalesce(max(n), 0) FROM {numeric_regression}) AS n_complete,
       (SELECT max(r2) FROM {numeric_regression}) AS r2_numeric,
       (SELECT max(r2) FROM {category_regression}) AS r2_category
"""


def run_car_study(
    cars: DataFrame, output_dir: str, view_name: str = "cars"
) -> DataFrame:
    """Register ``cars`` as ``view_name``, write all reports, and return their key metrics.

    Each report is written as a Parquet table under ``output_dir``, which must not exist yet. The
    returned row is read from those tables.
    """
    spark = cars.sparkSession
    require_path_absent(spark, output_dir)
    cars_view = register_view(cars, view_name)
    report_builders = {
        name: partial(builder, cars_view) for name, builder in _REPORTS.items()
    }
    return spark.sql(
        _OVERVIEW_SQL,
        cars=cars_view,
        **write_tables(spark, output_dir, report_builders),
    )
