"""Jobs that summarize and reshape car data. NULL, NaN and infinite values are treated as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.cars import exploration
from tablelab.cars.records import NUMERIC_COLUMNS, read_cars, read_designs
from tablelab.cars.study import run_car_study
from tablelab.cars.validation import validate_car_files
from tablelab.frames import aggregate, project
from tablelab.functions.numbers import finite
from tablelab.operators.joins import salted_full_join
from tablelab.operators.ordering import add_row_numbers
from tablelab.operators.quantiles import QUARTILES, exact_quantiles
from tablelab.operators.ranking import top_n_with_heavy_ties
from tablelab.operators.reshape import collect_sorted_chunks, map_columns, nest, unpivot
from tablelab.operators.sampling import DEFAULT_SEED, sample_rows
from tablelab.operators.sketches import approximate_quantiles
from tablelab.operators.summaries import aggregate_columns
from tablelab.sources.archive import read_archive
from tablelab.sources.tables import run_sql, write_sorted
from tablelab.workspace import new_scratch_path


def car_study_run(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all car summaries, chart data and regression results, and return the key metrics."""
    return run_car_study(
        read_cars(spark, tables), output or new_scratch_path(spark, "car-study")
    )


def cars_sql_count(
    spark: SparkSession, tables: str, sql: str = "SELECT count(*) AS n FROM cars"
) -> DataFrame:
    """Register the ``cars`` view and run ``sql`` against it (a row count by default)."""
    return run_sql(spark, sql, {"cars": read_cars(spark, tables)})


def cars_column_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean of each numeric column."""
    return exploration.means(read_cars(spark, tables))


def mpg_sum_by_cylinder(spark: SparkSession, tables: str) -> DataFrame:
    """Sum mpg by cylinder count."""
    cars = map_columns(read_cars(spark, tables), finite, ["cyl"])
    return aggregate_columns(cars, "sum", ["mpg"], by=["cyl"])


def mpg_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact mpg quartiles, one per row."""
    return exploration.quartiles(read_cars(spark, tables))


def mpg_quartiles_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact mpg quartiles as one array per car model."""
    return exact_quantiles(
        read_cars(spark, tables), "mpg", by=["model_name"]
    ).withColumnRenamed("quantiles", "quartiles")


def cars_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quartiles of all numeric columns in a single scan.

    The relative rank error is within 0.001. Counts are exact.
    """
    return approximate_quantiles(read_cars(spark, tables), NUMERIC_COLUMNS, QUARTILES)


def cars_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric columns, using complete rows only."""
    return exploration.correlations(read_cars(spark, tables))


def cars_correlation_triangle(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the lower triangle of the correlation matrix, using pairwise-complete rows."""
    return exploration.correlation_triangle(read_cars(spark, tables))


def mpg_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a histogram of mpg with a bin width of 3."""
    return exploration.mpg_bins(read_cars(spark, tables))


def mpg_weight_raster(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 2D histogram of mpg and weight on a 16x16 grid.

    This replaces a scatter plot, which would require every row.
    """
    return exploration.mpg_weight_grid(read_cars(spark, tables))


def cars_scatter_sample(
    spark: SparkSession, tables: str, size: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample cars for a scatter plot of horsepower against mpg."""
    return sample_rows(
        project(read_cars(spark, tables), ["car_id", "hp", "mpg"]), size, seed
    )


def top_mpg_per_model(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` test records by mpg for each car model, including ties."""
    cars = project(read_cars(spark, tables), ["model_name", "car_id", "mpg"])
    return top_n_with_heavy_ties(cars, ["model_name"], "mpg", n, "mpg_rank")


def cars_unpivot(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the numeric columns into one row per car and measure.

    Values are passed through unchanged, including NULL and NaN.
    """
    return unpivot(
        read_cars(spark, tables), ["car_id"], "measure", "reading", NUMERIC_COLUMNS
    )


def cars_nest_by_cylinder(spark: SparkSession, tables: str) -> DataFrame:
    """Nest horsepower in structs and collect them into sorted arrays per cylinder count.

    Arrays are split into numbered chunks of 100,000 records to keep row size bounded for groups
    of any size.
    """
    engines = map_columns(project(read_cars(spark, tables), ["cyl", "hp"]), finite)
    return collect_sorted_chunks(nest(engines, ["hp"]), ["cyl"])


def cars_sorted_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export all cars with row numbers, sorted by cylinders ascending and mpg descending.

    Missing values sort last. Reading the files in filename order preserves the sort order.
    """
    cars = project(read_cars(spark, tables), ["cyl", "mpg", "car_id"])
    sort_keys = [F.asc_nulls_last("cyl"), F.desc_nulls_last("mpg"), "car_id"]
    numbered = add_row_numbers(
        map_columns(cars, finite, ["cyl", "mpg"]), sort_keys, "ordinal"
    )
    export = project(numbered, ["ordinal", *cars.columns])
    return write_sorted(
        export, output or new_scratch_path(spark, "sorted-cars"), "ordinal"
    )


def cars_designs_full_join(spark: SparkSession, tables: str) -> DataFrame:
    """Full outer join car designs to the test results for the same model and engine.

    Test results are first aggregated by model, cylinder count and horsepower, so each design
    appears exactly once.
    """
    join_keys = ["model_name", "cyl", "hp"]
    cars = map_columns(read_cars(spark, tables), finite, ["cyl", "hp", "mpg"])
    car_stats = aggregate(cars, join_keys, n_cars="count(*)", mean_mpg="avg(mpg)")
    designs = map_columns(read_designs(spark, tables), finite, ["cyl", "hp"])
    return salted_full_join(project(designs, [*join_keys, "design_id"]), car_stats)


def car_files_validation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate each car file, write valid records, quarantine invalid ones, and count both.

    A record is invalid if it does not have exactly 11 fields, or if any field is not numeric,
    empty or "NA".
    """
    archive = read_archive(spark, tables, "car_files")
    return validate_car_files(
        archive, output or new_scratch_path(spark, "validated-cars")
    )
