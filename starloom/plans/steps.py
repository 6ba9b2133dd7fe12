"""User-defined, table-level transformation steps.

A step is any function that takes positional DataFrames and keyword parameters, and returns a DataFrame.
Chain steps with ``DataFrame.transform``: inputs are not mutated, exceptions propagate to the caller, and the
chain is optimized as a single plan. The two steps here are ready to use and also serve as examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starloom.functions.dates import period_start
from starloom.operators.joins import lookup
from starloom.plans.facts import join_inventory
from starloom.sources.tables import parquet_tables


def rentals_per_film(
    rentals: DataFrame, inventory: DataFrame, *, period: str
) -> DataFrame:
    """Count rentals with a non-null date and ID per film and period (day, week, month, quarter or year)."""
    dated = rentals.dropna(subset="rental_date")
    dated = dated.select(
        "inventory_id",
        "rental_id",
        period_start("rental_date", period).alias("period_start"),
    )
    with_film = join_inventory(dated, inventory, "film_id")
    return with_film.groupBy("film_id", "period_start").agg(
        count("rental_id").alias("count_rentals")
    )


def with_film_attribute(
    rows: DataFrame, films: DataFrame, *, attribute: str
) -> DataFrame:
    """Join the ``attribute`` column from ``films``, dropping rows with no matching film."""
    return lookup(rows, films.select("film_id", attribute), "film_id")


def table_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chain two steps to count monthly rentals per film and add the film title."""
    tables = parquet_tables(spark, source_dir)
    return (
        tables["rentals"]
        .transform(rentals_per_film, tables["inventory"], period="month")
        .transform(with_film_attribute, tables["films"], attribute="title")
        .select("film_id", "period_start", "title", "count_rentals")
    )
