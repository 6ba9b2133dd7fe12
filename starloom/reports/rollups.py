"""Rollups and cubes over the rental fact table, with exact distinct counts at every level.

The fact table can be freshly built or read from storage. Rows with a rental count of 0 still contribute to
the distinct customer, film and store counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lit,
    stack,
    try_divide,
    when,
)

from starloom.functions.dates import period_start
from starloom.operators.joins import Lookup, enrich
from starloom.operators.skew import repartition_by_input_size
from starloom.plans.dimensions import build_dim_film, build_dim_store
from starloom.plans.facts import build_fact_rental
from starloom.scratch import materialize
from starloom.sources.tables import parquet_tables

# Date format of the period label at each calendar level.
PERIOD_FORMATS = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "quarter": "yyyy-'Q'Q",
    "year": "yyyy",
    "total": "'all'",
}


def calendar_rollup(fact: DataFrame) -> DataFrame:
    """Aggregate ``rentals``, ``customers`` and ``films`` per ``level`` and ``period``, from day to grand total.

    Each customer or film is counted only on its first active day in a period. This makes distinct counts
    additive across days and avoids expanding the fact table for every level and measure, as ``ROLLUP`` would.
    """
    first_seen_counts = [
        count_if(_is_first_activity_in_period(level)).alias(level)
        for level in PERIOD_FORMATS
    ]
    daily = (
        _build_daily_activity(fact)
        .groupBy("kind", "sk_date")
        .agg(F.sum("rentals").alias("rentals"), *first_seen_counts)
    )
    by_level = daily.unpivot(
        ["kind", "sk_date", "rentals"], list(PERIOD_FORMATS), "level", "members"
    )

    period_labels = [
        when(col("level") == level, date_format("sk_date", pattern))
        for level, pattern in PERIOD_FORMATS.items()
    ]
    return by_level.groupBy("level", coalesce(*period_labels).alias("period")).agg(
        F.sum("rentals").alias("rentals"),
        F.sum(when(col("kind") == "customer", col("members"))).alias("customers"),
        F.sum(when(col("kind") == "film", col("members"))).alias("films"),
    )


def _build_daily_activity(fact: DataFrame) -> DataFrame:
    """Return one row per customer or film per active day, with ``previous_day``. Only customer rows have rentals."""
    stack_expr = stack(
        lit(2), lit("customer"), "sk_customer", "count_rentals", lit("film"), "sk_film"
    )
    members = fact.select("sk_date", stack_expr.alias("kind", "member", "rentals"))
    # Few rows share a member and day, so map-side aggregation would fill memory while barely reducing the shuffle.
    group_cols = ["kind", "member", "sk_date"]
    daily = (
        repartition_by_input_size(members, *group_cols)
        .groupBy(group_cols)
        .agg(F.sum("rentals").alias("rentals"))
    )
    window = Window.partitionBy("kind", "member").orderBy("sk_date")
    return repartition_by_input_size(daily, "kind", "member").withColumn(
        "previous_day", lag("sk_date").over(window)
    )


def _is_first_activity_in_period(level: str) -> Column:
    is_first_activity = isnull("previous_day")
    if level == "total":
        return is_first_activity
    return is_first_activity | (col("previous_day") < period_start("sk_date", level))


def geography_rollup(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Aggregate ``rentals``, ``stores`` and ``customers`` by city, state and country, with a grand total.

    Locations are grouped by name only. ``level`` distinguishes a null location name from a subtotal row.
    """
    hierarchy = ["country", "state", "city"]
    counts = fact.groupBy("sk_store", "sk_customer").agg(
        F.sum("count_rentals").alias("rentals")
    )
    location_lookup = Lookup(
        dim_store.select("sk_store", *hierarchy).distinct(), "sk_store"
    )
    enriched = enrich(
        materialize(counts) if location_lookup.needs_shuffle else counts,
        location_lookup,
    )
    level = lit(["city", "state", "country", "total"])[bit_count(grouping_id())]
    totals = enriched.rollup(*hierarchy).agg(
        level.alias("level"),
        F.sum("rentals").alias("rentals"),
        count_distinct("sk_store").alias("stores"),
        count_distinct("sk_customer").alias("customers"),
    )
    return totals.select("level", *hierarchy, "rentals", "stores", "customers")


def film_cube(fact: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Cube ``rentals``, ``films`` and rental-weighted ``mean_duration`` by rating, language and release year.

    ``rolled_up`` is the grouping ID bitmask: 4 if rating is rolled up, 2 for language and 1 for release year.
    The cube input has one row per film, so the row count equals the distinct film count.
    """
    films = (
        fact.groupBy("sk_film")
        .agg(F.sum("count_rentals").alias("count"))
        .join(dim_film, "sk_film")
    )
    rentals_with_duration = when(isnotnull("film_duration"), col("count"))
    weighted_duration = col("count").cast("double") * col("film_duration")
    cube = films.cube("rating_code", "language", "release_year").agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("rentals"),
        count("*").alias("films"),
        try_divide(F.sum(weighted_duration), F.sum(rentals_with_duration)).alias(
            "mean_duration"
        ),
    )
    return cube.select(
        "rolled_up",
        "rating_code",
        "language",
        "release_year",
        "rentals",
        "films",
        "mean_duration",
    )


def rentals_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up the fact table by day, month, quarter and year, with a grand total."""
    return calendar_rollup(build_fact_rental(parquet_tables(spark, source_dir)))


def rentals_geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up the fact table by store city, state and country, with subtotals."""
    tables = parquet_tables(spark, source_dir)
    return geography_rollup(build_fact_rental(tables), build_dim_store(tables))


def film_attribute_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the fact table over every combination of film rating, language and release year."""
    tables = parquet_tables(spark, source_dir)
    return film_cube(build_fact_rental(tables), build_dim_film(tables))
