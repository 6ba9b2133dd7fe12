"""Customer activity reports. Customer IDs come from the rentals and are not validated against the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from starloom.functions.dates import (
    to_calendar_date,
    date_sequence,
    calendar_months_between,
    period_start,
)
from starloom.functions.sketches import distinct_estimate, distinct_sketch
from starloom.operators.joins import Lookup, enrich
from starloom.operators.skew import HotKeys, repartition_by_input_size
from starloom.operators.timeline import as_of_join
from starloom.plans.dimensions import customer_versions
from starloom.sources.tables import parquet_tables


def dated_rentals(rentals: DataFrame, *columns: str) -> DataFrame:
    """Select ``customer_id``, ``day`` and the given columns, dropping rentals with a null customer or date."""
    valid_rentals = rentals.dropna(subset=["customer_id", "rental_date"])
    return valid_rentals.select(
        "customer_id", to_calendar_date("rental_date").alias("day"), *columns
    )


def activity_summary(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each customer's rental count, active date range, longest gap, distinct film count and top store.

    Rentals are pre-aggregated per customer by day, by film and by store, so even a hot customer contributes
    at most one row per day, film and store to the final aggregation.
    """
    valid_rentals = dated_rentals(rentals, "inventory_id")
    enriched = enrich(valid_rentals, Lookup(inventory, "inventory_id", "left"))
    dims = ["day", "film_id", "store_id"]
    grouping_sets = [
        struct(*(when(lit(name == dim), col(name)).alias(name) for name in dims))
        for dim in dims
    ]
    # Salt hot customers to spread their days, films and stores across tasks. Other customers use one task each.
    salt = when(
        HotKeys(valid_rentals, "customer_id").is_hot("customer_id"), F.hash(*dims)
    ).otherwise(0)
    salted = enriched.select("customer_id", inline(array(grouping_sets))).withColumn(
        "lane", salt
    )
    counts = (
        repartition_by_input_size(salted, "customer_id", "lane")
        .groupBy("customer_id", "lane", *dims)
        .count()
    )

    store_sort_key = when(isnotnull("store_id"), struct(-col("count"), "store_id"))
    customers = counts.groupBy("customer_id").agg(
        F.sum(when(isnotnull("day"), col("count"))).alias("rentals"),
        sort_array(collect_list("day")).alias("days"),
        count("film_id").alias("films"),
        F.min(store_sort_key)["store_id"].alias("top_store_id"),
    )
    gaps = zip_with(
        F.slice("days", 2, size("days")),
        "days",
        lambda next_day, day: datediff(next_day, day),
    )
    return customers.select(
        "customer_id",
        "rentals",
        array_min("days").alias("first_day"),
        array_max("days").alias("last_day"),
        size("days").cast("bigint").alias("active_days"),
        array_max(gaps).alias("longest_gap_days"),
        "films",
        "top_store_id",
    )


def cohort_retention(rentals: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first rental month."""
    by_customer = dated_rentals(rentals).groupBy("customer_id")
    customers = by_customer.agg(
        collect_set(period_start("day", "month")).alias("months")
    )
    activity = customers.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    )
    by_age = activity.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    )
    cohorts = by_age.agg(count("*").alias("active_customers"))
    # Every customer is active in their cohort's first month, so the maximum active count is the cohort size.
    with_size = cohorts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def active_customers(rentals: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute exact ``rentals`` and approximate ``active_customers`` over a trailing window for each rental day.

    Rentals are pre-aggregated by day, so only the daily aggregates are replicated across overlapping windows.
    """
    by_day = dated_rentals(rentals).groupBy("day")
    daily = by_day.agg(
        count("*").alias("rentals"), distinct_sketch("customer_id").alias("sketch")
    )
    exploded = daily.withColumn(
        "sk_date", explode(date_sequence("day", date_add("day", window_days - 1)))
    )
    rolling_totals = exploded.groupBy("sk_date").agg(
        F.sum("rentals").alias("rentals"),
        distinct_estimate("sketch").alias("active_customers"),
        F.max("day").alias("last_rental_day"),
    )
    return rolling_totals.filter(col("last_rental_day") == col("sk_date")).drop(
        "last_rental_day"
    )


def with_customer_as_of(rentals: DataFrame, renters: DataFrame) -> DataFrame:
    """Join each rental to the customer's ``name``, ``email`` and ``record_time`` as of the rental time."""
    versions = customer_versions(renters).toDF(
        "customer_id", "name", "email", "record_time"
    )
    events = rentals.select("rental_id", "rental_date", "customer_id")
    joined = as_of_join(events, versions, "customer_id", "rental_date", "record_time")
    return joined.select(*events.columns, "name", "email", "record_time")


def customer_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each customer's rental history."""
    tables = parquet_tables(spark, source_dir)
    return activity_summary(tables["rentals"], tables["inventory"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of each month's first-time customers who rent again in later months."""
    return cohort_retention(parquet_tables(spark, source_dir)["rentals"])


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the rolling 30-day distinct customer count for each rental day."""
    return active_customers(parquet_tables(spark, source_dir)["rentals"])


def rental_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every rental with the customer's name and email as of the rental time."""
    tables = parquet_tables(spark, source_dir)
    return with_customer_as_of(tables["rentals"], tables["renters"])
