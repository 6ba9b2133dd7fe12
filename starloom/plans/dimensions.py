"""Dimension tables of the rental star schema.

Each ``build_*`` function takes the source tables by name; the matching ``dim_*`` function documents its rules
and runs it on a source directory. Builders do not clean values or validate constraints; the load step does that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull

from starloom.functions.dates import (
    date_key,
    date_parts,
    to_calendar_date,
    date_sequence,
)
from starloom.functions.text import full_name
from starloom.operators.aggregates import max_per_key
from starloom.operators.joins import JoinType, Lookup, enrich, flatten_hierarchy, lookup
from starloom.operators.skew import HotKeys
from starloom.sources.tables import Tables, parquet_tables


def build_person_dimension(
    source_df: DataFrame, source_key: str, dimension_key: str
) -> DataFrame:
    """The different rows of id, full name and email. Versions that differ all stay, so an id can repeat."""
    return source_df.select(
        col(source_key).alias(dimension_key), full_name().alias("name"), "email"
    ).distinct()


def customer_versions(customers_df: DataFrame) -> DataFrame:
    """Return every extracted customer row as ``sk_customer``, ``name``, ``email`` and ``last_update``."""
    customer_key = col("customer_id").alias("sk_customer")
    return customers_df.select(
        customer_key, full_name().alias("name"), "email", "last_update"
    )


def join_address_hierarchy(tables: Tables, how: JoinType) -> DataFrame:
    """Return addresses with their state, city and country. A ``left`` join keeps those with unmatched foreign keys."""
    levels = [tables["addresses"], tables["cities"], tables["countries"]]
    flattened_df = flatten_hierarchy(levels, ["city_id", "country_id"], how)
    return flattened_df.select(
        "address_id", "address", col("district").alias("state"), "city", "country"
    )


def rentals_per_day(rentals_df: DataFrame) -> DataFrame:
    """Count rentals for every ``sk_date`` from the first rental date to the last, filling missing dates with 0."""
    dates_df = rentals_df.select(
        to_calendar_date("rental_date").alias("sk_date")
    ).filter(isnotnull("sk_date"))
    daily_counts_df = dates_df.groupBy("sk_date").agg(count("*").alias("rentals"))
    # Referencing the count here too lets both branches share one scan of the rentals.
    date_range_df = daily_counts_df.filter(col("rentals") > 0).agg(
        F.min("sk_date").alias("first"), F.max("sk_date").alias("last")
    )
    calendar_df = date_range_df.select(
        explode(date_sequence("first", "last")).alias("sk_date")
    )
    return calendar_df.join(daily_counts_df, "sk_date", "left").fillna({"rentals": 0})


def build_dim_customer(tables: Tables) -> DataFrame:
    return build_person_dimension(tables["renters"], "customer_id", "sk_customer")


def build_dim_staff(tables: Tables) -> DataFrame:
    return build_person_dimension(tables["staff"], "staff_id", "sk_staff")


def build_dim_date(tables: Tables) -> DataFrame:
    dates_df = (
        tables["rentals"]
        .select(to_calendar_date("rental_date").alias("sk_date"))
        .distinct()
    )
    return dates_df.withColumns(date_parts("sk_date"))


def build_dim_store(tables: Tables) -> DataFrame:
    managers_df = tables["staff"].select("staff_id", full_name().alias("name"))
    stores_df = enrich(
        tables["stores"],
        Lookup(join_address_hierarchy(tables, "inner"), "address_id"),
        Lookup(managers_df, "manager_staff_id", to="staff_id"),
    )
    return stores_df.select(
        col("store_id").alias("sk_store"), "name", "address", "city", "state", "country"
    )


def build_dim_film(tables: Tables) -> DataFrame:
    return enrich(tables["films"], Lookup(tables["languages"], "language_id")).select(
        col("film_id").alias("sk_film"),
        col("rating").alias("rating_code"),
        col("length").alias("film_duration"),
        "rental_duration",
        col("name").alias("language"),
        "release_year",
        "title",
    )


def build_calendar(tables: Tables) -> DataFrame:
    columns = {
        "date_key": date_key("sk_date"),
        **date_parts("sk_date"),
        "has_rentals": col("rentals") > 0,
    }
    return rentals_per_day(tables["rentals"]).withColumns(columns).drop("rentals")


def build_customer_geography(tables: Tables) -> DataFrame:
    latest_df = max_per_key(
        tables["renters"], "customer_id", ["last_update", "address_id"]
    )
    customer_addresses_df = latest_df.select(
        col("customer_id").alias("sk_customer"), "address_id"
    )
    return lookup(
        customer_addresses_df,
        join_address_hierarchy(tables, "left"),
        "address_id",
        "left",
        hot=HotKeys(tables["renters"], "address_id"),
    )


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The different rows of customer id, full name and email."""
    return build_dim_customer(parquet_tables(spark, source_dir))


def dim_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """The different rows of staff id, full name and email."""
    return build_dim_staff(parquet_tables(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct rental dates with their date parts. Null rental dates produce a single all-null row."""
    return build_dim_date(parquet_tables(spark, source_dir))


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stores with their location and manager's name, one row per ``staff`` record of that manager.

    Stores with no matching manager, address, city or country are dropped.
    """
    return build_dim_store(parquet_tables(spark, source_dir))


def dim_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return films with their language name. Films with no matching language are dropped."""
    return build_dim_film(parquet_tables(spark, source_dir))


def dim_date_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every date from the first rental to the last, with an integer key and a ``has_rentals`` flag."""
    return build_calendar(parquet_tables(spark, source_dir))


def dim_customer_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's latest address with its state, city and country. Unmatched levels are null."""
    return build_customer_geography(parquet_tables(spark, source_dir))
