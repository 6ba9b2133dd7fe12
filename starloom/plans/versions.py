"""Point-in-time and current views of source extracts with multiple versions per rental, customer or staff member."""

from __future__ import annotations

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.dates import timestamp_literal
from starloom.functions.text import full_name
from starloom.operators.aggregates import max_per_key
from starloom.scratch import materialize
from starloom.sources.tables import Tables

# Deduplication keeps the version that sorts highest on these columns (strings by code point, nulls lowest).
RENTAL_PRECEDENCE = [
    "last_update",
    "rental_date",
    "inventory_id",
    "staff_id",
    "customer_id",
]
CUSTOMER_PRECEDENCE = ["last_update", "name", "email"]
STAFF_PRECEDENCE = ["last_update", "first_name", "last_name", "email"]


def split_at_cutoff(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``last_update`` into those before ``cutoff`` and those at or after it."""
    is_before_cutoff = col("last_update") < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def as_of(tables: Tables, cutoff: date, *table_names: str) -> Tables:
    """Return the sources with the named tables filtered to their state as of ``cutoff``."""
    return ChainMap(
        {name: split_at_cutoff(tables[name], cutoff)[0] for name in table_names}, tables
    )


def with_current_staff(tables: Tables) -> Tables:
    """Return the sources with ``staff`` deduplicated to the latest version of each staff member."""
    return ChainMap(
        {"staff": max_per_key(tables["staff"], "staff_id", STAFF_PRECEDENCE)}, tables
    )


def with_current_versions(tables: Tables) -> Tables:
    """Return the sources deduplicated to the latest version of each rental, customer and staff member.

    Rentals with a null ID cannot be deduplicated and are dropped. The rest are deduplicated eagerly and
    materialized in scratch storage, because a load reads them several times.
    """
    with_name = tables["renters"].withColumn("name", full_name())
    customers = max_per_key(
        with_name,
        "customer_id",
        [*CUSTOMER_PRECEDENCE, "first_name", "last_name", "address_id"],
    )
    rentals = max_per_key(
        tables["rentals"].dropna(subset="rental_id"), "rental_id", RENTAL_PRECEDENCE
    )
    return ChainMap(
        {"renters": customers.drop("name"), "rentals": materialize(rentals)},
        with_current_staff(tables),
    )
