"""Audits of source-to-fact discrepancies caused by inner joins and name-based store attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from starloom.functions.dates import to_calendar_date
from starloom.operators.aggregates import union_all
from starloom.operators.joins import Lookup, enrich, lookup, membership_lookup
from starloom.operators.skew import has_small_input
from starloom.plans.dimensions import build_dim_film
from starloom.plans.facts import (
    build_fact_by_inventory_store,
    build_fact_rental,
    count_matches_per_staff,
    count_staff_store_matches,
)
from starloom.plans.star import FACT_RENTAL
from starloom.schema import TableSpec
from starloom.scratch import materialize
from starloom.sources.store import TableStore
from starloom.sources.tables import RENTAL_VALUES, Tables, parquet_tables

UNCHECKED_FACT = TableSpec("fact_rental_unchecked", FACT_RENTAL.fields)


def trace_rentals(tables: Tables, **projection: Column) -> DataFrame:
    """Annotate each rental row with ``times_counted`` in the fact table and, if 0, the first applicable ``reason``.

    Columns passed as ``projection`` replace the original rental columns, which then need not be shuffled.
    """
    inventory = enrich(
        tables["inventory"].select(
            "inventory_id", "film_id", lit(True).alias("has_copy")
        ),
        membership_lookup(build_dim_film(tables), "sk_film", "film_id", "has_film"),
    )
    staff_matches = count_matches_per_staff(tables).withColumnRenamed(
        "sk_staff", "staff_id"
    )
    null_flags = {
        f"lacks_{name}": isnull(name)
        for name in ("rental_date", "customer_id", "rental_id")
    }
    output_cols = list(projection) or RENTAL_VALUES.columns
    required_cols = dict.fromkeys(
        [*output_cols, "inventory_id", "staff_id", *null_flags]
    )
    rentals = (
        tables["rentals"].withColumns(null_flags | projection).select(*required_cols)
    )
    traced = enrich(
        rentals,
        Lookup(
            staff_matches if has_small_input(rentals) else materialize(staff_matches),
            "staff_id",
            "left",
        ),
        Lookup(inventory.drop("film_id"), "inventory_id", "left"),
    )
    reason = (
        when(col("lacks_rental_date"), "no_date")
        .when(isnull("has_copy"), "no_copy")
        .when(isnull("has_film"), "no_film")
        .when(isnull("matches"), "no_staff")
        .when(col("matches") == 0, "no_store")
        .when(col("lacks_customer_id"), "no_customer")
        .when(col("lacks_rental_id"), "no_rental_id")
    )
    times_counted = when(reason.isNull(), col("matches")).otherwise(0)
    return traced.select(
        *output_cols, reason.alias("reason"), times_counted.alias("times_counted")
    )


def reconcile(tables: Tables, stored_fact: DataFrame) -> DataFrame:
    """Reconcile daily counts: ``source_rows - lost_rows + extra_counts`` should equal ``fact_rentals``.

    Only rentals with an ID and a date are included. A mismatch means the stored fact table is stale.
    """
    traced = trace_rentals(
        tables, sk_date=when(isnotnull("rental_id"), to_calendar_date("rental_date"))
    )
    source_totals = (
        traced.dropna(subset="sk_date")
        .groupBy("sk_date")
        .agg(
            count("*").alias("source_rows"),
            count_if(col("times_counted") == 0).alias("lost_rows"),
            F.sum(greatest(col("times_counted") - 1, lit(0))).alias("extra_counts"),
        )
    )
    fact_totals = stored_fact.groupBy("sk_date").agg(
        F.sum("count_rentals").alias("fact_rentals")
    )
    return source_totals.join(fact_totals, "sk_date", "left").fillna(
        {"fact_rentals": 0}
    )


def compare_store_attribution(tables: Tables) -> DataFrame:
    """Compare rentals per store when attributed by manager name (``by_name``) and by inventory (``by_copy``)."""
    rental_count = col("count_rentals")
    zero = lit(0)
    attributed = union_all(
        df.toDF("sk_store", "by_name", "by_copy")
        for df in (
            tables["stores"].select("store_id", zero, zero),
            build_fact_rental(tables).select("sk_store", rental_count, zero),
            build_fact_by_inventory_store(tables).select(
                "sk_store", zero, rental_count
            ),
        )
    )
    totals = attributed.groupBy("sk_store").agg(
        F.sum("by_name").alias("by_name"), F.sum("by_copy").alias("by_copy")
    )
    return totals.withColumns(
        {
            "difference": col("by_name") - col("by_copy"),
            "ratio": try_divide("by_name", "by_copy"),
        }
    )


def rental_loss_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rentals silently excluded from the fact table's counts, each with the first applicable reason."""
    return (
        trace_rentals(parquet_tables(spark, source_dir))
        .dropna(subset="reason")
        .drop("times_counted")
    )


def fact_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fact table and reconcile it with the source by day, separating dropped and overcounted rentals."""
    tables = parquet_tables(spark, source_dir)
    store = TableStore(spark, warehouse_dir)
    with store.transaction() as transaction:
        transaction.replace(UNCHECKED_FACT, build_fact_rental(tables))
    return reconcile(tables, store.read(UNCHECKED_FACT))


def clerk_store_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each staff-to-store attribution with its match count and whether the staff member manages the store."""
    tables = parquet_tables(spark, source_dir)
    matches = lookup(
        count_staff_store_matches(tables), tables["stores"], "sk_store", to="store_id"
    )
    is_manager = col("manager_staff_id") == col("sk_staff")
    return matches.select(
        "sk_staff", "sk_store", "matches", is_manager.alias("is_manager")
    )


def store_attribution_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the difference in rentals per store between name-based and inventory-based attribution."""
    return compare_store_attribution(parquet_tables(spark, source_dir))
