"""Store performance reports: monthly snapshots, staff rankings and inventory turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from starloom.functions.dates import calendar_months_between, period_start
from starloom.operators.joins import lookup
from starloom.operators.ranking import rank_by_count
from starloom.operators.skew import HotKeys
from starloom.plans.facts import build_fact_rental, join_inventory
from starloom.schema import TableSpec
from starloom.sources.store import TableStore
from starloom.sources.tables import Tables, parquet_tables


def monthly_snapshot(fact: DataFrame) -> DataFrame:
    """Compute monthly rentals per store, with running totals and year-over-year growth.

    Gaps between a store's first and last month are filled with zero rentals.
    """
    window = Window.partitionBy("sk_store").orderBy("month_start")
    by_month = fact.groupBy(
        "sk_store", period_start("sk_date", "month").alias("month_start")
    )
    monthly_totals = by_month.agg(F.sum("count_rentals").alias("rentals"))

    gap_months = coalesce(
        calendar_months_between("month_start", "next_start") - 1, lit(0)
    )
    with_next_start = monthly_totals.withColumn(
        "next_start", lead("month_start").over(window)
    )
    gap_filled = with_next_start.withColumn(
        "offset", explode(sequence(lit(0), gap_months))
    ).select(
        "sk_store",
        add_months("month_start", "offset").alias("month_start"),
        when(col("offset") == 0, col("rentals")).otherwise(0).alias("rentals"),
    )
    metrics = gap_filled.withColumns(
        {
            "running_rentals": F.sum("rentals").over(window),
            "year_ago_rentals": lag("rentals", 12).over(window),
        }
    )
    return metrics.withColumn(
        "growth",
        try_divide(col("rentals") - col("year_ago_rentals"), "year_ago_rentals"),
    )


def rank_staff(tables: Tables) -> DataFrame:
    """Rank staff by rentals of each store's inventory, returning their ``rentals``, ``share`` and ``position``."""
    rentals = (
        tables["rentals"]
        .dropna(subset=["rental_id", "staff_id"])
        .select("inventory_id", "staff_id")
    )
    by_staff = join_inventory(rentals, tables["inventory"], "store_id").groupBy(
        "store_id", "staff_id"
    )
    counts = by_staff.agg(count("*").alias("rentals"))
    enriched = lookup(
        counts,
        tables["stores"],
        "store_id",
        hot=HotKeys(tables["inventory"], "store_id"),
    )
    is_manager = col("staff_id").eqNullSafe(col("manager_staff_id")).alias("is_manager")
    ranked = rank_by_count(
        enriched.select(*counts.columns, is_manager), "store_id", "rentals"
    )
    return ranked.select(*counts.columns, "share", "position", "is_manager")


def turnover(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Compute total copies, never-rented copies, rental counts and latest rental time per store and film."""
    usage = rentals.groupBy("inventory_id").agg(
        count("*").alias("times"), F.max("rental_date").alias("latest")
    )
    copies = (
        inventory.dropna(subset=["store_id", "film_id"])
        .join(usage, "inventory_id", "left")
        .fillna({"times": 0})
    )
    return copies.groupBy("store_id", "film_id").agg(
        count("*").alias("copies"),
        count_if(col("times") == 0).alias("idle_copies"),
        F.sum("times").alias("rentals"),
        (F.sum("times") / count("*")).alias("rentals_per_copy"),
        F.max("latest").alias("last_rented"),
    )


def store_month_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the monthly snapshot for every store in the fact table."""
    table_store = TableStore(spark, warehouse_dir)
    snapshot = monthly_snapshot(build_fact_rental(parquet_tables(spark, source_dir)))
    spec = TableSpec.like("store_month_snapshot", snapshot)
    with table_store.transaction() as transaction:
        transaction.replace(spec, snapshot)
    return table_store.read(spec)


def clerk_store_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all staff, including managers, by rentals of each store's inventory. Ties share a rank."""
    return rank_staff(parquet_tables(spark, source_dir))


def inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute inventory turnover per store and film."""
    tables = parquet_tables(spark, source_dir)
    return turnover(tables["inventory"], tables["rentals"])
