"""Film reports: top films by country, market basket analysis and customer reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    count,
    date_format,
    desc,
    explode,
    lit,
    quarter,
    year,
)

from starloom.functions.dates import period_start
from starloom.functions.sketches import distinct_estimate, distinct_sketch
from starloom.operators.baskets import frequent_pairs
from starloom.operators.joins import Lookup, enrich, flatten_hierarchy, lookup
from starloom.operators.ranking import top_per_group
from starloom.plans.facts import join_inventory
from starloom.schema import TableSpec, required
from starloom.sources.store import TableStore
from starloom.sources.tables import Tables, parquet_tables

FILM_MONTHS = TableSpec(
    "film_month_sketches",
    required(film_id="bigint", month_start="date", rentals="bigint", sketch="binary"),
)


def top_films(tables: Tables, limit: int = 10) -> DataFrame:
    """Return the most rented films per country and quarter, breaking ties by lowest film ID.

    A rental is attributed to the country of the store that owns the inventory item. Country names and film
    titles are joined last, so only the top-ranked rows need the lookup.
    """
    hierarchy = [
        tables[name] for name in ("stores", "addresses", "cities", "countries")
    ]
    stores = flatten_hierarchy(hierarchy, ["address_id", "city_id", "country_id"])
    inventory = enrich(
        tables["inventory"],
        Lookup(tables["films"].select("film_id"), "film_id", "left_semi"),
        Lookup(stores.select("store_id", "country_id"), "store_id"),
    )
    rentals = tables["rentals"].dropna(subset=["rental_id", "rental_date"])
    rentals = enrich(
        rentals.select("inventory_id", "rental_date"),
        Lookup(inventory.drop("store_id"), "inventory_id"),
    )

    group_cols = ["country_id", "year", "quarter"]
    with_quarter = rentals.withColumns(
        {"year": year("rental_date"), "quarter": quarter("rental_date")}
    )
    counts = with_quarter.groupBy(*group_cols, "film_id").agg(
        count("*").alias("rentals")
    )
    top_ranked = top_per_group(
        counts, group_cols, [desc("rentals"), asc("film_id")], limit
    )
    enriched = lookup(top_ranked, tables["countries"], "country_id").join(
        tables["films"], "film_id"
    )
    return enriched.select(
        *group_cols, "position", "country", "film_id", "title", "rentals"
    )


def checkout_pairs(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find film pairs that co-occur in at least two checkouts, keyed by customer, staff member and timestamp."""
    checkout_keys = ["customer_id", "staff_id", "rental_date"]
    films = join_inventory(
        rentals.select(*checkout_keys, "inventory_id").dropna(), inventory, "film_id"
    )
    return frequent_pairs(films, checkout_keys, "film_id").toDF(
        "film_id", "other_film_id", "checkouts", "lift"
    )


def summarize_film_months(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Aggregate ``rentals`` and a mergeable distinct-customer ``sketch`` per film and month."""
    films = join_inventory(
        rentals.select("customer_id", "rental_date", "inventory_id").dropna(),
        inventory,
        "film_id",
    )
    by_month = films.groupBy(
        "film_id", period_start("rental_date", "month").alias("month_start")
    )
    return by_month.agg(
        count("*").alias("rentals"), distinct_sketch("customer_id").alias("sketch")
    )


def customer_reach(film_months: DataFrame) -> DataFrame:
    """Roll up monthly aggregates to ``rentals`` and approximate ``customers`` per film by month, year and ``all``."""
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    by_period = film_months.withColumn("period", explode(periods)).groupBy(
        "film_id", "period"
    )
    return by_period.agg(
        F.sum("rentals").alias("rentals"),
        distinct_estimate("sketch").alias("customers"),
    )


def top_films_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten most rented films per country and quarter."""
    return top_films(parquet_tables(spark, source_dir))


def films_rented_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return film pairs rented in the same checkout, with their co-occurrence count and lift."""
    tables = parquet_tables(spark, source_dir)
    return checkout_pairs(tables["rentals"], tables["inventory"])


def approx_customer_reach(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write monthly customer sketches for each film and use them to estimate distinct customers per period."""
    tables = parquet_tables(spark, source_dir)
    table_store = TableStore(spark, warehouse_dir)
    with table_store.transaction() as transaction:
        transaction.replace(
            FILM_MONTHS, summarize_film_months(tables["rentals"], tables["inventory"])
        )
    return customer_reach(table_store.read(FILM_MONTHS))
