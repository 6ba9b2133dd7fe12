"""The rental fact table at customer, day, store, film and staff grain, in three store attribution variants.

``fact_rental`` attributes a rental to every store whose manager has the staff member's name. This drops rentals
with no matching manager and overcounts those with several matches; :mod:`starloom.quality.audits` measures the
impact. The other two variants take the store from the rented inventory item.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from starloom.concurrency import run_concurrently
from starloom.functions.dates import date_key, to_calendar_date
from starloom.functions.text import full_name
from starloom.operators.aggregates import count_by_grain
from starloom.operators.joins import Lookup, enrich, lookup, membership_lookup
from starloom.operators.skew import HotKeys, has_small_input, is_broadcastable
from starloom.plans.dimensions import build_dim_film, build_dim_staff, build_dim_store
from starloom.scratch import materialize
from starloom.sources.tables import Tables, parquet_tables

GRAIN = ["sk_customer", "sk_date", "sk_store", "sk_film", "sk_staff"]
UNKNOWN_MEMBER = -1


def join_inventory(
    rentals: DataFrame, inventory: DataFrame, required_col: str, *extra_cols: str
) -> DataFrame:
    """Join inventory columns to rentals, dropping rows with no inventory match or a null ``required_col``."""
    inventory_lookup = inventory.select(
        "inventory_id", required_col, *extra_cols
    ).dropna(subset=required_col)
    return enrich(rentals, Lookup(inventory_lookup, "inventory_id"))


def count_staff_store_matches(
    tables: Tables,
    dim_staff: DataFrame | None = None,
    dim_store: DataFrame | None = None,
) -> DataFrame:
    """Count ``matches`` per ``sk_staff`` and ``sk_store``: how many times each rental counts for the store.

    This is the row count of a null-safe join of the staff and store dimensions on name. Both sides are
    pre-aggregated and their counts multiplied, so duplicate rows do not fan out in the join.
    """
    dim_staff = build_dim_staff(tables) if dim_staff is None else dim_staff
    dim_store = build_dim_store(tables) if dim_store is None else dim_store
    staff_counts = dim_staff.groupBy("sk_staff", "name").agg(
        F.count("*").alias("clerk_rows")
    )
    store_counts = dim_store.groupBy("sk_store", "name").agg(
        F.count("*").alias("store_rows")
    )
    hot_keys = HotKeys(tables["staff"].select(full_name().alias("name")), "name")
    pairs = lookup(
        staff_counts, store_counts, "name", null_safe=True, hot=hot_keys
    ).groupBy("sk_staff", "sk_store")
    return pairs.agg(F.sum(col("clerk_rows") * col("store_rows")).alias("matches"))


def count_matches_per_staff(tables: Tables) -> DataFrame:
    """Return :func:`count_staff_store_matches` totals per ``sk_staff``, including 0, without building the pairs."""
    store_counts = (
        build_dim_store(tables).groupBy("name").agg(F.count("*").alias("store_rows"))
    )
    hot_keys = HotKeys(tables["staff"].select(full_name().alias("name")), "name")
    joined = lookup(
        build_dim_staff(tables),
        store_counts,
        "name",
        "left",
        null_safe=True,
        hot=hot_keys,
    )
    return joined.groupBy("sk_staff").agg(
        coalesce(F.sum("store_rows"), lit(0)).alias("matches")
    )


def map_inventory_to_films(
    tables: Tables, dim_film: DataFrame | None = None
) -> DataFrame:
    """Map ``inventory_id`` to ``sk_film`` for inventory items whose film is in the film dimension."""
    inventory = tables["inventory"].select(
        "inventory_id", col("film_id").alias("sk_film")
    )
    dim_film = build_dim_film(tables) if dim_film is None else dim_film
    return enrich(inventory, Lookup(dim_film.select("sk_film"), "sk_film", "left_semi"))


@dataclass(frozen=True)
class RentalCounter:
    """Aggregates any set of rentals into fact rows using narrow inventory-to-film and staff-to-store lookups."""

    copies: DataFrame
    credits: DataFrame

    @classmethod
    def of(
        cls,
        tables: Tables,
        dim_staff: DataFrame | None = None,
        dim_store: DataFrame | None = None,
        dim_film: DataFrame | None = None,
    ) -> RentalCounter:
        """Create a counter from the sources, optionally reusing their dimensions (invalid rows included)."""
        return cls(
            map_inventory_to_films(tables, dim_film),
            count_staff_store_matches(tables, dim_staff, dim_store),
        )

    def materialized(self) -> RentalCounter:
        """Return a counter with both lookup tables materialized, for reuse across batches."""
        return RentalCounter(
            *run_concurrently(
                self.copies.sparkSession, materialize, [self.copies, self.credits]
            )
        )

    def count(self, rentals: DataFrame, weight: Column | None = None) -> DataFrame:
        """Aggregate rentals into fact rows by summing ``weight`` (default: 1, or 0 if ``rental_id`` is null).

        Rentals are aggregated per staff member first, so only the aggregates fan out to the matching stores.
        """
        weight = isnotnull("rental_id").cast("int") if weight is None else weight
        keyed = _select_fact_keys(rentals, weight.alias("weight"))
        hot_keys = HotKeys(keyed, "inventory_id", "sk_staff")
        store_lookup = Lookup(self.credits, "sk_staff").measured_for(keyed)
        if is_broadcastable(store_lookup.table):
            # A broadcast semi join needs no shuffle, so drop rentals with no matching store before the first one.
            keyed = keyed.join(store_lookup.table, "sk_staff", "left_semi")
        with_film = lookup(keyed, self.copies, "inventory_id", hot=hot_keys)
        by_staff = with_film.groupBy("sk_customer", "sk_date", "sk_film", "sk_staff")
        with_store = store_lookup.apply(
            by_staff.agg(F.sum("weight").alias("weight")), hot_keys
        )
        return with_store.select(
            *GRAIN, (col("weight") * col("matches")).cast("int").alias("count_rentals")
        )


def _select_fact_keys(rentals: DataFrame, measure: Column) -> DataFrame:
    """Select keys and ``measure`` for rentals with a customer and a date, using the fact table's column names."""
    return rentals.filter(isnotnull("customer_id") & isnotnull("rental_date")).select(
        col("customer_id").alias("sk_customer"),
        to_calendar_date("rental_date").alias("sk_date"),
        col("staff_id").alias("sk_staff"),
        "inventory_id",
        measure,
    )


def build_fact_rental(tables: Tables, **dimensions: DataFrame) -> DataFrame:
    counter = RentalCounter.of(tables, **dimensions)
    rentals = tables["rentals"]
    if not has_small_input(rentals):
        # Materialize the store lookup so Spark sees its true size, far below that of its staff and address inputs.
        counter = replace(counter, credits=materialize(counter.credits))
    return counter.count(rentals)


def build_fact_by_inventory_store(tables: Tables) -> DataFrame:
    inventory = enrich(
        tables["inventory"],
        Lookup(tables["films"].select("film_id"), "film_id", "left_semi"),
        Lookup(tables["stores"].select("store_id"), "store_id", "left_semi"),
    )
    rentals = enrich(
        _select_fact_keys(tables["rentals"], col("rental_id")),
        Lookup(
            tables["staff"].select("staff_id").distinct(),
            "sk_staff",
            "left_semi",
            to="staff_id",
        ),
        Lookup(
            inventory.withColumnsRenamed(
                {"film_id": "sk_film", "store_id": "sk_store"}
            ),
            "inventory_id",
        ),
    )
    return count_by_grain(rentals, GRAIN, "rental_id", "count_rentals")


def build_fact_unknown_members(tables: Tables) -> DataFrame:
    def key_or_unknown(key: str, is_known: str) -> Column:
        return when(col(is_known), col(key)).otherwise(UNKNOWN_MEMBER)

    inventory = enrich(
        tables["inventory"],
        membership_lookup(tables["films"], "film_id", "film_id", "known_film"),
        membership_lookup(tables["stores"], "store_id", "store_id", "known_store"),
    )
    rentals = enrich(
        tables["rentals"].select(
            "rental_date", "inventory_id", "staff_id", "customer_id"
        ),
        membership_lookup(
            tables["renters"], "customer_id", "customer_id", "known_customer"
        ),
        membership_lookup(tables["staff"], "staff_id", "staff_id", "known_staff"),
        Lookup(inventory, "inventory_id", "left"),
    )
    by_keys = rentals.groupBy(
        key_or_unknown("customer_id", "known_customer").alias("sk_customer"),
        coalesce(date_key("rental_date"), lit(UNKNOWN_MEMBER)).alias("date_key"),
        key_or_unknown("store_id", "known_store").alias("sk_store"),
        key_or_unknown("film_id", "known_film").alias("sk_film"),
        key_or_unknown("staff_id", "known_staff").alias("sk_staff"),
    )
    return by_keys.agg(F.count("*").cast("int").alias("count_rentals"))


def fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rentals per customer, day, store, film and staff member, matching stores by manager name.

    Duplicate rows and multiple versions of a rental are all counted. Rentals without a date, customer, known film
    or store are excluded, and a group whose rental IDs are all null counts 0. Customer keys are not validated.
    """
    return build_fact_rental(parquet_tables(spark, source_dir))


def fact_rental_by_copy_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table with each rental attributed once, to the store that owns the inventory item.

    The staff member, inventory item, film and store must exist; the staff member need not manage a store.
    """
    return build_fact_by_inventory_store(parquet_tables(spark, source_dir))


def fact_rental_unknown_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count every rental row exactly once, mapping null or unmatched keys to the unknown member (-1)."""
    return build_fact_unknown_members(parquet_tables(spark, source_dir))
