"""Export the star schema as denormalized text files, and extract a consistent sample of the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, when, xxhash64

from starloom import scratch
from starloom.jobs.star_load import load_from_folder
from starloom.operators.joins import Lookup, enrich, lookup, membership_lookup
from starloom.plans.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_FILM,
    DIM_STAFF,
    DIM_STORE,
    FACT_RENTAL,
)
from starloom.schema import TableSpec, required
from starloom.sources import delimited
from starloom.sources.store import TableStore
from starloom.sources.tables import (
    INVENTORY,
    RENTALS,
    RENTERS,
    Tables,
    parquet_path,
    parquet_tables,
)

WIDE_STAR = TableSpec(
    "wide_star",
    FACT_RENTAL.fields
    + required(
        year="int",
        quarter_name="int",
        customer_name="string",
        staff_name="string",
        address="string",
        city="string",
        state="string",
        country="string",
        title="string",
        rating_code="string",
        language="string",
    ),
    partition_by=("year",),
)

_SAMPLE_BUCKETS = 1_000_000


def flatten_star(store: TableStore) -> DataFrame:
    """Denormalize the loaded fact table by joining in the attributes of its five dimensions.

    String columns are carried through every shuffle after their join, so the longest are joined last.
    """
    fact = store.read(FACT_RENTAL)
    staff_store_lookups = _build_staff_store_lookups(
        fact,
        Lookup(
            store.read(DIM_STAFF).select("sk_staff", col("name").alias("staff_name")),
            "sk_staff",
        ),
        Lookup(store.read(DIM_STORE).drop("name"), "sk_store"),
    )
    denormalized = enrich(
        fact,
        Lookup(
            store.read(DIM_CUSTOMER).select(
                "sk_customer", col("name").alias("customer_name")
            ),
            "sk_customer",
        ),
        Lookup(
            store.read(DIM_FILM).select("sk_film", "title", "rating_code", "language"),
            "sk_film",
        ),
        *staff_store_lookups,
        Lookup(
            store.read(DIM_DATE).select("sk_date", "year", "quarter_name"), "sk_date"
        ),
    )
    return WIDE_STAR.select(denormalized)


def _build_staff_store_lookups(
    fact: DataFrame, staff_lookup: Lookup, store_lookup: Lookup
) -> list[Lookup]:
    """Build lookups that add staff and store attributes while shuffling the fact table at most once.

    Each staff member works at few stores, so one lookup of (staff, store) pairs can replace both tables. Finding the
    pairs requires a fact table scan, which has no benefit when both tables are broadcast.
    """
    if not (staff_lookup.needs_shuffle or store_lookup.needs_shuffle):
        return [staff_lookup, store_lookup]
    join_keys = ["sk_staff", "sk_store"]
    staff_store_pairs = enrich(
        scratch.materialize(fact.select(join_keys).distinct()),
        staff_lookup,
        store_lookup,
    )
    return [Lookup(scratch.materialize(staff_store_pairs), join_keys)]


def star_wide_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Load the star schema, export it to a new directory of flat files partitioned by year, and read them back."""
    warehouse = load_from_folder(spark, source_dir, warehouse_dir)
    export_dir = export_dir or scratch.new_folder(spark, "export")
    delimited.write_table(flatten_star(warehouse), export_dir, WIDE_STAR)
    return delimited.read_table(spark, export_dir, WIDE_STAR)


def is_sampled(key_col: str, fraction: float, seed: int) -> Column:
    """Return whether a key is in the sample. Only the key and seed are hashed, so sampling is consistent across tables."""
    return (
        pmod(xxhash64(lit(seed), key_col), lit(_SAMPLE_BUCKETS))
        < fraction * _SAMPLE_BUCKETS
    )


def extract_customer_sample(
    tables: Tables, output_dir: str, fraction: float, seed: int
) -> Tables:
    """Sample customers and write all their records, rentals and rented inventory items as new tables."""
    extract = parquet_tables(
        tables["renters"].sparkSession, output_dir, (RENTERS, RENTALS, INVENTORY)
    )
    in_sample = is_sampled("customer_id", fraction, seed)
    tables["renters"].filter(in_sample).write.parquet(parquet_path(output_dir, RENTERS))

    customer_lookup = Lookup(
        extract["renters"].select("customer_id").distinct(), "customer_id", "left_semi"
    )
    enrich(tables["rentals"].filter(in_sample), customer_lookup).write.parquet(
        parquet_path(output_dir, RENTALS)
    )

    inventory_ids = extract["rentals"].select("inventory_id").distinct()
    lookup(
        tables["inventory"], inventory_ids, "inventory_id", "left_semi"
    ).write.parquet(parquet_path(output_dir, INVENTORY))
    return extract


def customer_sample_extract(
    spark: SparkSession,
    source_dir: str,
    extract_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Extract a deterministic customer sample, and count each customer's records, rentals and distinct inventory items."""
    extract_dir = extract_dir or scratch.new_folder(spark, "extract")
    extract = extract_customer_sample(
        parquet_tables(spark, source_dir), extract_dir, fraction, seed
    )

    rentals = extract["rentals"].select("rental_id", "customer_id", "inventory_id")
    rentals = enrich(
        rentals,
        membership_lookup(
            extract["inventory"], "inventory_id", "inventory_id", "is_known"
        ),
    )
    inventory_count = count_distinct(when(col("is_known"), col("inventory_id")))
    rental_counts = rentals.groupBy("customer_id").agg(
        count("*").alias("rental_rows"), inventory_count.alias("copies")
    )
    record_counts = (
        extract["renters"].groupBy("customer_id").agg(count("*").alias("record_rows"))
    )
    return record_counts.join(rental_counts, "customer_id", "left").fillna(
        {"rental_rows": 0, "copies": 0}
    )
