"""Maintain the customer dimension with upserts (SCD Type 1), full history (SCD Type 2) or inferred members.

A customer's current record is the one with the latest ``last_update``, with ties broken by greatest name, then
email. Every merge produces the same values regardless of load order or how often a load is replayed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from starloom.jobs.increments import DEFAULT_CUTOFF, merge_partitions
from starloom.operators.aggregates import max_per_key
from starloom.operators.joins import Lookup, enrich
from starloom.operators.merge import make_keyed_merge
from starloom.operators.timeline import build_version_history
from starloom.plans.dimensions import customer_versions
from starloom.plans.versions import CUSTOMER_PRECEDENCE, split_at_cutoff
from starloom.schema import TableSpec, optional
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import parquet_tables

_KEY = "sk_customer"
_MERGE_COUNTER_KEY = "merges:current_customers"
_CUSTOMER_FIELDS = optional(sk_customer="bigint", name="string", email="string")
_RECORD_FIELDS = _CUSTOMER_FIELDS + optional(last_update="timestamp_ntz")

PLACEHOLDER_TEXT = "unknown"

CURRENT_CUSTOMERS = TableSpec(
    "current_customers", _RECORD_FIELDS + optional(change="string", merge_number="int")
)
INFERRED_CUSTOMERS = TableSpec(
    "inferred_customers", _RECORD_FIELDS + optional(status="string")
)
CUSTOMER_RECORDS = TableSpec("customer_records", _RECORD_FIELDS)
CUSTOMER_HISTORY = TableSpec(
    "customer_history",
    optional(
        sk_customer="bigint",
        version="int",
        name="string",
        email="string",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
        is_current="boolean",
    ),
)


def upsert_customers(transaction: Transaction, renters: DataFrame) -> None:
    """Upsert records into the current customers table. An older record never overwrites a newer one."""

    def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        has_changed = ~(
            col("name").eqNullSafe(col("old.name"))
            & col("email").eqNullSafe(col("old.email"))
        )
        change_type = (
            when(isnull("old"), "inserted")
            .when(has_changed, "updated")
            .otherwise("unchanged")
        )
        merged = _get_latest_records(existing, incoming).withColumns(
            {"change": change_type, "merge_number": lit(merge_number)}
        )
        return merged.drop("old")

    merge_number = transaction.mark(_MERGE_COUNTER_KEY, 0) + 1
    incoming = max_per_key(customer_versions(renters), _KEY, CUSTOMER_PRECEDENCE)
    merge_partitions(
        transaction, CURRENT_CUSTOMERS, incoming, make_keyed_merge(_KEY, upsert)
    )
    transaction.set_mark(_MERGE_COUNTER_KEY, merge_number)


def current_customers(store: TableStore) -> DataFrame:
    """Return the stored customers, each with its ``change`` type from the latest merge."""
    in_latest_merge = col("merge_number") == store.mark(_MERGE_COUNTER_KEY, 0)
    change_type = when(in_latest_merge, col("change")).otherwise("unchanged")
    return (
        store.read(CURRENT_CUSTOMERS)
        .withColumn("change", change_type)
        .drop("merge_number")
    )


def infer_customers(
    transaction: Transaction, renters: DataFrame, rentals: DataFrame
) -> None:
    """Merge records, and add a placeholder (inferred member) for each customer with rentals but no record yet.

    ``status`` is ``placeholder`` until the record arrives and ``completed`` afterwards; it is ``regular``
    for a customer who never needed a placeholder.
    """

    def merge_with_status(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        is_placeholder = isnull("last_update")
        was_placeholder = col("old.status") != "regular"
        status = (
            when(is_placeholder, "placeholder")
            .when(was_placeholder, "completed")
            .otherwise("regular")
        )
        return (
            _get_latest_records(existing, incoming)
            .withColumn("status", status)
            .drop("old")
        )

    # A placeholder has a null ``last_update``, so any real record takes precedence over it.
    rental_customers = (
        rentals.select(col("customer_id").alias(_KEY)).dropna().distinct()
    )
    placeholders = rental_customers.withColumns(
        {"name": lit(PLACEHOLDER_TEXT), "email": lit(PLACEHOLDER_TEXT)}
    )
    candidates = customer_versions(renters).unionByName(
        placeholders, allowMissingColumns=True
    )
    incoming = max_per_key(candidates, _KEY, CUSTOMER_PRECEDENCE)
    merge_partitions(
        transaction,
        INFERRED_CUSTOMERS,
        incoming,
        make_keyed_merge(_KEY, merge_with_status),
    )


def _get_latest_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the highest-precedence record for each incoming customer, with the existing row, if any, as ``old``."""
    joined = incoming.join(
        existing.select(_KEY, struct("*").alias("old")), _KEY, "left"
    )
    old_record = struct(*(f"old.{name}" for name in CUSTOMER_PRECEDENCE))
    latest_record = greatest(struct(*CUSTOMER_PRECEDENCE), old_record)
    return joined.withColumn("newest", latest_record).select(_KEY, "newest.*", "old")


def merge_customer_history(transaction: Transaction, renters: DataFrame) -> None:
    """Merge records into the SCD Type 2 history, closing superseded versions and inserting new ones.

    Source records are also retained, because a record that was a no-op on arrival can start a new version once
    a late-arriving record precedes it. History is rebuilt only for the customers in this load.
    """
    incoming = customer_versions(renters)
    prior_records = enrich(
        transaction.read(CUSTOMER_RECORDS),
        Lookup(incoming.select(_KEY).distinct(), _KEY, "left_semi"),
    )
    versions = build_version_history(
        prior_records.unionByName(incoming), _KEY, "last_update", ["name", "email"]
    )
    merge_partitions(
        transaction,
        CUSTOMER_HISTORY,
        versions,
        make_keyed_merge(_KEY, lambda existing, rebuilt: rebuilt),
    )
    transaction.append(CUSTOMER_RECORDS, incoming)


def dim_customer_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load customers as of ``cutoff``, upsert all later records, and return each customer with its change type."""
    store = TableStore(spark, warehouse_dir)
    for renters in split_at_cutoff(
        parquet_tables(spark, source_dir)["renters"], cutoff
    ):
        with store.transaction() as transaction:
            upsert_customers(transaction, renters)
    return current_customers(store)


def dim_customer_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each customer's name and email history with validity periods, loaded in two batches split at ``cutoff``."""
    store = TableStore(spark, warehouse_dir)
    for renters in split_at_cutoff(
        parquet_tables(spark, source_dir)["renters"], cutoff
    ):
        with store.transaction() as transaction:
            merge_customer_history(transaction, renters)
    return store.read(CUSTOMER_HISTORY)


def dim_customer_inferred_members(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load all customers with a record or a rental in two batches split at ``cutoff``, flagging placeholders."""
    tables = parquet_tables(spark, source_dir)
    store = TableStore(spark, warehouse_dir)
    for renters, rentals in zip(
        split_at_cutoff(tables["renters"], cutoff),
        split_at_cutoff(tables["rentals"], cutoff),
    ):
        with store.transaction() as transaction:
            infer_customers(transaction, renters, rentals)
    return store.read(INFERRED_CUSTOMERS).drop("last_update")
