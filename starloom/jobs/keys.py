"""Surrogate key generation: deterministic UUIDs, random UUIDs and gapless sequences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit

from starloom.functions.keys import random_uuid, stable_uuid
from starloom.functions.text import full_name
from starloom.jobs.increments import DEFAULT_CUTOFF
from starloom.operators.ranking import number_rows
from starloom.plans.versions import split_at_cutoff
from starloom.schema import TableSpec, required
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import parquet_tables

CUSTOMER_KEYS = TableSpec(
    "customer_keys",
    required(customer_id="bigint", customer_key="bigint", load_number="int"),
)


def write_with_random_keys(
    store: TableStore, table_name: str, df: DataFrame
) -> DataFrame:
    """Write ``df`` to ``table_name`` with a random ``row_key`` per row and return the stored table.

    The keys are always read back from storage, so every reader sees the same values.
    """
    keyed_df = df.select(random_uuid().alias("row_key"), "*")
    spec = TableSpec.like(table_name, keyed_df)
    with store.transaction() as transaction:
        transaction.replace(spec, keyed_df)
    return store.read(spec)


def assign_surrogate_keys(
    transaction: Transaction, key_map: TableSpec, df: DataFrame
) -> None:
    """Assign sequential keys to new source IDs in ``df``, in ascending order, starting after the current maximum key.

    ``key_map`` has three columns: the source ID, the surrogate key and the number of the load that assigned it.
    The mapping is append-only, so existing keys never change.
    """
    id_col, key_col, load_number_col = key_map.columns
    load_counter_key = f"loads:{key_map.name}"
    existing_keys = transaction.read(key_map)
    load_number = transaction.mark(load_counter_key, 0) + 1
    (max_key,) = existing_keys.agg(coalesce(F.max(key_col), lit(0))).first()
    new_ids = (
        df.select(id_col)
        .dropna()
        .distinct()
        .join(existing_keys, id_col, "left")
        .filter(isnull(key_col))
    )
    new_keys = number_rows(new_ids.select(id_col), [id_col], key_col, start=max_key + 1)
    transaction.append(key_map, new_keys.withColumn(load_number_col, lit(load_number)))
    transaction.set_mark(load_counter_key, load_number)


def stable_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every customer record with name and email UUIDs that are deterministic across runs and systems."""
    records = parquet_tables(spark, source_dir)["renters"].select(
        "customer_id", full_name().alias("name"), "email"
    )
    return records.withColumns(
        {"name_key": stable_uuid("name"), "email_key": stable_uuid("email")}
    )


def random_key(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Every rentals row, stored with a random UUID that tells even identical rows apart."""
    rentals = parquet_tables(spark, source_dir)["rentals"]
    return write_with_random_keys(
        TableStore(spark, warehouse_dir), "keyed_rentals", rentals
    )


def sequential_key(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Assign gapless keys starting at 1 in two loads: customers known before ``cutoff``, then the rest."""
    store = TableStore(spark, warehouse_dir)
    for batch_df in split_at_cutoff(
        parquet_tables(spark, source_dir)["renters"], cutoff
    ):
        with store.transaction() as transaction:
            assign_surrogate_keys(transaction, CUSTOMER_KEYS, batch_df)
    return store.read(CUSTOMER_KEYS)
