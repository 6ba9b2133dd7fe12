"""Append external batches to stored tables and quarantine invalid rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from starloom.jobs.increments import DEFAULT_CUTOFF
from starloom.jobs.star_load import quarantine_of
from starloom.operators.aggregates import max_per_key
from starloom.operators.conform import RAW_ROW, conform
from starloom.operators.constraints import (
    PROBLEMS,
    classify_for_append,
    has_constraints,
    is_valid,
    validate_rows,
)
from starloom.plans.dimensions import customer_versions, build_person_dimension
from starloom.plans.versions import CUSTOMER_PRECEDENCE, split_at_cutoff
from starloom.schema import TableSpec, optional
from starloom.scratch import materialize
from starloom.sources.delimited import RAW_LINE, read_lines
from starloom.sources.store import TableStore
from starloom.sources.tables import parquet_tables
from starloom.sources.warehouse import Warehouse

KEYED_CUSTOMERS = TableSpec(
    "keyed_customers",
    optional(sk_customer="bigint", name="string", email="string"),
    primary_key="sk_customer",
)


def conversion_quarantine_spec(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for rows that fail type conversion in :func:`append_by_position`."""
    return TableSpec(
        f"{spec.name}_unconverted", optional(**{RAW_ROW: "string", PROBLEMS: "string"})
    )


def parse_quarantine_spec(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for lines that :func:`ingest_delimited` cannot parse."""
    return TableSpec(
        f"{spec.name}_bad_lines", optional(**{RAW_LINE: "string"}, source_file="string")
    )


def append_by_position(store: TableStore, spec: TableSpec, batch: DataFrame) -> None:
    """Append a batch to a table, matching columns by position and creating the table if needed.

    A batch with the wrong column count is rejected. Rows that fail type conversion go to the conversion quarantine.
    Rows that violate a constraint, taking existing rows into account, go to the quarantine table used by loads. If the
    store is a warehouse, the new rows become visible in the catalog.
    """
    converted = conform(batch, spec)
    with store.transaction() as transaction:
        if has_constraints(spec):
            converted = materialize(converted)
            parent_tables = {
                fk.parent: transaction.read(store.spec_of(fk.parent))
                for fk in spec.foreign_keys
            }
            validated = validate_rows(
                spec.select(converted.filter(is_valid())),
                spec,
                parent_tables,
                transaction.read(spec),
            )
            transaction.route(validated, is_valid(), spec, quarantine_of(spec))
            transaction.append(
                conversion_quarantine_spec(spec), converted.filter(~is_valid())
            )
        else:
            transaction.route(
                converted, is_valid(), spec, conversion_quarantine_spec(spec)
            )
    if isinstance(store, Warehouse):
        store.create([spec])


def ingest_delimited(store: TableStore, spec: TableSpec, input_path: str) -> None:
    """Append CSV files to a typed table, parsing each line once.

    Malformed lines are quarantined verbatim, along with their source file path.
    """
    is_parsed = isnull(RAW_LINE)
    lines = read_lines(store.spark, input_path, spec)
    lines = lines.withColumn(
        "source_file", when(~is_parsed, col("_metadata.file_path"))
    )
    with store.transaction() as transaction:
        transaction.route(lines, is_parsed, spec, parse_quarantine_spec(spec))


def append_new_keys(store: TableStore, spec: TableSpec, batch: DataFrame) -> DataFrame:
    """Append rows whose primary key is new and not duplicated in the batch, and return every row's ``verdict``."""
    with store.transaction() as transaction:
        classified = materialize(
            classify_for_append(batch, transaction.read(spec), spec.primary_key)
        )
        transaction.append(spec, classified.filter(col("verdict") == "appended"))
    return classified


def check_append_keys(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the customers known before ``cutoff``, try to append all later records, and return each one's ``verdict``."""
    store = TableStore(spark, warehouse_dir)
    initial_batch, incremental_batch = split_at_cutoff(
        parquet_tables(spark, source_dir)["renters"], cutoff
    )
    initial_customers = max_per_key(
        customer_versions(initial_batch), "sk_customer", CUSTOMER_PRECEDENCE
    )
    with store.transaction() as transaction:
        transaction.replace(KEYED_CUSTOMERS, initial_customers)
    return append_new_keys(
        store,
        KEYED_CUSTOMERS,
        build_person_dimension(incremental_batch, "customer_id", "sk_customer"),
    )
