"""Maintain a fact table that counts only the latest version of each rental."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from starloom.functions.dates import month_partition_columns
from starloom.jobs.increments import (
    DEFAULT_CUTOFF,
    partition_by_month,
    merge_partitions,
)
from starloom.operators.merge import make_additive_merge
from starloom.plans.facts import RentalCounter
from starloom.plans.star import FACT_RENTAL
from starloom.plans.versions import RENTAL_PRECEDENCE, split_at_cutoff
from starloom.schema import TableSpec, required
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import RENTALS, parquet_tables

CORRECTED_FACT = partition_by_month(FACT_RENTAL, "fact_rental_corrected")
# Records every counted version with ``sign`` 1 and every reversal with ``sign`` -1.
RENTAL_LEDGER = TableSpec("rental_ledger", RENTALS.fields + required(sign="int"))


def apply_corrections(
    transaction: Transaction, counter: RentalCounter, rentals: DataFrame
) -> None:
    """Count new and corrected rentals, and reverse the counts of their previous versions.

    Duplicate or stale versions have no effect, and a fact row whose count drops to 0 is deleted. Rows
    without a ``rental_id`` cannot be corrected and are ignored. ``counter`` must attribute old rentals the
    same way it did when they were first counted.
    """

    def merge_counts(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        return make_additive_merge("count_rentals")(existing, deltas).filter(
            col("count_rentals") != 0
        )

    entries = transaction.append(
        RENTAL_LEDGER, _build_ledger_entries(transaction.read(RENTAL_LEDGER), rentals)
    )
    deltas = counter.count(entries, col("sign")).filter(col("count_rentals") != 0)
    merge_partitions(
        transaction,
        CORRECTED_FACT,
        deltas.withColumns(month_partition_columns("sk_date")),
        merge_counts,
    )


def _build_ledger_entries(ledger: DataFrame, rentals: DataFrame) -> DataFrame:
    """For each rental with a version newer than any in the ledger, return that version and a reversal of the previous one."""
    rentals = rentals.dropna(subset="rental_id")
    # Ids increase over time, so a range filter lets the scan skip all but the ledger's recent files.
    in_range = col("rental_id").between(
        *rentals.agg(F.min("rental_id"), F.max("rental_id")).first()
    )
    existing_entries = ledger.filter(in_range).join(
        rentals.select("rental_id").distinct(), "rental_id", "left_semi"
    )

    version = struct(*RENTAL_PRECEDENCE)
    by_rental = rentals.unionByName(existing_entries, allowMissingColumns=True).groupBy(
        "rental_id"
    )
    latest = by_rental.agg(
        F.max(version).alias("new"),
        F.max(when(isnotnull("sign"), version)).alias("old"),
    )
    changed = latest.filter(~col("new").eqNullSafe(col("old")))
    signed_entries = array(
        col("new").withField("sign", lit(1)), col("old").withField("sign", lit(-1))
    )
    return changed.select("rental_id", inline(signed_entries)).dropna(subset="sign")


def fact_correction_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the fact table as of ``cutoff``, then apply corrections so it reflects the latest version of each rental."""
    tables = parquet_tables(spark, source_dir)
    store = TableStore(spark, warehouse_dir)
    counter = RentalCounter.of(tables).materialized()
    for rentals in split_at_cutoff(tables["rentals"], cutoff):
        with store.transaction() as transaction:
            apply_corrections(transaction, counter, rentals)
    return store.read(CORRECTED_FACT).select(FACT_RENTAL.columns)
