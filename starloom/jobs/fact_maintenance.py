"""Incremental maintenance of the stored rental fact table: new rentals, backfills and restatements."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starloom.functions.dates import timestamp_literal, month_partition_columns
from starloom.jobs.increments import (
    DEFAULT_CUTOFF,
    partition_by_month,
    merge_partitions,
)
from starloom.operators.joins import Lookup, enrich
from starloom.operators.merge import make_keyed_merge, diff_by_key
from starloom.plans.facts import (
    GRAIN,
    RentalCounter,
    map_inventory_to_films,
    count_staff_store_matches,
)
from starloom.plans.star import FACT_RENTAL
from starloom.plans.versions import as_of, with_current_staff
from starloom.schema import TableSpec, optional
from starloom.scratch import materialize
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import Tables, parquet_tables

Month = tuple[int, int]

# Audit columns record the load that inserted each row and the last load that increased its count.
MONTHLY_FACT = partition_by_month(
    FACT_RENTAL.with_fields(inserted_in="int", raised_in="int"), "fact_rental_by_month"
)
FACT_CREDITS = TableSpec(
    "fact_credits", optional(sk_staff="bigint", sk_store="bigint", matches="bigint")
)

_WATERMARK_KEY = f"progress:{MONTHLY_FACT.name}"


@dataclass(frozen=True)
class Watermark:
    """High-water mark of the fact table: rentals with ``last_update <= reach`` have been loaded.

    Months backfilled beyond this point have their own watermark, stored in ``backfills`` as (year, month, reach).
    """

    loads: int = 0
    reach: str | None = None
    backfills: Sequence[tuple[int, int, str]] = ()

    def is_counted(self) -> Column:
        backfill_filters = [
            _rented_in_month((year, month)) & _arrived_by(ts)
            for year, month, ts in self.backfills
        ]
        return reduce(or_, backfill_filters, _arrived_by(self.reach))


class MonthlyFact:
    """Updates the monthly fact table within one transaction. Operations can be combined in any order.

    The table always reflects the rentals covered by the :class:`Watermark`, attributed using the stored
    staff-to-store credits. The fact, watermark and credits are committed atomically, so retries never
    double-count a rental. Only affected month partitions are written.
    """

    def __init__(self, transaction: Transaction, tables: Tables) -> None:
        self._transaction = transaction
        self._tables = tables

    @property
    def progress(self) -> Watermark:
        return Watermark(**self._transaction.mark(_WATERMARK_KEY, {}))

    def add_new_rentals(self, until: date | None) -> None:
        """Load rentals that arrived since the last load and before ``until``, deferring later ones.

        The source must already contain every row with an earlier ``last_update``, so allow for late-arriving data.
        The watermark is derived from ``until``, not the data, so tied or future timestamps cannot affect it.
        ``None`` loads all rows; use it only when the source will receive no more data.
        """
        rentals = self._tables["rentals"]
        if (watermark := _compute_watermark(rentals, until)) > (
            self.progress.reach or ""
        ):
            counts = self._count(
                rentals.filter(_arrived_by(watermark) & ~self.progress.is_counted())
            )
            if self._transaction.partitions(MONTHLY_FACT):
                merge_partitions(
                    self._transaction, MONTHLY_FACT, self._stamped(counts), _add_counts
                )
            else:
                # The counts are already at the fact grain. Re-aggregating would hold each row three times in its task.
                self._transaction.replace(MONTHLY_FACT, self._stamped(counts))
            self._advance(
                reach=watermark,
                backfills=[b for b in self.progress.backfills if b[2] > watermark],
            )

    def backfill(self, months: Sequence[Month], until: date | None) -> None:
        """Recompute the given ``(year, month)`` partitions from all their rentals that arrived before ``until``.

        This also picks up late-arriving rows whose ``last_update`` was already behind the watermark.
        """
        rentals = self._tables["rentals"].filter(
            reduce(or_, map(_rented_in_month, months), lit(False))
        )
        watermark = max(_compute_watermark(rentals, until), self.progress.reach or "")
        counts = self._count(rentals.filter(_arrived_by(watermark)))
        self._transaction.replace_partitions(
            MONTHLY_FACT, self._stamped(counts), months
        )
        other_backfills = [
            b for b in self.progress.backfills if tuple(b[:2]) not in months
        ]
        self._advance(
            backfills=other_backfills
            + [(*month, watermark) for month in months if watermark]
        )

    def restate(self) -> DataFrame:
        """Apply staff and store changes to the fact table and return the changed rows.

        Rentals are recounted only for staff whose credits differ from the stored ones.
        """
        old_credits = self._transaction.read(FACT_CREDITS)
        self._transaction.replace(FACT_CREDITS, count_staff_store_matches(self._tables))
        diff_df = diff_by_key(
            old_credits,
            self._transaction.read(FACT_CREDITS),
            ["sk_staff", "sk_store"],
            "matches",
        )
        changed_staff = materialize(diff_df.select("sk_staff").distinct())

        loaded_rentals = self._tables["rentals"].filter(self.progress.is_counted())
        new_counts = self._count(
            enrich(
                loaded_rentals,
                Lookup(changed_staff, "staff_id", "left_semi", to="sk_staff"),
            )
        )
        old_counts = enrich(
            self._transaction.read(MONTHLY_FACT),
            Lookup(changed_staff, "sk_staff", "left_semi"),
        )
        changes = materialize(
            diff_by_key(old_counts, new_counts, GRAIN, "count_rentals")
        )

        restated = self._stamped(
            changes.select(*GRAIN, col("new").alias("count_rentals"))
        )
        upsert_or_delete = make_keyed_merge(
            GRAIN, lambda stored, updates: updates.dropna(subset="count_rentals")
        )
        merge_partitions(self._transaction, MONTHLY_FACT, restated, upsert_or_delete)
        self._advance()
        return changes.withColumnsRenamed({"old": "old_count", "new": "new_count"})

    def _count(self, rentals: DataFrame) -> DataFrame:
        if not self._transaction.partitions(FACT_CREDITS):
            self._transaction.replace(
                FACT_CREDITS, count_staff_store_matches(self._tables)
            )
        return RentalCounter(
            map_inventory_to_films(self._tables), self._transaction.read(FACT_CREDITS)
        ).count(rentals)

    def _stamped(self, counts: DataFrame) -> DataFrame:
        load_number = lit(self.progress.loads + 1)
        audit_columns = {
            "inserted_in": load_number,
            "raised_in": when(col("count_rentals") > 0, load_number),
        }
        return counts.withColumns(audit_columns | month_partition_columns("sk_date"))

    def _advance(self, **changes: object) -> None:
        watermark = replace(self.progress, loads=self.progress.loads + 1, **changes)
        self._transaction.set_mark(_WATERMARK_KEY, asdict(watermark))


def _add_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    by_grain = stored.unionByName(counts).groupBy(*GRAIN, *MONTHLY_FACT.partition_by)
    return by_grain.agg(
        F.sum("count_rentals").alias("count_rentals"),
        F.min("inserted_in").alias("inserted_in"),
        F.max("raised_in").alias("raised_in"),
    )


def _compute_watermark(rentals: DataFrame, until: date | None) -> str:
    """Return the microsecond before ``until``, or the latest ``last_update`` if it is None, as a sortable string."""
    if until is None:
        return rentals.agg(F.max("last_update").cast("string")).first()[0] or ""
    return str(datetime.fromisoformat(until.isoformat()) - timedelta(microseconds=1))


def _arrived_by(watermark: str | None) -> Column:
    return (
        col("last_update") <= timestamp_literal(watermark) if watermark else lit(False)
    )


def _rented_in_month(month: Month) -> Column:
    year, month_number = month
    start = date(year, month_number, 1)
    end = date(year + month_number // 12, month_number % 12 + 1, 1)
    return (col("rental_date") >= timestamp_literal(start)) & (
        col("rental_date") < timestamp_literal(end)
    )


def get_changes_since(store: TableStore, load_number: int) -> DataFrame:
    """Return all monthly fact rows, with each row's change type since ``load_number`` in ``change``."""
    change = when(col("inserted_in") > load_number, "inserted").when(
        col("raised_in") > load_number, "updated"
    )
    return store.read(MONTHLY_FACT).select(
        *FACT_RENTAL.columns, change.otherwise("unchanged").alias("change")
    )


def _run_initial_load(
    store: TableStore, tables: Tables, until: date | None
) -> Watermark:
    with store.transaction() as transaction:
        fact = MonthlyFact(transaction, tables)
        fact.add_new_rentals(until)
    return fact.progress


def fact_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the fact table as of ``cutoff``, merge in later rentals, and return each row with its change type."""
    tables = parquet_tables(spark, source_dir)
    store = TableStore(spark, warehouse_dir)
    initial_watermark = _run_initial_load(store, tables, cutoff)
    with store.transaction() as transaction:
        MonthlyFact(transaction, tables).add_new_rentals(until=None)
    return get_changes_since(store, initial_watermark.loads)


def fact_partition_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    months: Sequence[Month] = ((2024, 5), (2024, 6), (2024, 7)),
) -> DataFrame:
    """Load the monthly fact table as of ``cutoff``, then backfill only ``months`` from all rentals."""
    tables = parquet_tables(spark, source_dir)
    store = TableStore(spark, warehouse_dir)
    _run_initial_load(store, tables, cutoff)
    with store.transaction() as transaction:
        MonthlyFact(transaction, tables).backfill(months, until=None)
    return store.read(MONTHLY_FACT).select(
        *FACT_RENTAL.columns, *MONTHLY_FACT.partition_by
    )


def fact_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the fact table with staff as of ``cutoff``, restate it with current staff, and return the changed rows."""
    tables = parquet_tables(spark, source_dir)
    store = TableStore(spark, warehouse_dir)
    _run_initial_load(
        store, with_current_staff(as_of(tables, cutoff, "staff")), until=None
    )
    with store.transaction() as transaction:
        return MonthlyFact(transaction, with_current_staff(tables)).restate()
