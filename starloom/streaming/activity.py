"""Streaming aggregations of rentals: hourly counts per store and sessionized customer visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, lit
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import (
    hour_start,
    calendar_months_between,
    month_partition_columns,
)
from starloom.jobs.increments import partition_by_month, merge_partitions
from starloom.operators.joins import Lookup, enrich
from starloom.operators.merge import make_additive_merge, make_keyed_merge
from starloom.operators.sessions import merge_sessions
from starloom.plans.facts import join_inventory
from starloom.schema import TableSpec, required
from starloom.sources.store import Partition, TableStore, Transaction, list_partitions
from starloom.sources.tables import RENTALS, Tables
from starloom.streaming.feed import Feed, start_stream

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)
VISIT_GAP = timedelta(minutes=30)

STORE_HOURS = partition_by_month(
    TableSpec(
        "store_hours",
        required(
            store_id="bigint",
            hour_start="timestamp_ntz",
            rentals="bigint",
            late_rentals="bigint",
        ),
    )
)
# Partitioned by the month of visit_end.
VISITS = partition_by_month(
    TableSpec(
        "customer_visits",
        required(
            customer_id="bigint",
            visit_start="timestamp_ntz",
            visit_end="timestamp_ntz",
            rentals="bigint",
        ),
    )
)


def count_by_store_hour(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count total and late-arriving rentals per owning store and clock hour."""
    is_late = col("last_update") - col("rental_date") > lit(LATE_ARRIVAL_THRESHOLD)
    valid_df = rentals.dropna(subset="rental_date")
    hourly_df = valid_df.select(
        "inventory_id",
        hour_start("rental_date").alias("hour_start"),
        is_late.alias("is_late"),
    )
    grouped = join_inventory(hourly_df, inventory, "store_id").groupBy(
        "store_id", "hour_start"
    )
    return grouped.agg(
        count("*").alias("rentals"), count_if("is_late").alias("late_rentals")
    )


def follow_store_hours(feed: Feed, store: TableStore, tables: Tables) -> StreamingQuery:
    """Start a stream that updates the hourly counts. Late-arriving rentals are counted in their event-time hour."""

    def merge_counts(transaction: Transaction, rentals: DataFrame) -> None:
        counts_df = count_by_store_hour(rentals, tables["inventory"]).withColumns(
            month_partition_columns("hour_start")
        )
        merge_partitions(
            transaction,
            STORE_HOURS,
            counts_df,
            make_additive_merge("rentals", "late_rentals"),
        )

    return start_stream(feed, RENTALS, store, "store_hours", merge_counts)


def extend_visits(transaction: Transaction, rentals: DataFrame) -> None:
    """Merge rentals into their customers' stored visits. A rental may start a visit, extend one or bridge two.

    Only the month partitions of the rentals, of the session gap before each, and of the affected visits are written.
    """
    end_month = month_partition_columns("visit_end")
    columns = ["customer_id", "visit_start", "visit_end", "rentals"]
    valid_df = rentals.dropna(subset=["customer_id", "rental_date"])
    events_df = valid_df.select(
        "customer_id", "rental_date", "rental_date", lit(1)
    ).toDF(*columns)

    def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return merge_sessions(
            existing_df.select(columns).union(new_df), *columns, VISIT_GAP
        ).withColumns(end_month)

    months = _get_affected_partitions(
        transaction, valid_df.select("customer_id", "rental_date")
    )
    merge_partitions(
        transaction,
        VISITS,
        events_df,
        make_keyed_merge("customer_id", merge, keeps_others=True),
        months,
    )


def _get_affected_partitions(
    transaction: Transaction, rentals: DataFrame
) -> list[Partition]:
    """Return the month partitions in which these rentals' visits can end, or none if no visits are stored yet."""
    if not (existing := transaction.partitions(VISITS)):
        return []
    rental_date = col("rental_date")
    gap = lit(VISIT_GAP)
    ends_df = rentals.select(
        explode(array(rental_date - gap, rental_date)).alias("visit_end")
    )
    if not (
        batch_months := list_partitions(
            ends_df.withColumns(month_partition_columns("visit_end")), VISITS
        )
    ):
        return []
    # A visit in any other month matches only if it spans that month's start, gap included: at most one per customer.
    later_df = transaction.read(
        VISITS, [m for m in existing if m > batch_months[0] and m not in batch_months]
    )
    padded_start = col("visit_start") - gap
    joined_df = enrich(
        rentals,
        Lookup(
            later_df.filter(calendar_months_between(padded_start, "visit_end") > 0),
            "customer_id",
        ),
    )
    return batch_months + list_partitions(
        joined_df.filter(rental_date.between(padded_start, col("visit_end"))), VISITS
    )


def follow_visits(feed: Feed, store: TableStore) -> StreamingQuery:
    """Start a stream that sessionizes each customer's rentals into visits, using a 30-minute inactivity gap."""
    return start_stream(feed, RENTALS, store, "visits", extend_visits)
