"""Streams that incrementally update the star schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.concurrency import run_concurrently
from starloom.functions.dates import month_partition_columns
from starloom.jobs.customer_dimension import upsert_customers
from starloom.jobs.increments import partition_by_month, merge_partitions
from starloom.operators.merge import make_keyed_additive_merge
from starloom.plans.dimensions import build_dim_date
from starloom.plans.facts import GRAIN, RentalCounter
from starloom.plans.star import DIM_DATE, FACT_RENTAL
from starloom.schema import TableSpec
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import RENTALS, RENTERS
from starloom.streaming.feed import Feed, start_stream

LIVE_FACT = partition_by_month(FACT_RENTAL, "fact_rental_live")
LIVE_DATES = TableSpec(
    "dim_date_live", DIM_DATE.fields, DIM_DATE.primary_key, partition_by=("year",)
)


def add_new_days(transaction: Transaction, rentals: DataFrame) -> None:
    """Append the rental dates missing from the date dimension. Rentals with a null date are ignored."""
    dates_df = build_dim_date({"rentals": rentals}).dropna(subset="sk_date")
    transaction.append(
        LIVE_DATES, dates_df.join(transaction.read(LIVE_DATES), "sk_date", "left_anti")
    )


def follow_dates(feed: Feed, store: TableStore) -> StreamingQuery:
    """Start a stream that inserts each new rental date into the date dimension exactly once."""
    return start_stream(feed, RENTALS, store, "dates", add_new_days)


def follow_customers(feed: Feed, store: TableStore) -> StreamingQuery:
    """Start a stream that upserts the current customers from records that may be duplicated or out of order."""
    return start_stream(feed, RENTERS, store, "customers", upsert_customers)


def follow_fact(
    feed: Feed, store: TableStore, counter: RentalCounter
) -> StreamingQuery:
    """Start a stream that keeps the fact table and date dimension in sync with all rentals received so far.

    Pass a materialized ``counter``, so that the other sources are read once rather than for every micro-batch.
    A date is stored even if none of its rentals is counted. Only month partitions with new rentals are written.
    """

    def merge_counts(transaction: Transaction, rentals: DataFrame) -> None:
        counts_df = counter.count(rentals).withColumns(
            month_partition_columns("sk_date")
        )
        if transaction.partitions(LIVE_FACT):
            merge_partitions(
                transaction,
                LIVE_FACT,
                counts_df,
                make_keyed_additive_merge(GRAIN, "count_rentals"),
            )
        else:
            transaction.replace(LIVE_FACT, counts_df)

    def process_batch(transaction: Transaction, rentals: DataFrame) -> None:
        run_concurrently(
            store.spark,
            lambda update: update(transaction, rentals),
            [add_new_days, merge_counts],
        )

    return start_stream(feed, RENTALS, store, "fact", process_batch)
