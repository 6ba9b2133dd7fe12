"""Streams that ingest raw rentals, either deduplicating them or routing them to accepted and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, concat_ws, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import hour_start, month_partition_columns
from starloom.jobs.increments import partition_by_month
from starloom.operators.constraints import PROBLEMS, is_valid
from starloom.operators.joins import enrich, membership_lookup
from starloom.schema import TableSpec
from starloom.sources.store import TableStore, Transaction, list_partitions
from starloom.sources.tables import RENTAL_VALUES, RENTALS, Tables
from starloom.streaming.feed import Feed, start_stream

LANDED_RENTALS = partition_by_month(RENTALS, "landed_rentals")
ACCEPTED_RENTALS = TableSpec("accepted_rentals", RENTAL_VALUES.fields)
QUARANTINED_RENTALS = TableSpec(
    "quarantined_rentals", RENTAL_VALUES.fields
).with_fields(**{PROBLEMS: "string"})


def land_unseen(transaction: Transaction, rentals: DataFrame) -> None:
    """Append the rows that are not yet in the landing table, deduplicating on all columns.

    The table is partitioned by the month of ``last_update``. Duplicates share that timestamp, so however late they
    arrive, only the micro-batch's months are read and only its hours are compared.
    """
    rentals = rentals.withColumns(month_partition_columns("last_update"))
    landed_df = transaction.read(
        LANDED_RENTALS, list_partitions(rentals, LANDED_RENTALS)
    )
    # Safe to broadcast: a month has at most 744 hours, regardless of the batch size.
    hours_df = broadcast(
        rentals.select(hour_start("last_update").alias("hour")).distinct()
    )
    landed_df = landed_df.join(
        hours_df, hour_start("last_update") == col("hour"), "left_semi"
    )
    combined_df = rentals.withColumn("landed", lit(False)).unionByName(
        landed_df.withColumn("landed", lit(True))
    )
    deduplicated_df = combined_df.groupBy(LANDED_RENTALS.columns).agg(
        bool_or("landed").alias("landed")
    )
    transaction.append(LANDED_RENTALS, deduplicated_df.filter(~col("landed")))


def follow_without_repeats(feed: Feed, store: TableStore) -> StreamingQuery:
    """Start a stream that deduplicates an at-least-once feed into the landing table."""
    return start_stream(feed, RENTALS, store, "landing", land_unseen)


def validate_rentals(rentals: DataFrame, tables: Tables) -> DataFrame:
    """Return the five business columns plus ``problems``, which lists those that are null or violate a foreign key."""
    flag_columns = {fk.column: f"known_{fk.column}" for fk in RENTALS.foreign_keys}
    lookups = [
        membership_lookup(
            tables[fk.parent], fk.parent_column, fk.column, flag_columns[fk.column]
        )
        for fk in RENTALS.foreign_keys
    ]
    violations = [
        when(isnull(flag_columns.get(column, column)), column)
        for column in RENTAL_VALUES.columns
    ]
    enriched_df = enrich(rentals.select(RENTAL_VALUES.columns), *lookups)
    return enriched_df.select(
        *RENTAL_VALUES.columns, concat_ws(",", *violations).alias(PROBLEMS)
    )


def follow_with_validation(
    feed: Feed, store: TableStore, tables: Tables
) -> StreamingQuery:
    """Start a stream that routes each incoming rental to either the accepted table or the quarantine table."""

    def validate_and_route(transaction: Transaction, rentals: DataFrame) -> None:
        transaction.route(
            validate_rentals(rentals, tables),
            is_valid(),
            ACCEPTED_RENTALS,
            QUARANTINED_RENTALS,
        )

    return start_stream(feed, RENTALS, store, "validation", validate_and_route)


def read_validated_rentals(store: TableStore) -> DataFrame:
    """Union the accepted and quarantined rentals: ``accepted`` gives each row's outcome and ``problems`` the reason."""
    accepted_df = store.read(ACCEPTED_RENTALS).withColumns(
        {"accepted": lit(True), PROBLEMS: lit("")}
    )
    return accepted_df.unionByName(
        store.read(QUARANTINED_RENTALS).withColumn("accepted", lit(False))
    )
