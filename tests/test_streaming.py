"""Check that each stream matches its batch result despite out-of-order rows, restarts and micro-batch replays."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from random import Random
from unittest.mock import patch

import pytest

from starloom.jobs.customer_dimension import current_customers
from starloom.plain_sql import load_statement
from starloom.plans.facts import RentalCounter
from starloom.sources.store import TableStore, Transaction
from starloom.sources.tables import RENTAL_VALUES, RENTALS, RENTERS
from starloom.streaming import activity, landing, star
from starloom.streaming.feed import Feed, start_stream
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_rows,
    settings,
    sql_rows,
    write_file,
)

NOON = datetime(2024, 5, 1, 12)


@pytest.fixture
def rentals(odd_dir) -> list[tuple]:
    return sql_rows(odd_dir, "SELECT * FROM rentals")


@pytest.fixture
def stream(store, tmp_path):
    def run_stream(start_query, batches, spec=RENTALS) -> None:
        """Restart the stream for each batch, simulating a crash between the previous write and its checkpoint commit."""
        for batch_id, batch in enumerate(batches):
            write_file(tmp_path / "feed" / f"{batch_id}.parquet", spec, batch)
            for commit_file in (tmp_path / "store").glob(
                f"_streams/*/commits/*{batch_id - 1}*"
            ):
                commit_file.unlink()
            start_query(
                Feed(str(tmp_path / "feed")), TableStore(store.spark, store.root)
            ).awaitTermination()

    return run_stream


def split_into_three_batches(rows: list[tuple]) -> list[list[tuple]]:
    shuffled = Random(9).sample(rows, len(rows))
    return [shuffled[offset::3] for offset in range(3)]


def read_stored_table(store: TableStore, spec):
    return store.read(spec).drop(*spec.partition_by)


def test_fact_and_dates_are_refreshed_together(
    stream, store, rentals, odd_tables, odd_dir
):
    stream(
        partial(star.follow_fact, counter=RentalCounter.of(odd_tables).materialized()),
        split_into_three_batches(rentals),
    )
    assert_matches_sql(
        read_stored_table(store, star.LIVE_FACT), odd_dir, load_statement("fact_rental")
    )
    assert_matches_sql(
        store.read(star.LIVE_DATES), odd_dir, load_statement("loaded_dim_date")
    )


def test_each_date_is_stored_once(stream, store, rentals, odd_dir):
    stream(star.follow_dates, [[], *split_into_three_batches(rentals)])
    assert_matches_sql(
        store.read(star.LIVE_DATES), odd_dir, load_statement("loaded_dim_date")
    )


def test_older_customer_record_never_overwrites_newer(stream, store, odd_dir):
    stream(
        star.follow_customers,
        split_into_three_batches(sql_rows(odd_dir, "SELECT * FROM renters")),
        RENTERS,
    )
    assert_matches_sql(
        current_customers(store).drop("change"),
        odd_dir,
        load_statement("current_customers"),
    )


def test_duplicates_are_dropped_regardless_of_lateness(stream, store, rentals):
    stream(
        landing.follow_without_repeats,
        split_into_three_batches(rentals + rentals[:100]),
    )
    assert collect_rows(
        read_stored_table(store, landing.LANDED_RENTALS)
    ) == collect_rows(set(rentals))


def test_every_rental_is_accepted_or_quarantined(
    stream, store, rentals, odd_tables, odd_dir
):
    parent_keys = {
        key.column: {
            value
            for (value,) in sql_rows(
                odd_dir, f"SELECT {key.parent_column} FROM {key.parent}"
            )
        }
        for key in RENTALS.foreign_keys
    }
    expected = []
    for *values, _ in rentals:
        column_values = zip(RENTAL_VALUES.columns, values)
        invalid_columns = [
            name
            for name, value in column_values
            if value is None or value not in parent_keys.get(name, [value])
        ]
        expected.append((*values, not invalid_columns, ",".join(invalid_columns)))
    stream(
        partial(landing.follow_with_validation, tables=odd_tables),
        split_into_three_batches(rentals),
    )
    assert collect_rows(landing.read_validated_rentals(store)) == collect_rows(expected)


def test_late_rentals_are_counted_in_their_event_time_hour(
    stream, store, rentals, odd_tables, odd_dir
):
    store_by_inventory_id = dict(
        sql_rows(
            odd_dir,
            "SELECT inventory_id, store_id FROM inventory WHERE store_id IS NOT NULL",
        )
    )
    counts, late_counts = Counter(), Counter()
    for _, rented_at, inventory_id, _, _, arrived_at in rentals:
        if rented_at and inventory_id in store_by_inventory_id:
            key = (
                store_by_inventory_id[inventory_id],
                rented_at.replace(minute=0, second=0, microsecond=0),
            )
            counts[key] += 1
            late_counts[key] += arrived_at - rented_at > timedelta(hours=1)
    stream(
        partial(activity.follow_store_hours, tables=odd_tables),
        split_into_three_batches(rentals),
    )
    assert collect_rows(read_stored_table(store, activity.STORE_HOURS)) == collect_rows(
        (*key, n, late_counts[key]) for key, n in counts.items()
    )


def test_visits_match_batch_sessionization(stream, store, rentals):
    visits = []
    for customer_id, rented_at in sorted(
        (row[4], row[1]) for row in rentals if None not in (row[4], row[1])
    ):
        if (
            visits
            and visits[-1][0] == customer_id
            and rented_at - visits[-1][2] <= timedelta(minutes=30)
        ):
            visits[-1][2:] = [rented_at, visits[-1][3] + 1]
        else:
            visits.append([customer_id, rented_at, rented_at, 1])
    stream(activity.follow_visits, split_into_three_batches(rentals))
    assert collect_rows(read_stored_table(store, activity.VISITS)) == collect_rows(
        visits
    )


def test_late_rental_merges_visits_spanning_months(stream, store):
    rows = [(n, NOON + n * timedelta(minutes=30), 1, 1, 1, NOON) for n in range(6000)]
    june_first_idx = 30 * 48 + 24
    stream(
        activity.follow_visits,
        [
            rows[:june_first_idx] + rows[june_first_idx + 1 :],
            [rows[june_first_idx]],
            [],
        ],
    )
    assert collect_rows(read_stored_table(store, activity.VISITS)) == collect_rows(
        [(1, NOON, rows[-1][1], 6000)]
    )


def test_late_rental_rewrites_only_affected_month_partitions(stream, store):
    monthly_rentals = [
        (month, NOON.replace(month=month), 1, 1, 1, NOON) for month in (1, 2, 3)
    ]
    stream(activity.follow_visits, [monthly_rentals])
    january_dir, *later_dirs = store.folders(activity.VISITS)
    late_df = create_df(
        store.spark,
        RENTALS.ddl,
        [(4, NOON.replace(month=1) - timedelta(minutes=5), 1, 1, 1, NOON)],
    )
    with store.transaction() as transaction:
        activity.extend_visits(transaction, late_df)
    assert store.folders(activity.VISITS)[
        :2
    ] == later_dirs and january_dir not in store.folders(activity.VISITS)
    assert collect_rows(
        store.read(activity.VISITS).select("month", "rentals")
    ) == collect_rows([(1, 2), (2, 1), (3, 1)])


def apply_visit_increment(store: TableStore, events: list[tuple]) -> None:
    """Merge one micro-batch of (customer ID, rental timestamp) events into the visits table."""
    batch_df = create_df(
        store.spark,
        RENTALS.ddl,
        [
            (None, rented_at, 1, 1, customer_id, NOON)
            for customer_id, rented_at in events
        ],
    )
    with store.transaction() as transaction:
        activity.extend_visits(transaction, batch_df)


def test_large_micro_batch_is_merged_and_written_in_one_pass(spark, store):
    apply_visit_increment(store, [(1, NOON), (2, NOON)])
    next_time = NOON + timedelta(minutes=30)
    patcher = patch.object(
        Transaction,
        "replace_partitions",
        autospec=True,
        side_effect=Transaction.replace_partitions,
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}
    ), patcher as write_spy:
        apply_visit_increment(store, [(1, next_time), (3, next_time)])
    plan = write_spy.call_args.args[2]._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 2 and "Join" not in plan.toString()
    assert collect_rows(read_stored_table(store, activity.VISITS)) == collect_rows(
        [(1, NOON, next_time, 2), (2, NOON, NOON, 1), (3, next_time, next_time, 1)]
    )


def test_visits_merge_across_months_up_to_exact_gap_and_ignore_nulls(store, any_layout):
    gap = activity.VISIT_GAP
    epsilon = timedelta(microseconds=1)
    january, april, july, october = (
        datetime(2024, month, 1) for month in (1, 4, 7, 10)
    )
    apply_visit_increment(store, [(None, NOON), (1, None)])
    apply_visit_increment(
        store, [(1, january - gap), (2, april + gap - epsilon), (3, july), (4, october)]
    )
    unaffected_dirs = [
        path
        for path in store.folders(activity.VISITS)
        if path.endswith(("month=7", "month=10"))
    ]
    apply_visit_increment(
        store,
        [
            (1, january),
            (1, january),
            (2, april - epsilon),
            (3, july - gap - epsilon),
            (5, october - epsilon),
        ],
    )
    partition_dirs = store.folders(activity.VISITS)
    apply_visit_increment(store, [(None, july), (4, None)])
    assert (
        store.folders(activity.VISITS) == partition_dirs
        and partition_dirs[:2] == unaffected_dirs
    )
    assert collect_rows(read_stored_table(store, activity.VISITS)) == collect_rows(
        [
            (1, january - gap, january, 3),
            (2, april - epsilon, april + gap - epsilon, 2),
            (3, july - gap - epsilon, july - gap - epsilon, 1),
            (3, july, july, 1),
            (4, october, october, 1),
            (5, october - epsilon, october - epsilon, 1),
        ]
    )


def test_failed_micro_batch_is_applied_exactly_once_after_restart(store, tmp_path):
    def append_then_fail(transaction, batch_df):
        transaction.append(RENTALS, batch_df)
        raise OSError("power cut")

    for rental_id in range(2):
        write_file(
            tmp_path / "feed" / f"{rental_id}.parquet",
            RENTALS,
            [(rental_id, NOON, 1, 1, 1, NOON)],
        )
    feed = Feed(str(tmp_path / "feed"), max_files=1)
    with pytest.raises(Exception, match="power cut"):
        start_stream(feed, RENTALS, store, "copy", append_then_fail).awaitTermination()
    assert store.read(RENTALS).isEmpty()
    start_stream(
        feed,
        RENTALS,
        store,
        "copy",
        lambda transaction, batch_df: transaction.append(RENTALS, batch_df),
    ).awaitTermination()
    assert collect_rows(store.read(RENTALS).select("rental_id")) == collect_rows(
        [(0,), (1,)]
    )


def test_file_with_old_modification_time_is_not_skipped(store, tmp_path):
    feed = Feed(str(tmp_path / "feed"))
    for day, mtime in [(1, 2_000_000_000), (2, 1_000_000_000)]:
        write_file(
            tmp_path / "feed" / f"{day}.parquet",
            RENTALS,
            [(1, NOON.replace(day=day), 1, 1, 1, NOON)],
        )
        os.utime(tmp_path / "feed" / f"{day}.parquet", (mtime, mtime))
        star.follow_dates(feed, store).awaitTermination()
    assert store.read(star.LIVE_DATES).count() == 2


def test_running_stream_processes_files_as_they_arrive(store, tmp_path):
    (tmp_path / "feed").mkdir()
    query = star.follow_dates(
        Feed(str(tmp_path / "feed"), every="200 milliseconds"), store
    )
    try:
        for day in (1, 2):
            write_file(
                tmp_path / "draft.parquet",
                RENTALS,
                [(1, NOON.replace(day=day), 1, 1, 1, NOON)],
            )
            (tmp_path / "draft.parquet").rename(tmp_path / "feed" / f"{day}.parquet")
            # Wait twice: the first call may return based on a file listing that started just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert store.read(star.LIVE_DATES).count() == day
    finally:
        query.stop()


def test_stream_fails_to_start_when_checkpoint_is_missing(store, tmp_path):
    with store.transaction() as transaction:
        transaction.set_mark("increment:dates", 4)
    with pytest.raises(RuntimeError, match="missing"):
        star.follow_dates(Feed(str(tmp_path)), store)
