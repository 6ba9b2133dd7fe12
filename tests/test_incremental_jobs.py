"""Test that incremental loads match a full load when rerun, interrupted or applied out of order."""

from __future__ import annotations

import uuid
from datetime import date

import pytest

from starloom.jobs import appends, customer_dimension, keys
from starloom.jobs.corrections import CORRECTED_FACT, apply_corrections
from starloom.jobs.fact_maintenance import (
    MONTHLY_FACT,
    MonthlyFact,
    get_changes_since,
    fact_restatement,
)
from starloom.jobs.increments import DEFAULT_CUTOFF
from starloom.plain_sql import load_statement
from starloom.plans.facts import RentalCounter, build_fact_rental
from starloom.plans.star import FACT_RENTAL
from starloom.plans.versions import as_of, split_at_cutoff, with_current_staff
from tests.support import assert_matches_sql, collect_rows


def read_stored_fact(store):
    return store.read(MONTHLY_FACT).select(FACT_RENTAL.columns)


def make_unordered_batches_with_duplicates(df):
    early_df, remaining_df = split_at_cutoff(df, date(2024, 3, 1))
    middle_df, late_df = split_at_cutoff(remaining_df, date(2024, 8, 1))
    return [early_df.union(late_df), middle_df, late_df]


def test_interrupted_or_repeated_merge_does_not_double_count(
    store, odd_tables, odd_dir
):
    with store.transaction() as transaction:
        MonthlyFact(transaction, odd_tables).add_new_rentals(DEFAULT_CUTOFF)
    with pytest.raises(InterruptedError), store.transaction() as transaction:
        MonthlyFact(transaction, odd_tables).add_new_rentals(until=None)
        raise InterruptedError
    for _ in range(2):
        previous_version = store.latest()
        with store.transaction() as transaction:
            MonthlyFact(transaction, odd_tables).add_new_rentals(until=None)
    assert store.latest() == previous_version
    assert_matches_sql(
        get_changes_since(store, 1), odd_dir, load_statement("fact_incremental_merge")
    )


def test_backfill_does_not_rewrite_other_partitions(store, odd_tables, odd_dir):
    def list_other_partition_files() -> set[str]:
        paths = store.read(MONTHLY_FACT).inputFiles()
        return {
            path
            for path in paths
            if not any(f"year={y}/month={m}/" in path for y, m in months)
        }

    months = [(2024, 5), (2024, 6), (2024, 7)]
    with store.transaction() as transaction:
        MonthlyFact(transaction, odd_tables).add_new_rentals(DEFAULT_CUTOFF)
    files_before = list_other_partition_files()
    for _ in range(2):
        with store.transaction() as transaction:
            MonthlyFact(transaction, odd_tables).backfill(months, until=None)
    assert files_before and list_other_partition_files() == files_before
    backfilled_df = store.read(MONTHLY_FACT).drop("inserted_in", "raised_in")
    assert_matches_sql(
        backfilled_df, odd_dir, load_statement("fact_partition_backfill")
    )


def test_fact_restatement_matches_full_rebuild(spark, store, odd_tables, odd_dir):
    assert not fact_restatement(spark, odd_dir, store.root).isEmpty()
    current_tables = with_current_staff(odd_tables)
    assert collect_rows(read_stored_fact(store)) == collect_rows(
        build_fact_rental(current_tables)
    )
    with store.transaction() as transaction:
        assert MonthlyFact(transaction, current_tables).restate().isEmpty()


def test_interleaved_merges_backfills_and_restatements_match_full_load(
    store, odd_tables, odd_dir
):
    steps = [
        (date(2024, 4, 1), MonthlyFact.add_new_rentals),
        (
            date(2024, 10, 2),
            lambda fact, cutoff: fact.backfill(
                [(2024, 7), (2022, 12), (1999, 1)], cutoff
            ),
        ),
        (date(2024, 8, 2), MonthlyFact.add_new_rentals),
        (date(2030, 1, 1), lambda fact, cutoff: fact.restate()),
        (date(2030, 1, 1), MonthlyFact.add_new_rentals),
    ]
    for cutoff, step in steps:
        with store.transaction() as transaction:
            step(MonthlyFact(transaction, as_of(odd_tables, cutoff, "staff")), cutoff)
    assert_matches_sql(read_stored_fact(store), odd_dir, load_statement("fact_rental"))


def test_corrections_handle_out_of_order_batches(store, odd_tables, odd_dir):
    counter = RentalCounter.of(odd_tables).materialized()
    for batch_df in make_unordered_batches_with_duplicates(odd_tables["rentals"]):
        folders_before = store.folders(CORRECTED_FACT)
        with store.transaction() as transaction:
            apply_corrections(transaction, counter, batch_df)
    assert store.folders(CORRECTED_FACT) == folders_before
    corrected_df = store.read(CORRECTED_FACT).select(FACT_RENTAL.columns)
    assert_matches_sql(corrected_df, odd_dir, load_statement("fact_correction_merge"))


def test_customer_dimension_handles_out_of_order_batches(store, odd_tables, odd_dir):
    for batch_df in make_unordered_batches_with_duplicates(odd_tables["renters"]):
        with store.transaction() as transaction:
            customer_dimension.upsert_customers(transaction, batch_df)
            customer_dimension.merge_customer_history(transaction, batch_df)
    current_df = customer_dimension.current_customers(store)
    assert collect_rows(current_df.select("change").distinct()) == collect_rows(
        [("unchanged",)]
    )
    assert_matches_sql(
        current_df.drop("change"), odd_dir, load_statement("current_customers")
    )
    assert_matches_sql(
        store.read(customer_dimension.CUSTOMER_HISTORY),
        odd_dir,
        load_statement("dim_customer_history"),
    )


@pytest.mark.parametrize(
    "job", [keys.sequential_key, customer_dimension.dim_customer_inferred_members]
)
def test_job_is_idempotent(spark, store, odd_dir, job):
    assert collect_rows(job(spark, odd_dir, store.root)) == collect_rows(
        job(spark, odd_dir, store.root)
    )


def test_append_does_not_store_duplicate_keys(spark, store, sample_dir):
    verdicts_df = appends.check_append_keys(spark, sample_dir, store.root)
    stored_key_counts = collect_rows(
        store.read(appends.KEYED_CUSTOMERS).select("sk_customer")
    )
    assert set(stored_key_counts.values()) == {1}
    for key, verdict in verdicts_df.select("sk_customer", "verdict").collect():
        assert ((key,) in stored_key_counts) == (verdict != "repeated_in_batch")


def test_random_keys_are_unique_and_stable_across_actions(spark, odd_dir, odd_tables):
    keyed_df = keys.random_key(spark, odd_dir)
    assert collect_rows(keyed_df.drop("row_key")) == collect_rows(odd_tables["rentals"])
    assert collect_rows(keyed_df) == collect_rows(keyed_df.repartition(3))
    row_keys = [row.row_key for row in keyed_df.collect()]
    assert len(set(row_keys)) == len(row_keys)
    assert all(key == str(uuid.UUID(key, version=4)) for key in row_keys)
