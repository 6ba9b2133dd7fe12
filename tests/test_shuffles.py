"""Check that jobs avoid unnecessary shuffles of large tables and shuffle only the columns they need."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starloom.jobs.fact_maintenance import MONTHLY_FACT, MonthlyFact
from starloom.operators import joins
from starloom.operators.merge import make_keyed_additive_merge
from starloom.plans.facts import build_fact_rental
from starloom.plans.star import FACT_RENTAL
from starloom.quality.audits import reconcile
from starloom.quality.loads import count_changes
from starloom.schema import TableSpec, required
from starloom.scratch import materialize
from starloom.sources import delimited
from starloom.sources.tables import parquet_tables
from tests.plans import shuffled_schemas
from tests.support import create_df, collect_rows, settings, write_tables


def test_partitioned_export_is_written_without_shuffle(spark, tmp_path):
    spec = TableSpec("sales", required(id="bigint", year="int"), partition_by=("year",))
    sales_df = spark.range(0, 30, 1, 3).selectExpr("id", "2023 + id % 2 AS year")
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    delimited.write_table(sales_df, str(tmp_path / "sales"), spec)
    assert len(list(tmp_path.glob("sales/year=*/*.csv"))) == 3 * 2
    assert collect_rows(
        delimited.read_table(spark, str(tmp_path / "sales"), spec)
    ) == collect_rows(sales_df)
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


@pytest.mark.parametrize("hot_hashes", [[], [12345]])
def test_non_skewed_keys_get_a_constant_compressible_salt(spark, hot_hashes):
    for salted_df in joins._salt_join_inputs(
        spark.range(500), spark.range(500), [("id", "id")], hot_hashes
    ):
        assert collect_rows(salted_df.select("_lane")) == {(0,): 500}


def test_large_additive_merge_uses_one_shuffle(spark, spread_out):
    target_df, changes_df = (
        create_df(spark, "key int, n bigint", rows)
        for rows in ([(1, 1), (2, 2)], [(2, 5), (3, 7)])
    )
    merged_df = make_keyed_additive_merge("key", "n")(target_df, changes_df)
    assert collect_rows(merged_df) == collect_rows([(1, 1), (2, 7), (3, 7)])
    assert len(shuffled_schemas(merged_df)) == 1


def test_reconciliation_shuffles_dates_but_not_ids_or_timestamps(
    spark, odd_tables, spread_out
):
    shuffled_columns = ",".join(
        shuffled_schemas(reconcile(odd_tables, FACT_RENTAL.empty(spark)))
    ).split(",")
    assert "sk_date:date" in shuffled_columns
    assert not {
        "rental_id:bigint",
        "customer_id:bigint",
        "rental_date:timestamp_ntz",
    } & set(shuffled_columns)


def test_large_address_table_adds_no_fact_shuffle(spark, tmp_path):
    # The store and staff records are synthetic test data.
    noon = datetime(2024, 5, 1, 12)
    source_dir = write_tables(
        tmp_path,
        rentals=[(rental_id, noon, 1, 1, 7, noon) for rental_id in range(20_000)],
        addresses=[
            (address_id, f"{address_id} High Street", 1, "North")
            for address_id in range(20_000)
        ],
        staff=[(1, "Ann", "Lee", "ann@shop.example", noon)],
        stores=[(1, 1, 1)],
        inventory=[(1, 1, 1)],
        films=[(1, "ALL", 90, 3, 1, 2020, "Dawn")],
        languages=[(1, "English")],
        cities=[(1, "Town", 1)],
        countries=[(1, "Land")],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        fact_df = build_fact_rental(parquet_tables(spark, source_dir))
        assert sum("sk_customer" in schema for schema in shuffled_schemas(fact_df)) == 1
        assert collect_rows(fact_df) == collect_rows(
            [(7, noon.date(), 1, 1, 1, 20_000)]
        )


def test_initial_load_writes_counts_without_reaggregating(
    store, odd_tables, monkeypatch
):
    plans = {}
    with store.transaction() as transaction:
        original_replace = transaction.replace

        def capture_plan(spec, df):
            plans[spec] = df._jdf.queryExecution().optimizedPlan().toString()
            original_replace(spec, df)

        monkeypatch.setattr(transaction, "replace", capture_plan)
        MonthlyFact(transaction, odd_tables).add_new_rentals(until=None)
    assert plans[MONTHLY_FACT].count("Aggregate [") == 1
    assert collect_rows(
        store.read(MONTHLY_FACT).select(FACT_RENTAL.columns)
    ) == collect_rows(build_fact_rental(odd_tables))


def test_fact_diff_compares_counts_without_shuffling_structs(spark, spread_out):
    old_df, new_df = (
        materialize(
            create_df(
                spark,
                FACT_RENTAL.ddl,
                [(key, date(2024, 5, 1), 1, 1, 1, count) for key, count in counts],
            )
        )
        for counts in ([(1, 1), (2, 1), (3, 0)], [(1, 1), (2, 2), (4, 0), (5, 1)])
    )
    changes_df = count_changes(old_df, new_df, FACT_RENTAL)
    assert collect_rows(changes_df) == collect_rows([(2, 1, 1)])
    assert not any("struct" in schema for schema in shuffled_schemas(changes_df))
