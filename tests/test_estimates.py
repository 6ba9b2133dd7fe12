"""Test that sketches and samples stay within their stated error bounds."""

from __future__ import annotations

from collections import defaultdict
from math import ceil, floor, sqrt

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.jobs import exports
from starloom.operators.bloom import BloomFilter
from starloom.quality import screens
from starloom.reports import customers, films
from starloom.sources.tables import parquet_tables
from tests.support import executed_plan, collect_rows, sql_rows

DATED_RENTALS_FILTER = "customer_id IS NOT NULL AND rental_date IS NOT NULL"


def test_approx_customer_reach_is_within_tolerance(spark, source_dir):
    customers_by_film_period = defaultdict(list)
    from_clause = f"FROM rentals JOIN inventory USING (inventory_id) WHERE {DATED_RENTALS_FILTER} AND film_id IS NOT NULL"
    for film_id, rental_date, customer_id in sql_rows(
        source_dir, f"SELECT film_id, rental_date, customer_id {from_clause}"
    ):
        for period in (f"{rental_date:%Y-%m}", f"{rental_date:%Y}", "all"):
            customers_by_film_period[film_id, period].append(customer_id)
    reach_rows = films.approx_customer_reach(spark, source_dir).collect()
    assert collect_rows(row[:3] for row in reach_rows) == collect_rows(
        (*key, len(ids)) for key, ids in customers_by_film_period.items()
    )
    for film_id, period, _, estimate in reach_rows:
        exact = len(set(customers_by_film_period[film_id, period]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_active_customers_is_within_tolerance(spark, source_dir):
    rentals = sql_rows(
        source_dir,
        f"SELECT rental_date::DATE, customer_id FROM rentals WHERE {DATED_RENTALS_FILTER}",
    )
    customers_by_window = {
        day: [
            customer_id
            for rental_date, customer_id in rentals
            if 0 <= (day - rental_date).days < 30
        ]
        for day in dict(rentals)
    }
    daily_rows = customers.approx_active_customers(spark, source_dir).collect()
    assert collect_rows(row[:2] for row in daily_rows) == collect_rows(
        (day, len(ids)) for day, ids in customers_by_window.items()
    )
    for day, _, estimate in daily_rows:
        assert abs(estimate - len(set(customers_by_window[day]))) <= max(
            3, 0.06 * len(set(customers_by_window[day]))
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    rentals_df = spark.range(600_000).selectExpr(
        "id % 400000 * 7919 AS customer_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id % 3) AS rental_date",
    )
    assert (
        abs(
            customers.active_customers(rentals_df)
            .agg(F.max("active_customers"))
            .first()[0]
            - 400_000
        )
        < 12_000
    )


def test_approx_arrival_delay_is_within_tolerance(spark, source_dir):
    delays_by_month = defaultdict(list)
    for rental_date, last_update in sql_rows(
        source_dir, "SELECT rental_date, last_update FROM rentals"
    ):
        if rental_date:
            delays_by_month[rental_date.date().replace(day=1)].append(
                (last_update - rental_date).total_seconds()
            )
    monthly_rows = screens.approx_arrival_delay(spark, source_dir).collect()
    assert {row[0]: row[1:3] for row in monthly_rows} == {
        month: (len(d), max(d)) for month, d in delays_by_month.items()
    }
    for month, count, _, *estimates in monthly_rows:
        sorted_delays = sorted(delays_by_month[month])
        rank_tolerance = 0.001 * count + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            allowed_range = sorted_delays[
                max(0, ceil(quantile * count - rank_tolerance) - 1) : floor(
                    quantile * count + rank_tolerance
                )
            ]
            assert allowed_range[0] <= estimate <= allowed_range[-1]


def test_approx_foreign_key_check_has_no_false_positives_and_high_recall(
    spark, source_dir
):
    orphans = collect_rows(
        sql_rows(
            source_dir,
            "SELECT inventory_id, count(*), min(last_update) FROM rentals ANTI JOIN inventory USING (inventory_id) "
            "WHERE inventory_id IS NOT NULL GROUP BY 1",
        )
    )
    reported = collect_rows(screens.approx_foreign_key_screen(spark, source_dir))
    assert reported <= orphans and len(orphans - reported) <= max(
        3, 0.03 * len(orphans)
    )


def test_bloom_filter_is_probed_once_per_inventory_id(store, odd_tables, spread_out):
    screens.write_inventory_bloom_filter(store, odd_tables["inventory"])
    plan = executed_plan(screens.find_unknown_inventory(store, odd_tables["rentals"]))
    after_probe, _, before_probe = plan.partition("Join")
    assert "HashAggregate" in before_probe and "HashAggregate" not in after_probe


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, any_layout):
    bloom = BloomFilter.of(spark.range(0, 100_000, 2), "id")
    absent_counts = dict(
        bloom.surely_absent(spark.range(100_000), "id")
        .groupBy(col("id") % 2)
        .count()
        .collect()
    )
    assert 0 not in absent_counts and absent_counts[1] > 0.997 * 50_000


def test_sample_includes_all_records_of_sampled_customers(spark, source_dir):
    all_customers = sql_rows(
        source_dir,
        """
        SELECT customer_id, records, count(last_update), count(DISTINCT inventory.inventory_id)
        FROM (SELECT customer_id, count(*) AS records FROM renters GROUP BY 1)
        LEFT JOIN rentals USING (customer_id)
        LEFT JOIN inventory ON inventory.inventory_id = rentals.inventory_id
        GROUP BY ALL
        """,
    )
    sample = collect_rows(exports.customer_sample_extract(spark, source_dir))
    assert (
        sample <= collect_rows(all_customers)
        and abs(len(sample) - len(all_customers) / 10)
        <= 1.2 * sqrt(len(all_customers)) + 1
    )
    assert collect_rows(
        exports.customer_sample_extract(spark, source_dir, fraction=1.0)
    ) == collect_rows(all_customers)


def test_sample_depends_on_seed_not_row_order(spark, sample_dir, tmp_path):
    tables = parquet_tables(spark, sample_dir)
    repartitioned_tables = {
        name: tables[name].repartition(5)
        for name in ("renters", "rentals", "inventory")
    }
    baseline_sample = exports.extract_customer_sample(
        tables, str(tmp_path / "first"), 0.1, seed=1
    )
    same_seed_sample = exports.extract_customer_sample(
        repartitioned_tables, str(tmp_path / "again"), 0.1, seed=1
    )
    other_seed_sample = exports.extract_customer_sample(
        tables, str(tmp_path / "other"), 0.1, seed=2
    )
    for name in repartitioned_tables:
        assert (
            collect_rows(baseline_sample[name])
            == collect_rows(same_seed_sample[name])
            != collect_rows(other_seed_sample[name])
        )
        assert (
            spark.read.parquet(str(tmp_path / "first" / f"{name}.parquet")).dtypes
            == tables[name].dtypes
        )
