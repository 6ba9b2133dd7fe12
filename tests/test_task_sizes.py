"""Check that memory-intensive steps scale task count, rather than task size, as input grows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from starloom.operators.sessions import merge_sessions
from starloom.reports.customers import activity_summary
from starloom.reports.rollups import calendar_rollup
from starloom.scratch import materialize
from tests.plans import max_shuffle_partitions
from tests.support import settings

TIMESTAMP_EXPR = (
    "TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(0, 0, pmod(hash(id), 500000))"
)


def assert_tasks_scale_with_input(
    spark, column_exprs: list[str], transform: Callable[[DataFrame], DataFrame]
) -> None:
    input_dfs = [
        materialize(spark.range(0, size, 1, 1).selectExpr(*column_exprs))
        for size in (10_000, 40_000)
    ]
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        small_input_partitions, large_input_partitions = (
            max_shuffle_partitions(transform(df)) for df in input_dfs
        )
    assert large_input_partitions > 3 * small_input_partitions


def test_merge_sessions_task_count_scales_with_input(spark):
    column_exprs = [
        "hash(id, 1) AS k",
        f"{TIMESTAMP_EXPR} AS s",
        f"{TIMESTAMP_EXPR} AS e",
        "1 AS n",
    ]
    assert_tasks_scale_with_input(
        spark,
        column_exprs,
        lambda df: merge_sessions(df, "k", "s", "e", "n", timedelta(hours=1)),
    )


def test_activity_summary_task_count_scales_with_input(spark):
    inventory_df = spark.range(10).selectExpr(
        "id AS inventory_id", "id AS film_id", "id AS store_id"
    )
    column_exprs = [
        "hash(id, 1) AS customer_id",
        f"{TIMESTAMP_EXPR} AS rental_date",
        "id % 10 AS inventory_id",
    ]
    assert_tasks_scale_with_input(
        spark,
        column_exprs,
        lambda rentals_df: activity_summary(rentals_df, inventory_df),
    )


def test_calendar_rollup_task_count_scales_with_input(spark):
    key_exprs = [
        "hash(id, 1) AS sk_customer",
        "hash(id, 2) AS sk_film",
        f"CAST({TIMESTAMP_EXPR} AS DATE) AS sk_date",
    ]
    assert_tasks_scale_with_input(
        spark, [*key_exprs, "1 AS count_rentals"], calendar_rollup
    )
