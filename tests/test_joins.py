from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from starloom.operators.joins import (
    Lookup,
    enrich,
    flatten_hierarchy,
    lookup,
    membership_lookup,
)
from starloom.scratch import materialize
from tests.support import executed_plan, create_df, collect_rows, settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame whose join key is 0 in a third of the rows and null in another third."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 1000 END"
    return materialize(
        spark.range(0, 12_000, 1, 8).selectExpr("id", f"CAST({key_expr} AS INT) AS key")
    )


@pytest.fixture(scope="module")
def table(spark):
    """Return a lookup table with a wider key type, two rows for the hot key and none for odd-numbered keys."""
    rows = [
        (0, "again"),
        (None, "nobody"),
        *((key, f"v{key}") for key in range(0, 1000, 2)),
    ]
    return create_df(spark, "key bigint, value string", rows)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookups_match_plain_join(skewed, table, any_layout, how, null_safe):
    right_df = table.withColumnRenamed("key", "other")
    condition = (
        col("key").eqNullSafe(col("other")) if null_safe else col("key") == col("other")
    )
    expected = collect_rows(skewed.join(right_df, condition, how).drop("other"))
    assert (
        collect_rows(enrich(skewed, Lookup(table, "key", how, null_safe=null_safe)))
        == expected
    )
    assert (
        collect_rows(lookup(skewed, table, "key", how, null_safe=null_safe)) == expected
    )


def test_enrich_keeps_both_join_keys_when_names_differ(skewed, table, any_layout):
    joined_df = enrich(skewed, Lookup(table.toDF("code", "value"), "key", to="code"))
    assert joined_df.columns == ["id", "key", "code", "value"]


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "identical rows"]
)
def test_salting_balances_partitions(spark, skewed, table, spread_out, columns):
    many_partitions_conf = {
        "spark.sql.files.maxPartitionBytes": "4m",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        joined_df = enrich(
            materialize(skewed.select(columns).repartition(64)),
            membership_lookup(table, "key", "key", "known"),
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 12_000
    assert max(partition_sizes) < 2 * 12_000 / 16


def test_aqe_splits_skewed_join_between_aggregations(spark, skewed, table, spread_out):
    low_skew_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, low_skew_threshold_conf):
        joined_df = (
            lookup(skewed, table.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("id"), F.sum("count"))
        )
        assert "skew=true" in executed_plan(joined_df)


def test_small_lookup_table_is_broadcast_without_shuffle(skewed, table):
    plan = executed_plan(enrich(skewed, Lookup(materialize(table), "key")))
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_flatten_hierarchy_left_join_keeps_partial_matches(spark):
    levels = [
        create_df(
            spark,
            "street string, town int",
            [("a", 1), ("b", 2), ("c", 9), ("d", None)],
        ),
        create_df(spark, "town int, land int", [(1, 1), (2, 9)]),
        create_df(spark, "land int, name string", [(1, "North")]),
    ]
    assert collect_rows(flatten_hierarchy(levels, ["town", "land"])) == collect_rows(
        [("a", 1, 1, "North")]
    )
    assert collect_rows(
        flatten_hierarchy(levels, ["town", "land"], "left")
    ) == collect_rows(
        [
            ("a", 1, 1, "North"),
            ("b", 2, 9, None),
            ("c", 9, None, None),
            ("d", None, None, None),
        ]
    )
