"""Check that loads and exports build each table once and avoid unnecessary scans of large tables."""

from __future__ import annotations

from unittest.mock import patch

from starloom.jobs.exports import flatten_star, star_wide_export
from starloom.operators.constraints import is_valid, validate_rows
from starloom.plain_sql import load_statement
from starloom.plans import facts
from starloom.plans.star import DIM_STAFF, DIM_STORE, FACT_RENTAL
from starloom.scratch import materialize
from tests.plans import shuffled_schemas
from tests.support import assert_matches_sql, collect_rows, settings


def test_edge_case_export_does_not_rebuild_dimensions_for_fact(
    spark, odd_dir, any_layout
):
    with (
        patch.object(
            facts, "build_dim_staff", wraps=facts.build_dim_staff
        ) as staff_spy,
        patch.object(
            facts, "build_dim_store", wraps=facts.build_dim_store
        ) as store_spy,
        patch.object(facts, "build_dim_film", wraps=facts.build_dim_film) as film_spy,
    ):
        assert_matches_sql(
            star_wide_export(spark, odd_dir), odd_dir, load_statement("wide_star")
        )
    assert not (staff_spy.called or store_spy.called or film_spy.called)


def test_materialized_dimension_with_few_duplicate_keys_is_not_copied_or_shuffled(
    spark,
):
    key_expr = "CASE WHEN id < 2 THEN NULL WHEN id < 4 THEN 0 ELSE id END"
    staff_df = materialize(
        spark.range(50_000).selectExpr(
            f"{key_expr} AS sk_staff", "'a' AS name", "'b' AS email"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        validated_df = validate_rows(staff_df, DIM_STAFF)
        assert shuffled_schemas(validated_df) == []
    assert set(staff_df.inputFiles()) <= set(validated_df.inputFiles())
    invalid_df = validated_df.filter(~is_valid()).select("sk_staff", "problems")
    assert collect_rows(invalid_df) == {
        (None, "null:sk_staff"): 2,
        (0, "repeated:sk_staff"): 2,
    }
