"""Registry of queries that the CLI runs by name. Each takes a SparkSession and a source table directory."""

from __future__ import annotations

from starloom.graph import merging, workflows
from starloom.jobs import (
    appends,
    corrections,
    customer_dimension,
    exports,
    fact_maintenance,
    keys,
    reset,
    saved_star,
)
from starloom.models import forecast, lapse, segments
from starloom.plans import dimensions, facts, steps
from starloom.quality import audits, checks, duplicates, loads, profiles, screens
from starloom.reports import customers, films, rollups, stores

QUERIES = {
    query.__name__: query
    for query in (
        dimensions.dim_customer,
        dimensions.dim_staff,
        dimensions.dim_date,
        dimensions.dim_store,
        dimensions.dim_film,
        dimensions.dim_date_calendar,
        dimensions.dim_customer_geography,
        facts.fact_rental,
        facts.fact_rental_by_copy_store,
        facts.fact_rental_unknown_members,
        steps.table_transform,
        appends.check_append_keys,
        customer_dimension.dim_customer_upsert,
        customer_dimension.dim_customer_history,
        customer_dimension.dim_customer_inferred_members,
        exports.star_wide_export,
        exports.customer_sample_extract,
        fact_maintenance.fact_incremental_merge,
        fact_maintenance.fact_partition_backfill,
        fact_maintenance.fact_restatement,
        corrections.fact_correction_merge,
        keys.stable_key,
        keys.random_key,
        keys.sequential_key,
        reset.warehouse_reset_job,
        saved_star.saved_star_job,
        audits.rental_loss_audit,
        audits.fact_reconciliation,
        audits.clerk_store_matches,
        audits.store_attribution_audit,
        checks.check_not_null,
        checks.check_length,
        checks.check_primary_key,
        checks.check_foreign_key,
        duplicates.duplicate_customer_groups,
        duplicates.similar_customer_pairs,
        loads.quarantine_summary,
        loads.star_reload_changes,
        profiles.source_profile,
        profiles.source_join_audit,
        profiles.daily_volume_alerts,
        screens.approx_hot_keys,
        screens.approx_arrival_delay,
        screens.approx_foreign_key_screen,
        customers.customer_activity_summary,
        customers.customer_cohort_retention,
        customers.approx_active_customers,
        customers.rental_customer_as_of,
        films.top_films_by_country,
        films.films_rented_together,
        films.approx_customer_reach,
        rollups.rentals_calendar_rollup,
        rollups.rentals_geography_rollup,
        rollups.film_attribute_cube,
        stores.store_month_snapshot,
        stores.clerk_store_ranking,
        stores.inventory_turnover,
        merging.graph_union_nodes,
        merging.graph_union_edges,
        merging.graph_parallel_edges,
        merging.graph_dangling_refs,
        workflows.graph_validate_job,
        workflows.graph_workflow_shapes,
        workflows.graph_levels,
        workflows.graph_cycle_check,
        workflows.graph_cycle_groups,
        workflows.graph_components,
        workflows.graph_rerun_set,
        workflows.graph_redundant_edges,
        forecast.rental_demand_forecast,
        lapse.customer_lapse_scores,
        segments.customer_segments,
    )
}
