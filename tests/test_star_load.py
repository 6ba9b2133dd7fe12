from __future__ import annotations
from dataclasses import replace

import pytest
from starloom.jobs.reset import warehouse_reset_job
from starloom.plain_sql import load_statement
from starloom.plans.star import DIM_CUSTOMER, DIM_STAFF, FACT_RENTAL, RENTAL_STAR
from starloom.quality.loads import star_reload_changes
from starloom.sources.tables import SHOP_TABLES
from tests.support import collect_rows, sql_rows, write_tables


def write_filtered_tables(source_dir: str, output_dir, **clauses: str) -> str:
    """Copy the shop tables to ``output_dir``, filtering each with its SQL clause if one is given."""
    queries = {
        spec.name: f"SELECT * FROM {spec.name} {clauses.get(spec.name, '')}"
        for spec in SHOP_TABLES
    }
    return write_tables(
        output_dir,
        **{name: sql_rows(source_dir, query) for name, query in queries.items()},
    )


def test_reload_counts_inserts_updates_and_deletes(spark, sample_dir, tmp_path):
    cutoff_filters = dict.fromkeys(
        ["rentals", "renters", "staff"], "WHERE last_update < '2024-07-01'"
    )
    snapshot_dirs = (
        write_filtered_tables(sample_dir, tmp_path, **cutoff_filters),
        sample_dir,
    )
    expected = []
    for spec in RENTAL_STAR.specs:
        num_key_columns, query = len(spec.foreign_keys) or 1, load_statement(
            f"loaded_{spec.name}"
        )
        old, new = (
            {row[:num_key_columns]: row for row in sql_rows(snapshot_dir, query)}
            for snapshot_dir in snapshot_dirs
        )
        updated_count = sum(old[key] != new[key] for key in old.keys() & new.keys())
        expected.append(
            (
                spec.name,
                len(new.keys() - old.keys()),
                updated_count,
                len(old.keys() - new.keys()),
            )
        )
    assert collect_rows(star_reload_changes(spark, sample_dir)) == collect_rows(
        expected
    )
