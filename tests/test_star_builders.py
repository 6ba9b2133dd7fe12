"""Test the star schema's business rules on a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from starloom.plans import dimensions, facts, steps
from starloom.plans.star import RENTAL_STAR
from starloom.quality import audits
from starloom.sources.tables import parquet_tables
from tests.support import executed_plan, collect_rows, write_tables

LAST_UPDATE = datetime(2006, 1, 1)
LEAP_DAY = date(2004, 2, 29)
MARCH_END = date(2005, 3, 31)
APRIL_START = date(2005, 4, 1)
APRIL_NOON = datetime(2005, 4, 1, 12)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    # All people and places are synthetic test data.
    staff = [
        (1, "Ann", "Lee", "ann@x.test"),
        (2, "Bo", "Kim", "bo@x.test"),
        (3, "Cy", "Ray", "cy@x.test"),
        (4, "Ann", "Lee", "ann2@x.test"),
        (5, "Di", None, "di@x.test"),
    ]
    renters = [
        (1, "Eve", "Fox", "eve@x.test"),
        (1, "Eve", "Fox", "eve@x.test"),
        (2, "Gus", "Orr", None),
        (3, "Hal", "Poe", "h1@x.test"),
        (3, "Hal", "Poe", "h2@x.test"),
    ]
    rentals = [
        (1, datetime(2005, 3, 31), 1, 1, 1),
        (2, datetime(2005, 3, 31, 23, 59, 59), 2, 1, 1),
        (3, datetime(2005, 4, 1), 1, 2, 1),
        (4, APRIL_NOON, 1, 3, 1),
        (5, datetime(2004, 2, 29, 12), 1, 4, 2),
        (6, APRIL_NOON, 3, 1, 1),
        (7, APRIL_NOON, 1, 1, 99),
        (8, APRIL_NOON, 1, 1, None),
        (9, None, 1, 1, 1),
        (None, APRIL_NOON, 1, 1, 3),
        (11, APRIL_NOON, 1, 5, 1),
        (12, APRIL_NOON, 77, 1, 1),
        (13, APRIL_NOON, 1, 77, 1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        countries=[(1, "Northland"), (2, "Southland")],
        cities=[(10, "Oakton", 1), (20, "Elmton", 2), (30, "Ashton", 99)],
        addresses=[
            (100, "1 Oak St", 10, "Upper"),
            (200, "2 Elm St", 20, "Lower"),
            (300, "3 Ash St", 30, "Outer"),
        ],
        stores=[(1, 1, 100), (2, 2, 200), (3, 2, 100), (4, 1, 300), (5, 5, 200)],
        languages=[(1, "English")],
        films=[(1, "7+", 90, 3, 1, 2006, "Alpha"), (2, "18+", 120, 5, 9, 2006, "Beta")],
        inventory=[(1, 1, 1), (2, 1, 2), (3, 2, 1)],
        staff=[(*row, LAST_UPDATE) for row in staff],
        renters=[(*row, 100, LAST_UPDATE) for row in renters],
        rentals=[(*row, LAST_UPDATE) for row in rentals],
    )


def test_dim_customer_removes_exact_duplicates_but_keeps_versions(spark, shop):
    assert collect_rows(dimensions.dim_customer(spark, shop)) == collect_rows(
        [
            (1, "Eve Fox", "eve@x.test"),
            (2, "Gus Orr", None),
            (3, "Hal Poe", "h1@x.test"),
            (3, "Hal Poe", "h2@x.test"),
        ]
    )


def test_dim_date_has_gaps_and_one_null_row(spark, shop):
    assert collect_rows(dimensions.dim_date(spark, shop)) == collect_rows(
        [
            (LEAP_DAY, 1, 2004, 2, 29),
            (MARCH_END, 1, 2005, 3, 31),
            (APRIL_START, 2, 2005, 4, 1),
            (None,) * 5,
        ]
    )


def test_stores_and_films_with_unmatched_foreign_keys_are_dropped(spark, shop):
    assert collect_rows(dimensions.dim_film(spark, shop)) == collect_rows(
        [(1, "7+", 90, 3, "English", 2006, "Alpha")]
    )
    assert collect_rows(dimensions.dim_store(spark, shop)) == collect_rows(
        [
            (1, "Ann Lee", "1 Oak St", "Oakton", "Upper", "Northland"),
            (2, "Bo Kim", "2 Elm St", "Elmton", "Lower", "Southland"),
            (3, "Bo Kim", "1 Oak St", "Oakton", "Upper", "Northland"),
            (5, None, "2 Elm St", "Elmton", "Lower", "Southland"),
        ]
    )


def test_fact_joins_stores_on_manager_name(spark, shop):
    expected = {
        "two copies of a film at both ends of a day": (1, MARCH_END, 1, 1, 1, 2),
        "a manager of two stores, first": (1, APRIL_START, 2, 1, 2, 1),
        "a manager of two stores, second": (1, APRIL_START, 3, 1, 2, 1),
        "a manager's namesake": (2, LEAP_DAY, 1, 1, 4, 1),
        "an unknown customer": (99, APRIL_START, 1, 1, 1, 1),
        "a rental without an id": (3, APRIL_START, 1, 1, 1, 0),
        "a null name": (1, APRIL_START, 5, 1, 5, 1),
    }
    assert collect_rows(facts.fact_rental(spark, shop)) == collect_rows(
        expected.values()
    )


def test_loss_audit_reports_reason_for_each_uncounted_rental(spark, shop):
    assert dict(
        audits.rental_loss_audit(spark, shop).select("rental_id", "reason").collect()
    ) == {
        4: "no_store",
        6: "no_film",
        8: "no_customer",
        9: "no_date",
        12: "no_copy",
        13: "no_staff",
        None: "no_rental_id",
    }


@pytest.mark.parametrize("table", RENTAL_STAR.tables, ids=lambda table: table.spec.name)
def test_builders_match_declared_schema_without_python_udfs_or_cross_joins(
    spark, shop, table
):
    result_df = table.build(parquet_tables(spark, shop))
    assert result_df.dtypes == [(field.name, field.type) for field in table.spec.fields]
    plan = executed_plan(result_df)
    assert not [
        token
        for token in ("Python", "Cartesian", "NestedLoop", "last_update")
        if token in plan
    ]


def test_steps_take_tables_by_position_and_parameters_by_name(spark, shop):
    tables = parquet_tables(spark, shop)
    original_rows = collect_rows(tables["rentals"])
    yearly_df = tables["rentals"].transform(
        steps.rentals_per_film, tables["inventory"], period="year"
    )
    with_rating_df = yearly_df.transform(
        steps.with_film_attribute, tables["films"], attribute="rating"
    )
    assert collect_rows(with_rating_df) == collect_rows(
        [
            (1, date(2004, 1, 1), 1, "7+"),
            (1, date(2005, 1, 1), 8, "7+"),
            (2, date(2005, 1, 1), 1, "18+"),
        ]
    )
    assert collect_rows(tables["rentals"]) == original_rows


def test_step_errors_propagate_to_caller(spark, shop):
    tables = parquet_tables(spark, shop)
    with pytest.raises(ValueError, match="fortnight"):
        tables["rentals"].transform(
            steps.rentals_per_film, tables["inventory"], period="fortnight"
        )
    with pytest.raises(AnalysisException):
        tables["inventory"].transform(
            steps.with_film_attribute, tables["films"], attribute="colour"
        )
