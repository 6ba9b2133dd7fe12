"""Declarative definition of the rental star schema, which can be saved, edited and run like a custom one."""

from __future__ import annotations

from starloom.plans import star
from starloom.plans.definition import Dimension, Fact, Join, StarDefinition, View
from starloom.schema import TableSpec
from starloom.sources.tables import SHOP_TABLES

_FULL_NAME = "concat(first_name, ' ', last_name)"


def _join_on(key: str, table: str) -> Join:
    return Join(table, on=key, to=key)


def _define_dimension(
    spec: TableSpec, table: str, distinct: bool = False, **expressions: str
) -> dict[str, Dimension]:
    """Define a dimension with the columns and length limits of ``spec``; those not in ``expressions`` pass through."""
    columns = {column: expressions.get(column, column) for column in spec.columns}
    max_lengths = {
        field.name: field.max_length for field in spec.fields if field.max_length
    }
    return {
        spec.name: Dimension(
            table,
            spec.primary_key,
            columns,
            distinct,
            required=True,
            max_lengths=max_lengths,
        )
    }


RENTAL_DEFINITION = StarDefinition(
    sources={
        spec.name: {
            field.name: field.type for field in spec.without("last_update").fields
        }
        for spec in SHOP_TABLES
    },
    views={
        "clerks": View(
            "staff",
            [],
            {"staff_id": "staff_id", "name": _FULL_NAME, "email": "email"},
            distinct=True,
        ),
        "managers": View(
            "staff", [], {"manager_staff_id": "staff_id", "name": _FULL_NAME}
        ),
        "places": View(
            "addresses",
            [_join_on("city_id", "cities"), _join_on("country_id", "countries")],
        ),
        "shops": View(
            "stores",
            [
                _join_on("address_id", "places"),
                _join_on("manager_staff_id", "managers"),
            ],
        ),
        "catalogue": View("films", [_join_on("language_id", "languages")]),
        "copies": View(
            "inventory",
            [_join_on("film_id", "catalogue")],
            {"inventory_id": "inventory_id", "film_id": "film_id"},
        ),
        "credits": View(
            "clerks",
            [Join("shops", "name", "name", null_safe=True)],
            {"staff_id": "staff_id", "store_id": "store_id"},
        ),
        "credited_rentals": View(
            "rentals",
            [_join_on("inventory_id", "copies"), _join_on("staff_id", "credits")],
        ),
    },
    dimensions={
        **_define_dimension(
            star.DIM_CUSTOMER,
            "renters",
            distinct=True,
            sk_customer="customer_id",
            name=_FULL_NAME,
        ),
        **_define_dimension(star.DIM_STAFF, "clerks", sk_staff="staff_id"),
        **_define_dimension(
            star.DIM_DATE,
            "rentals",
            distinct=True,
            sk_date="to_date(rental_date)",
            quarter_name="quarter(rental_date)",
            year="year(rental_date)",
            month="month(rental_date)",
            day="day(rental_date)",
        ),
        **_define_dimension(
            star.DIM_STORE, "shops", sk_store="store_id", state="district"
        ),
        **_define_dimension(
            star.DIM_FILM,
            "catalogue",
            sk_film="film_id",
            rating_code="rating",
            film_duration="length",
            language="name",
        ),
    },
    fact=Fact(
        name=star.FACT_RENTAL.name,
        table="credited_rentals",
        grain={
            "sk_customer": "customer_id",
            "sk_date": "to_date(rental_date)",
            "sk_store": "store_id",
            "sk_film": "film_id",
            "sk_staff": "staff_id",
        },
        measure="count_rentals",
        counted="rental_id",
        dimensions={key.column: key.parent for key in star.FACT_RENTAL.foreign_keys},
    ),
)
