"""Star schemas modelled as table specs with builder functions, including the rental star schema."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.plans import dimensions, facts
from starloom.schema import ForeignKey, TableSpec, required, varchar


@dataclass(frozen=True)
class StarTable:
    """A warehouse table and the function that builds its rows from the source tables.

    ``reuses`` lists the dimensions that a fact's ``build`` accepts as keyword arguments and otherwise builds itself.
    """

    spec: TableSpec
    build: Callable[..., DataFrame]
    reuses: tuple[str, ...] = ()


@dataclass(frozen=True)
class Star:
    """A star schema. If its builders were generated from text, ``definition`` holds that text and identifies it."""

    dimensions: tuple[StarTable, ...]
    fact: StarTable
    definition: str = ""

    @property
    def tables(self) -> tuple[StarTable, ...]:
        """All tables in load order: the dimensions, then the fact table that references them."""
        return (*self.dimensions, self.fact)

    @property
    def specs(self) -> list[TableSpec]:
        return [table.spec for table in self.tables]

    def dimension(self, name: str) -> StarTable:
        by_name = {table.spec.name: table for table in self.dimensions}
        if name not in by_name:
            raise ValueError(
                f"unknown dimension {name!r}; choose from {sorted(by_name)}"
            )
        return by_name[name]


# Warehouse table schemas: columns, string length limits and keys. All columns are NOT NULL.
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    required(sk_customer="bigint") + varchar(name=100, email=100),
    primary_key="sk_customer",
)
DIM_STAFF = TableSpec(
    "dim_staff",
    required(sk_staff="bigint") + varchar(name=100, email=100),
    primary_key="sk_staff",
)
DIM_DATE = TableSpec(
    "dim_date",
    required(sk_date="date", quarter_name="int", year="int", month="int", day="int"),
    primary_key="sk_date",
)
DIM_STORE = TableSpec(
    "dim_store",
    required(sk_store="bigint")
    + varchar(name=100, address=100, city=100, state=100, country=100),
    primary_key="sk_store",
)
DIM_FILM = TableSpec(
    "dim_film",
    (
        *required(sk_film="bigint"),
        *varchar(rating_code=100),
        *required(film_duration="int", rental_duration="int"),
        *varchar(language=100),
        *required(release_year="int"),
        *varchar(title=255),
    ),
    primary_key="sk_film",
)
FACT_RENTAL = TableSpec(
    "fact_rental",
    required(
        sk_customer="bigint",
        sk_date="date",
        sk_store="bigint",
        sk_film="bigint",
        sk_staff="bigint",
        count_rentals="int",
    ),
    foreign_keys=tuple(
        ForeignKey(dimension.primary_key, dimension.name, dimension.primary_key)
        for dimension in (DIM_CUSTOMER, DIM_DATE, DIM_STORE, DIM_FILM, DIM_STAFF)
    ),
)

RENTAL_STAR = Star(
    dimensions=(
        StarTable(DIM_CUSTOMER, dimensions.build_dim_customer),
        StarTable(DIM_STAFF, dimensions.build_dim_staff),
        StarTable(DIM_DATE, dimensions.build_dim_date),
        StarTable(DIM_STORE, dimensions.build_dim_store),
        StarTable(DIM_FILM, dimensions.build_dim_film),
    ),
    fact=StarTable(
        FACT_RENTAL,
        facts.build_fact_rental,
        reuses=(DIM_STAFF.name, DIM_STORE.name, DIM_FILM.name),
    ),
)
