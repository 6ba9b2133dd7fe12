"""Schemas and readers for the operational source tables.

Builders take a mapping from table name to DataFrame, so they work the same whether the data comes from
files, the catalog, a database or a plain ``dict``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import ForeignKey, TableSpec, optional, quoted

Tables = Mapping[str, DataFrame]

RENTALS = TableSpec(
    "rentals",
    optional(
        rental_id="bigint",
        rental_date="timestamp_ntz",
        inventory_id="bigint",
        staff_id="bigint",
        customer_id="bigint",
        last_update="timestamp_ntz",
    ),
    foreign_keys=(
        ForeignKey("inventory_id", "inventory", "inventory_id"),
        ForeignKey("staff_id", "staff", "staff_id"),
        ForeignKey("customer_id", "renters", "customer_id"),
    ),
)
RENTERS = TableSpec(
    "renters",
    optional(
        customer_id="bigint",
        first_name="string",
        last_name="string",
        email="string",
        address_id="bigint",
        last_update="timestamp_ntz",
    ),
    foreign_keys=(ForeignKey("address_id", "addresses", "address_id"),),
)
STAFF = TableSpec(
    "staff",
    optional(
        staff_id="bigint",
        first_name="string",
        last_name="string",
        email="string",
        last_update="timestamp_ntz",
    ),
)
STORES = TableSpec(
    "stores",
    optional(store_id="bigint", manager_staff_id="bigint", address_id="bigint"),
    foreign_keys=(
        ForeignKey("manager_staff_id", "staff", "staff_id"),
        ForeignKey("address_id", "addresses", "address_id"),
    ),
)
INVENTORY = TableSpec(
    "inventory",
    optional(inventory_id="bigint", film_id="bigint", store_id="bigint"),
    foreign_keys=(
        ForeignKey("film_id", "films", "film_id"),
        ForeignKey("store_id", "stores", "store_id"),
    ),
)
FILMS = TableSpec(
    "films",
    optional(
        film_id="bigint",
        rating="string",
        length="int",
        rental_duration="int",
        language_id="bigint",
        release_year="int",
        title="string",
    ),
    foreign_keys=(ForeignKey("language_id", "languages", "language_id"),),
)
ADDRESSES = TableSpec(
    "addresses",
    optional(
        address_id="bigint", address="string", city_id="bigint", district="string"
    ),
    foreign_keys=(ForeignKey("city_id", "cities", "city_id"),),
)
CITIES = TableSpec(
    "cities",
    optional(city_id="bigint", city="string", country_id="bigint"),
    foreign_keys=(ForeignKey("country_id", "countries", "country_id"),),
)
COUNTRIES = TableSpec("countries", optional(country_id="bigint", country="string"))
LANGUAGES = TableSpec("languages", optional(language_id="bigint", name="string"))

DEP_NODES = TableSpec(
    "dep_nodes",
    optional(
        node_id="bigint",
        graph_id="bigint",
        name="string",
        status="string",
        attrs="array<struct<attr_name:string,attr_value:string>>",
    ),
)
DEP_EDGES = TableSpec(
    "dep_edges",
    optional(src="bigint", dst="bigint", edge_key="string", graph_id="bigint"),
)

SHOP_TABLES = (
    RENTALS,
    RENTERS,
    STAFF,
    STORES,
    INVENTORY,
    FILMS,
    ADDRESSES,
    CITIES,
    COUNTRIES,
    LANGUAGES,
)
ALL_TABLES = (*SHOP_TABLES, DEP_NODES, DEP_EDGES)

# A rental's business columns, excluding the time at which the row was written to the database.
RENTAL_VALUES = RENTALS.without("last_update")


class LazyTables(Tables):
    """Opens each table on first access, so that a job reads only the sources it needs."""

    def __init__(
        self, open_table: Callable[[TableSpec], DataFrame], specs: Iterable[TableSpec]
    ) -> None:
        self._open_table = open_table
        self._specs = {spec.name: spec for spec in specs}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(self._specs[name])
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._specs)

    def __len__(self) -> int:
        return len(self._specs)


class AccessTrackingTables(dict):
    """Delegates lookups to the given tables and contains only those that have been accessed."""

    def __init__(self, tables: Tables) -> None:
        self._tables = tables

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._tables[name])


def parquet_tables(
    spark: SparkSession, folder: str, specs: Iterable[TableSpec] = ALL_TABLES
) -> Tables:
    """Lazily read the tables stored in ``folder`` as ``NAME.parquet``, each a file or a folder of files."""
    return LazyTables(
        lambda spec: spark.read.schema(spec.ddl).parquet(parquet_path(folder, spec)),
        specs,
    )


def parquet_path(folder: str, spec: TableSpec) -> str:
    return f"{folder}/{spec.name}.parquet"


def catalog_tables(
    spark: SparkSession,
    schema: str | None = None,
    specs: Iterable[TableSpec] = ALL_TABLES,
) -> Tables:
    """Lazily read tables from a catalog schema, or from the session's default schema."""
    prefix = [schema] if schema else []
    return LazyTables(
        lambda spec: spec.select(spark.table(quoted(*prefix, spec.name))), specs
    )
