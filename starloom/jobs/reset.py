"""Drop and rebuild a warehouse while protecting its source schema."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from starloom import scratch
from starloom.concurrency import run_concurrently
from starloom.operators.aggregates import union_all
from starloom.plans.star import RENTAL_STAR
from starloom.schema import quoted
from starloom.sources import catalog, files
from starloom.sources.tables import RENTALS, STAFF, Tables, catalog_tables, parquet_path
from starloom.sources.warehouse import Warehouse

_SOURCES = (RENTALS, STAFF)
_DIMENSIONS = (RENTAL_STAR.dimension("dim_date"), RENTAL_STAR.dimension("dim_staff"))


def count_schema_rows(spark: SparkSession, schema: str) -> int:
    """Return the total row count across a schema's tables, or 0 if the schema does not exist."""
    names = (
        catalog.list_tables(spark, schema)
        if schema.lower() in catalog.list_schemas(spark)
        else []
    )
    return (
        union_all(spark.table(quoted(schema, name)).select() for name in names).count()
        if names
        else 0
    )


def _write_dimensions(tables: Tables, warehouse: Warehouse) -> None:
    dimension_tables = [
        (dimension.spec, dimension.build(tables)) for dimension in _DIMENSIONS
    ]
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark, lambda table: transaction.replace(*table), dimension_tables
        )
    warehouse.create(spec for spec, _ in dimension_tables)


def warehouse_reset_job(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a reset check on a warehouse of the date and staff dimensions and return the state after each step.

    The check attempts to drop the source schema by its lowercase and uppercase names, drops the warehouse twice,
    and rebuilds the warehouse from unqualified table names with the source schema as the default.
    """
    source_schema = f"source_{uuid4().hex[:12]}"
    catalog.create_schema(spark, source_schema, scratch.new_folder(spark, "schema"))
    try:
        for spec in _SOURCES:
            catalog.create_table(
                spark,
                source_schema,
                spec,
                files.qualify_path(spark, parquet_path(source_dir, spec)),
            )
        with Warehouse(spark, warehouse_dir) as warehouse:
            return _run_reset_check(spark, source_schema, warehouse)
    finally:
        # This job created the schema and its tables are external, so dropping it leaves the source files intact.
        catalog.drop_schema(spark, source_schema, protected=())


def _run_reset_check(
    spark: SparkSession, source_schema: str, warehouse: Warehouse
) -> DataFrame:
    _write_dimensions(catalog_tables(spark, source_schema), warehouse)

    def rebuild() -> str:
        with catalog.default_schema(spark, source_schema):
            _write_dimensions(catalog_tables(spark), warehouse)
        return "rebuilt"

    steps = (
        lambda: catalog.drop_schema(spark, source_schema, protected=[source_schema]),
        lambda: catalog.drop_schema(
            spark, source_schema.upper(), protected=[source_schema]
        ),
        lambda: warehouse.drop(protected=[source_schema]),
        lambda: warehouse.drop(protected=[source_schema]),
        rebuild,
    )
    step_results = [
        struct(
            lit(step_number).alias("step"),
            lit(str(step())).alias("outcome"),
            lit(warehouse.schema in catalog.list_schemas(spark)).alias(
                "warehouse_listed"
            ),
            lit(count_schema_rows(spark, source_schema))
            .cast("bigint")
            .alias("source_rows"),
            lit(count_schema_rows(spark, warehouse.schema))
            .cast("bigint")
            .alias("warehouse_rows"),
        )
        for step_number, step in enumerate(steps, start=1)
    ]
    return spark.range(1).select(inline(array(step_results)))
