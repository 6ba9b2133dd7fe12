"""Load a star schema from a saved definition, with a sales orders schema as the example."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom import scratch
from starloom.jobs.star_load import load_star
from starloom.plans.definition import Dimension, Fact, Join, StarDefinition, View
from starloom.plans.star import Star
from starloom.sources.tables import parquet_tables
from starloom.sources.warehouse import Warehouse

ORDERS_STAR = StarDefinition(
    sources={
        "lineitem": {
            "l_orderkey": "bigint",
            "l_partkey": "bigint",
            "l_suppkey": "bigint",
            "l_linenumber": "int",
        },
        "orders": {
            "o_orderkey": "bigint",
            "o_custkey": "bigint",
            "o_orderdate": "timestamp_ntz",
        },
        "customer": {"c_custkey": "bigint", "c_name": "string"},
        "part": {"p_partkey": "bigint", "p_name": "string"},
        "supplier": {"s_suppkey": "bigint", "s_name": "string"},
    },
    views={
        "order_lines": View(
            "lineitem", [Join("orders", on="l_orderkey", to="o_orderkey")]
        )
    },
    dimensions={
        "dim_customer": Dimension(
            "customer", "sk_customer", {"sk_customer": "c_custkey", "name": "c_name"}
        ),
        "dim_part": Dimension(
            "part", "sk_part", {"sk_part": "p_partkey", "name": "p_name"}
        ),
        "dim_supplier": Dimension(
            "supplier", "sk_supplier", {"sk_supplier": "s_suppkey", "name": "s_name"}
        ),
    },
    fact=Fact(
        name="fact_order_lines",
        table="order_lines",
        grain={
            "sk_customer": "o_custkey",
            "sk_date": "to_date(o_orderdate)",
            "sk_part": "l_partkey",
            "sk_supplier": "l_suppkey",
        },
        measure="count_lines",
        counted="l_linenumber",
        dimensions={
            "sk_customer": "dim_customer",
            "sk_part": "dim_part",
            "sk_supplier": "dim_supplier",
        },
    ),
)


def run_saved_star(definition_path: str, source_dir: str, warehouse: Warehouse) -> Star:
    """Load the warehouse from Parquet sources using a saved definition and return the star schema."""
    spark = warehouse.spark
    definition = StarDefinition.load(spark, definition_path)
    star = definition.to_star(spark)
    load_star(
        parquet_tables(spark, source_dir, definition.source_specs), warehouse, star
    )
    return star


def saved_star_job(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save the orders star definition, run it from the file, and return the stored order line counts by
    customer, day, part and supplier.
    """
    path = f"{scratch.new_folder(spark, 'definition')}/orders_star.json"
    ORDERS_STAR.save(spark, path)
    with Warehouse(spark, warehouse_dir) as warehouse:
        return warehouse.read(run_saved_star(path, source_dir, warehouse).fact.spec)
