"""Dry-run checks of what a rental star schema load would reject, one per constraint type. Nothing is loaded."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.operators import constraints
from starloom.operators.aggregates import union_by_table
from starloom.plans.star import DIM_DATE, RENTAL_STAR, StarTable
from starloom.schema import TableSpec
from starloom.sources.tables import Tables, parquet_tables

# Skip the date dimension: it has no string columns, and its keys are unique by construction.
_SOURCED_DIMENSIONS = [
    table for table in RENTAL_STAR.dimensions if table.spec is not DIM_DATE
]


def check_tables(
    tables: Tables,
    star_tables: Iterable[StarTable],
    check: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    """Build each table, run ``check`` on it and union the results, tagged with ``table_name``."""
    return union_by_table(
        (table.spec, check(table.build(tables), table.spec)) for table in star_tables
    )


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row and null counts for every column of the six star schema tables."""
    return check_tables(
        parquet_tables(spark, source_dir), RENTAL_STAR.tables, constraints.null_counts
    )


def check_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dimension strings that exceed their column's maximum length, ignoring trailing spaces."""
    return check_tables(
        parquet_tables(spark, source_dir),
        _SOURCED_DIMENSIONS,
        constraints.overlong_texts,
    )


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate dimension primary keys. One distinct row means exact duplicates; more mean a conflict."""
    return check_tables(
        parquet_tables(spark, source_dir),
        _SOURCED_DIMENSIONS,
        constraints.repeated_keys,
    )


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign keys with no valid dimension row, with the number of fact rows and rentals each affects."""
    tables = parquet_tables(spark, source_dir)
    fact = RENTAL_STAR.fact
    valid_keys = {
        table.spec.name: constraints.get_valid_keys(table.build(tables), table.spec)
        for table in RENTAL_STAR.dimensions
    }
    aggregations = {"fact_rows": count("*"), "rentals": F.sum("count_rentals")}
    return constraints.find_orphan_keys(
        fact.build(tables), fact.spec, valid_keys, **aggregations
    )
