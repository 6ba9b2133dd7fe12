"""Load metrics: rejection reasons and row-level changes to the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, split, struct, when

from starloom.jobs.increments import DEFAULT_CUTOFF
from starloom.jobs.star_load import load_from_folder, load_star, quarantine_of
from starloom.operators.aggregates import union_by_table
from starloom.operators.constraints import PROBLEMS
from starloom.operators.merge import diff_by_key
from starloom.plans.star import RENTAL_STAR
from starloom.plans.versions import as_of
from starloom.schema import TableSpec
from starloom.sources.tables import parquet_tables
from starloom.sources.warehouse import Warehouse


def count_problems(rejected: DataFrame) -> DataFrame:
    """Count rows per ``problem``: all that have it (``rejected_rows``) and those with no other (``sole_cause_rows``)."""
    combinations = (
        rejected.groupBy(PROBLEMS)
        .count()
        .withColumn("problem", explode(split(PROBLEMS, ",")))
    )
    sole_cause_count = when(col("problem") == col(PROBLEMS), col("count")).otherwise(0)
    return combinations.groupBy("problem").agg(
        F.sum("count").alias("rejected_rows"),
        F.sum(sole_cause_count).alias("sole_cause_rows"),
    )


def count_changes(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row of insert, update and delete counts. Fact rows are identified by their foreign keys."""
    key_cols = (
        [spec.primary_key]
        if spec.primary_key
        else [foreign_key.column for foreign_key in spec.foreign_keys]
    )
    value_spec = spec.without(*key_cols)
    # A struct distinguishes null values from a missing row. A single non-nullable column can skip that overhead.
    is_single_non_nullable = (
        len(value_spec.fields) == 1 and not value_spec.fields[0].nullable
    )
    values = (
        col(value_spec.columns[0])
        if is_single_non_nullable
        else struct(*value_spec.columns)
    )
    changes = diff_by_key(
        old.withColumn("values", values),
        new.withColumn("values", values),
        key_cols,
        "values",
    )
    change_types = ("inserted", "updated", "deleted")
    return changes.agg(
        *(
            count_if(col("change") == kind).alias(f"{kind}_rows")
            for kind in change_types
        )
    )


def quarantine_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star schema and count rejected rows by table and problem, to help prioritize fixes."""
    warehouse = load_from_folder(spark, source_dir, warehouse_dir)
    return union_by_table(
        (spec, count_problems(warehouse.read(quarantine_of(spec))))
        for spec in RENTAL_STAR.specs
    )


def star_reload_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the star schema as of ``cutoff``, run a full reload, and count the resulting changes per table.

    The sources are append-only, so a row is deleted only when a new version causes it to be quarantined.
    """
    tables = parquet_tables(spark, source_dir)
    with Warehouse(spark, warehouse_dir) as warehouse:
        load_star(
            as_of(tables, cutoff, "rentals", "renters", "staff"),
            warehouse,
            label=f"as of {cutoff}",
        )
        snapshots = {spec: warehouse.read(spec) for spec in RENTAL_STAR.specs}
        load_star(tables, warehouse)
    return union_by_table(
        (spec, count_changes(old, warehouse.read(spec), spec))
        for spec, old in snapshots.items()
    )
