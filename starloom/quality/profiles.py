"""Exact data profiles of the source tables, for review before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    weekday,
    when,
)

from starloom.operators.aggregates import union_by_table
from starloom.plans.dimensions import rentals_per_day
from starloom.schema import ForeignKey
from starloom.sources.tables import SHOP_TABLES, parquet_tables

BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 4
ALERT_FACTOR = 2


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute ``total_rows``, ``null_rows``, exact ``distinct_values`` and string ``max_length`` per column.

    Grouping sets count every column's values in a single scan. Each column is null outside its own grouping set.
    """
    value_counts = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        count("*").alias("_rows")
    )
    total_cells = coalesce(F.sum("_rows"), lit(0))
    total_rows = (total_cells / len(df.columns)).cast("bigint")
    profiles = [
        struct(
            lit(name).alias("column_name"),
            F.sum(when(isnotnull(name), col("_rows"))).alias("filled_rows"),
            count(name).alias("distinct_values"),
            (F.max(length(name)) if dtype == "string" else lit(None).cast("int")).alias(
                "max_length"
            ),
        )
        for name, dtype in df.dtypes
    ]
    summary = value_counts.agg(
        total_rows.alias("total_rows"), array(profiles).alias("profiles")
    )
    by_column = summary.select("total_rows", inline("profiles")).fillna(
        {"filled_rows": 0}
    )
    null_rows = col("total_rows") - col("filled_rows")
    return by_column.select(
        "column_name",
        "total_rows",
        null_rows.alias("null_rows"),
        "distinct_values",
        "max_length",
    )


def audit_foreign_key(
    child: DataFrame, foreign_key: ForeignKey, parent: DataFrame
) -> DataFrame:
    """Return a one-row summary of the ``child`` rows that an inner join on the key would drop, keep or duplicate.

    Both sides are counted per key value instead of joined, so the cost does not depend on the join's output size.
    """
    key_values = child.select(
        col(foreign_key.column).alias("value"), lit(True).alias("refers")
    ).union(parent.select(foreign_key.parent_column, lit(False)).dropna())
    key_counts = key_values.groupBy("value").agg(
        count_if("refers").alias("rows"), count_if(~col("refers")).alias("parents")
    )
    parent_count = col("parents")
    weights = {
        "null_rows": isnull("value"),
        "unmatched_rows": isnotnull("value") & (parent_count == 0),
        "single_rows": parent_count == 1,
        "multiplied_rows": parent_count > 1,
        "matched_pairs": parent_count,
    }
    totals = [
        F.sum(col("rows") * weight.cast("bigint")).alias(name)
        for name, weight in weights.items()
    ]
    return key_counts.agg(lit(foreign_key.column).alias("column_name"), *totals).fillna(
        0
    )


def volume_alerts(rentals: DataFrame) -> DataFrame:
    """Compare each day's ``rentals`` with the median for the same weekday over the previous eight weeks."""
    window = (
        Window.partitionBy(weekday("sk_date"))
        .orderBy("sk_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    daily_counts = rentals_per_day(rentals).withColumn(
        "earlier", sort_array(collect_list("rentals").over(window))
    )

    num_weeks = size("earlier")
    middle_sum = get("earlier", ((num_weeks - 1) / 2).cast("int")) + get(
        "earlier", (num_weeks / 2).cast("int")
    )
    daily_counts = daily_counts.withColumn(
        "baseline", when(num_weeks >= MIN_BASELINE_WEEKS, middle_sum / 2)
    )
    status = (
        when(isnull("baseline"), "no_baseline")
        .when(col("rentals") < col("baseline") / ALERT_FACTOR, "low")
        .when(col("rentals") > col("baseline") * ALERT_FACTOR, "high")
        .otherwise("normal")
    )
    return daily_counts.select("sk_date", "rentals", "baseline", status.alias("status"))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the ten source tables: row, null and distinct counts, and maximum string length."""
    tables = parquet_tables(spark, source_dir)
    return union_by_table(
        (spec, profile_columns(tables[spec.name])) for spec in SHOP_TABLES
    )


def source_join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each foreign key in the source tables, count the rows that a join on it would drop or duplicate."""
    tables = parquet_tables(spark, source_dir)
    return union_by_table(
        (
            spec,
            audit_foreign_key(
                tables[spec.name], foreign_key, tables[foreign_key.parent]
            ),
        )
        for spec in SHOP_TABLES
        for foreign_key in spec.foreign_keys
    )


def daily_volume_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days below half or above twice their weekday baseline, which suggests a missing or duplicated extract."""
    return volume_alerts(parquet_tables(spark, source_dir)["rentals"])
