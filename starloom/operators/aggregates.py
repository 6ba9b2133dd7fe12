"""Aggregations for dimensional loads. All use map-side partial aggregation, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from starloom.operators.joins import Lookup, enrich
from starloom.operators.skew import Key, key_columns
from starloom.schema import TableSpec


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_by_table(results: Iterable[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Union per-table results, tagging each row with its ``table_name``."""
    return union_all(
        df.select(lit(spec.name).alias("table_name"), "*") for spec, df in results
    )


def count_by_grain(
    df: DataFrame, grain: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count the non-null values of ``value_col`` per grain. Rows with a null grain column are dropped."""
    return (
        df.dropna(subset=list(grain))
        .groupBy(*grain)
        .agg(count(value_col).cast("int").alias(output_col))
    )


def max_per_key(df: DataFrame, key: Key, order_cols: Sequence[str]) -> DataFrame:
    """Return the lexicographically greatest ``order_cols`` values for each key, with nulls sorting lowest.

    With a timestamp first, this selects the latest version and breaks ties deterministically.
    """
    keys = key_columns(key)
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def assign_group_ids(
    df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Add ``group_id`` (the minimum ``id_col``) and ``group_size`` (the row count), grouping by ``group_cols``."""
    groups = df.groupBy(*group_cols).agg(
        F.min(id_col).alias("group_id"), count("*").alias("group_size")
    )
    return enrich(df, Lookup(groups, group_cols))
