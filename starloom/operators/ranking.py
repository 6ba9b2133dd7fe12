"""Row numbering and ranking that avoid sorting an entire table or large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    try_divide,
)

from starloom.operators.joins import Lookup, enrich, lookup
from starloom.scratch import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in the given order, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. They are materialized before counting,
    so the counts and row numbers refer to the same partitions even if an executor is lost.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_range", shiftright("_place", _ROW_BITS))
    # One row per shuffle partition: small enough for a global window and a broadcast at any table size.
    partition_stats_df = indexed_df.groupBy("_range").agg(
        count("*").alias("rows"), F.min("_place").alias("first_place")
    )
    preceding_count = F.sum("rows").over(Window.orderBy("_range")) - col("rows")
    offsets_df = partition_stats_df.select(
        "_range", (preceding_count + start - col("first_place")).alias("_shift")
    )
    joined_df = indexed_df.join(broadcast(offsets_df), "_range")
    return joined_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def add_exclusive_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount_col`` over the preceding rows in each group. The ordering must have no ties.

    Large groups are range-partitioned. Each partition is summed independently and offset by the preceding totals.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_cols = [*group_cols, "_range"]

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    # Each group has at most one subtotal row per shuffle partition.
    subtotals_df = partitioned_df.groupBy(*partition_cols).agg(
        F.sum(amount_col).alias("_total")
    )
    offsets_df = subtotals_df.select(
        *partition_cols,
        sum_preceding(
            "_total", Window.partitionBy(*group_cols).orderBy("_range")
        ).alias("_shift"),
    )
    local_sums_df = partitioned_df.withColumn(
        "_within",
        sum_preceding(
            amount_col, Window.partitionBy(*partition_cols).orderBy(*order_by)
        ),
    )
    joined_df = lookup(
        local_sums_df, materialize(offsets_df), partition_cols, null_safe=True
    )
    return joined_df.select(
        *df.columns, (col("_shift") + col("_within")).alias(output_col)
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``position``.

    For limits up to 1,000, Spark applies the group limit in each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def rank_by_count(df: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Add ``position`` (SQL ``RANK`` within the group by descending count) and ``share`` of the group's total.

    The window runs over each group's distinct counts instead of its rows. Counts that sum to n have
    fewer than sqrt(2n) distinct values, so even the largest window partition stays small.
    """
    df = materialize(df)
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram_df = df.groupBy(group_col, count_col).agg(count("*").alias("_ties"))
    ranks_df = histogram_df.select(
        group_col,
        count_col,
        try_divide(
            count_col, F.sum(col(count_col) * col("_ties")).over(group_window)
        ).alias("share"),
        (coalesce(F.sum("_ties").over(preceding_window), lit(0)) + 1)
        .cast("int")
        .alias("position"),
    )
    return enrich(df, Lookup(ranks_df, [group_col, count_col]))
