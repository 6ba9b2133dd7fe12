"""Gap-based sessionization of activity intervals per key."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from starloom.functions.dates import epoch_seconds
from starloom.operators.skew import repartition_by_input_size


def merge_sessions(
    intervals_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    count_col: str,
    gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, summing their counts.

    Events are zero-length intervals and existing sessions are intervals too, so this both builds sessions and
    extends them with late-arriving events. Intervals starting in the same ``gap``-wide time bucket always merge,
    so they are pre-aggregated before the shuffle. The window therefore sees one row per bucket, even for hot keys.
    The number of tasks that sort and merge the buckets scales with the input, keeping task size constant.
    """
    agg_exprs = (
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(count_col).alias(count_col),
    )
    time_bucket = floor(
        epoch_seconds(col(start_col)) * 1_000_000 / (gap // timedelta(microseconds=1))
    )
    buckets_df = repartition_by_input_size(
        intervals_df.groupBy(key, time_bucket.alias("_slot")).agg(*agg_exprs), key
    )

    window = Window.partitionBy(key).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "_opens", when(col(start_col) - previous_max_end <= lit(gap), 0).otherwise(1)
    )
    sessionized_df = flagged_df.withColumn("_session", F.sum("_opens").over(window))
    return sessionized_df.groupBy(key, "_session").agg(*agg_exprs).drop("_session")
