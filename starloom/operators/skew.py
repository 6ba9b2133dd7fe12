"""Input size estimation and hot key detection for planning shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, posexplode

Key = str | Sequence[str]

MAX_HOT_VALUES = 1_000
# Sized so that a value at the hot key threshold appears in the sample about 100 times.
SAMPLE_BYTES_PER_VALUE = 4_000
# Rows take many times their on-disk size in hash tables and sorts, so each task gets a fraction of the advisory size.
TASKS_PER_ADVISORY_SIZE = 8
MAX_TASKS = 100_000


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's automatic broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would plan to broadcast ``df``. Spark greatly overestimates the size after a join."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= broadcast_threshold(df.sparkSession)


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source tables of ``df``. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the broadcast threshold."""
    return input_bytes(df) <= broadcast_threshold(df.sparkSession)


def repartition_by_input_size(df: DataFrame, *keys: str, growth: int = 1) -> DataFrame:
    """Repartition by key, scaling the partition count with the input size to keep partition size constant.

    ``growth`` is the number of rows produced per input row. Adaptive query execution does not coalesce these partitions:
    it sizes by compressed bytes, ignoring the memory needed by multiple aggregations and sorts in one task.
    """
    spark = df.sparkSession
    advisory_size_entry = getattr(
        spark._jvm, "org.apache.spark.sql.internal.SQLConf"
    ).ADVISORY_PARTITION_SIZE_IN_BYTES()
    sql_conf = spark._jsparkSession.sessionState().conf()
    input_size = input_bytes(df)
    if input_size >= sql_conf.defaultSizeInBytes():
        return df.repartition(shuffle_partition_count(spark), *keys)
    num_partitions = (
        input_size
        * growth
        * TASKS_PER_ADVISORY_SIZE
        // sql_conf.getConf(advisory_size_entry)
    )
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        min(MAX_TASKS, max(num_partitions, spark.sparkContext.defaultParallelism)),
        *keys,
    )


def key_hash(columns: Sequence[str], dtypes: Sequence[str]) -> Column:
    """Hash the columns after casting to ``dtypes``. Integers are widened to bigint so equal values hash equally."""
    widened_types = [
        "bigint" if dtype in ("tinyint", "smallint", "int") else dtype
        for dtype in dtypes
    ]
    return F.hash(
        *(col(name).cast(dtype) for name, dtype in zip(columns, widened_types))
    ).cast("bigint")


class HotKeys:
    """Detects hot key values: those that would each fill at least a quarter of an average shuffle partition.

    Detection is lazy, covers all keys in one pass over a sample, and finds at most ``MAX_HOT_VALUES``
    values per key. It only affects partitioning, never query results.
    """

    def __init__(self, df: DataFrame, *keys: Key) -> None:
        self._rows = df
        self._keys = [key_columns(key) for key in keys]

    def hashes(self, key: Key) -> list[int]:
        """Return the :func:`key_hash` of each hot value, or an empty list for a key not passed to the constructor."""
        if key_columns(key) not in self._keys:
            return []
        return [
            row.hash
            for row in self._hot_values
            if row.key == self._keys.index(key_columns(key))
        ]

    def is_hot(self, key: str) -> Column:
        """Return a boolean column that is true where the ``key`` column holds a hot value."""
        return key_hash([key], [dict(self._rows.dtypes)[key]]).isin(self.hashes(key))

    @cached_property
    def _hot_values(self) -> list[Row]:
        df = self._rows
        dtypes = dict(self._rows.dtypes)
        num_partitions = shuffle_partition_count(self._rows.sparkSession)
        max_values = min(MAX_HOT_VALUES, 4 * num_partitions)
        sample_df = df.sample(
            min(1.0, max_values * SAMPLE_BYTES_PER_VALUE / max(1, input_bytes(df))),
            seed=0,
        )
        hashes = [key_hash(key, [dtypes[name] for name in key]) for key in self._keys]
        # Every row includes the literal, so its count sorts first and equals the sample size.
        hashes_df = sample_df.select(
            posexplode(array(*hashes, lit(0))).alias("key", "hash")
        )
        top_counts = (
            hashes_df.groupBy("key", "hash")
            .count()
            .orderBy(desc("count"))
            .take(len(hashes) * max_values + 1)
        )
        return [
            row
            for row in top_counts
            if row["count"] > max(1, top_counts[0]["count"] / max_values)
        ]
