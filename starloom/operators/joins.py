"""Skew-resistant joins between a large DataFrame and a lookup table.

Spark broadcasts a small lookup table automatically after checking its size. For a large table, both sides
are shuffled by join key and salt (``_lane``): rows with a hot key are spread across many salt buckets, and
the lookup rows for that key are replicated to every bucket.

The salt column helps even when every key has a single bucket. It stops the join from sharing a shuffle with
an upstream or downstream aggregation, which adaptive query execution (AQE) needs to split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.operators import skew
from starloom.operators.skew import HotKeys, Key, key_columns
from starloom.schema import quoted
from starloom.scratch import materialize

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its join specification. Duplicate keys in the table can fan out input rows.

    ``on`` names the input's join keys, and ``to`` names the table's join keys if they differ.
    A key column with the same name on both sides is kept once. Null keys match only with ``null_safe``.
    """

    table: DataFrame
    on: Key
    how: JoinType = "inner"
    to: Key | None = None
    null_safe: bool = False

    @cached_property
    def needs_shuffle(self) -> bool:
        """Whether both the table's estimated size and its input size exceed the broadcast threshold."""
        return not skew.is_broadcastable(self.table) and not skew.has_small_input(
            self.table
        )

    def apply(self, df: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Join ``df`` to the lookup table, salting the keys in ``hot`` if the join needs a shuffle."""
        return self.measured_for(df)._join(df, hot)

    def measured_for(self, df: DataFrame) -> Lookup:
        """Return this lookup, with its table materialized if that can avoid shuffling a large ``df``.

        Spark overestimates the size of a join of small tables, and would plan a shuffle before seeing the actual size.
        """
        if (
            self.needs_shuffle
            or skew.is_broadcastable(self.table)
            or skew.has_small_input(df)
        ):
            return self
        return replace(self, table=materialize(self.table))

    def _join(self, df: DataFrame, hot: HotKeys | None) -> DataFrame:
        lookup_df = self.table
        key_pairs = list(
            zip(key_columns(self.on), key_columns(self.to or self.on), strict=True)
        )
        if self.needs_shuffle:
            df, lookup_df = _salt_join_inputs(
                df, lookup_df, key_pairs, hot.hashes(self.on) if hot else []
            )
            key_pairs.append(("_lane", "_lane"))
        aliases = {to: f"_table_{to}" for on, to in key_pairs if on == to}
        equality_op = "<=>" if self.null_safe else "="
        condition = expr(
            " AND ".join(
                f"{quoted(on)} {equality_op} {quoted(aliases.get(to, to))}"
                for on, to in key_pairs
            )
        )
        return df.join(lookup_df.withColumnsRenamed(aliases), condition, self.how).drop(
            *aliases.values(), "_lane"
        )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: JoinType = "inner",
    *,
    to: Key | None = None,
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply one :class:`Lookup` without scanning ``df`` for hot keys. Useful when ``df`` is expensive to compute.

    Pass the hot keys of its persisted source table as ``hot``, or leave skew handling to AQE.
    """
    return Lookup(lookup_df, on, how, to, null_safe).apply(df, hot)


def enrich(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Apply lookups in order to persisted data. If any lookup table is large, one extra scan detects hot keys."""
    shuffle_keys = [
        spec.on
        for spec in lookups
        if spec.needs_shuffle and set(key_columns(spec.on)) <= set(df.columns)
    ]
    hot = HotKeys(df, *shuffle_keys)
    return reduce(lambda joined_df, spec: spec.apply(joined_df, hot), lookups, df)


def membership_lookup(
    lookup_df: DataFrame, column: str, on: str, flag_col: str
) -> Lookup:
    """Build a deduplicated lookup that adds ``flag_col``: true if ``on`` occurs in ``column``, otherwise null."""
    return Lookup(
        lookup_df.select(col(column).alias(on))
        .distinct()
        .withColumn(flag_col, lit(True)),
        on,
        "left",
    )


def flatten_hierarchy(
    levels: Sequence[DataFrame], join_keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Denormalize tables ordered from finest to coarsest grain; ``join_keys[n]`` joins level n to the next.

    The coarse levels are joined first, so the largest table takes part in only one join.
    """
    flattened_df = levels[-1]
    for level_df, join_key in reversed(list(zip(levels[:-1], join_keys, strict=True))):
        flattened_df = enrich(level_df, Lookup(flattened_df, join_key, how))
    return flattened_df


def _salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    key_pairs: Sequence[tuple[str, str]],
    hot_hashes: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    left_keys, right_keys = zip(*key_pairs)
    # Hashes depend on the data type, so cast both sides to the common type Spark uses to compare them.
    common_types = [
        dtype
        for _, dtype in df.select(*left_keys)
        .union(lookup_df.select(*right_keys))
        .dtypes
    ]
    left_hash = skew.key_hash(left_keys, common_types)
    right_hash = skew.key_hash(right_keys, common_types)
    if not hot_hashes:
        return df.withColumn("_lane", _zero_salt(left_hash)), lookup_df.withColumn(
            "_lane", _zero_salt(right_hash)
        )

    def salt_bucket_count(key_hash: Column) -> Column:
        return when(
            key_hash.isin(hot_hashes), 4 * skew.shuffle_partition_count(df.sparkSession)
        ).otherwise(1)

    # The partition ID spreads duplicate rows across buckets. Unlike a random salt or a row's position, the
    # partition ID and row content are stable across task retries, so the salt is deterministic.
    salt = xxhash64(
        spark_partition_id(),
        *(quoted(name) for name, dtype in df.dtypes if "map<" not in dtype),
    )
    return (
        df.withColumn("_lane", pmod(salt, salt_bucket_count(left_hash))),
        lookup_df.withColumn(
            "_lane",
            explode(sequence(lit(0).cast("bigint"), salt_bucket_count(right_hash) - 1)),
        ),
    )


def _zero_salt(key_hash: Column) -> Column:
    """Return an always-zero salt, which compresses well in a shuffle. A literal would be optimized out of the join."""
    return shiftright(F.abs(key_hash), 32)
