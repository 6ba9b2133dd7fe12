"""Strategies for merging changes into existing data, and change detection by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from starloom.operators.joins import lookup
from starloom.operators.skew import HotKeys, Key, has_small_input, key_columns

# Takes the existing rows and the changes, and returns the rows that replace the existing ones.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def make_additive_merge(*measures: str) -> MergeFunction:
    """Sum the measures of stored and changed rows that agree in all other columns."""

    def sum_measures(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        grain = [column for column in existing_df.columns if column not in measures]
        return (
            existing_df.unionByName(changes_df)
            .groupBy(grain)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )

    return sum_measures


def make_keyed_merge(
    key: Key, merge_fn: MergeFunction, *, keeps_others: bool = False
) -> MergeFunction:
    """Build a merge that applies ``merge_fn`` to existing rows whose key is in the changes, and preserves the rest.

    For a small change set, Spark broadcasts the changed keys, which avoids shuffling all existing rows.
    Set ``keeps_others`` if ``merge_fn`` itself preserves unmatched rows. For a large change set it then receives
    all existing rows, since filtering them would cost an extra full scan and shuffle.
    """

    def merge_matched(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if keeps_others and not has_small_input(changes_df):
            return merge_fn(existing_df, changes_df)
        changed_keys_df = changes_df.select(key_columns(key)).distinct()
        hot = HotKeys(existing_df, key)
        matched_df, unmatched_df = (
            lookup(existing_df, changed_keys_df, key, how, hot=hot)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(merge_fn(matched_df, changes_df))

    return merge_matched


def make_keyed_additive_merge(key: Key, *measures: str) -> MergeFunction:
    """Like :func:`make_additive_merge`, but for existing rows with a unique key. Shuffles them at most once.

    A small change set updates only the matched rows. For a large one, a full aggregation shuffles less than filtering.
    """
    additive_merge = make_additive_merge(*measures)

    def merge(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return (
            make_keyed_merge(key, additive_merge)
            if has_small_input(changes_df)
            else additive_merge
        )(existing_df, changes_df)

    return merge


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Return the keys whose non-null ``value_col`` differs, with ``old``, ``new`` and ``change`` columns.

    ``change`` is ``inserted`` for keys only in ``new_df``, ``deleted`` for keys only in ``old_df``, else ``updated``.
    """
    before_df = old_df.select(*key, col(value_col).alias("old"))
    after_df = new_df.select(*key, col(value_col).alias("new"))
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    diff_df = before_df.join(after_df, list(key), "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return diff_df.withColumn("change", change_type)
