"""Operators over each key's rows in order of time, which stay parallel when one key has a very long history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from starloom.functions.dates import epoch_seconds
from starloom.operators.aggregates import max_per_key
from starloom.operators.joins import Lookup, enrich, lookup
from starloom.operators.skew import shuffle_partition_count
from starloom.scratch import materialize

# A key with more rows than this is not sorted in one task.
LONG_TIMELINE = 10_000
# Only the longest timelines are cut. Any other holds less than a thousandth of the rows.
MAX_SLICED_KEYS = 1_000
MAX_SLICES = 1_000
# An as-of join carries a key's versions along as an array if there are no more than this.
SMALL_HISTORY_THRESHOLD = 64

# For each aggregate, how to compute it over rows and how to combine two partial results, either null.
_AGGREGATES = {
    "max": (F.max, greatest),
    "min": (F.min, least),
    "sum": (F.sum, lambda one, other: coalesce(one + other, one, other)),
}


@dataclass(frozen=True)
class Timelines:
    """A window by key and time in which the ``long_keys`` are cut into slices at ``cuts``.

    Each slice is scanned by its own task, and one summary row per slice carries results across the cuts.
    Keys and times must not be null, and no key may have the same time twice.
    """

    key: str
    time: str
    long_keys: Sequence = ()
    cuts: Sequence[float] = ()

    @classmethod
    def of(cls, rows: DataFrame, key: str, time: str) -> Timelines:
        """Find the long timelines of ``rows``, and cuts that divide their rows evenly."""
        sizes = rows.groupBy(key).count().filter(col("count") > LONG_TIMELINE)
        long_keys = [
            row[key] for row in sizes.orderBy(desc("count")).take(MAX_SLICED_KEYS)
        ]
        if not long_keys:
            return cls(key, time)
        slices = min(MAX_SLICES, 4 * shuffle_partition_count(rows.sparkSession))
        seconds = rows.filter(col(key).isin(long_keys)).select(
            _seconds(time).alias("seconds")
        )
        cuts = seconds.approxQuantile(
            "seconds", [n / slices for n in range(1, slices)], 0.2 / slices
        )
        return cls(key, time, long_keys, sorted(set(cuts)))

    def running(
        self,
        rows: DataFrame,
        name: str,
        aggregate: Literal["max", "min", "sum"],
        value: Column,
        over: Literal["earlier", "later"] = "earlier",
    ) -> DataFrame:
        """Add the aggregate of ``value`` over the key's earlier or later rows; null if there are none."""
        function, combine = _AGGREGATES[aggregate]
        direction = asc if over == "earlier" else desc
        frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        if not self.long_keys:
            whole_key = frame.partitionBy(self.key).orderBy(direction(self.time))
            return rows.withColumn(name, function(value).over(whole_key))

        within_slice = frame.partitionBy(self.key, "_slice").orderBy(
            direction(self.time)
        )
        across_slices = frame.partitionBy(self.key).orderBy(direction("_slice"))
        sliced = materialize(self._sliced(rows))
        carried = (
            sliced.filter(col(self.key).isin(self.long_keys))
            .groupBy(self.key, "_slice")
            .agg(function(value).alias("_carried"))
            .withColumn("_carried", function("_carried").over(across_slices))
        )
        partial = sliced.withColumn(name, function(value).over(within_slice))
        joined = partial.join(carried, [self.key, "_slice"], "left")
        return joined.select(
            *rows.columns, combine(col(name), col("_carried")).alias(name)
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        seconds = when(
            col(self.key).isin(self.long_keys), _seconds(self.time)
        ).otherwise(0.0)
        slicer = Bucketizer(
            splits=[-inf, *self.cuts, inf], inputCol="_seconds", outputCol="_bucket"
        )
        sliced = slicer.transform(rows.withColumn("_seconds", seconds))
        return sliced.select(*rows.columns, col("_bucket").cast("int").alias("_slice"))


def _seconds(time: str) -> Column:
    return epoch_seconds(col(time)).cast("double")


def build_version_history(
    rows: DataFrame, key: str, time: str, tracked: Sequence[str]
) -> DataFrame:
    """Turn observations into numbered versions with ``valid_from``, ``valid_to`` and ``is_current``.

    A version starts wherever a tracked value differs from the observation before. Of observations at the
    same time, the one with the greatest tracked values counts.
    """
    timelines = Timelines.of(rows, key, time)
    observed = max_per_key(rows, [key, time], tracked)
    state = struct(*tracked)
    compared = timelines.running(
        observed, "_previous", "max", struct(time, state.alias("state"))
    )
    starts = compared.filter(~col("_previous.state").eqNullSafe(state)).drop(
        "_previous"
    )
    starts = timelines.running(starts, "_earlier", "sum", lit(1))
    starts = timelines.running(starts, "valid_to", "min", col(time), over="later")
    return starts.select(
        key,
        (coalesce("_earlier", lit(0)) + 1).cast("int").alias("version"),
        *tracked,
        col(time).alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str
) -> DataFrame:
    """Add to each event the columns of its key's latest version at or before it; nulls if there is none.

    Ties in time go to the greatest of the other columns, in their order. No event is lost or multiplied.
    The events of a key with few versions search a short array of them. Where a key has many, its different
    event times are merged with its versions in one ordered scan, so the work is never events x versions.
    """
    values = [
        version_time,
        *(name for name in versions.columns if name not in (key, version_time)),
    ]
    versions = versions.dropna(subset=[key, version_time]).select(
        key, struct(*values).alias("_version")
    )
    busy_keys = (
        versions.groupBy(key)
        .count()
        .filter(col("count") > SMALL_HISTORY_THRESHOLD)
        .select(key)
    )

    found = array_max(
        F.filter("_versions", lambda version: version[version_time] <= col(event_time))
    )
    lookups = []
    if not busy_keys.isEmpty():
        busy_keys = materialize(busy_keys)
        changes = versions.withColumn(event_time, col("_version")[version_time])
        moments = (
            events.select(key, event_time)
            .dropna()
            .unionByName(changes, allowMissingColumns=True)
        )
        in_force = _forward_fill_versions(
            lookup(moments, busy_keys, key, "left_semi"), key, event_time
        )
        lookups.append(Lookup(in_force, [key, event_time], "left"))
        versions = lookup(versions, busy_keys, key, "left_anti")
        found = coalesce("_version", found)
    lookups.append(
        Lookup(
            versions.groupBy(key).agg(collect_list("_version").alias("_versions")),
            key,
            "left",
        )
    )
    return (
        enrich(events, *lookups)
        .withColumn("_found", found)
        .select(*events.columns, "_found.*")
    )


def _forward_fill_versions(moments: DataFrame, key: str, time: str) -> DataFrame:
    """One row per key and time, in which a null ``_version`` is filled with the last one before it."""
    moments = materialize(
        moments.groupBy(key, time).agg(F.max("_version").alias("_version"))
    )
    filled = Timelines.of(moments, key, time).running(
        moments, "_earlier", "max", col("_version")
    )
    return filled.select(key, time, coalesce("_version", "_earlier").alias("_version"))
