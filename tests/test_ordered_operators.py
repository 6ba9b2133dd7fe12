"""Compare row numbering, ranking, version history, as-of joins and sessionization with plain Python on skewed data."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from starloom.operators import timeline
from starloom.operators.ranking import (
    number_rows,
    rank_by_count,
    top_per_group,
    add_exclusive_running_total,
)
from starloom.operators.sessions import merge_sessions
from tests.support import executed_plan, create_df, collect_rows

START = datetime(1969, 12, 31, 20)


def nulls_lowest(value: str | None) -> tuple:
    return (value is not None, value or "")


@pytest.fixture
def observations() -> list[tuple]:
    rng = Random(3)
    keys = [0] * 400 + [1] * 100 + list(range(2, 30)) * 3
    return [
        (
            key,
            START + timedelta(minutes=rng.randrange(500)),
            rng.choice([None, "a", "b"]),
        )
        for key in keys
    ]


@pytest.fixture(params=["whole", "sliced"])
def any_timeline_length(request, monkeypatch):
    if request.param == "sliced":
        monkeypatch.setattr(timeline, "LONG_TIMELINE", 20)


def test_rows_are_numbered_without_gaps(spark, any_layout):
    rows = [(n % 7, (n * 7919) % 1009 - 500) for n in range(1000)]
    numbered_df = number_rows(
        create_df(spark, "a int, b int", rows), [desc("a"), "b"], "n", start=11
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert collect_rows(numbered_df) == collect_rows(
        (*row, n) for n, row in enumerate(sorted_rows, 11)
    )


def test_tied_counts_get_the_same_rank(spark):
    counts_df = create_df(
        spark,
        "g int, who string, n bigint",
        [(1, "a", 4), (1, "b", 4), (1, "c", 2), (2, "a", 1)],
    )
    assert collect_rows(rank_by_count(counts_df, "g", "n").drop("n")) == collect_rows(
        [(1, "a", 0.4, 1), (1, "b", 0.4, 1), (1, "c", 0.2, 3), (2, "a", 1.0, 1)]
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("g", col("id") % 2), ["g"], [desc("id")], 2
    )
    assert collect_rows(top_df) == collect_rows(
        [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)]
    )
    assert "Partial" in executed_plan(top_df)


def test_long_timelines_are_split_into_many_slices(spark, observations, monkeypatch):
    monkeypatch.setattr(timeline, "LONG_TIMELINE", 20)
    timelines = timeline.Timelines.of(
        create_df(spark, "k int, t timestamp_ntz, v string", observations), "k", "t"
    )
    assert timelines.long_keys == [0, 1] and len(timelines.cuts) > 20


def test_version_history(spark, observations, any_timeline_length):
    expected = []
    for key in {key for key, _, _ in observations}:
        key_rows = sorted(
            (time, nulls_lowest(value), value)
            for k, time, value in observations
            if k == key
        )
        value_by_time = {time: value for time, _, value in key_rows}
        starts = [
            next(run)
            for _, run in groupby(value_by_time.items(), key=lambda entry: entry[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, n, v, time, end, end is None)
            for n, ((time, v), end) in enumerate(zip(starts, ends), 1)
        ]

    observations_df = create_df(spark, "k int, t timestamp_ntz, v string", observations)
    assert collect_rows(
        timeline.build_version_history(observations_df, "k", "t", ["v"])
    ) == collect_rows(expected)


def test_as_of_join(spark, observations, any_timeline_length, any_layout):
    rng = Random(4)
    timestamps = [
        None,
        *(START + timedelta(minutes=minute) for minute in range(-20, 520)),
    ]
    events = [
        (rng.choice([0, 0, 1, None, rng.randrange(35)]), rng.choice(timestamps))
        for _ in range(600)
    ]

    def lookup_as_of(key, as_of):
        candidates = [
            (time, nulls_lowest(v), v)
            for k, time, v in observations
            if k == key and as_of and time <= as_of
        ]
        time, _, value = max(candidates, default=(None, None, None))
        return time, value

    joined_df = timeline.as_of_join(
        create_df(spark, "k int, at timestamp_ntz", events),
        create_df(spark, "k int, t timestamp_ntz, v string", observations),
        "k",
        "at",
        "t",
    )
    assert collect_rows(joined_df) == collect_rows(
        (*event, *lookup_as_of(*event)) for event in events
    )


def test_batch_and_incremental_sessionization_match(spark, observations):
    gap, expected = timedelta(minutes=3), []
    for key, time in sorted((key, time) for key, time, _ in observations):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1][2:] = [time, expected[-1][3] + 1]
        else:
            expected.append([key, time, time, 1])

    def to_sessions(events):
        return create_df(
            spark,
            "k int, s timestamp_ntz, e timestamp_ntz, n bigint",
            [(k, t, t, 1) for k, t, _ in events],
        )

    def merge(sessions_df):
        return merge_sessions(sessions_df, "k", "s", "e", "n", gap)

    assert collect_rows(merge(to_sessions(observations))) == collect_rows(expected)
    assert collect_rows(
        merge(
            merge(to_sessions(observations[::2])).union(to_sessions(observations[1::2]))
        )
    ) == collect_rows(expected)


def test_running_totals_carry_across_range_partitions(spark, spread_out):
    rows = [(None if n % 3 else n % 4, n, n % 7) for n in range(600)]
    totals = {}
    expected = []
    for group, position, amount in rows:
        expected.append((group, position, amount, totals.get(group, 0)))
        totals[group] = totals.get(group, 0) + amount
    df = create_df(spark, "kind int, place int, amount int", rows[::-1])
    assert collect_rows(
        add_exclusive_running_total(df, ["kind"], ["place"], "amount", "before")
    ) == collect_rows(expected)
