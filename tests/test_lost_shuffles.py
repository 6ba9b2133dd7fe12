"""Test that jobs return the same rows despite repeated shuffle output loss, simulating executor failures."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from starloom.jobs.keys import sequential_key
from starloom.plain_sql import load_statement
from tests.support import assert_matches_sql


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, every_seconds: float, times: int
) -> Iterator[None]:
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def remove_map_outputs_periodically() -> None:
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = Thread(target=remove_map_outputs_periodically)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(("job", "expected"), [(sequential_key, "sequential_key")])
def test_job_recovers_from_lost_shuffle_output(
    spark, sample_dir, spread_out, job, expected
):
    with losing_shuffle_output(spark, every_seconds=0.4, times=40):
        result_df = job(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, load_statement(expected))
