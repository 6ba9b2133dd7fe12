"""Helpers for inspecting shuffle schemas and partition counts in a physical plan."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tests.support import settings


def _exchanges(node: JavaObject) -> Iterator[JavaObject]:
    if node.nodeName() == "Exchange":
        yield node
    for index in range(node.children().size()):
        yield from _exchanges(node.children().apply(index))


def _shuffles(df: DataFrame) -> list[JavaObject]:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return list(_exchanges(df.select("*")._jdf.queryExecution().executedPlan()))


def shuffled_schemas(df: DataFrame) -> list[str]:
    """Return the schema of each shuffle, formatted as ``name:type,...``."""
    return [
        shuffle.schema().catalogString().removeprefix("struct<")[:-1]
        for shuffle in _shuffles(df)
    ]


def max_shuffle_partitions(df: DataFrame) -> int:
    """Return the largest partition count of any shuffle in the plan."""
    return max(shuffle.numPartitions() for shuffle in _shuffles(df))
