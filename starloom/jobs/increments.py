"""Shared helpers for incremental loads: monthly partitioning and merging into affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from starloom.operators.merge import MergeFunction
from starloom.schema import TableSpec
from starloom.scratch import materialize
from starloom.sources.store import Partition, Transaction, list_partitions

# Default split date for jobs that replay a source as an initial load followed by an incremental load.
DEFAULT_CUTOFF = date(2024, 7, 1)


def partition_by_month(spec: TableSpec, name: str | None = None) -> TableSpec:
    """Return a copy of ``spec`` with ``year`` and ``month`` added as its partition columns."""
    monthly_spec = spec.with_fields(year="int", month="int")
    return replace(monthly_spec, name=name or spec.name, partition_by=("year", "month"))


def merge_partitions(
    transaction: Transaction,
    spec: TableSpec,
    changes: DataFrame,
    merge_fn: MergeFunction,
    partitions: Sequence[Partition] | None = None,
) -> None:
    """Overwrite only the given ``partitions`` with ``merge_fn(existing rows, changes)``.

    By default, ``changes`` is materialized in scratch storage to find the affected partitions. If the table has no
    partitions yet, all merged rows are written.
    """
    if not transaction.partitions(spec):
        transaction.replace(spec, merge_fn(spec.empty(changes.sparkSession), changes))
        return
    if partitions is None:
        changes = materialize(changes)
        partitions = list_partitions(changes, spec)
    if partitions:
        transaction.replace_partitions(
            spec, merge_fn(transaction.read(spec, partitions), changes), partitions
        )
