"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of iterative jobs and tells the optimizer its true
size. Each application works in a new subfolder of its own, which is removed when the application ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="starloom-")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, valid until the application or the enclosing :func:`scope` exits."""
    return f"{_scope.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the ``with`` block on exit. Long-running jobs need this to free storage."""
    with files.temporary_folder(spark, _application_folder(spark)) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _application_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = files.make_temp_folder(spark, shared_dir)
    return _application_folders[cache_key]


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. ``options`` are passed to the Parquet writer."""
    spark = rows.sparkSession
    table_dir = new_folder(spark, "table")
    rows.write.options(**(options or {})).parquet(table_dir)
    table = spark.read.schema(rows.schema).parquet(table_dir)
    _table_folders[table] = table_dir
    return table


def is_materialized(rows: DataFrame) -> bool:
    """Check whether ``rows`` is a scratch table returned by :func:`materialize`."""
    return rows in _table_folders


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table_dir := _table_folders.pop(table, None):
            files.remove_own_folder(table.sparkSession, table_dir)
