"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.jobs.saved_star import ORDERS_STAR
from starloom.schema import TableSpec
from starloom.sources.tables import ALL_TABLES

SOURCES = (*ALL_TABLES, *ORDERS_STAR.source_specs)

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<attr_name:string,attr_value:string>>": pa.list_(
        pa.struct({"attr_name": pa.string(), "attr_value": pa.string()})
    ),
}


def write_file(path: Path, spec: TableSpec, rows: Iterable[Sequence]) -> None:
    schema = pa.schema({field.name: _ARROW_TYPES[field.type] for field in spec.fields})
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables to a folder as Parquet. Omitted tables are written empty."""
    for spec in SOURCES:
        write_file(folder / f"{spec.name}.parquet", spec, tables.get(spec.name, []))
    return str(folder)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(table: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, with floats rounded to 12 significant digits."""
    rows = table.collect() if isinstance(table, DataFrame) else table
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return _run_sql(folder, sql)[1]


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    columns, expected = _run_sql(folder, sql)
    assert df.columns == columns
    actual = collect_rows(df)
    assert actual == collect_rows(expected), {
        "extra": actual - collect_rows(expected),
        "missing": collect_rows(expected) - actual,
    }


def _run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for spec in SOURCES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS SELECT * FROM '{folder}/{spec.name}.parquet'"
            )
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def for_each_folder(
    spark: SparkSession,
    folders: Iterable[str],
    check: Callable[[SparkSession, str], None],
) -> None:
    """Run ``check`` on the dataset folders concurrently, each in its own Spark session."""

    def run_check(folder: str) -> None:
        try:
            check(spark.newSession(), folder)
        except Exception as exc:
            exc.add_note(f"with the tables in {folder}")
            raise

    run_concurrently(spark, run_check, folders)


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
