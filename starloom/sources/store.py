"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place deletes the old rows before the new ones are durable. Here every write
goes to a new folder, and a small versioned JSON commit file then records which folders make up each table::

    ROOT/fact_rental_live/write=w3f.../year=2024/month=5/part-....parquet
    ROOT/_commits/0000000007.json

A job that fails before the commit file is written changes no table. The same file stores *marks*, such as the
last applied batch ID, so that data and progress stay consistent. Data files are never modified or deleted.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from threading import RLock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starloom import scratch
from starloom.schema import TableSpec, optional, quoted
from starloom.sources import files

Partition = tuple[int, ...]


class ConcurrentModificationError(RuntimeError):
    """Another job modified the same table or mark while a transaction was open."""


@dataclass(frozen=True)
class StoredTable:
    """A table's column types and the leaf folders that hold its data, relative to the root."""

    types: dict[str, str]
    partition_by: list[str]
    folders: list[str]

    @classmethod
    def of(cls, spec: TableSpec, folders: Iterable[str] = ()) -> StoredTable:
        return cls(
            {column.name: column.type for column in spec.fields},
            list(spec.partition_by),
            list(folders),
        )

    def partition_of(self, folder: str) -> Partition:
        values = dict(segment.split("=") for segment in folder.split("/")[1:])
        return tuple(int(values[column]) for column in self.partition_by)


@dataclass(frozen=True)
class Commit:
    """A snapshot of all tables and marks. In a transaction's pending changes, ``None`` denotes a deletion."""

    tables: dict[str, StoredTable | None] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the stored table, validating its schema against ``spec``. An unwritten table has no folders."""
        declared = StoredTable.of(spec)
        stored = self.tables.get(spec.name) or declared
        if replace(stored, folders=[]) != declared:
            raise ValueError(
                f"{spec.name} is stored with other columns or partitions: {stored.types}"
            )
        return stored

    def changed_by(self, changes: Commit) -> Commit:
        def apply_updates(current: dict, updates: dict) -> dict:
            return {
                name: value
                for name, value in (current | updates).items()
                if value is not None
            }

        return Commit(
            apply_updates(self.tables, changes.tables),
            apply_updates(self.marks, changes.marks),
        )


class TableStore:
    """The tables under one root folder. Without a root, they are temporary and last as long as the application."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or scratch.new_folder(spark, "warehouse")
        )
        self._lock = RLock()
        names = files.list_names(spark, f"{self.root}/_commits")
        self._version = max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )
        self._commit = self._read_commit(self._version) if self._version else Commit()

    def read(
        self, spec: TableSpec, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the latest snapshot of the table, or only the given partitions. An unwritten table is empty."""
        return Transaction(self).read(spec, partitions)

    def spec_of(self, name: str) -> TableSpec:
        """Return the schema and partition columns of an existing table."""
        tables = self.latest().tables
        if name not in tables:
            raise ValueError(
                f"no table {name!r} in {self.root}; it has {sorted(tables)}"
            )
        return TableSpec(
            name,
            optional(**tables[name].types),
            partition_by=tuple(tables[name].partition_by),
        )

    def compact(self, spec: TableSpec) -> None:
        """Rewrite each partition that appends have fragmented into a single folder."""
        with self.transaction() as transaction:
            table = transaction.base.table(spec)
            folder_counts = Counter(map(table.partition_of, table.folders))
            if fragmented := [
                partition for partition, count in folder_counts.items() if count > 1
            ]:
                transaction.replace_partitions(
                    spec, transaction.read(spec, fragmented), fragmented
                )

    def folders(self, spec: TableSpec) -> list[str]:
        """List the folders that hold the table's current data."""
        return [f"{self.root}/{folder}" for folder in self.latest().table(spec).folders]

    def superseded_folders(self) -> list[str]:
        """List the folders that no current table references: those of earlier commits and of uncommitted writes.

        In-progress writes are listed too, so delete them only when no job is writing and no reader has them open.
        """

        def get_referenced_folders(commit: Commit) -> set[str]:
            return {
                folder for table in commit.tables.values() for folder in table.folders
            }

        written = {
            f"{table}/{name}"
            for table in files.list_names(self.spark, self.root)
            for name in files.list_names(self.spark, f"{self.root}/{table}")
            if name.startswith("write=")
        }
        with self._lock:
            current = get_referenced_folders(self.latest())
            committed = current.union(
                *(
                    get_referenced_folders(self._read_commit(v))
                    for v in range(1, self._version)
                )
            )
        uncommitted = written - {
            "/".join(folder.split("/")[:2]) for folder in committed
        }
        return sorted(
            f"{self.root}/{folder}" for folder in uncommitted | committed - current
        )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the latest committed value of a mark."""
        return self.latest().marks.get(name, default)

    def latest(self) -> Commit:
        with self._lock:
            while files.exists(self.spark, self._commit_path(self._version + 1)):
                self._commit = self._read_commit(self._version + 1)
                self._version += 1
            return self._commit

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the ``with`` block atomically, unless the block raises."""
        transaction = Transaction(self)
        yield transaction
        base = transaction.base
        changes = transaction.changes
        with self._lock:
            latest = self.latest()
            conflicts = [
                name
                for name in changes.tables
                if latest.tables.get(name) != base.tables.get(name)
            ]
            conflicts += [
                name
                for name in changes.marks
                if latest.marks.get(name) != base.marks.get(name)
            ]
            if conflicts:
                raise ConcurrentModificationError(
                    f"another job changed {conflicts} in {self.root}"
                )
            if (commit := latest.changed_by(changes)) != latest:
                files.create_text_file(
                    self.spark,
                    self._commit_path(self._version + 1),
                    json.dumps(asdict(commit)),
                )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _read_commit(self, version: int) -> Commit:
        payload = json.loads(files.read_text(self.spark, self._commit_path(version)))
        return Commit(
            {name: StoredTable(**table) for name, table in payload["tables"].items()},
            payload["marks"],
        )


class Transaction:
    """Staged writes that are invisible to readers until :meth:`TableStore.transaction` commits them.

    Multiple threads may share a transaction, as long as they use disjoint sets of tables.
    """

    def __init__(self, store: TableStore) -> None:
        self._spark, self._root = store.spark, store.root
        self.base, self.changes = store.latest(), Commit()

    def read(
        self, spec: TableSpec, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions, including this transaction's uncommitted writes."""
        table = self._table(spec)
        selected = set(self.partitions(spec) if partitions is None else partitions)
        return self._open(
            spec,
            [
                folder
                for folder in table.folders
                if table.partition_of(folder) in selected
            ],
        )

    def partitions(self, spec: TableSpec) -> list[Partition]:
        """List existing partitions in ascending order. An unpartitioned table has one, ``()``, once written."""
        table = self._table(spec)
        return sorted(set(map(table.partition_of, table.folders)))

    def mark(self, name: str, default: Any = None) -> Any:
        return self.base.changed_by(self.changes).marks.get(name, default)

    def set_mark(self, name: str, value: Any) -> None:
        """Set a JSON value to commit atomically with this transaction's data. ``None`` unsets the mark."""
        self.changes.marks[name] = value

    def append(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as stored. Columns are resolved by name."""
        existing_folders = self._table(spec).folders
        new_folders = self._write_table(spec, df)
        self._set(spec, existing_folders + new_folders)
        return self._open(spec, new_folders)

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._set(spec, self._write_table(spec, df))

    def replace_partitions(
        self, spec: TableSpec, df: DataFrame, partitions: Iterable[Partition]
    ) -> None:
        """Overwrite the given partitions with ``df``, clearing those for which it has no rows."""
        table = self._table(spec)
        replaced = set(partitions)
        written = self._write_table(spec, df)
        if unexpected := set(map(table.partition_of, written)) - replaced:
            raise ValueError(
                f"rows for {spec.name} lie outside the replaced partitions: {sorted(unexpected)}"
            )
        self._set(
            spec,
            [
                folder
                for folder in table.folders
                if table.partition_of(folder) not in replaced
            ]
            + written,
        )

    def route(
        self,
        df: DataFrame,
        is_valid: Column,
        valid_spec: TableSpec,
        invalid_spec: TableSpec,
    ) -> None:
        """Append each row to exactly one of two unpartitioned tables, evaluating ``df`` only once."""
        if valid_spec.partition_by or invalid_spec.partition_by:
            raise ValueError("rows can only be routed to unpartitioned tables")
        casts = {
            col.name: df[quoted(col.name)].cast(col.type)
            for col in valid_spec.fields + invalid_spec.fields
        }
        flagged_df = df.withColumns({**casts, "accepted": is_valid.eqNullSafe(True)})
        written = self._write(valid_spec.name, flagged_df, ["accepted"])
        for spec, suffix in ((valid_spec, "=true"), (invalid_spec, "=false")):
            self._set(
                spec,
                self._table(spec).folders
                + [folder for folder in written if folder.endswith(suffix)],
            )

    def drop(self, *names: str) -> None:
        """Drop the named tables without deleting their data files."""
        self.changes.tables.update(dict.fromkeys(names))

    def _table(self, spec: TableSpec) -> StoredTable:
        return (self.changes if spec.name in self.changes.tables else self.base).table(
            spec
        )

    def _set(self, spec: TableSpec, folders: list[str]) -> None:
        self.changes.tables[spec.name] = StoredTable.of(spec, folders)

    def _open(self, spec: TableSpec, folders: list[str]) -> DataFrame:
        if not folders:
            return spec.empty(self._spark)
        reader = self._spark.read.schema(spec.ddl)
        if spec.partition_by:
            reader = reader.option("basePath", f"{self._root}/{spec.name}")
        df = reader.parquet(*(f"{self._root}/{folder}" for folder in folders))
        return df.selectExpr(*map(quoted, spec.columns))

    def _write_table(self, spec: TableSpec, df: DataFrame) -> list[str]:
        df = spec.select(df)
        if spec.partition_by:
            # Rebalance to avoid small files while still splitting a large partition across many tasks.
            df = df.hint("rebalance", *spec.partition_by)
        return self._write(spec.name, df, spec.partition_by)

    def _write(
        self, table_name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> list[str]:
        """Write to a new folder and return the leaf folders created."""
        folders = [f"{table_name}/write=w{uuid4().hex}"]
        df.write.partitionBy(*partition_by).parquet(f"{self._root}/{folders[0]}")
        for column in partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in files.list_names(self._spark, f"{self._root}/{folder}")
                if name.startswith(f"{column}=")
            ]
        if any("=__HIVE_DEFAULT_PARTITION__" in folder for folder in folders):
            raise ValueError(
                f"rows for {table_name} have a null in {list(partition_by)}"
            )
        return folders


def list_partitions(df: DataFrame, spec: TableSpec) -> list[Partition]:
    """List the table partitions that ``df`` would be written to, collecting one small tuple per partition."""
    if not spec.partition_by:
        return [] if df.isEmpty() else [()]
    return sorted(
        tuple(row) for row in df.select(*spec.partition_by).distinct().collect()
    )
