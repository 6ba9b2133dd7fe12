from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from starloom import scratch
from starloom.concurrency import run_concurrently
from starloom.schema import TableSpec, optional
from starloom.sources import files
from starloom.sources.store import ConcurrentModificationError, TableStore
from tests.support import create_df, collect_rows

NUMBERS = TableSpec("numbers", optional(id="bigint"))
OTHERS = TableSpec("others", optional(id="bigint"))
YEARLY = TableSpec(
    "yearly", optional(year="int", value="string"), partition_by=("year",)
)


def test_table_is_empty_until_commit_and_persists_after_reopening(spark, store):
    assert (
        store.read(NUMBERS).dtypes == [("id", "bigint")]
        and store.read(NUMBERS).isEmpty()
    )
    with store.transaction() as transaction:
        transaction.append(NUMBERS, spark.range(2))
        transaction.append(NUMBERS, spark.range(1))
        transaction.set_mark("progress", {"load": 1})
        assert transaction.read(NUMBERS).count() == 3 and store.read(NUMBERS).isEmpty()
    reopened_store = TableStore(spark, store.root)
    assert collect_rows(reopened_store.read(NUMBERS)) == collect_rows(
        [(0,), (0,), (1,)]
    )
    assert reopened_store.mark("progress") == {"load": 1}


def test_join_with_unwritten_table_is_optimized_away(spark, store):
    unmatched_df = spark.range(5).join(store.read(NUMBERS), "id", "left_anti")
    assert "Join" not in unmatched_df._jdf.queryExecution().simpleString()


def test_failed_write_rolls_back_transaction(spark, store):
    with store.transaction() as transaction:
        transaction.replace(NUMBERS, spark.range(1))
    with pytest.raises(Exception, match="half way"), store.transaction() as transaction:
        transaction.replace(OTHERS, spark.range(5))
        transaction.set_mark("progress", 2)
        transaction.replace(
            NUMBERS,
            spark.range(100).selectExpr(
                "if(id < 50, id, raise_error('half way')) AS id"
            ),
        )
    assert collect_rows(store.read(NUMBERS)) == collect_rows([(0,)])
    assert store.read(OTHERS).isEmpty() and store.mark("progress") is None


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    with store.transaction() as transaction:
        transaction.replace(NUMBERS, spark.range(2))
    snapshot_df = store.read(NUMBERS)
    with store.transaction() as transaction:
        transaction.replace(NUMBERS, snapshot_df.selectExpr("id + 10 AS id"))
    assert collect_rows(snapshot_df) == collect_rows([(0,), (1,)]) and collect_rows(
        store.read(NUMBERS)
    ) == collect_rows([(10,), (11,)])


def test_only_specified_partitions_are_replaced(spark, store):
    with store.transaction() as transaction:
        transaction.replace(
            YEARLY,
            create_df(spark, YEARLY.ddl, [(-1, "kept"), (2, "old"), (3, "emptied")]),
        )
    unchanged_dir = store.folders(YEARLY)[0]
    with store.transaction() as transaction:
        transaction.replace_partitions(
            YEARLY, create_df(spark, YEARLY.ddl, [(2, "new")]), [(2,), (3,)]
        )
    assert collect_rows(store.read(YEARLY)) == collect_rows([(-1, "kept"), (2, "new")])
    assert (
        unchanged_dir in store.folders(YEARLY)
        and len(store.read(YEARLY, [(2,)]).inputFiles()) == 1
    )
    with pytest.raises(ValueError, match="outside"), store.transaction() as transaction:
        transaction.replace_partitions(
            YEARLY, create_df(spark, YEARLY.ddl, [(-1, "stray")]), [(2,)]
        )


def test_route_writes_each_row_to_exactly_one_table(spark, store):
    with store.transaction() as transaction:
        transaction.route(
            create_df(spark, NUMBERS.ddl, [(1,), (2,), (None,)]),
            col("id") > 1,
            NUMBERS,
            OTHERS,
        )
    assert collect_rows(store.read(NUMBERS)) == collect_rows([(2,)]) and collect_rows(
        store.read(OTHERS)
    ) == collect_rows([(1,), (None,)])


def test_concurrent_transactions_conflict_only_on_the_same_table(spark, store):
    other_store = TableStore(spark, store.root)
    with store.transaction() as outer_txn, other_store.transaction() as inner_txn:
        outer_txn.append(NUMBERS, spark.range(1))
        inner_txn.append(OTHERS, spark.range(2))
    with pytest.raises(
        ConcurrentModificationError
    ), store.transaction() as outer_txn, other_store.transaction() as inner_txn:
        outer_txn.append(NUMBERS, spark.range(10))
        inner_txn.append(NUMBERS, spark.range(100))
    assert (store.read(NUMBERS).count(), store.read(OTHERS).count()) == (101, 2)


def test_table_is_resolved_by_name_and_enforces_schema(spark, store):
    with store.transaction() as transaction:
        transaction.replace(YEARLY, create_df(spark, YEARLY.ddl, [(1, "a")]))
    assert collect_rows(store.read(store.spec_of("yearly"))) == collect_rows([(1, "a")])
    with pytest.raises(
        ValueError, match="other columns"
    ), store.transaction() as transaction:
        transaction.append(TableSpec("yearly", NUMBERS.fields), spark.range(1))
    with pytest.raises(ValueError, match="null"), store.transaction() as transaction:
        transaction.append(YEARLY, create_df(spark, YEARLY.ddl, [(None, "a")]))


def test_compaction_rewrites_only_fragmented_partitions(spark, store):
    with store.transaction() as transaction:
        transaction.append(YEARLY, create_df(spark, YEARLY.ddl, [(1, "a"), (2, "b")]))
        transaction.append(YEARLY, create_df(spark, YEARLY.ddl, [(2, "c")]))
    original_rows = collect_rows(store.read(YEARLY))
    unfragmented_dir = store.folders(YEARLY)[0]
    store.compact(YEARLY)
    assert collect_rows(store.read(YEARLY)) == original_rows
    assert len(store.folders(YEARLY)) == 2 and unfragmented_dir in store.folders(YEARLY)


def test_superseded_directories_are_listed_but_not_deleted(spark, store):
    with store.transaction() as transaction:
        transaction.replace(
            YEARLY, create_df(spark, YEARLY.ddl, [(1, "kept"), (2, "old")])
        )
    _, old_dir = store.folders(YEARLY)
    with store.transaction() as transaction:
        transaction.replace_partitions(
            YEARLY, create_df(spark, YEARLY.ddl, [(2, "new")]), [(2,)]
        )
    assert store.superseded_folders() == [old_dir] and files.exists(spark, old_dir)


def test_aborted_write_directory_is_listed_as_superseded(spark, store):
    with pytest.raises(InterruptedError), store.transaction() as transaction:
        (written_file,) = transaction.append(
            YEARLY, create_df(spark, YEARLY.ddl, [(1, "lost")])
        ).inputFiles()
        raise InterruptedError
    (orphaned_dir,) = store.superseded_folders()
    assert orphaned_dir.removeprefix("file:") in written_file


def test_nested_types_round_trip(spark, store):
    nested_df = spark.sql(
        "SELECT array(named_struct('a', 1.5BD)) AS items, map('k', X'00') AS blobs"
    )
    spec = TableSpec.like("nested", nested_df)
    with store.transaction() as transaction:
        transaction.replace(spec, nested_df)
    assert store.read(spec).collect() == nested_df.collect()


def test_control_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "note.txt")
    files.create_text_file(spark, path, "fïrst")
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, path, "second")
    assert files.read_text(spark, path) == "fïrst" and files.list_names(
        spark, str(tmp_path)
    ) == ["note.txt"]


def test_scratch_tables_are_written_to_shared_directory(spark):
    assert all(
        scratch.shared_folder(spark) in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scope_cleans_up_only_its_own_scratch_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        (scoped_df,) = run_concurrently(spark, scratch.materialize, [spark.range(3)])
    assert unscoped_df.count() == 3 and not any(
        files.exists(spark, path) for path in scoped_df.inputFiles()
    )


def test_checkpoint_directory_is_optional_only_in_local_mode():
    def make_session(master: str, conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf, sparkContext=SimpleNamespace(master=master, getCheckpointDir=str)
        )

    assert (
        scratch.shared_folder(
            make_session("yarn", {"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    assert Path(scratch.shared_folder(make_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_session("yarn", {}))
