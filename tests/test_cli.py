from __future__ import annotations

from datetime import datetime
from uuid import uuid4

import pytest

from starloom.cli import main
from starloom.jobs import exports, fact_maintenance, keys
from starloom.plain_sql import load_statement
from starloom.sources import delimited
from starloom.sources.tables import RENTALS
from starloom.streaming import star
from tests.support import assert_matches_sql, collect_rows, sql_rows, write_file


def test_load_export_and_drop_commands(spark, sample_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    main(["load", "--source", sample_dir, *warehouse_args, "--schema", "films_dw"])
    assert "fact_rental" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="load refused"):
        main(
            [
                "load",
                "--strict",
                "--source",
                sample_dir,
                *warehouse_args,
                "--schema",
                "films_dw",
            ]
        )
    assert "null:email" in capsys.readouterr().out

    main(["export", *warehouse_args, "--output", str(tmp_path / "flat")])
    exported_df = delimited.read_table(spark, str(tmp_path / "flat"), exports.WIDE_STAR)
    assert_matches_sql(exported_df, sample_dir, load_statement("wide_star"))

    with pytest.raises(SystemExit, match="protected"):
        main(["drop", "films_dw", *warehouse_args, "--source-schema", "FILMS_DW"])
    main(["drop", "films_dw", *warehouse_args])
    main(["schemas"])
    output = capsys.readouterr().out.split()
    assert output[0] == "dropped" and "films_dw" not in output


def test_merge_backfill_and_follow_commands(store, sample_dir, tmp_path):
    path_args = ["--source", sample_dir, "--warehouse", store.root]
    main(["merge", "keys", *path_args])
    customers = sql_rows(sample_dir, "SELECT DISTINCT customer_id FROM renters")
    assert collect_rows(
        store.read(keys.CUSTOMER_KEYS).select("customer_id")
    ) == collect_rows(customers)

    main(["backfill", "2023-12", *path_args])
    assert collect_rows(
        store.read(fact_maintenance.MONTHLY_FACT).select("year", "month").distinct()
    ) == collect_rows([(2023, 12)])

    noon = datetime(2024, 5, 1, 12)
    write_file(tmp_path / "feed" / "1.parquet", RENTALS, [(1, noon, 1, 1, 1, noon)])
    main(["follow", "dates", "--feed", str(tmp_path / "feed"), *path_args])
    main(
        [
            "read",
            star.LIVE_DATES.name,
            "--warehouse",
            store.root,
            "--output",
            str(tmp_path / "dates"),
        ]
    )
    assert collect_rows(
        store.spark.read.parquet(str(tmp_path / "dates"))
    ) == collect_rows([(noon.date(), 2, 2024, 5, 1)])


def test_query_command_writes_to_output_dir(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "dim_film",
            "--source",
            sample_dir,
            "--output",
            str(tmp_path / "films"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "films")),
        sample_dir,
        load_statement("dim_film"),
    )


def test_schemas_command_lists_jdbc_schemas(spark, tmp_path, capsys):
    (tmp_path / "shop.ini").write_text(
        f"[shop]\nurl = jdbc:derby:memory:test{uuid4().hex};create=true\n"
    )
    main(["schemas", "--profile", str(tmp_path / "shop.ini"), "--section", "shop"])
    assert "SYS" in capsys.readouterr().out.split()
