from __future__ import annotations

from datetime import date, datetime
from itertools import product

import pytest

from starloom import scratch
from starloom.jobs import appends
from starloom.schema import TableSpec, optional, required
from starloom.sources import delimited, files
from starloom.sources.tables import RENTAL_VALUES
from tests.odd_shop import EDGE_CASE_TEXTS
from tests.support import create_df, collect_rows

NOTES = TableSpec(
    "notes", required(first="string", year="int", last="string"), partition_by=("year",)
)
VISITS = TableSpec("visits", optional(customer="bigint", day="date"))
HEADER = ",".join(RENTAL_VALUES.columns)


def test_arbitrary_text_round_trips(spark):
    special_chars = ' ,"\\\r\n\t#\0\ufeff\u2028\U0001f600'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(special_chars, repeat=length)
    ]
    texts += [*filter(None, EDGE_CASE_TEXTS), "null", "\\N", "first", "x" * 100_000]
    notes = [(text, 2023 + n % 2, text[::-1]) for n, text in enumerate(texts)]
    output_dir = scratch.new_folder(spark, "notes")
    delimited.write_table(create_df(spark, NOTES.ddl, notes), output_dir, NOTES)
    assert collect_rows(delimited.read_table(spark, output_dir, NOTES)) == collect_rows(
        notes
    )
    assert files.list_names(spark, output_dir) == ["_SUCCESS", "year=2023", "year=2024"]


def test_export_never_overwrites_existing_directory(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        delimited.write_table(NOTES.empty(spark), str(tmp_path), NOTES)


def test_malformed_lines_are_quarantined_verbatim(store, tmp_path):
    # These lines are synthetic and intentionally malformed.
    malformed_lines = [
        "3,0000-00-00 00:00:00,1,1,1",
        "4,2024-02-30 10:00:00,1,1,1",
        "5,2024-01-01 10:00:00,n/a,1,1",
        "9223372036854775808,2024-01-01 10:00:00,1,1,1",
        "7,2024-01-01 10:00:00,1",
        "8,2024-01-01 10:00:00,1,1,1,1",
    ]
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f'{HEADER}\r\n1,2024-03-10 02:30:00.000007,"2",3,{2**63 - 1}\r\n,,,,\r\n'
    )
    (input_dir / "b.csv").write_text(
        "\n".join([HEADER, *malformed_lines, "2,2024-01-01 10:00:00,,3,"])
    )
    appends.ingest_delimited(store, RENTAL_VALUES, str(input_dir))

    assert collect_rows(store.read(RENTAL_VALUES)) == collect_rows(
        [
            (1, datetime(2024, 3, 10, 2, 30, 0, 7), 2, 3, 2**63 - 1),
            (None, None, None, None, None),
            (2, datetime(2024, 1, 1, 10), None, 3, None),
        ]
    )
    quarantine_df = store.read(appends.parse_quarantine_spec(RENTAL_VALUES))
    assert collect_rows(quarantine_df) == collect_rows(
        (line, f"file:{input_dir}/b.csv") for line in malformed_lines
    )


def test_file_with_mismatched_header_is_rejected(store, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        "rental_id,rental_date,staff_id,inventory_id,customer_id\n1,,2,3,4\n"
    )
    with pytest.raises(Exception, match="header"):
        appends.ingest_delimited(store, RENTAL_VALUES, str(tmp_path / "swapped.csv"))
    assert store.read(RENTAL_VALUES).isEmpty()


def test_append_resolves_columns_by_position_and_keeps_existing_rows(spark, store):
    batch_df = create_df(
        spark,
        "day string, customer string",
        [("7", "2024-02-29"), (None, None), ("n/a", "2023-02-29")],
    )
    for _ in range(2):
        appends.append_by_position(store, VISITS, batch_df)
    assert collect_rows(store.read(VISITS)) == collect_rows(
        [(7, date(2024, 2, 29)), (None, None)] * 2
    )
    assert collect_rows(
        store.read(appends.conversion_quarantine_spec(VISITS))
    ) == collect_rows(
        [
            (
                '{"customer":"n/a","day":"2023-02-29"}',
                "unconvertible:customer,unconvertible:day",
            )
        ]
        * 2
    )
    with pytest.raises(ValueError, match="2 columns"):
        appends.append_by_position(store, VISITS, batch_df.drop("day"))
