from __future__ import annotations

import uuid
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col

from starloom.functions import dates, keys, text
from tests.odd_shop import EDGE_CASE_TEXTS
from tests.support import create_df, collect_rows


def test_stable_uuid_matches_uuid5(spark):
    values = [*EDGE_CASE_TEXTS, *map(str, range(100))]
    keyed_df = create_df(spark, "text string", [(value,) for value in values]).select(
        "text", keys.stable_uuid("text")
    )
    assert dict(keyed_df.collect()) == {
        value: str(uuid.uuid5(uuid.NAMESPACE_OID, value)) if value else None
        for value in values
    }


def test_full_name_propagates_nulls_and_preserves_whitespace(spark):
    names_df = create_df(
        spark,
        "first_name string, last_name string",
        [(" A", "B "), ("", ""), ("A", None), (None, "B")],
    )
    assert collect_rows(names_df.select(text.full_name())) == collect_rows(
        [(" A B ",), (" ",), (None,), (None,)]
    )


def test_text_functions_only_trim_spaces_and_lowercase_ascii(spark):
    values_df = create_df(spark, "v string", [("  ÉAZ\t  ",), (" é\U0001f600 ",)])
    assert collect_rows(
        values_df.select(text.normalize_text("v"), text.varchar_length("v"))
    ) == collect_rows([("Éaz\t", 6), ("é\U0001f600", 4)])


def test_timestamp_arithmetic_ignores_daylight_saving_time(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 7)
    after_dst_gap = datetime(2024, 3, 10, 4)
    timestamps_df = create_df(
        spark, "t timestamp_ntz, later timestamp_ntz", [(in_dst_gap, after_dst_gap)]
    )
    result_df = timestamps_df.select(
        dates.hour_start("t"),
        dates.seconds_between(col("t"), col("later")),
        dates.date_key("t"),
        dates.period_start("t", "quarter"),
    )
    assert tuple(result_df.first()) == (
        datetime(2024, 3, 10, 2),
        Decimal("5399.999993"),
        20240310,
        date(2024, 1, 1),
    )
