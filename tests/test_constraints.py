from __future__ import annotations

import pytest
from pyspark.sql.functions import count

from starloom.operators import constraints
from starloom.schema import ForeignKey, TableSpec, optional, required, varchar
from starloom.scratch import materialize
from tests.support import executed_plan, create_df, collect_rows, settings

PETS = TableSpec(
    "pets",
    required(id="int") + varchar(name=3) + optional(owner="int"),
    primary_key="id",
    foreign_keys=(ForeignKey("owner", "owners", "owner_id"),),
)
# (input row, expected name after validation, expected violations)
CASES = [
    ((1, "abc", 1), "abc", ""),
    ((2, "ab    ", None), "ab ", ""),
    ((3, "\U0001f600" * 3, 1), "\U0001f600" * 3, ""),
    ((4, "", 1), "", ""),
    ((5, " abc ", 1), " abc ", "too_long:name"),
    ((6, "abc\t", 1), "abc\t", "too_long:name"),
    ((7, "a", 1), "a", "repeated:id"),
    ((7, "a", 1), "a", "repeated:id"),
    ((7, None, 9), None, "null:name,repeated:id,unknown:owner"),
    ((None, "a", 9), "a", "null:id,unknown:owner"),
]


@pytest.fixture
def pets(spark):
    return create_df(spark, PETS.ddl, [input_row for input_row, _, _ in CASES])


@pytest.fixture
def parents(spark):
    return {"owners": create_df(spark, "owner_id bigint", [(1,), (1,), (None,)])}


def test_validate_rows_reports_all_violations_per_row(pets, parents, any_layout):
    expected = [
        (key, name, owner, violations) for (key, _, owner), name, violations in CASES
    ]
    assert collect_rows(constraints.validate_rows(pets, PETS, parents)) == collect_rows(
        expected
    )


def test_foreign_key_validation_avoids_shuffle_with_large_parent(spark):
    foreign_keys = tuple(ForeignKey(column, "parent", "id") for column in "ab")
    spec = TableSpec(
        "pairs", optional(a="bigint", b="bigint"), foreign_keys=foreign_keys
    )
    parent_df = spark.range(50_000)
    child_df = spark.range(50_001).selectExpr("id AS a", "id - 1 AS b")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        validated_df = constraints.validate_rows(
            child_df, spec, {"parent": materialize(parent_df)}
        )
        assert "Exchange hashpartitioning" not in executed_plan(validated_df)
    assert collect_rows(validated_df.filter(~constraints.is_valid())) == collect_rows(
        [(0, -1, "unknown:b"), (50_000, 49_999, "unknown:a")]
    )


def test_constraint_summaries_match_row_validation(pets, parents):
    assert collect_rows(constraints.null_counts(pets, PETS)) == collect_rows(
        [("id", 10, 1, False), ("name", 10, 1, False)]
    )
    assert collect_rows(constraints.overlong_texts(pets, PETS)) == collect_rows(
        [("name", 5, 3, 4), ("name", 6, 3, 4)]
    )
    assert collect_rows(constraints.get_valid_keys(pets, PETS)) == collect_rows(
        [(1,), (2,), (3,), (4,)]
    )
    assert collect_rows(constraints.repeated_keys(pets, PETS)) == collect_rows(
        [(7, 3, 2)]
    )
    assert collect_rows(
        constraints.find_orphan_keys(pets, PETS, parents, pets=count("*"))
    ) == collect_rows([("owner", "9", 2)])


def test_dropping_columns_removes_their_key_constraints():
    assert PETS.without("id", "owner", "absent") == TableSpec("pets", varchar(name=3))


def test_table_spec_rejects_missing_and_duplicate_columns():
    with pytest.raises(ValueError, match="no column"):
        TableSpec("t", required(a="int"), primary_key="b")
    with pytest.raises(ValueError, match="twice"):
        TableSpec("t", required(a="int", A="int"))
