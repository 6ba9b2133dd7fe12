"""Conform a loosely typed batch to a table's schema, like an ``INSERT`` without a column list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, struct, to_json, when

from starloom.operators.constraints import PROBLEMS
from starloom.schema import TableSpec

RAW_ROW = "raw_row"


def conform(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Map the batch's columns to the table's by position, never by name, and cast them to the target types.

    Adds ``problems`` (such as ``unconvertible:sk_date``, or empty for a valid row) and ``raw_row`` (the
    original values of an invalid row, as JSON). Null inputs stay null and are not cast errors.
    """
    if len(batch.columns) != len(spec.fields):
        raise ValueError(
            f"{spec.name} has {len(spec.fields)} columns, the batch has {len(batch.columns)}"
        )
    cast_cols = {
        field.name: col(field.name).try_cast(field.type) for field in spec.fields
    }
    cast_errors = [
        when(isnotnull(name) & value.isNull(), f"unconvertible:{name}")
        for name, value in cast_cols.items()
    ]
    problems = concat_ws(",", *cast_errors)
    return batch.toDF(*spec.columns).select(
        *(value.alias(name) for name, value in cast_cols.items()),
        problems.alias(PROBLEMS),
        when(problems != "", to_json(struct(*spec.columns))).alias(RAW_ROW),
    )
