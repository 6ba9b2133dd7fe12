"""Row validation against a :class:`~starloom.schema.TableSpec`.

Spark enforces neither ``NOT NULL`` nor key constraints on Parquet tables. :func:`validate_rows` checks all
four constraint types row by row for loads; the reporting functions each summarize one type for review.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from starloom.functions.text import varchar_length
from starloom.operators.aggregates import union_all
from starloom.operators.joins import Lookup, enrich, membership_lookup
from starloom.schema import ForeignKey, TableSpec
from starloom.scratch import is_materialized, materialize

PROBLEMS = "problems"


def validate_rows(
    rows: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame] | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Add ``problems``: every constraint that the row breaks, such as ``null:email,too_long:name``.

    It is empty for a good row. All rows that share a primary key, with each other or with a ``stored`` row, are
    bad, identical or not. A foreign key is bad if the table of that name in ``parents`` lacks it. As in a
    ``VARCHAR`` column, trailing spaces beyond a text's limit are no problem and are cut.
    """
    fk_lookups = {
        key: membership_lookup(
            parents[key.parent],
            key.parent_column,
            key.column,
            _parent_exists_column(key),
        )
        for key in spec.foreign_keys
    }
    large_fks = tuple(key for key, lookup in fk_lookups.items() if lookup.needs_shuffle)
    pk_lookups = _duplicate_key_lookup(rows, spec, existing)
    if large_fks or any(lookup.needs_shuffle for lookup in pk_lookups):
        # A large input is about to be scanned more than once, so materialize it to avoid recomputation.
        rows = rows if is_materialized(rows) else materialize(rows)
        # Materialized duplicate keys have a known size. If they are few, the rows are neither sampled nor shuffled.
        pk_lookups = [
            replace(lookup, table=materialize(lookup.table))
            for lookup in _duplicate_key_lookup(rows, spec, existing)
        ]
    if large_fks:
        # Join only distinct values to a large parent, then join only the orphan keys back to the rows.
        orphans = materialize(
            find_orphan_keys(
                rows, replace(spec, foreign_keys=large_fks), parents, uses=count("*")
            )
        )
        for key in large_fks:
            value = (
                col("key_value")
                .cast(rows.schema[key.column].dataType)
                .alias(key.column)
            )
            values = orphans.filter(col("column_name") == key.column).select(
                value, lit(False).alias(_parent_exists_column(key))
            )
            fk_lookups[key] = Lookup(values, key.column, "left")
    enriched = enrich(rows, *fk_lookups.values(), *pk_lookups)
    enriched = enriched.withColumns(
        {
            _parent_exists_column(key): coalesce(
                _parent_exists_column(key), lit(key in large_fks)
            )
            for key in fk_lookups
        }
    )

    violations = [
        when(is_violated, label)
        for label, is_violated in _build_constraint_rules(spec).items()
    ]
    trimmed_cols = [
        _trim_excess_spaces(field.name, field.max_length) for field in spec.fields
    ]
    return enriched.select(*trimmed_cols, concat_ws(",", *violations).alias(PROBLEMS))


def is_valid() -> Column:
    """Return a predicate that is true for validated rows with no constraint violations."""
    return col(PROBLEMS) == ""


def has_constraints(spec: TableSpec) -> bool:
    return bool(_build_constraint_rules(spec))


def get_valid_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the primary keys of valid rows in a single pass, ignoring foreign key constraints."""
    row_rules = _build_constraint_rules(
        replace(spec, primary_key=None, foreign_keys=())
    ).values()
    is_invalid = reduce(or_, row_rules, isnull(spec.primary_key))
    key_validity = rows.groupBy(spec.primary_key).agg(
        (count("*") + count_if(is_invalid) == 1).alias("_is_good")
    )
    return key_validity.filter("_is_good").select(spec.primary_key)


def _parent_exists_column(key: ForeignKey) -> str:
    return f"_known_{key.column}"


def _duplicate_key_lookup(
    rows: DataFrame, spec: TableSpec, existing: DataFrame | None
) -> list[Lookup]:
    if not spec.primary_key:
        return []
    all_keys = union_all(
        df.select(spec.primary_key) for df in (rows, existing) if df is not None
    )
    duplicates = (
        all_keys.groupBy(spec.primary_key)
        .agg((count("*") > 1).alias("_repeated"))
        .filter("_repeated")
    )
    return [Lookup(duplicates, spec.primary_key, "left")]


def _build_constraint_rules(spec: TableSpec) -> dict[str, Column]:
    rules = {}
    for field in spec.fields:
        if not field.nullable or field.name == spec.primary_key:
            rules[f"null:{field.name}"] = isnull(field.name)
        if field.max_length:
            rules[f"too_long:{field.name}"] = (
                varchar_length(field.name) > field.max_length
            )
    if spec.primary_key:
        rules[f"repeated:{spec.primary_key}"] = col("_repeated")
    for key in spec.foreign_keys:
        rules[f"unknown:{key.column}"] = isnotnull(key.column) & ~col(
            _parent_exists_column(key)
        )
    return rules


def _trim_excess_spaces(name: str, limit: int | None) -> Column:
    if not limit:
        return col(name)
    return (
        when(varchar_length(name) <= limit, substring(name, 1, limit))
        .otherwise(col(name))
        .alias(name)
    )


def null_counts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count nulls per non-nullable column: ``column_name``, ``total_rows``, ``null_rows``, ``passed``."""
    counts = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(isnull(field.name)).alias("null_rows"),
        )
        for field in spec.fields
        if not field.nullable
    ]
    schema = "array<struct<column_name:string,total_rows:bigint,null_rows:bigint>>"
    by_column = rows.agg(count("*"), array(counts).cast(schema).alias("counts")).select(
        inline("counts")
    )
    return by_column.withColumn("passed", col("null_rows") == 0)


def overlong_texts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per length violation: ``column_name``, ``key_value``, ``max_length``, ``actual_length``."""
    length_structs = [
        struct(lit(field.name), lit(field.max_length), varchar_length(field.name))
        for field in spec.fields
        if field.max_length
    ]
    schema = "array<struct<column_name:string,max_length:int,actual_length:int>>"
    lengths = rows.select(
        col(spec.primary_key).alias("key_value"),
        inline(array(length_structs).cast(schema)),
    )
    violations = lengths.filter(col("actual_length") > col("max_length"))
    return violations.select("column_name", "key_value", "max_length", "actual_length")


def repeated_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per duplicate primary key: ``key_value``, ``row_count``, ``distinct_rows``."""
    row_counts = rows.groupBy(*spec.columns).agg(count("*").alias("_copies"))
    by_key = row_counts.groupBy(col(spec.primary_key).alias("key_value"))
    key_counts = by_key.agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.filter(col("row_count") > 1)


def find_orphan_keys(
    rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame], **aggs: Column
) -> DataFrame:
    """Return each foreign key value missing from its parent: ``column_name``, ``key_value`` and the aggregates.

    All key columns are aggregated in one pass, so only their distinct values are joined to the parents.
    """
    columns = [key.column for key in spec.foreign_keys]
    by_value = rows.groupingSets([[column] for column in columns], *columns)
    child_keys = by_value.agg(
        *(expr.alias(name) for name, expr in aggs.items())
    ).select(
        coalesce(*(when(isnotnull(column), column) for column in columns)).alias(
            "column_name"
        ),
        coalesce(*(col(column).cast("string") for column in columns)).alias(
            "key_value"
        ),
        *aggs,
    )
    parent_keys = union_all(
        parents[key.parent].select(
            lit(key.column).alias("column_name"),
            col(key.parent_column).cast("string").alias("key_value"),
        )
        for key in spec.foreign_keys
    )
    return child_keys.dropna(subset="key_value").join(
        parent_keys, ["column_name", "key_value"], "left_anti"
    )


def classify_for_append(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Add ``verdict`` to a batch: ``already_stored``, ``repeated_in_batch`` or ``appended``, in order of precedence."""
    all_keys = batch.select(key, lit(False).alias("stored")).union(
        existing.select(key, lit(True))
    )
    reject_reason = when(bool_or("stored"), "already_stored").when(
        count("*") > 1, "repeated_in_batch"
    )
    key_status = all_keys.groupBy(key).agg(
        reject_reason.alias("verdict"), bool_and("stored").alias("only_stored")
    )
    rejected_keys = key_status.filter(~col("only_stored") & isnotnull("verdict")).drop(
        "only_stored"
    )
    return enrich(batch, Lookup(rejected_keys, key, "left", null_safe=True)).fillna(
        {"verdict": "appended"}
    )
