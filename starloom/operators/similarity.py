"""Exact similarity join for edit distance <= 2 that avoids all-pairs comparison within large blocks.

The shorter text of a matching pair is split into segments. Two edits affect at most two segments, so the
remaining segments also occur in the longer text, at slightly shifted offsets. Only texts that share such a
*signature* are compared. See Li, Deng, Wang and Feng, "Pass-Join", PVLDB 5(3), 2011.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    right,
    struct,
    substr,
    xxhash64,
)

from starloom.operators.joins import lookup
from starloom.operators.skew import shuffle_partition_count
from starloom.scratch import materialize

MAX_EDITS = 2
# Up to this block size, all-pairs comparison is cheaper than generating signatures.
SMALL_BLOCK = 64
SEGMENT_COUNT = 7


def similar_pairs(df: DataFrame, block: str, identity: str, text: str) -> DataFrame:
    """Find pairs of IDs that have texts within edit distance 2 in the same block.

    Returns ``identity`` (the smaller ID), ``other_<identity>`` and ``distance``, the minimum edit distance
    across their texts. An edit inserts, deletes or replaces one code point. Rows with a null block, ID or
    text are ignored.
    """
    entries = (
        df.select(block, identity, text).toDF("block", "id", "text").dropna().distinct()
    )
    large_blocks = (
        entries.groupBy("block")
        .count()
        .filter(col("count") > SMALL_BLOCK)
        .select("block")
    )
    if large_blocks.isEmpty():
        pairs = _compare_directly(entries)
    else:
        large_blocks = materialize(large_blocks)
        large_block_entries = materialize(
            lookup(entries, large_blocks, "block", "left_semi")
        )
        small_block_entries = lookup(entries, large_blocks, "block", "left_anti")
        pairs = _compare_directly(small_block_entries).union(
            _compare_by_signature(large_block_entries)
        )
    pair_keys = (
        least("id", "other_id").alias(identity),
        greatest("id", "other_id").alias(f"other_{identity}"),
    )
    return pairs.groupBy(*pair_keys).agg(F.min("distance").alias("distance"))


def _rename_as_other(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"id": "other_id", "text": "other_text"})


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "distance", levenshtein("text", "other_text", MAX_EDITS)
    ).filter("distance >= 0")


def _compare_directly(entries: DataFrame) -> DataFrame:
    pairs = entries.join(_rename_as_other(entries), "block").filter(
        col("id") < col("other_id")
    )
    return _filter_by_edit_distance(pairs).select("id", "other_id", "distance")


def _compare_by_signature(entries: DataFrame) -> DataFrame:
    # Signature generation multiplies the row count, so use a fixed partition count regardless of input size in bytes.
    texts = (
        entries.select("block", "text")
        .distinct()
        .repartition(shuffle_partition_count(entries.sparkSession), "text")
    )
    shorter_signatures = _signatures(texts, [(0, 0)])
    longer_signatures = _signatures(texts, _length_changes())
    is_longer = struct(length("text"), "text") > struct(
        length("other_text"), "other_text"
    )
    candidates = lookup(
        longer_signatures, _rename_as_other(shorter_signatures), ["block", "signature"]
    ).filter(is_longer)
    similar_texts = _filter_by_edit_distance(candidates.drop("signature")).distinct()

    fuzzy_matches = lookup(
        lookup(similar_texts, entries, ["block", "text"]),
        _rename_as_other(entries),
        ["block", "other_text"],
    )
    exact_matches = lookup(
        entries,
        _rename_as_other(entries),
        ["block", "text"],
        to=["block", "other_text"],
    )
    return (
        fuzzy_matches.filter(col("id") != col("other_id"))
        .select("id", "other_id", "distance")
        .union(
            exact_matches.filter(col("id") < col("other_id")).select(
                "id", "other_id", lit(0)
            )
        )
    )


def _length_changes() -> list[tuple[int, int]]:
    """Return the length deltas for the two omitted segments that fit within ``MAX_EDITS`` and do not shorten the text."""
    deltas = range(-MAX_EDITS, MAX_EDITS + 1)
    return [
        (a, b)
        for a in deltas
        for b in deltas
        if abs(a) + abs(b) <= MAX_EDITS and a + b >= 0
    ]


def _signatures(texts: DataFrame, length_changes: list[tuple[int, int]]) -> DataFrame:
    """Hash each text with each pair of segments omitted, applying the given length changes to the omitted segments."""
    variants = {
        # Adjacent segments have no text between them, so the shift has no effect.
        (
            first,
            second,
            first_delta + second_delta,
            first_delta if second > first + 1 else 0,
        )
        for first, second in combinations(range(SEGMENT_COUNT), 2)
        for first_delta, second_delta in length_changes
    }
    variant_rows = inline(
        array([struct(*map(lit, variant)) for variant in sorted(variants)])
    )
    expanded = texts.select(
        "block", "text", variant_rows.alias("first", "second", "growth", "shift")
    )

    first = col("first")
    second = col("second")
    shorter_length = length("text") - col("growth")

    def get_start_offset(segment: Column) -> Column:
        return (segment * shorter_length / SEGMENT_COUNT).cast("int")

    prefix = left("text", get_start_offset(first))
    middle = substr(
        "text",
        get_start_offset(first + 1) + col("shift") + 1,
        get_start_offset(second) - get_start_offset(first + 1),
    )
    suffix = right("text", shorter_length - get_start_offset(second + 1))
    signature = xxhash64(shorter_length, first, second, prefix, middle, suffix)
    return expanded.select("block", "text", signature.alias("signature"))
