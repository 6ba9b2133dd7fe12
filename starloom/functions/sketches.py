"""Approximate distinct counts using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

# 2**13 registers give a standard error of 1.1% in at most 8 KiB. Low-cardinality sketches are much smaller.
LOG2_REGISTERS = 13


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch that can be stored."""
    return hll_sketch_agg(values, LOG2_REGISTERS)


def distinct_estimate(sketches: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketches))
