"""Co-locate rows that share a bucket in tiles of bounded size, regardless of bucket skew.

A row is on its bucket's build side (``resides``), probe side (``visits``), or both. A large bucket is split into a
grid, with the probe side hashed across grid rows and the build side across grid columns, so each probe/build pair
lands in exactly one tile. Pairs are generated inside tasks in bounded batches and never materialized as a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starloom.llm import ragged
from starloom.operators.joins import Lookup, enrich
from starloom.scratch import materialize


def assign_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Assign a ``tile`` to materialized entries (``bucket``, ``node``, ``visits``, ``resides``), replicating as needed.

    Each tile holds up to about ``tile_side`` rows per side. Buckets that cannot produce a pair are dropped.
    """

    def count_splits(role: str) -> Column:
        return ceil(count_if(role) / tile_side)

    grids = entries.groupBy("bucket").agg(
        count_splits("visits").alias("height"),
        count_splits("resides").alias("width"),
        count("*").alias("entries"),
    )
    grids = materialize(
        grids.filter("height > 0 AND width > 0 AND entries > 1").drop("entries")
    )
    height = col("height")
    width = col("width")
    tile = col("tile")
    grid_row = pmod(xxhash64("node"), height)
    grid_col = pmod(xxhash64("node"), width)
    probe_tiles = when(
        col("visits"), sequence(grid_row * width, grid_row * width + width - 1)
    ).otherwise(array())
    build_tiles = when(
        col("resides"), sequence(grid_col, height * width - 1, width)
    ).otherwise(array())
    tiled = enrich(entries, Lookup(grids, "bucket")).withColumn(
        "tile", explode(array_union(probe_tiles, build_tiles))
    )
    roles = {
        "visits": col("visits") & (floor(tile / width) == grid_row),
        "resides": col("resides") & (tile % width == grid_col),
    }
    return tiled.withColumns(roles).drop("height", "width")


def map_tiles(
    tiled: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_tile_start = int(tile_offsets(rows)[-2])
            if last_tile_start:
                yield func(rows[:last_tile_start])
            pending = [rows[last_tile_start:]]
        yield from map(func, pending)

    return (
        tiled.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(process_partition, schema)
    )


def tile_offsets(rows: pa.RecordBatch) -> np.ndarray:
    return ragged.run_offsets(rows["bucket"].to_numpy(), rows["tile"].to_numpy())


def indices_with_role(rows: pa.RecordBatch, role: str) -> np.ndarray:
    """Return the indices of rows whose ``role`` column (``visits`` or ``resides``) is true."""
    return np.flatnonzero(rows[role].to_numpy(zero_copy_only=False))


def iter_candidate_pairs(
    rows: pa.RecordBatch, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's probe/build pairs, excluding self-pairs, about ``batch_size`` at a time."""
    offsets = tile_offsets(rows)
    probe_idx = indices_with_role(rows, "visits")
    build_idx = indices_with_role(rows, "resides")
    build_offsets = np.searchsorted(build_idx, offsets)
    probe_tiles = np.searchsorted(offsets, probe_idx, "right") - 1
    starts = build_offsets[probe_tiles]
    counts = np.diff(build_offsets)[probe_tiles]
    for part in ragged.bounded_slices(counts, batch_size):
        left = np.repeat(probe_idx[part], counts[part])
        right = build_idx[ragged.concat_ranges(starts[part], counts[part])]
        yield left[left != right], right[left != right]
