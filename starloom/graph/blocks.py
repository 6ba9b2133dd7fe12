"""Block-centric graph processing, in which each task traverses its own block of edges.

One join per edge of the longest path would cost dozens of shuffles. Instead, nearby edges are co-located in
one task, which traverses them locally as far as possible, so another pass is needed only when a path crosses
a block boundary. See Tian et al., "From Think Like a Vertex to Think Like a Graph", 2013.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from starloom.graph import kernels

# Maximum rows a task holds in memory at once, regardless of locality group or partition size.
BLOCK_ROWS = 1_000_000

cloudpickle.register_pickle_by_value(kernels)


def map_blocks(edges: DataFrame, kernel: kernels.Step, schema: str) -> DataFrame:
    """Apply a kernel to each block of edges. AQE coalesces small locality groups and splits large ones."""
    partitioned_edges = edges.hint("rebalance", "locality").sortWithinPartitions(
        "locality", "src"
    )
    return partitioned_edges.mapInArrow(
        partial(kernels.run_in_blocks, kernel, BLOCK_ROWS), schema
    )
