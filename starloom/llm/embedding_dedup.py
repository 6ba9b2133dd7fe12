"""Near-duplicate vector detection with multi-probe cross-polytope LSH.

Each hash function rotates a vector with three rounds of random sign flips and the fast Hadamard transform, then
returns the nearest signed axis (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015). The nearest
axes define a vector's home bucket, and it also probes the buckets of the next nearest. Buckets are matched by key
alone; only vectors with a collision are fetched, and every candidate pair is verified by exact cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from starloom.graph.kernels import union_groups
from starloom.llm.classes import assign_component_ids
from starloom.llm.tiles import assign_tiles, map_tiles, iter_candidate_pairs
from starloom.llm.vectors import lowest_cost_buckets, to_matrix, with_norms
from starloom.operators.joins import Lookup, enrich, lookup
from starloom.scratch import materialize

NUM_PROBES = 4
TILE_SIDE = 500
# Buckets per vector. A high ratio means that vectors without near-duplicates rarely collide.
SPARSITY = 30
VALUES_PER_BATCH = 1 << 20
CALIBRATION_PAIRS = 2_000


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Cross-polytope LSH parameters.

    ``signs`` holds random signs indexed by table, round, coordinate and hash function. ``codes`` holds a hash code
    for each signed axis of each function.
    """

    signs: np.ndarray
    codes: np.ndarray

    @classmethod
    def for_recall(
        cls, dimensions: int, num_vectors: int, threshold: float, recall: float
    ) -> CrossPolytopeLSH:
        """Build enough hash tables to reach ``recall`` for pairs exactly at the similarity threshold."""
        width = max(32, 1 << (dimensions - 1).bit_length())
        rng = np.random.default_rng(0)
        num_functions = max(2, ceil(log(SPARSITY * max(1, num_vectors), 2 * width)))

        def sample_lsh(num_tables: int) -> CrossPolytopeLSH:
            signs = rng.choice(
                np.float32([-1, 1]), (num_tables, 3, width, num_functions)
            )
            return cls(
                signs,
                rng.integers(-(2**63), 2**63, (num_tables, num_functions, 2 * width)),
            )

        left, orthogonal = _l2_normalize(rng.normal(size=(2, CALIBRATION_PAIRS, width)))
        orthogonal = _l2_normalize(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = threshold * left + sqrt(1 - threshold**2) * orthogonal
        trial_lsh = sample_lsh(1)
        left_buckets = trial_lsh.buckets(left, 0)
        right_buckets = trial_lsh.buckets(right, 0)
        collision_prob = (
            np.sum(
                _probes_home_bucket(left_buckets, right_buckets)
                | _probes_home_bucket(right_buckets, left_buckets)
            )
            + 1
        ) / (CALIBRATION_PAIRS + 2)
        return sample_lsh(ceil(log(1 - recall) / log(1 - collision_prob)))

    @property
    def width(self) -> int:
        return self.signs.shape[2]

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the buckets each unit vector probes in one table, starting with the most likely (its home bucket)."""
        rotated = unit_vectors.T.astype(np.float32)[:, None, :]
        for signs in self.signs[table]:
            rotated = hadamard_transform(rotated * signs[:, :, None])
        rotated = rotated.T
        axes = np.argsort(-np.abs(rotated), kind="stable")[..., :NUM_PROBES]
        values = np.take_along_axis(rotated, axes, -1)
        codes = np.take_along_axis(self.codes[table][None], 2 * axes + (values < 0), -1)
        return lowest_cost_buckets(
            (np.abs(values[..., :1]) - np.abs(values)) ** 2, codes, NUM_PROBES
        )


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result = values.copy(order="C")
    for level in range(len(values).bit_length() - 1):
        halves = result.reshape(1 << level, 2, result.size >> (level + 1))
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    within: str | None = None,
    recall: float = 0.999,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (true for a component's lowest id) for each row.

    Rows are linked if their cosine similarity is at least ``threshold`` and their ``within`` column, if given, is
    equal and not null. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. Identical vectors are compared once and always linked; repeated rows count as
    duplicates of each other.

    Invalid vectors (see :func:`~starloom.llm.vectors.with_norms`) are never linked and are kept. Shorter vectors
    are zero-padded.
    """
    rows = with_norms(vectors, (col(within) if within else lit(0)).alias("group"))
    # Combine two hashes into a 128-bit digest to make collisions negligible.
    digest = struct(*(xxhash64(lit(seed), "group", "embedding") for seed in range(2)))
    rows = rows.withColumn(
        "digest", when(col("norm").isNotNull() & col("group").isNotNull(), digest)
    )
    first_values = [first(name).alias(name) for name in ("group", "embedding", "norm")]
    distinct = rows.dropna(subset="digest").groupBy("digest")
    distinct = distinct.agg(
        *first_values, count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize(
        distinct.withColumns(
            {"node": monotonically_increasing_id(), "group": xxhash64("group")}
        )
    )

    num_vectors, dimensions = nodes.agg(count("*"), F.max(size("embedding"))).first()
    hashes = CrossPolytopeLSH.for_recall(
        dimensions or 1, num_vectors, threshold, recall
    )
    payload = nodes.select("node", "group", "embedding", "norm", "copies")
    entries = payload.mapInArrow(
        partial(_assign_buckets, hashes),
        "bucket bigint, node bigint, table int, resides boolean",
    )
    tiled = lookup(
        assign_tiles(materialize(entries).withColumn("visits", lit(True)), tile_side),
        payload,
        "node",
    )
    matches = map_tiles(
        tiled,
        partial(_verify_candidates, hashes, threshold),
        "node bigint, other bigint, links bigint",
    )
    matches = materialize(matches)

    components = assign_component_ids(
        nodes, matches.filter("node <> other").select("node", "other")
    )
    linked = (
        matches.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    digest_components = nodes.join(linked, "node", "left").select(
        "digest", "copies", "first_id", "links", "component_id"
    )
    joined = enrich(
        materialize(rows.select("vec_id", "digest")),
        Lookup(digest_components, "digest", "left"),
    )
    component_id = coalesce("component_id", "first_id", "vec_id")
    return joined.select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _probes_home_bucket(
    query_buckets: np.ndarray, target_buckets: np.ndarray
) -> np.ndarray:
    return (query_buckets == target_buckets[:, :1]).any(axis=1)


def _assign_buckets(
    hashes: CrossPolytopeLSH, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    step = max(1, VALUES_PER_BATCH // hashes.signs[0].size)
    for rows in (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        unit_vectors = (
            to_matrix(rows["embedding"], hashes.width)
            / rows["norm"].to_numpy()[:, None]
        )
        for table in range(len(hashes.signs)):
            buckets = (
                hashes.buckets(unit_vectors, table) + rows["group"].to_numpy()[:, None]
            )
            yield pa.record_batch(
                {
                    "bucket": buckets.ravel(),
                    "node": rows["node"].to_numpy().repeat(NUM_PROBES),
                    "table": np.full(buckets.size, table, np.int32),
                    "resides": np.arange(buckets.size) % NUM_PROBES == 0,
                }
            )


def _verify_candidates(
    hashes: CrossPolytopeLSH, threshold: float, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify the candidate pairs in these tiles. Return the linked row count and union-find root per linked vector."""
    nodes, first_rows, node_indices = np.unique(
        rows["node"].to_numpy(), return_index=True, return_inverse=True
    )
    tables = rows["table"].to_numpy()
    norms = rows["norm"].to_numpy()[first_rows]
    copies = rows["copies"].to_numpy()[first_rows]
    matrix = to_matrix(rows["embedding"].take(first_rows), hashes.width)
    probes = np.zeros((len(hashes.signs), len(nodes), NUM_PROBES), np.int64)
    is_hashed = np.zeros(len(nodes), bool)
    root = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for probe_rows, home_rows in iter_candidate_pairs(
        rows, VALUES_PER_BATCH // hashes.width
    ):
        left = node_indices[probe_rows]
        right = node_indices[home_rows]
        is_link = (
            np.einsum("ij,ij->i", matrix[left], matrix[right])
            / (norms[left] * norms[right])
            >= threshold
        )
        left = left[is_link]
        right = right[is_link]
        collision_tables = tables[probe_rows[is_link]]
        if (
            unhashed := np.union1d(left[~is_hashed[left]], right[~is_hashed[right]])
        ).size:
            unit_vectors, is_hashed[unhashed] = (
                matrix[unhashed] / norms[unhashed, None],
                True,
            )
            probes[:, unhashed] = [
                hashes.buckets(unit_vectors, table) for table in range(len(probes))
            ]
        new_pairs = _is_first_collision(probes, left, right, collision_tables)
        left, right = left[new_pairs], right[new_pairs]
        np.add.at(
            link_counts,
            np.concatenate([left, right]),
            np.concatenate([copies[right], copies[left]]),
        )
        union_groups(root, left, right)
    linked = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "node": nodes[linked],
            "other": nodes[root[linked]],
            "links": link_counts[linked],
        }
    )


def _is_first_collision(
    probes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    collision_tables: np.ndarray,
) -> np.ndarray:
    """Return the indices of pairs that did not collide in an earlier table, so that each pair is counted once.

    If both vectors probe each other's home bucket in that table, only the lower node's probe counts.
    """
    pending, counted = np.arange(len(left)), []
    for table, buckets in enumerate(probes):
        left_buckets = buckets[left[pending]]
        right_buckets = buckets[right[pending]]
        is_current_table = collision_tables[pending] == table
        has_reverse_probe = _probes_home_bucket(right_buckets, left_buckets)
        counted.append(
            pending[
                is_current_table
                & ((left[pending] < right[pending]) | ~has_reverse_probe)
            ]
        )
        pending = pending[
            ~(
                is_current_table
                | has_reverse_probe
                | _probes_home_bucket(left_buckets, right_buckets)
            )
        ]
    return np.concatenate(counted)
