"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

An extra coordinate maps all vectors onto a sphere, where maximizing the inner product minimizes the distance. Each
hash table buckets the vectors by their quantized Gaussian projections. A query probes its own bucket and then those
across the nearest slot boundaries (Lv et al., "Multi-Probe LSH", 2007). Each table's buckets are partitioned into
shards, and a query is routed only to the shards that hold one of its buckets. Each shard reranks its candidates by
exact inner product, and the results from all shards and tables are then merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    size,
    xxhash64,
)

from starloom.llm import ragged
from starloom.llm.tiles import assign_tiles, map_tiles, tile_offsets, indices_with_role
from starloom.llm.vectors import lowest_cost_buckets, to_matrix, with_norms
from starloom.operators.aggregates import max_per_key
from starloom.operators.joins import lookup
from starloom.operators.ranking import top_per_group
from starloom.scratch import materialize

NUM_HASH_TABLES = 4
MAX_PROBES = 128
# Tuning grid: projections per table, and bucket widths as multiples of the distance to a true neighbour.
PROJECTION_COUNTS = (3, 5, 7, 9, 12, 16)
BUCKET_WIDTHS = (1.5, 2.5, 4.0)
# Number of vector components per shard, and per batch within a task.
SHARD_VALUES = 1 << 22
VALUES_PER_BATCH = 1 << 20

_ENTRY_SCHEMA = (
    "bucket bigint, node bigint, visits boolean, resides boolean, keys array<bigint>"
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class PStableLSH:
    """Hash functions for multi-probe p-stable LSH.

    ``directions`` has shape (dimensions + 1, tables, projections) and is divided by the bucket width. ``recall`` is
    the recall measured during tuning.
    """

    radius: float
    directions: np.ndarray
    shifts: np.ndarray
    codes: np.ndarray
    probes: int
    recall: float = 1.0

    @classmethod
    def draw(
        cls, dimensions: int, radius: float, tables: int, projections: int, width: float
    ) -> PStableLSH:
        rng = np.random.default_rng(0)
        shape = (tables, projections)
        directions = rng.normal(size=(dimensions + 1, *shape)) / width
        probes = min(MAX_PROBES, 3**projections)
        return cls(
            radius,
            directions,
            rng.random(shape),
            rng.integers(-(2**63), 2**63, shape),
            probes,
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each indexed vector in each table."""
        return (
            np.floor(self._positions(vectors / self.radius)).astype(np.int64)
            * self.codes
        ).sum(axis=-1)

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's probe keys per table, ordered by total squared distance to the boundaries crossed."""
        slots, fractions = np.divmod(
            self._positions(queries / np.linalg.norm(queries, axis=1, keepdims=True)), 1
        )
        costs = np.stack(
            [0 * fractions, fractions**2, (1 - fractions) ** 2],
            axis=-1,
            dtype=np.float32,
        )
        codes = (slots.astype(np.int64)[..., None] + [0, -1, 1]) * self.codes[..., None]
        return lowest_cost_buckets(costs, codes, self.probes)

    def _positions(self, scaled_vectors: np.ndarray) -> np.ndarray:
        extra_coord = np.sqrt(
            np.maximum(0, 1 - (scaled_vectors**2).sum(axis=1, keepdims=True))
        )
        return (
            np.tensordot(np.hstack([scaled_vectors, extra_coord]), self.directions, 1)
            + self.shifts
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    recall: float = 0.96,
    tuning_queries: int = 128,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding the query itself.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``is_query`` is a predicate on ``vec_id``. The score is the inner product in double precision, and ties go to
    the smaller id. Every row is indexed. The LSH parameters are the cheapest that reach ``recall`` on a sample of at
    most ``tuning_queries`` queries, measured against their exact neighbours among all rows. A query with too few
    candidates falls back to a full scan, so it gets fewer than ``k`` results only if the input has too few rows.

    Invalid vectors (see :func:`~starloom.llm.vectors.with_norms`) are dropped. Rows are deduplicated by id, keeping
    the vector with the largest norm. Vectors are zero-padded to the largest dimension in the input.
    """
    valid_vectors = with_norms(vectors).dropna(subset="norm")
    rows = max_per_key(valid_vectors, "vec_id", ["norm", "embedding"]).withColumn(
        "is_query", is_query.eqNullSafe(True)
    )
    rows = materialize(rows.withColumnRenamed("vec_id", "node"))
    num_rows, dimensions, radius = rows.agg(
        count("*"), F.max(size("embedding")), F.max("norm")
    ).first()
    dimensions, radius = dimensions or 1, radius or 1.0
    rows_per_shard = max(1, shard_values // max(dimensions, MAX_PROBES // 2))
    shards = max(1, ceil(num_rows / rows_per_shard))

    def search(entries: DataFrame) -> DataFrame:
        tiled = lookup(
            assign_tiles(entries, rows_per_shard),
            rows.select("node", "embedding"),
            "node",
        )
        candidates = map_tiles(
            tiled, partial(_search_tiles, dimensions, k), _RESULT_SCHEMA
        )
        # A candidate appears at most once per table, so this limit preserves the top k and can run before the shuffle.
        return _top_k_per_query(
            _top_k_per_query(candidates, NUM_HASH_TABLES * k)
            .drop("position")
            .distinct(),
            k,
        )

    hashes = tune_lsh(
        rows,
        num_rows,
        PStableLSH.draw(dimensions, radius, 1, 0, 1.0),
        k,
        recall,
        tuning_queries,
    )
    entries = materialize(
        rows.mapInArrow(partial(_assign_buckets, hashes, shards), _ENTRY_SCHEMA)
    )
    results = materialize(search(entries))
    complete_ids = results.filter(col("position") == min(k, num_rows - 1)).select(
        col("query_id").alias("node")
    )
    incomplete_ids = (
        rows.filter("is_query").select("node").join(complete_ids, "node", "left_anti")
    )
    if not incomplete_ids.isEmpty():
        full_scan_entries = incomplete_ids.withColumn(
            "bucket", explode(sequence(lit(0), lit(shards - 1)))
        )
        full_scan_entries = full_scan_entries.withColumns(
            {"visits": lit(True), "resides": lit(False)}
        )
        first_table = entries.filter(col("resides") & (col("bucket") < shards))
        full_scan_results = search(
            first_table.unionByName(full_scan_entries, allowMissingColumns=True)
        )
        results = results.join(
            complete_ids.toDF("query_id"), "query_id", "left_semi"
        ).unionByName(full_scan_results)
    return results.select("query_id", col("position").alias("rank"), "vec_id", "score")


def tune_lsh(
    rows: DataFrame,
    num_rows: int,
    fallback: PStableLSH,
    k: int,
    recall: float,
    sample_size: int,
) -> PStableLSH:
    """Return the LSH configuration that reaches ``recall`` with the fewest probes and candidates, else ``fallback``."""
    dimensions = len(fallback.directions) - 1
    radius = fallback.radius

    def get_embeddings(table: pa.Table) -> np.ndarray:
        return to_matrix(table["embedding"].combine_chunks(), dimensions)

    query_sample = (
        rows.filter("is_query")
        .orderBy(xxhash64("node"))
        .limit(sample_size)
        .toArrow()
        .sort_by("node")
    )
    if num_rows < 2 or not len(query_sample):
        return fallback
    ids = query_sample["node"].to_numpy()
    queries = get_embeddings(query_sample)
    index_sample = get_embeddings(
        rows.orderBy(xxhash64("node", lit(1))).limit(sample_size).toArrow()
    )
    exact = rows.mapInArrow(
        partial(_brute_force_search, ids, queries, k),
        f"{_RESULT_SCHEMA}, embedding array<double>",
    )
    ground_truth = _top_k_per_query(exact, k).toArrow()
    query_idx = np.searchsorted(ids, ground_truth["query_id"].to_numpy())
    neighbours = get_embeddings(ground_truth)
    cosines = (
        ground_truth["score"].to_numpy()
        / radius
        / np.linalg.norm(queries, axis=1)[query_idx]
    )
    distance = np.sqrt(max(1e-6, 2 - 2 * np.quantile(cosines, 1 - recall)))

    options = [(np.inf, fallback)]
    for projections, width in product(PROJECTION_COUNTS, BUCKET_WIDTHS):
        hashes = PStableLSH.draw(
            dimensions, radius, NUM_HASH_TABLES, projections, width * distance
        )
        probe_keys = hashes.visits(queries)
        is_hit = (probe_keys[query_idx] == hashes.homes(neighbours)[..., None]).any(
            axis=1
        )
        recalls = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
        if recalls[-1] >= recall:
            probes = int(np.argmax(recalls >= recall)) + 1
            collision_rate = (
                (
                    probe_keys[:, None, :, :probes]
                    == hashes.homes(index_sample)[..., None]
                ).sum()
                / len(queries)
                / len(index_sample)
            )
            options.append(
                (
                    collision_rate * num_rows + NUM_HASH_TABLES * probes,
                    replace(hashes, probes=probes, recall=recalls[probes - 1]),
                )
            )
    return min(options, key=lambda option: option[0])[1]


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], [desc("score"), col("vec_id")], k)


def _brute_force_search(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vec_ids = batch["node"].to_numpy()
        vectors = to_matrix(batch["embedding"], queries.shape[1])
        query_idx, vec_idx, scores = _rerank(
            ids,
            queries,
            vec_ids,
            vectors,
            [(np.arange(len(ids)), np.arange(len(vec_ids)))],
            k,
        )
        neighbours = pa.array(list(vectors[vec_idx]), pa.list_(pa.float64()))
        yield pa.record_batch(
            {
                "query_id": ids[query_idx],
                "vec_id": vec_ids[vec_idx],
                "score": scores,
                "embedding": neighbours,
            }
        )


def _assign_buckets(
    hashes: PStableLSH, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dimensions = len(hashes.directions) - 1
    chunk_size = max(
        1, VALUES_PER_BATCH // max(dimensions, 3 * NUM_HASH_TABLES * hashes.probes)
    )
    for rows in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        vec_ids = rows["node"].to_numpy()
        vectors = to_matrix(rows["embedding"], dimensions)
        yield _build_shard_entries(
            vec_ids, hashes.homes(vectors)[..., None], shards, visits=False
        )
        if (query_idx := indices_with_role(rows, "is_query")).size:
            yield _build_shard_entries(
                vec_ids[query_idx],
                hashes.visits(vectors[query_idx]),
                shards,
                visits=True,
            )


def _build_shard_entries(
    vec_ids: np.ndarray, keys: np.ndarray, shards: int, visits: bool
) -> pa.RecordBatch:
    """Group bucket keys into one entry per vector and shard. ``keys`` has shape (vectors, tables, keys per table)."""
    shard_ids = (keys >> 16) % shards + shards * np.arange(keys.shape[1])[:, None]
    order = np.argsort(shard_ids)
    vec_ids = vec_ids.repeat(keys[0].size)
    shard_ids, keys = (
        np.take_along_axis(values, order, -1).ravel() for values in (shard_ids, keys)
    )
    offsets = ragged.run_offsets(vec_ids, shard_ids)
    is_probe = np.full(len(offsets) - 1, visits)
    columns = {
        "bucket": shard_ids[offsets[:-1]],
        "node": vec_ids[offsets[:-1]],
        "visits": is_probe,
        "resides": ~is_probe,
    }
    return pa.record_batch({**columns, "keys": pa.ListArray.from_arrays(offsets, keys)})


def _search_tiles(dimensions: int, k: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    results = []
    for tile in (
        rows[start:stop] for start, stop in pairwise(tile_offsets(rows).tolist())
    ):
        query_rows = tile.filter(tile["visits"])
        index_rows = tile.filter(tile["resides"])
        query_ids = query_rows["node"].to_numpy()
        vec_ids = index_rows["node"].to_numpy()
        queries = to_matrix(query_rows["embedding"], dimensions)
        vectors = to_matrix(index_rows["embedding"], dimensions)
        buckets = _match_buckets(
            query_rows["keys"], index_rows["keys"].flatten().to_numpy()
        )
        query_idx, vec_idx, scores = _rerank(
            query_ids, queries, vec_ids, vectors, buckets, k
        )
        results.append(
            pa.record_batch(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": vec_ids[vec_idx],
                    "score": scores,
                }
            )
        )
    return pa.concat_batches(results)


def _match_buckets(
    probe_keys: pa.Array, index_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and vector indices of each bucket that has both. A null probe list matches every bucket."""
    yield np.flatnonzero(
        probe_keys.is_null().to_numpy(zero_copy_only=False)
    ), np.arange(len(index_keys))
    keys = probe_keys.flatten().to_numpy()
    query_idx = ragged.row_indices(probe_keys.value_lengths().fill_null(0).to_numpy())
    probe_order = np.argsort(keys)
    index_order = np.argsort(index_keys)
    shared_keys = np.intersect1d(keys, index_keys)
    searches = product((keys[probe_order], index_keys[index_order]), ("left", "right"))
    for probe_start, probe_stop, index_start, index_stop in zip(
        *(
            np.searchsorted(sorted_keys, shared_keys, side)
            for sorted_keys, side in searches
        )
    ):
        yield query_idx[probe_order[probe_start:probe_stop]], index_order[
            index_start:index_stop
        ]


def _rerank(
    ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    buckets: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and inner products of the top ``k`` candidates in each query's buckets.

    Rounding in a matrix product depends on a vector's position in the matrix, so the product is only used to build a
    shortlist. The shortlist is rescored with a fixed summation order, so that equal vectors tie and every task
    computes the same score for a pair.
    """

    def rescore_top_k(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = np.array_split(
            pairs, 1 + len(pairs) * queries.shape[1] // VALUES_PER_BATCH
        )
        scores = np.concatenate(
            [
                (queries[p[:, 0]] * vectors[p[:, 1]]).cumsum(axis=1)[:, -1].copy()
                for p in parts
            ]
        )
        order = np.lexsort((vec_ids[pairs[:, 1]], -scores, pairs[:, 0]))
        top_idx = order[
            ragged.concat_ranges(0, np.diff(ragged.run_offsets(pairs[order, 0]))) < k
        ]
        return pairs[top_idx], scores[top_idx]

    tolerance = (
        1e-12
        * np.linalg.norm(queries, axis=1)
        * np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0))
    )
    top_scores = np.full((len(ids), k), -np.inf)
    top_pairs, shortlist, approx_scores, shortlist_size = (
        np.zeros((0, 2), np.int64),
        [],
        [],
        0,
    )

    def collect_candidates() -> np.ndarray:
        threshold = top_scores.min(axis=1) - tolerance
        return np.concatenate(
            [
                top_pairs,
                *(
                    pairs[s >= threshold[pairs[:, 0]]]
                    for pairs, s in zip(shortlist, approx_scores)
                ),
            ]
        )

    for query_idx, vec_idx in buckets:
        for part in ragged.bounded_slices(
            np.full(len(query_idx), len(vec_idx) + k), VALUES_PER_BATCH
        ):
            chunk_idx = query_idx[part]
            is_not_self = ids[chunk_idx, None] != vec_ids[vec_idx]
            scores = np.where(
                is_not_self, queries[chunk_idx] @ vectors[vec_idx].T, -np.inf
            )
            top_scores[chunk_idx] = np.partition(
                np.hstack([top_scores[chunk_idx], scores]), -k
            )[:, -k:]
            row, column = np.nonzero(
                is_not_self
                & (scores >= (top_scores[chunk_idx, 0] - tolerance[chunk_idx])[:, None])
            )
            shortlist.append(np.column_stack([chunk_idx[row], vec_idx[column]]))
            approx_scores.append(scores[row, column])
            if (shortlist_size := shortlist_size + len(row)) > VALUES_PER_BATCH + len(
                top_pairs
            ):
                top_pairs, shortlist, approx_scores, shortlist_size = (
                    rescore_top_k(collect_candidates())[0],
                    [],
                    [],
                    0,
                )
    pairs, scores = rescore_top_k(collect_candidates())
    return pairs[:, 0], pairs[:, 1], scores
