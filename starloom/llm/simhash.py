"""Near-duplicate detection using SimHash fingerprints and a pivot distance table.

Hamming distances are computed from each distinct fingerprint to a set of reference fingerprints, the pivots. By the
triangle inequality, two fingerprints cannot match if their distances to any pivot differ by more than the threshold.
Those pairs are pruned and the remaining candidates are verified exactly, so there are no false negatives.

The table also provides the blocking keys. Pivots come in groups that differ only within one block of bits, so
fingerprints that agree on a block have the same differences between their distances to that group. Matching
fingerprints differ in at most ``max_distance`` blocks, so they share a bucket for at least one combination of groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from starloom.graph.kernels import union_groups
from starloom.llm import ragged
from starloom.llm.classes import assign_component_ids
from starloom.llm.corpus import select_texts, words
from starloom.llm.tiles import assign_tiles, map_tiles, iter_candidate_pairs
from starloom.operators.joins import JoinType, Lookup, enrich
from starloom.scratch import materialize

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
PIVOTS_PER_GROUP = 12
TILE_SIDE = 2_000
PAIRS_PER_BATCH = 1 << 18
HASHES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Pivots:
    """Reference fingerprints, one group per block of bits, and the group combinations that define the buckets."""

    groups: np.ndarray
    choices: list[tuple[int, ...]]
    mixers: np.ndarray

    @classmethod
    def for_table(cls, num_fingerprints: int, max_distance: int) -> Pivots:
        """Build pivots that give roughly one bucket per fingerprint or more. Pivot selection never affects results."""
        key_blocks = next(
            (
                n
                for n in range(2, 5)
                if 2 ** (FINGERPRINT_BITS * n / (n + max_distance)) >= num_fingerprints
            ),
            5,
        )
        blocks = key_blocks + max_distance
        rng = np.random.default_rng(0)
        masks = np.array(
            [
                sum(1 << bit for bit in range(block, FINGERPRINT_BITS, blocks))
                for block in range(blocks)
            ],
            np.uint64,
        )
        centres, flips, mixers = rng.integers(
            0, 2**64, (3, blocks, PIVOTS_PER_GROUP), np.uint64
        )
        return cls(
            centres[:, :1] ^ flips & masks[:, None],
            list(combinations(range(blocks), key_blocks)),
            mixers,
        )

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return Hamming distances indexed by fingerprint, group and pivot."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None, None] ^ self.groups
        ).view(np.int8)

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's bucket key for every combination of groups."""
        distances = self.distances(fingerprints)
        group_hashes = (
            (distances - distances[:, :, :1] + 1) * self.mixers.view(np.int64)
        ).sum(axis=2)
        return group_hashes[:, self.choices].sum(axis=2)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes, after ASCII lowercasing. A text
    with too few words forms a single shingle. Null texts and texts without words get the fingerprint zero.
    """
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    tokenized = select_texts(docs, _text_hash()).select(
        "doc_id", "text_hash", words(lowercased).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - shingle_words + 1, lit(1)))
    hashes = transform(
        starts,
        lambda start: xxhash64(concat_ws(" ", F.slice("words", start, shingle_words))),
    )
    fingerprint = arrow_udf(_majority_bits, "bigint")(when(size("words") > 0, hashes))
    return tokenized.select("doc_id", "text_hash", fingerprint.alias("fingerprint"))


def link_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges connecting exactly those materialized fingerprints (``node``) that match directly or transitively.

    Each tile emits a spanning forest of its matches, so a large near-duplicate cluster yields no more edges than rows.
    """
    pivots = Pivots.for_table(nodes.count(), max_distance)
    bucketed = materialize(
        nodes.select("node").mapInArrow(
            partial(_assign_buckets, pivots), "bucket bigint, node bigint"
        )
    )
    tiled = assign_tiles(
        bucketed.withColumns({"visits": lit(True), "resides": lit(True)}), tile_side
    )
    return map_tiles(
        tiled,
        partial(_build_spanning_forest, pivots, max_distance),
        "node bigint, other bigint",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return :func:`compute_fingerprints` plus ``component_id``, the smallest ``doc_id`` in the connected component.

    Fingerprints match if they differ in at most ``max_distance`` bits; the zero fingerprint is not special-cased.
    Duplicate rows are preserved. Null ids are included, and a cluster with only null ids has a null ``component_id``.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    components = assign_component_ids(
        nodes, materialize(link_fingerprints(nodes, max_distance))
    )
    clusters = nodes.join(components, "node", "left").select(
        col("node").alias("fingerprint"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    return enrich(fingerprints, Lookup(clusters, "fingerprint"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each cluster and all of its columns.

    A cluster with only null ids keeps one row per fingerprint. Rows are selected using narrow key columns, so the
    texts are not shuffled as long as the keys of the dropped rows fit within Spark's broadcast threshold.
    """

    def build_identity_key(text_hash: Column) -> Column:
        return concat_ws(":", col("doc_id").cast("bigint"), text_hash)

    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    duplicates = materialize(
        _find_duplicate_identities(
            clusters.withColumn("identity", build_identity_key(col("text_hash")))
        )
    )
    keyed_docs = docs.select(
        struct("*").alias("document"),
        build_identity_key(_text_hash()).alias("identity"),
    )
    unique_docs = _filter_by_identity(
        keyed_docs, duplicates.select("identity"), "left_anti"
    ).select("document.*")
    if (repeated_keys := duplicates.filter("stays").select("identity")).isEmpty():
        return unique_docs
    # Spark drops duplicate rows within each task before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated = (
        _filter_by_identity(keyed_docs, repeated_keys, "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return unique_docs.union(deduplicated.select("document.*"))


def _filter_by_identity(
    rows: DataFrame, identities: DataFrame, how: JoinType
) -> DataFrame:
    """Filter rows by ``identity``. If the keys cannot be broadcast, use a shuffle hash join to avoid sorting texts."""
    lookup = Lookup(identities, "identity", how)
    return enrich(
        rows,
        (
            replace(lookup, table=identities.hint("shuffle_hash"))
            if lookup.needs_shuffle
            else lookup
        ),
    )


def _find_duplicate_identities(clusters: DataFrame) -> DataFrame:
    """Return each ``identity`` that has rows to drop, with ``stays`` set if one of its rows must be kept."""
    canonical_groups = clusters.filter("doc_id <=> component_id").groupBy(
        "doc_id", "fingerprint"
    )
    canonical_keys = canonical_groups.agg(F.min("identity").alias("identity")).select(
        "identity", lit(-1).alias("surplus")
    )
    by_identity = canonical_keys.union(clusters.select("identity", lit(1))).groupBy(
        "identity"
    )
    return by_identity.agg(
        F.sum("surplus").alias("dropped"), (F.min("surplus") < 0).alias("stays")
    ).filter("dropped > 0")


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = hashes.value_lengths().fill_null(0).to_numpy()
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    is_set = np.zeros((len(hashes), 8, 8), bool)
    for part in ragged.bounded_slices(counts + 256, HASHES_PER_BATCH):
        sizes = counts[part]
        hash_bytes = hashes[part].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        bin_offsets = 256 * ragged.row_indices(sizes)
        for byte_idx in range(8):
            histograms = np.bincount(
                bin_offsets + hash_bytes[:, byte_idx], minlength=256 * len(sizes)
            ).reshape(-1, 256)
            is_set[part, byte_idx] = 2 * (histograms @ byte_to_bits) > sizes[:, None]
    return pa.array(np.packbits(is_set, bitorder="little").view(np.int64))


def _assign_buckets(
    pivots: Pivots, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for nodes in (batch["node"].to_numpy() for batch in batches):
        yield pa.record_batch(
            {
                "bucket": pivots.cells(nodes).ravel(),
                "node": nodes.repeat(len(pivots.choices)),
            }
        )


def _build_spanning_forest(
    pivots: Pivots, max_distance: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    nodes, node_idx = np.unique(rows["node"].to_numpy(), return_inverse=True)
    distances = pivots.distances(nodes).reshape(len(nodes), -1)
    root = np.arange(len(nodes))
    for probe_idx, build_idx in iter_candidate_pairs(rows, PAIRS_PER_BATCH):
        left = node_idx[probe_idx]
        right = node_idx[build_idx]
        needs_check = (left < right) & (root[left] != root[right])
        left = left[needs_check]
        right = right[needs_check]
        passes_pivot_filter = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
        )
        left = left[passes_pivot_filter]
        right = right[passes_pivot_filter]
        is_match = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        union_groups(root, left[is_match], right[is_match])
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "other": nodes[root[non_roots]]})
