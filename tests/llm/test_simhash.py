from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
from xxhash import xxh64_intdigest

from starloom.llm import queries, simhash
from tests.llm.support import (
    min_id_per_component,
    split_lowercase_words,
    make_edge_case_documents,
    table_rows,
    write_corpus,
)
from tests.support import executed_plan, for_each_folder, create_df, collect_rows


def fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    hashes: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(hashes)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]


def test_clusters_match_brute_force(spark, sample_dir, empty_corpus, tmp_path):
    def check(session, folder):
        docs = table_rows(folder, "documents")
        ids = [doc[0] for doc in docs]
        hashes = [fingerprint(doc[1]) for doc in docs]
        expected = zip(
            ids,
            (f"{value:016x}" for value in hashes),
            min_id_per_component(len(docs), find_near_duplicate_pairs(hashes), ids),
        )
        assert collect_rows(queries.simhash_classes(session, folder)) == collect_rows(
            expected
        )

    overlapping_texts = [
        " ".join(f"w{n}" for n in range(start, start + 600))
        for start in range(0, 200, 4)
    ]
    chained_corpus = write_corpus(
        tmp_path, documents=make_edge_case_documents(["ONE two", *overlapping_texts])
    )
    for_each_folder(spark, [sample_dir, empty_corpus, chained_corpus], check)


def test_deduplication_avoids_sorting_when_dropped_rows_cannot_be_broadcast(
    spark, spread_out
):
    original = (1, "the same words in the same order")
    unrelated = (3, "quite another wording here")
    docs = create_df(
        spark,
        "doc_id bigint, text string",
        [original, (2, original[1].upper()), unrelated],
    )
    deduped = simhash.drop_near_duplicates(docs)
    assert collect_rows(deduped) == collect_rows([original, unrelated])
    assert "ShuffledHashJoin" in (plan := executed_plan(deduped)) and "Sort" not in plan


def test_tiling_skewed_buckets_preserves_connected_components(spark, spread_out):
    rng = Random(5)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centers = [rng.getrandbits(64) for _ in range(300)]
    dense_cluster = [flip_bits(centers[0], rng.randrange(7)) for _ in range(300)]
    hashes = sorted(
        {
            *centers,
            *(flip_bits(center, 3 + n % 2) for n, center in enumerate(centers)),
            *dense_cluster,
        }
    )
    signed = np.array(hashes, np.uint64).view(np.int64).tolist()
    edges = simhash.link_fingerprints(
        create_df(spark, "node bigint", zip(signed)), tile_side=16
    ).collect()
    pairs = [(signed.index(src), signed.index(dst)) for src, dst in edges]
    assert min_id_per_component(len(hashes), pairs, hashes) == min_id_per_component(
        len(hashes), find_near_duplicate_pairs(hashes), hashes
    )
