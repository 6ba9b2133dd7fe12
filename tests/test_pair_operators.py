"""Compare similar and frequent pairs with brute-force results, including groups too large for a direct self-join."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit

from starloom.operators import baskets, similarity
from tests.brute_force import edit_distance
from tests.support import create_df, collect_rows


def add_typos(rng: Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "è", "\U0001f600"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("small_block", [1, 20, 1000])
def test_similar_pairs_are_exact_for_any_block_size(spark, monkeypatch, small_block):
    monkeypatch.setattr(similarity, "SMALL_BLOCK", small_block)
    rng = Random(5)
    base_texts = [
        "",
        "ab",
        "abcde",
        "abcdefgh",
        "aaaaaaaaaaaa",
        "né \U0001f600 of the long and winding name",
    ]
    rows = [
        (
            rng.choice([1, 1, 1, 1, rng.randrange(2, 9)]),
            rng.randrange(150),
            add_typos(rng, base_text),
        )
        for base_text in base_texts * 40
    ]
    expected = {}
    for (left_block, left_id, left_text), (
        right_block,
        right_id,
        right_text,
    ) in combinations(rows, 2):
        if (
            left_block == right_block
            and left_id != right_id
            and (distance := edit_distance(left_text, right_text)) <= 2
        ):
            pair = (min(left_id, right_id), max(left_id, right_id))
            expected[pair] = min(distance, expected.get(pair, distance))

    null_rows = [(None, 900, "ab"), (None, 901, "ab"), (1, 902, None)]
    input_df = create_df(spark, "b int, id int, t string", rows + null_rows)
    assert collect_rows(
        similarity.similar_pairs(input_df, "b", "id", "t")
    ) == collect_rows((*p, d) for p, d in expected.items())


@pytest.mark.parametrize("small_basket", [1, 4, 1000])
def test_frequent_pairs_are_exact_for_any_basket_size(spark, monkeypatch, small_basket):
    monkeypatch.setattr(baskets, "SMALL_BASKET", small_basket)
    monkeypatch.setattr(baskets, "PARTNERS_PER_SHARD", 5)
    rng = Random(6)
    weights = [1 / rank for rank in range(1, 81)]
    basket_items = [
        rng.choices(range(80), weights, k=size)
        for size in [400, 90, 90, 20, 9, 9] + [1, 2, 3, 6] * 20
    ]
    supports = Counter(item for items in basket_items for item in set(items))
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(set(items)), 2)
    )
    expected = [
        (a, b, n, n * len(basket_items) / (supports[a] * supports[b]))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]

    items_df = create_df(
        spark,
        "basket_id int, thing int",
        [(n, item) for n, items in enumerate(basket_items) for item in items],
    )
    assert collect_rows(
        baskets.frequent_pairs(items_df, ["basket_id"], "thing")
    ) == collect_rows(expected)


def test_large_basket_is_not_self_joined(spark):
    """Enumerating all 20 billion pairs in the large basket would be prohibitively slow."""
    large_basket_df = spark.range(200_000).select(lit(0).alias("basket_id"), "id")
    items_df = large_basket_df.union(
        create_df(spark, "basket_id int, id bigint", [(1, 5), (1, 7), (2, 7), (2, -1)])
    )
    assert collect_rows(
        baskets.frequent_pairs(items_df, ["basket_id"], "id")
    ) == collect_rows([(5, 7, 2, 1.0)])
