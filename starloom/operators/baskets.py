"""Exact co-occurrence counts for item pairs that appear in two or more baskets, for baskets of any size.

Pairs are enumerated directly only for small baskets. A huge basket has far more pairs than it shares with any
other, so the search there starts from the basket or the item, whichever has the higher degree, and joins only to
lower-degree ones. This is the ordering of Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starloom.operators.joins import Lookup, enrich, lookup
from starloom.scratch import materialize

SMALL_BASKET = 64
# Upper bound on the average number of matches per row and shard when a large group is self-joined.
PARTNERS_PER_SHARD = 256


def frequent_pairs(
    df: DataFrame, basket_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return pairs found in at least two baskets: ``item`` (the smaller), ``other_item``, ``baskets``, ``lift``.

    Lift is the ratio of the pair's basket count to the count expected if items were chosen independently.
    """
    basket_items = materialize(
        df.select(
            struct(*basket_cols).alias("basket"), col(item_col).alias("item")
        ).distinct()
    )
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    supports = basket_items.groupBy("item").agg(count("*").alias("support"))
    num_baskets, num_large_baskets = sizes.agg(
        count("*"), count_if(col("size") > SMALL_BASKET)
    ).first()

    if num_large_baskets:
        frequent_items = supports.filter(col("support") > 1)
        pairs = _count_pairs_skew_aware(
            enrich(
                basket_items, Lookup(sizes, "basket"), Lookup(frequent_items, "item")
            )
        )
    else:
        pairs = _count_pairs(_generate_small_basket_pairs(basket_items))
    pairs = lookup(pairs.filter(col("baskets") > 1), supports, "item")
    pairs = lookup(pairs, supports.toDF("other_item", "other_support"), "other_item")
    lift = (
        col("baskets")
        * float(num_baskets)
        / (col("support").cast("double") * col("other_support"))
    )
    return pairs.select("item", "other_item", "baskets", lift.alias("lift"))


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", posexplode("items").alias("place", "item"))
    return exploded.select(
        "item",
        explode(F.slice("items", col("place") + 2, size("items"))).alias("other_item"),
    )


def _count_pairs(pairs: DataFrame, *group_cols: str) -> DataFrame:
    pair_key = (
        least("item", "other_item").alias("item"),
        greatest("item", "other_item").alias("other_item"),
    )
    return (
        pairs.groupBy(*pair_key, *group_cols)
        .agg(count("*").alias("baskets"))
        .drop(*group_cols)
    )


def _count_pairs_skew_aware(basket_items: DataFrame) -> DataFrame:
    """Count pairs from rows of ``basket``, basket ``size``, ``item`` and item ``support``.

    If no large basket containing a pair has a size above the support of the pair's more frequent item, the search
    from that item finds the pair in all of them. Otherwise the search from the largest basket finds all the other
    baskets. Every other count of the pair is an undercount, so the maximum is exact.
    """
    basket_items = materialize(basket_items)
    large = basket_items.filter(col("size") > SMALL_BASKET)
    from_small = _generate_small_basket_pairs(
        basket_items.filter(col("size") <= SMALL_BASKET)
    )

    other_items = large.select(
        "basket",
        "size",
        col("item").alias("other_item"),
        col("support").alias("other_support"),
    )
    from_items = _sharded_join(
        large.filter(col("support") >= col("size")), other_items, ["basket"]
    )
    from_items = from_items.filter(_ranks_above_other("support", "item")).select(
        "item", "other_item"
    )

    other_baskets = basket_items.select(
        "item", col("basket").alias("other_basket"), col("size").alias("other_size")
    )
    overlaps = lookup(large.filter(col("support") < col("size")), other_baskets, "item")
    overlaps = materialize(
        overlaps.filter(_ranks_above_other("size", "basket")).select(
            "basket", "other_basket", "item"
        )
    )
    from_baskets = _count_pairs(_pairs_in_overlaps(overlaps), "basket")

    counts = _count_pairs(from_small.union(from_items)).union(
        from_baskets.withColumn("baskets", col("baskets") + 1)
    )
    return counts.groupBy("item", "other_item").agg(F.max("baskets").alias("baskets"))


def _ranks_above_other(degree_col: str, name: str) -> Column:
    return struct(degree_col, name) > struct(f"other_{degree_col}", f"other_{name}")


def _pairs_in_overlaps(overlaps: DataFrame) -> DataFrame:
    """Generate the item pairs in each intersection of two baskets. All are frequent by construction."""
    keys = ["basket", "other_basket"]
    with_size = lookup(
        overlaps,
        overlaps.groupBy(keys).agg(count("*").alias("size")).filter("size > 1"),
        keys,
    )
    return _sharded_join(
        with_size, with_size.withColumnRenamed("item", "other_item"), keys
    ).filter("item < other_item")


def _sharded_join(left: DataFrame, right: DataFrame, group: Sequence[str]) -> DataFrame:
    """Run a salted join on ``group``, with a shard count proportional to each group's ``size``."""
    num_shards = ceil(col("size") / PARTNERS_PER_SHARD)
    replicated = left.withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
    salted = right.withColumn("shard", pmod(xxhash64("other_item"), num_shards)).drop(
        "size"
    )
    return replicated.join(salted.hint("merge"), [*group, "shard"])
