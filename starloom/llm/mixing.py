"""Mixing sources to target weights, using full epochs plus weighted sampling without replacement.

A source whose budget exceeds its size is first repeated in full. To fill the remainder, each document gets an
exponential random key divided by its quality, and documents are selected in key order until the budget is reached
(Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir", 2006). Only keys and sizes are sorted:
each source gets a cutoff key, which is applied to the documents without shuffling them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.corpus import sanitized_text, words
from starloom.operators.joins import Lookup, enrich, lookup
from starloom.operators.ranking import number_rows, add_exclusive_running_total
from starloom.schema import quoted
from starloom.scratch import materialize

MIN_QUALITY = 1e-9


def lexical_diversity(text_words: Column) -> Column:
    """Compute Herdan's ratio, a score from 0 to 1 that is low for repetitive text and nearly independent of length."""
    return try_divide(
        log1p(F.size(array_distinct(text_words))), log1p(F.size(text_words))
    )


def measure_documents(
    docs: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each document's ``size`` in words and its ``quality``, as input to :func:`compute_mixture`.

    ``passthrough_cols`` are packed into a ``document`` struct.
    """
    document = (
        [struct(*map(quoted, passthrough_cols)).alias("document")]
        if passthrough_cols
        else []
    )
    tokenized = docs.select(
        "doc_id", "source", words(sanitized_text()).alias("words"), *document
    )
    metrics = {
        "size": F.size("words").cast("bigint"),
        "quality": lexical_diversity(col("words")),
    }
    return tokenized.withColumns(metrics).drop("words")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = number_rows(sources, [col("source").asc_nulls_last()], "place", start=0)
    weight = lit([float(value) for value in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def compute_mixture(
    doc_metrics: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each row in the mixture, with its ``source_size`` and source ``target``.

    ``doc_metrics`` has ``doc_id``, ``source``, ``size``, ``quality`` and an optional pass-through ``document``;
    ``weights`` has one ``weight`` per ``source``. The budget, ``share`` times the total size, is allocated by
    weight. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others.
    Documents are never split, so a source misses its target by at most half a document. The result is
    deterministic for a given input and seed.

    Null is treated as a regular source. A source without a positive weight gets no budget. A null size counts as
    0, and rows without a positive quality are sampled last. Duplicate rows are counted separately and may fall on
    either side of the cutoff.
    """
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    quality = greatest(nanvl(col("quality").cast("double"), lit(0.0)), lit(MIN_QUALITY))
    sampling_key = struct(
        (-log(uniform) / quality).alias("key"),
        monotonically_increasing_id().alias("row"),
    )
    size = coalesce(col("size").cast("bigint"), lit(0)).alias("size")
    passthrough_cols = [name for name in doc_metrics.columns if name == "document"]
    rows = materialize(
        doc_metrics.select(
            "doc_id", "source", size, *passthrough_cols, sampling_key.alias("draw")
        )
    )

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        materialize(lookup(sizes, weights, "source", "left", null_safe=True)),
        share,
        max_epochs,
    )
    source_plans = lookup(
        sources,
        _compute_sampling_cutoffs(rows, sources),
        "source",
        "left",
        null_safe=True,
    )
    joined = enrich(rows, Lookup(materialize(source_plans), "source", null_safe=True))
    copies = col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
    return joined.select(
        "doc_id",
        "source",
        "size",
        *passthrough_cols,
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Return the documents with all their columns, each repeated as many times as :func:`compute_mixture` specifies."""
    plan = compute_mixture(
        measure_documents(docs, docs.columns), weights, share, max_epochs
    )
    return plan.select(inline(array_repeat("document", col("copies").cast("int"))))


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` by water-filling, and split it into full ``epochs`` and a remainder, ``rest``."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level, previous_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        num_capped, next_level = sources.agg(
            count_if(is_capped),
            try_divide(remaining_budget, F.sum(when(~is_capped, weight))),
        ).first()
        if next_level is None or num_capped == previous_num_capped:
            break
        level = max(level, next_level)
        previous_num_capped = num_capped
    target = least(cap, weight * level)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    remainder = target - epochs * col("source_size")
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        remainder.alias("rest"),
    )


def _compute_sampling_cutoffs(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Return, per source, the sampling key of the last document whose midpoint falls within the ``rest`` budget."""
    running_totals = add_exclusive_running_total(
        rows.select("source", "size", "draw.*"),
        ["source"],
        ["key", "row"],
        "size",
        "before",
    )
    with_budget = lookup(
        running_totals, sources.select("source", "rest"), "source", null_safe=True
    )
    selected = with_budget.filter(col("before") + col("size") / 2 < col("rest"))
    return selected.groupBy("source").agg(
        F.max(struct("key", "row")).alias("last_draw")
    )
