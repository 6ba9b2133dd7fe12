from __future__ import annotations

from collections import Counter

import pytest

from starloom.llm import mixing, queries
from tests.llm.support import split_lowercase_words, table_rows
from tests.support import for_each_folder, create_df, collect_rows

METRICS_SCHEMA = "doc_id bigint, source string, size bigint, quality double"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    targets, remaining = {}, sum(sizes.values())
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in targets
        )
        shares = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes
            if source not in targets
        }
        if not (
            capped := {
                source: 3 * sizes[source]
                for source in shares
                if shares[source] > 3 * sizes[source]
            }
        ):
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


def test_each_source_meets_its_target_within_half_a_document(spark, corpora):
    def check(session, folder):
        docs = [
            (doc_id, len(split_lowercase_words(text)), source)
            for doc_id, text, source in table_rows(folder, "documents")
        ]
        sources = sorted(
            {source for *_, source in docs}, key=lambda source: (source is None, source)
        )
        sizes = {
            source: sum(size for _, size, doc_source in docs if doc_source == source)
            for source in sources
        }
        targets = compute_redistributed_targets(
            sizes, {source: 1 + index % 3 for index, source in enumerate(sources)}
        )
        mix = queries.source_mix(session, folder).collect()
        assert collect_rows(
            (row.doc_id, row.size, row.source) for row in mix
        ) == collect_rows(docs)
        for source in sources:
            rows = [row for row in mix if row.source == source]
            assert all(
                row.source_size == sizes[source]
                and row.target == pytest.approx(targets[source])
                for row in rows
            )
            assert (
                abs(sum(row.taken for row in rows) - targets[source])
                <= max(row.size for row in rows) / 2
            )
            epochs = int(targets[source] // sizes[source]) if sizes[source] else 0
            assert {row.copies for row in rows} <= {epochs, min(3, epochs + 1)}

    for_each_folder(spark, corpora, check)


def test_sampling_is_quality_weighted_and_subsamples_duplicate_rows(spark, spread_out):
    graded = [(n, "graded", 1, 4.0 if n % 2 else 1.0) for n in range(6000)]
    others = (
        [(1, "same", 1, 1.0)] * 3000
        + [(n, "unweighted", 1, None) for n in range(1000)]
        + [(0, None, None, 1.0)]
    )
    weights = create_df(spark, WEIGHTS_SCHEMA, [("graded", 1.0), ("same", 1.0)])
    mix = (
        mixing.compute_mixture(
            create_df(spark, METRICS_SCHEMA, graded + others), weights, share=0.12
        )
        .filter("copies > 0")
        .collect()
    )
    assert Counter(row.source for row in mix) == {"graded": 600, "same": 600}
    assert (
        0.73 < sum(row.doc_id % 2 for row in mix if row.source == "graded") / 600 < 0.85
    )
    reordered_mix = mixing.compute_mixture(
        create_df(spark, METRICS_SCHEMA, others + graded[::-1]), weights, share=0.12
    )
    assert collect_rows(reordered_mix.filter("copies > 0")) == collect_rows(mix)
