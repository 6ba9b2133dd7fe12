from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise
from math import isfinite, log10
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import perplexity, queries, seating
from starloom.llm.pitman_yor import Prior
from tests.llm.support import split_lowercase_words, table_rows
from tests.support import for_each_folder, create_df, collect_rows


class ChineseRestaurantFranchise:
    """Reference Pitman-Yor bigram model that stores table sizes explicitly and resamples one customer at a time."""

    def __init__(self, prior: Prior, vocab_size: int) -> None:
        self.prior = prior
        self.base = 1 / (vocab_size + 1)
        self.random = Random(0)
        self.tables = defaultdict(lambda: defaultdict(list))

    def choices(self, context: str | None, word: str) -> list[float]:
        """Return the probability of each existing table for ``word``, followed by that of a new table."""
        prior = self.prior
        word_tables = self.tables[context]
        if context is None:
            discount, strength, parent_prob = (
                prior.parent_discount,
                prior.parent_strength,
                self.base,
            )
        else:
            discount, strength, parent_prob = (
                prior.discount,
                prior.strength,
                self.chance(None, word),
            )
        new_table_weight = (
            strength + discount * sum(map(len, word_tables.values()))
        ) * parent_prob
        total = strength + sum(map(sum, word_tables.values()))
        return [
            weight / total
            for weight in [
                *(size - discount for size in word_tables[word]),
                new_table_weight,
            ]
        ]

    def chance(self, context: str | None, word: str) -> float:
        return sum(self.choices(context, word))

    def seat(self, context: str | None, word: str) -> None:
        sizes = self.tables[context][word]
        (table,) = self.random.choices(
            range(len(sizes) + 1), self.choices(context, word)
        )
        if table == len(sizes):
            sizes.append(0)
            if context is not None:
                self.seat(None, word)
        sizes[table] += 1

    def unseat(self, context: str | None, word: str) -> None:
        sizes = self.tables[context][word]
        (table,) = self.random.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if context is not None:
                self.unseat(None, word)


def extract_bigrams(text: str) -> list[tuple[str, str]]:
    return list(pairwise(["", *split_lowercase_words(text), ""]))


def test_sampled_table_counts_match_the_exact_distribution():
    samples = seating.sample_table_counts(
        np.full(40_000, 3), np.full(40_000, 2.0), 0.5, np.random.default_rng(0)
    )
    weights = np.array([0.5 * 1.5 * 2, 3 * 0.5 * 2**2, 2**3])
    assert np.bincount(samples)[1:] / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("rate", [1e-6, 0.5, 10, 1e3, 1e7])
def test_large_count_approximation_matches_exact_sampling(monkeypatch, rate):
    args = np.full(2_000, 600), np.full(2_000, rate), 0.8, np.random.default_rng(0)
    approximate = seating.sample_table_counts(*args)
    monkeypatch.setattr(seating, "MAX_EXACT_CUSTOMERS", 600)
    exact = seating.sample_table_counts(*args)
    assert (approximate.mean(), approximate.std()) == pytest.approx(
        (exact.mean(), exact.std()), rel=0.06, abs=0.2
    )


def test_counts_and_base_scores_are_exact(spark, corpora, sample_dir):
    def check(session, folder):
        docs = [
            (doc_id, [*split_lowercase_words(text), ""])
            for doc_id, text, _ in table_rows(folder, "documents")
        ]
        held_out = {
            doc_id
            for doc_id, _ in docs
            if doc_id is not None and crc32(str(doc_id).encode()) % 5 == 1
        }
        counts = Counter(
            token
            for doc_id, tokens in docs
            if doc_id not in held_out
            for token in tokens
        )
        normalizer = counts.total() + 0.5 * (len(counts) + 1)
        expected = []
        for doc_id, tokens in docs:
            base_score = round(
                sum(log10((counts[token] + 0.5) / normalizer) for token in tokens), 4
            )
            in_vocab_count = sum(token in counts for token in tokens)
            expected.append(
                (
                    doc_id,
                    doc_id in held_out,
                    len(tokens),
                    in_vocab_count,
                    counts.total(),
                    base_score,
                )
            )
        scores = queries.language_model_scores(session, folder).collect()
        assert collect_rows(
            (*row[:5], round(row.base_score, 4)) for row in scores
        ) == collect_rows(expected)
        assert all(
            isfinite(row.score) and row.score < 0 and row.perplexity > 1
            for row in scores
        )
        if folder == sample_dir:
            assert sum(row.score - row.base_score for row in scores if row.held_out) > 0

    for_each_folder(spark, corpora, check)


def test_sharded_scores_match_sequential_gibbs_sampling(spark, spread_out):
    rng = Random(1)
    prior = Prior(0.5, 2.0, 0.5, 2.0)
    texts = []
    for _ in range(100):
        tokens = [rng.randrange(5)]
        while len(tokens) < 30:
            tokens.append(
                tokens[-1] * 3 % 40
                if rng.random() < 0.3
                else int(rng.paretovariate(0.7))
            )
        texts.append(" ".join(map(str, tokens)))
    train_bigrams = [bigram for text in texts[:80] for bigram in extract_bigrams(text)]
    reference = ChineseRestaurantFranchise(
        prior, len({word for _, word in train_bigrams})
    )
    probs = Counter()
    for sweep in range(20):
        for bigram in train_bigrams:
            if sweep:
                reference.unseat(*bigram)
            reference.seat(*bigram)
        if sweep >= 10:
            probs.update(
                {
                    bigram: reference.chance(*bigram) / 10
                    for text in texts
                    for bigram in extract_bigrams(text)
                }
            )

    docs = create_df(spark, "doc_id bigint, text string", enumerate(texts))
    scored = perplexity.score_documents(
        docs, col("doc_id") < 80, prior, shard_bytes=900
    )
    scores = [row.score for row in sorted(scored.collect())]
    expected = [
        sum(log10(probs[bigram]) for bigram in extract_bigrams(text)) for text in texts
    ]
    assert scores == pytest.approx(expected, rel=0.04)
    assert sum(scores[80:]) == pytest.approx(sum(expected[80:]), rel=0.005)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    docs = create_df(
        spark, "doc_id bigint, text string", [(1, "some words"), (2, None)]
    )
    scores = perplexity.score_documents(
        docs, lit(None).cast("boolean"), burn_in=0, samples=1
    )
    assert collect_rows(scores.drop("doc_id")) == collect_rows(
        (False, size, 0, 0.0, 0.0, 0, 1.0) for size in (3, 1)
    )
