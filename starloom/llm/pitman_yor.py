"""Train a hierarchical Pitman-Yor bigram language model by Gibbs sampling (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow
it. Each of its tables adds one customer to a parent restaurant shared by all contexts. The parent's base
distribution is uniform over the vocabulary plus one unknown word. The end-of-text token counts as a word and is the
context of the next text's first word.

Bigrams are partitioned by their own hash, so even the most frequent context is spread across shards. Each sweep
resamples the bigram table counts in the bigram shards, then the parent's in the word shards. A singleton bigram has
one table in every sample, so it only contributes to totals and is not stored unless a held-out text contains it.
Words are identified by 64-bit hashes. Every step is seeded and materialized, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length
from xxhash import xxh3_64_intdigest

from starloom.llm import ragged
from starloom.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageType,
    dispatch_messages,
    sum_metrics,
)
from starloom.llm.seating import sample_auxiliary_variable, sample_table_counts
from starloom.scratch import release

CHUNK_BYTES = 9 << 20
# Bytes of input text per shard.
SHARD_BYTES = 8 << 20

# Context, word and customer count.
BIGRAMS = MessageType("pairs", ("u8", "u8", "i8"))
# Word, its count, and its table counts from unstored singleton bigrams, as context and as target word.
WORD_COUNTS = MessageType("tallies", ("u8", "i8", "i8", "i8"))
# Table count of each stored bigram.
SEATING = MessageType("seating", ("i8",))
# Word, and its table counts from stored bigrams, as context and as target word.
TABLE_COUNTS = MessageType("tables", ("u8", "i8", "i8"))
# Response to TABLE_COUNTS: the auxiliary variable of the word's restaurant, and the word's weight in the parent.
WEIGHTS = MessageType("weights", ("f4", "f4"))
# For each word: its restaurant's total table count, and its discounted customer count in the parent.
PARENT = MessageType("parent", ("f4", "f4"))
# Hash of a stored bigram (sorted ascending), and its customer count minus the mean discount.
BIGRAM_MODEL = MessageType("pair model", ("u8", "f4"))
# Word (sorted ascending), its count, and both PARENT columns concatenated in sample order.
WORD_MODEL = MessageType("word model", ("u8", "i8", "f4", "f4"))


@dataclass(frozen=True)
class Prior:
    """Discount and strength hyperparameters of the context restaurants and their parent, plus the sampler's seed."""

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A model's materialized shards, with the parent's total customer and table counts for each sample."""

    table: DataFrame
    shards: int
    prior: Prior
    tokens: int
    vocabulary: int
    parent_customers: np.ndarray
    parent_tables: np.ndarray


def fit(
    texts: DataFrame,
    prior: Prior,
    burn_in: int,
    samples: int,
    shard_bytes: int = SHARD_BYTES,
) -> LanguageModel:
    """Train on the rows of ``texts`` marked ``training``. The model is only valid for scoring these same ``texts``."""
    shards = max(
        1, ceil((texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / shard_bytes)
    )
    partial_counts = texts.select("text", "training").mapInArrow(
        partial(_count_bigrams, shards), MESSAGE_SCHEMA
    )
    counts = dispatch_messages(
        partial(_aggregate_bigram_counts, shards), partial_counts
    )
    bigrams = BIGRAMS.among(counts)
    words = dispatch_messages(_aggregate_word_counts, WORD_COUNTS.among(counts))
    num_tokens, vocab_size = map(int, sum_metrics(words, 2))

    draws = []
    weights = []
    parent_tables = vocab_size
    parent_weight = None
    for sweep in range(burn_in + samples):
        context_state = dispatch_messages(
            partial(_resample_context_tables, prior, sweep, shards, parent_weight),
            bigrams,
            *weights,
        )
        rng = np.random.default_rng([prior.seed, sweep])
        auxiliary = sample_auxiliary_variable(
            parent_tables, prior.parent_discount, prior.parent_strength, rng
        )
        base_weight = rng.gamma(
            prior.parent_strength + prior.parent_discount * parent_tables
        )
        resample_parent = partial(
            _resample_parent_tables,
            prior,
            sweep,
            auxiliary / (vocab_size + 1),
            base_weight / (vocab_size + 1),
        )
        parent_state = dispatch_messages(
            resample_parent, words, TABLE_COUNTS.among(context_state)
        )
        customers, parent_tables, observed_weight = sum_metrics(parent_state, 3)
        weights = [WEIGHTS.among(parent_state)]
        parent_weight = observed_weight + base_weight
        draws.append((context_state, parent_state, customers, parent_tables))
        if len(draws) > 1 and sweep <= burn_in:
            release(*draws.pop(0)[:2])

    context_states, parent_states, customers, tables = zip(*draws)
    parent_samples = [
        PARENT.among(state).withColumn("sender", lit(sample))
        for sample, state in enumerate(parent_states)
    ]
    model_df = dispatch_messages(
        partial(_average_samples, prior, samples),
        bigrams,
        words,
        *map(SEATING.among, context_states),
        *parent_samples,
    )
    release(counts, words, *context_states, *parent_states)
    return LanguageModel(
        model_df,
        shards,
        prior,
        num_tokens,
        vocab_size,
        np.array(customers),
        np.array(tables),
    )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct words, each token's index into those hashes, and each text's token count."""
    words, word_ids, lengths = ragged.split_words(pc.ascii_lower(texts))
    # Words are never empty, so the empty string can represent the end-of-text token.
    hashes = np.fromiter(
        map(
            xxh3_64_intdigest,
            [*words.cast(pa.binary()).to_numpy(zero_copy_only=False), b""],
        ),
        "u8",
    )
    return hashes, np.insert(word_ids, np.cumsum(lengths), len(words)), lengths + 1


def pack_bigrams(tokens: np.ndarray) -> np.ndarray:
    """Pack each token with its context in the upper 32 bits. The first token's context is the final end-of-text."""
    return np.roll(tokens, 1).astype(np.int64) << 32 | tokens


def hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return contexts * np.uint64(0x9E3779B97F4A7C15) + words


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so that responses to sorted hashes come back in the same order."""
    return ((hashes >> 32) * shards >> 32).astype(np.int64)


def _sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def _factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input's index into them."""
    encoded = pa.array(hashes).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _count_bigrams(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each chunk's training bigram counts, plus a zero-count entry for each bigram in its held-out texts."""
    for chunk in (
        batch[part]
        for batch in batches
        for part in ragged.chunk_slices(batch["text"], CHUNK_BYTES)
    ):
        hashes, tokens, lengths = tokenize(chunk["text"])
        is_training = chunk["training"].to_numpy(zero_copy_only=False).repeat(lengths)
        tagged_bigrams, counts = np.unique(
            pack_bigrams(tokens) << 1 | is_training, return_counts=True
        )
        contexts = hashes[tagged_bigrams >> 33]
        words = hashes[tagged_bigrams >> 1 & 0xFFFFFFFF]
        addresses = assign_shards(hash_bigrams(contexts, words), shards)
        yield from BIGRAMS.send(
            0, addresses, contexts, words, counts * (tagged_bigrams & 1)
        ).to_batches()


def _aggregate_bigram_counts(
    shards: int, address: int, inbox: pa.Table
) -> Iterator[pa.Table]:
    contexts, words, counts = BIGRAMS.read(inbox)
    order = np.argsort(hash_bigrams(contexts, words))
    offsets = ragged.run_offsets(hash_bigrams(contexts, words)[order])
    contexts = contexts[order[offsets[:-1]]]
    words = words[order[offsets[:-1]]]
    counts = np.add.reduceat(counts[order], offsets[:-1])
    is_singleton = (counts == 1) & (np.diff(offsets) == 1)
    is_stored = (counts > 0) & ~is_singleton
    yield BIGRAMS.keep(
        address, contexts[is_stored], words[is_stored], counts[is_stored]
    )

    train_idx = np.flatnonzero(counts)
    hashes, word_ids = _factorize(
        np.concatenate([words[train_idx], contexts[is_singleton]])
    )
    target_ids, context_ids = np.split(word_ids, [len(train_idx)])
    word_counts, target_tables = (
        _sum_by(target_ids, values[train_idx], len(hashes))
        for values in (counts, is_singleton)
    )
    context_tables = np.bincount(context_ids, minlength=len(hashes))
    yield WORD_COUNTS.send(
        address,
        assign_shards(hashes, shards),
        hashes,
        word_counts,
        context_tables,
        target_tables,
    )


def _aggregate_word_counts(address: int, inbox: pa.Table) -> Iterator[pa.Table]:
    hashes, *partial_counts = WORD_COUNTS.read(inbox)
    hashes, word_ids = np.unique(hashes, return_inverse=True)
    word_counts, context_tables, target_tables = (
        _sum_by(word_ids, values, len(hashes)) for values in partial_counts
    )
    yield WORD_COUNTS.keep(
        address,
        hashes,
        word_counts,
        context_tables,
        target_tables,
        figures=[word_counts.sum(), len(hashes)],
    )


def _resample_context_tables(
    prior: Prior,
    sweep: int,
    shards: int,
    parent_weight: float | None,
    address: int,
    inbox: pa.Table,
) -> Iterator[pa.Table]:
    """Resample a shard's bigram table counts. The first sweep assigns one table per bigram, as in Kneser-Ney."""
    contexts, words, customers = BIGRAMS.read(inbox)
    hashes, word_ids = _factorize(np.concatenate([contexts, words]))
    (context_ids, target_ids), word_shards = np.split(word_ids, 2), assign_shards(
        hashes, shards
    )
    tables = np.ones(len(customers), np.int64)
    if parent_weight:
        auxiliary, weight = np.empty((2, len(hashes)))
        request_order = np.argsort(word_shards, kind="stable")
        auxiliary[request_order], weight[request_order] = WEIGHTS.read(inbox)
        rates = auxiliary[context_ids] * weight[target_ids] / parent_weight
        tables = sample_table_counts(
            customers,
            rates,
            prior.discount,
            np.random.default_rng([prior.seed, sweep, address, 1]),
        )
    yield SEATING.keep(address, tables)
    yield TABLE_COUNTS.send(
        address,
        word_shards,
        hashes,
        *(_sum_by(ids, tables, len(hashes)) for ids in (context_ids, target_ids)),
    )


def _resample_parent_tables(
    prior: Prior,
    sweep: int,
    rate: float,
    unseated: float,
    address: int,
    inbox: pa.Table,
) -> Iterator[pa.Table]:
    """Resample a shard's parent table counts, and draw the weights and auxiliary variables for the next sweep."""
    hashes, _, context_tables, target_tables = WORD_COUNTS.read(inbox)
    requested_hashes, *sampled_tables = TABLE_COUNTS.read(inbox)
    indices = np.searchsorted(hashes, requested_hashes)
    rng = np.random.default_rng([prior.seed, sweep, address, 2])
    context_tables, customers = (
        fixed + _sum_by(indices, sampled, len(hashes))
        for fixed, sampled in zip((context_tables, target_tables), sampled_tables)
    )
    tables = sample_table_counts(
        customers, np.full(len(hashes), rate), prior.parent_discount, rng
    )
    discounted_counts = customers - prior.parent_discount * tables
    weight = rng.gamma(discounted_counts)
    auxiliary = sample_auxiliary_variable(
        context_tables, prior.discount, prior.strength, rng
    )
    yield PARENT.keep(
        address,
        context_tables,
        discounted_counts,
        figures=[customers.sum(), tables.sum(), np.ceil(weight.sum())],
    )
    yield WEIGHTS.send(
        address,
        TABLE_COUNTS.senders(inbox),
        auxiliary[indices],
        weight[indices] + unseated,
    )


def _average_samples(
    prior: Prior, samples: int, address: int, inbox: pa.Table
) -> Iterator[pa.Table]:
    contexts, words, customers = BIGRAMS.read(inbox)
    mean_tables = SEATING.read(inbox)[0].reshape(samples, len(customers)).mean(axis=0)
    yield BIGRAM_MODEL.keep(
        address, hash_bigrams(contexts, words), customers - prior.discount * mean_tables
    )
    yield WORD_MODEL.keep(address, *WORD_COUNTS.read(inbox)[:2], *PARENT.read(inbox))
