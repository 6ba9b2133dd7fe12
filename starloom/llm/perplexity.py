"""Score documents with the hierarchical Pitman-Yor model, averaged over its Gibbs samples.

The model grows with the corpus, so it stays sharded. Each block of documents requests each of its distinct words
and bigrams from the shards once, then scores its tokens from the responses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from starloom.llm import ragged
from starloom.llm.corpus import select_texts
from starloom.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageType,
    dispatch_messages,
    materialize_rows,
)
from starloom.llm.pitman_yor import (
    BIGRAM_MODEL,
    SHARD_BYTES,
    CHUNK_BYTES,
    WORD_MODEL,
    LanguageModel,
    Prior,
    fit,
    hash_bigrams,
    pack_bigrams,
    assign_shards,
    tokenize,
)
from starloom.operators.aggregates import union_all
from starloom.scratch import release

BURN_IN = 2
NUM_SAMPLES = 3
# Blocks are scored in this many waves, so that only one wave's requests and responses are on disk at a time.
TASK_WAVES = 2

_WORD_REQUESTS = MessageType("word questions", ("u8",))
_BIGRAM_REQUESTS = MessageType("pair questions", ("u8",))
_BIGRAM_RESPONSES = MessageType("pair answers", ("f4",))

_BLOCK_SCHEMA = "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, words binary, tokens binary"
_SCORES_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def score_documents(
    docs: DataFrame,
    is_training: Column,
    prior: Prior = Prior(),
    burn_in: int = BURN_IN,
    samples: int = NUM_SAMPLES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on the documents that match ``is_training``, then score every document.

    Tokens are the ASCII-lowercased words followed by an end-of-text token; a null or empty text has only that token.
    Rows are not deduplicated for training or scoring. Each is returned with ``doc_id``, ``training``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` and three metrics. ``score`` is the log10 probability
    of the text, with each token's probability averaged over ``samples`` Gibbs samples drawn after ``burn_in`` sweeps.
    ``perplexity`` is derived from it. ``base_score`` is the score under a unigram model with add-0.5 smoothing.
    Without training documents, every token maps to the single unknown word and both scores are 0.
    """
    texts = select_texts(docs, is_training.eqNullSafe(True).alias("training"))
    model = fit(texts, prior, burn_in, samples, shard_bytes)
    blocks = materialize_rows(
        texts.mapInArrow(_encode_blocks, _BLOCK_SCHEMA).withColumn(
            "address", monotonically_increasing_id()
        )
    )
    wave = pmod(xxhash64("address"), lit(TASK_WAVES))
    scores = union_all(
        _score_blocks(blocks.filter(wave == i), model) for i in range(TASK_WAVES)
    )
    release(blocks, model.table)
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": lit(model.tokens).cast("bigint"), "perplexity": perplexity}
    )


def _score_blocks(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    requests = blocks.select("address", "words", "tokens").mapInArrow(
        partial(_build_lookup_requests, model.shards), MESSAGE_SCHEMA
    )
    responses = dispatch_messages(
        partial(_handle_lookup_requests, len(model.parent_tables)),
        requests,
        model.table,
    )
    cogrouped = blocks.groupBy("address").cogroup(responses.groupBy("address"))
    scores = materialize_rows(
        cogrouped.applyInArrow(_make_scorer(replace(model, table=None)), _SCORES_SCHEMA)
    )
    release(responses)
    return scores


def _word_response_type(samples: int) -> MessageType:
    """Return the message type for a word's count, per-sample context tables and per-sample discounted counts."""
    return MessageType("word answers", ("i8", *["f4"] * (2 * samples)))


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[part]
        for batch in batches
        for part in ragged.chunk_slices(batch["text"], CHUNK_BYTES)
    ):
        hashes, tokens, lengths = tokenize(chunk["text"])
        doc_columns = {
            "doc_ids": chunk["doc_id"],
            "training": chunk["training"],
            "lengths": lengths.astype(np.int64),
        }
        block = {
            name: pa.ListArray.from_arrays([0, len(chunk)], values)
            for name, values in doc_columns.items()
        }
        # Split into byte planes, least significant first, so the small token ids compress to under half the size.
        byte_planes = tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T
        yield pa.record_batch(
            {
                **block,
                "words": pa.array([hashes.tobytes()]),
                "tokens": pa.array([byte_planes.tobytes()]),
            }
        )


def _decode_block(block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(block["tokens"][0].as_buffer(), np.uint8).reshape(4, -1)
    return np.frombuffer(
        block["words"][0].as_buffer(), "u8"
    ), byte_planes.T.copy().view("<u4").ravel().astype(np.intp)


def _hash_packed_bigrams(bigrams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hash_bigrams(hashes[bigrams >> 32], hashes[bigrams & 0xFFFFFFFF])


def _build_lookup_requests(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        hashes, tokens = _decode_block(block)
        bigrams = np.sort(pack_bigrams(tokens))
        bigrams = _hash_packed_bigrams(
            bigrams[ragged.run_offsets(bigrams)[:-1]], hashes
        )
        for message_type, keys in (
            (_WORD_REQUESTS, np.sort(hashes)),
            (_BIGRAM_REQUESTS, np.sort(bigrams)),
        ):
            yield from message_type.send(
                block["address"][0].as_py(), assign_shards(keys, shards), keys
            ).to_batches()


def _look_up(
    requested_keys: np.ndarray, keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Return each column's values for the requested keys, with 0 for missing keys."""
    indices = (
        pc.index_in(pa.array(requested_keys), pa.array(keys))
        .fill_null(len(keys))
        .to_numpy()
    )
    return [np.append(column, column.dtype.type(0)).take(indices) for column in columns]


def _handle_lookup_requests(
    samples: int, address: int, inbox: pa.Table
) -> Iterator[pa.Table]:
    values = _look_up(*_BIGRAM_REQUESTS.read(inbox), *BIGRAM_MODEL.read(inbox))
    yield _BIGRAM_RESPONSES.send(address, _BIGRAM_REQUESTS.senders(inbox), *values)
    words, counts, context_tables, discounted_counts = WORD_MODEL.read(inbox)
    sample_stats = np.concatenate([context_tables, discounted_counts]).reshape(
        2 * samples, len(words)
    )
    values = _look_up(*_WORD_REQUESTS.read(inbox), words, counts, *sample_stats)
    yield _word_response_type(samples).send(
        address, _WORD_REQUESTS.senders(inbox), *values
    )


def _make_scorer(model: LanguageModel) -> Callable[[pa.Table, pa.Table], pa.Table]:
    prior = model.prior
    samples = len(model.parent_tables)
    uniform_mass = (
        prior.parent_strength + prior.parent_discount * model.parent_tables
    ) / (model.vocabulary + 1)

    def score_block(block: pa.Table, inbox: pa.Table) -> pa.Table:
        hashes, tokens = _decode_block(block)
        is_training = block["training"][0].values
        lengths = block["lengths"][0].values.to_numpy()
        response_idx = np.argsort(np.argsort(hashes))
        counts, *sample_stats = (
            column[response_idx].astype(float)
            for column in _word_response_type(samples).read(inbox)
        )
        bigrams, bigram_idx = np.unique(pack_bigrams(tokens), return_inverse=True)
        contexts = bigrams >> 32
        words = bigrams & 0xFFFFFFFF

        mass = np.empty(len(bigrams))
        (mass[np.argsort(_hash_packed_bigrams(bigrams, hashes))],) = (
            _BIGRAM_RESPONSES.read(inbox)
        )
        # A training bigram that is not stored in the model is a singleton: one customer at one table.
        train_idx = bigram_idx[
            is_training.to_numpy(zero_copy_only=False).repeat(lengths)
        ]
        mass[train_idx[mass[train_idx] == 0]] = 1 - prior.discount
        for sample, (context_tables, discounted_counts) in enumerate(
            zip(sample_stats[:samples], sample_stats[samples:])
        ):
            parent_probs = (discounted_counts + uniform_mass[sample]) / (
                prior.parent_strength + model.parent_customers[sample]
            )
            mass += ((prior.strength + prior.discount * context_tables) / samples)[
                contexts
            ] * parent_probs[words]

        def sum_per_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, ragged.lengths_to_offsets(lengths)[:-1])

        unigram_log_probs = np.log10(
            (counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
        )
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "training": is_training,
                "n_tokens": lengths,
                "n_known": sum_per_document((counts > 0).astype(np.int64)[tokens]),
                "base_score": sum_per_document(unigram_log_probs[tokens]),
                "score": sum_per_document(
                    np.log10(mass / (prior.strength + counts)[contexts])[bigram_idx]
                ),
            }
        )

    return score_block
