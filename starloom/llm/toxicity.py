"""Toxicity scoring: deobfuscate each text, then score it with a learned lexicon.

The lexicon is a logistic regression over words and word prefixes. Its weights are sparse and non-negative, so it
selects the few terms that explain the labels rather than every word that appears in a toxic document. Insults tend
to co-occur, however, and the fit needs only one of them, so other terms with enough support are added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    length,
    log,
    when,
    xxhash64,
)

from starloom.llm import ragged
from starloom.llm.corpus import map_texts, select_texts, sanitized_text
from starloom.llm.deobfuscation import (
    CHUNK_BYTES,
    CharacterModel,
    train_character_model,
)
from starloom.operators.aggregates import max_per_key
from starloom.operators.ranking import top_per_group
from starloom.scratch import materialize

THRESHOLD = 0.3
MAX_LABELLED = 20_000
MAX_TERMS = 2_000
STEM_LENGTHS = (3, 4, 5, 6)
# A term enters the lexicon only if it explains the labels of about this many documents.
L1_PENALTY = 1.0
# The fit has converged when no weight's penalised gradient exceeds this value, in units of documents.
TOLERANCE = 0.001
NEW_TERMS_PER_PASS = 6
# In texts much longer than this, a bounded length correction can offset a chance occurrence of a weak term.
TYPICAL_WORD_COUNT = 500
TERM_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with log odds ``bias + sum(weight * log(1 + term count)) - length_weight * scaled length``.

    A term with a trailing space matches a whole word; any other term matches a word prefix.
    """

    characters: CharacterModel
    lexicon: dict[str, float]
    bias: float
    length_weight: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. The text must not be null."""
        return map_texts(text, self._score, "double", CHUNK_BYTES)

    def _score(self, texts: pa.Array) -> pa.Array:
        terms = pa.array(self.lexicon, pa.string())
        _, rows, columns, values, scaled_lengths = _extract_features(
            self.characters.restore(texts), terms
        )
        lexicon_scores = np.bincount(
            rows,
            values * np.fromiter(self.lexicon.values(), float)[columns],
            len(texts),
        )
        return pa.array(
            _sigmoid(self.bias + lexicon_scores - self.length_weight * scaled_lengths)
        )


def train(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Train the character model on all ``docs``, and the lexicon on at most ``max_labelled`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. Rows with a null in either are ignored, and a document is toxic if any
    of its labels is positive. Duplicate texts count once. Without toxic examples, every text scores below 0.1.
    """
    char_model = train_character_model(docs)
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = max_per_key(valid_labels, "doc_id", ["toxic"]).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    labelled = select_texts(docs).join(broadcast(materialize(sampled_labels)), "doc_id")
    labelled = top_per_group(labelled, ["doc_id"], [xxhash64("text")], 1)
    deobfuscated = map_texts(col("text"), char_model.restore, "string", CHUNK_BYTES)
    examples = materialize(
        max_per_key(labelled, "text", ["toxic"]).withColumn("text", deobfuscated)
    )

    terms = _select_predictive_terms(examples)
    schema = "toxic boolean, length double, columns array<int>, values array<float>, text_hash bigint"
    featurized = examples.withColumn("text_hash", xxhash64("text")).mapInArrow(
        partial(_featurize_batches, terms), schema
    )
    # Safe to collect to the driver: at most ``max_labelled`` rows, each with at most ``MAX_TERMS`` values.
    features = featurized.toArrow().sort_by("text_hash")
    *weights, length_weight, bias = _fit(features, len(terms)).tolist()
    lexicon = {
        term: weight for term, weight in zip(terms.to_pylist(), weights) if weight > 0
    }
    return ToxicityModel(
        char_model,
        _add_toxic_only_terms(lexicon, bias, features, terms),
        bias,
        length_weight,
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, based only on its full text. Null texts are scored as empty."""
    return select_texts(docs).select("doc_id", model.score(col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(model.score(sanitized_text()) < threshold)


def _extract_features(
    deobfuscated: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, *tuple[np.ndarray, ...]]:
    """Return the terms (default: all seen), their log counts as COO rows, columns and values, and lengths in [0, 1)."""
    vocabulary, word_ids, lengths = ragged.split_words(deobfuscated)
    n_chars = pc.utf8_length(vocabulary)
    word_rows = ragged.row_indices(lengths)
    stems = [
        pc.if_else(
            pc.greater_equal(n_chars, n),
            pc.utf8_slice_codeunits(vocabulary, 0, n),
            None,
        )
        for n in STEM_LENGTHS
    ]
    candidate_terms = pa.concat_arrays(
        [pc.binary_join_element_wise(vocabulary, " ", ""), *stems]
    )
    terms = candidate_terms.drop_null().unique() if terms is None else terms
    packed_keys = []
    for word_to_term in np.split(
        pc.index_in(candidate_terms, terms).fill_null(-1).to_numpy(), 1 + len(stems)
    ):
        positions = np.flatnonzero((word_to_term >= 0).take(word_ids))
        packed_keys.append(
            word_rows[positions] << 32 | word_to_term[word_ids[positions]]
        )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return (
        terms,
        *np.divmod(unique_keys, 1 << 32),
        np.log1p(counts),
        lengths / (lengths + TYPICAL_WORD_COUNT),
    )


def _select_predictive_terms(examples: DataFrame) -> pa.Array:
    """Select the terms whose documents most significantly exceed the base toxicity rate."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in ragged.chunk_slices(batch["text"], TERM_CHUNK_BYTES)
        ):
            terms, rows, columns, _, _ = _extract_features(chunk["text"])
            toxic_counts = np.bincount(
                columns[chunk["toxic"].to_numpy(zero_copy_only=False)[rows]],
                minlength=len(terms),
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": toxic_counts,
                    "clean": np.bincount(columns) - toxic_counts,
                }
            )

    base_rate = examples.agg((count_if("toxic") + 0.5) / (count("*") + 1)).first()[0]
    by_term = examples.mapInArrow(
        count_terms, "term string, toxic bigint, clean bigint"
    ).groupBy("term")
    toxic, clean = F.sum("toxic"), F.sum("clean")
    term_rate = (toxic + base_rate) / (toxic + clean + 1)
    gain = when(
        term_rate > base_rate,
        toxic * log(term_rate / base_rate)
        + clean * log((1 - term_rate) / (1 - base_rate)),
    )
    ranked_terms = (
        by_term.agg(gain.alias("gain"))
        .dropna()
        .orderBy(desc("gain"), desc(length("term")), "term")
    )
    return pa.array([row.term for row in ranked_terms.take(MAX_TERMS)], pa.string())


def _featurize_batches(
    terms: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[part]
        for batch in batches
        for part in ragged.chunk_slices(batch["text"], TERM_CHUNK_BYTES)
    ):
        _, rows, columns, values, scaled_lengths = _extract_features(
            chunk["text"], terms
        )
        as_lists = partial(
            pa.ListArray.from_arrays, np.searchsorted(rows, np.arange(len(chunk) + 1))
        )
        sparse = {
            "columns": as_lists(columns.astype(np.int32)),
            "values": as_lists(values.astype(np.float32)),
        }
        yield pa.record_batch(
            {
                "toxic": chunk["toxic"],
                "length": scaled_lengths,
                **sparse,
                "text_hash": chunk["text_hash"],
            }
        )


def _fit(examples: pa.Table, num_terms: int) -> np.ndarray:
    """Fit the term weights, length weight and bias by coordinate descent on a growing active set."""
    num_examples = len(examples)
    column_lists = examples["columns"].combine_chunks()
    labels = examples["toxic"].to_numpy().astype(float)
    all_rows = np.arange(num_examples)
    rows = np.concatenate(
        [
            ragged.row_indices(column_lists.value_lengths().to_numpy()),
            all_rows,
            all_rows,
        ]
    )
    columns = np.concatenate(
        [
            column_lists.flatten().to_numpy(),
            np.repeat([num_terms, num_terms + 1], num_examples),
        ]
    )
    values = pc.list_flatten(examples["values"]).to_numpy()
    values = np.concatenate(
        [values, -examples["length"].to_numpy(), np.ones(num_examples)]
    )
    by_column = np.split(
        np.argsort(columns, kind="stable"),
        np.cumsum(np.bincount(columns, minlength=num_terms + 2)),
    )

    weights = np.zeros(num_terms + 2)
    bias_idx = num_terms + 1
    weights[bias_idx] = np.log((labels.sum() + 0.1) / (num_examples - labels.sum() + 1))
    margins = np.full(num_examples, weights[bias_idx])
    base_penalties = np.append(np.full(num_terms + 1, L1_PENALTY), 0)
    while 0 < labels.sum() < num_examples:
        # The penalty decays as a weight grows, which enforces sparsity without shrinking the selected terms.
        penalties = base_penalties / (1 + np.abs(weights))
        gradients = (
            np.bincount(
                columns, values * (labels - _sigmoid(margins))[rows], num_terms + 2
            )
            - penalties
        )
        is_active = np.append(weights[:bias_idx] > 0, True)
        if np.where(is_active, np.abs(gradients), gradients).max() <= TOLERANCE:
            break
        candidates = np.flatnonzero(~is_active & (gradients > 0))
        new_columns = candidates[
            np.argsort(-gradients[candidates], kind="stable")[:NEW_TERMS_PER_PASS]
        ]
        for column in [*new_columns, *np.flatnonzero(is_active)]:
            row_idx = rows[by_column[column]]
            feature_values = values[by_column[column]]
            step = _newton_step(
                weights[column],
                feature_values,
                margins[row_idx],
                labels[row_idx],
                column == bias_idx,
            )
            weights[column] += step
            margins[row_idx] += step * feature_values
    return weights


def _newton_step(
    weight: float,
    feature_values: np.ndarray,
    margins: np.ndarray,
    labels: np.ndarray,
    is_bias: bool,
) -> float:
    """Return a Newton step for one weight, clipped so that the penalised loss decreases and the fit cannot cycle."""
    probs = _sigmoid(margins)
    gradient = feature_values @ (labels - probs) - (
        0 if is_bias else L1_PENALTY / (1 + weight)
    )
    # As long as no margin changes by more than 1, the curvature cannot grow enough to cancel the loss reduction.
    max_step = 1 / np.abs(feature_values).max(initial=1)
    step = min(
        max_step,
        max(-max_step, gradient / (feature_values**2 @ (probs * (1 - probs)) + 0.01)),
    )
    return step if is_bias else max(step, -weight)


def _add_toxic_only_terms(
    fitted: dict[str, float], bias: float, examples: pa.Table, terms: pa.Array
) -> dict[str, float]:
    """Add terms that occur only in toxic examples, and in more of them than any of ``terms`` would by chance.

    Each is weighted so that, alone in a short text at its typical count, it scores its smoothed toxicity rate.
    """
    is_toxic = examples["toxic"].to_numpy()
    column_lists = examples["columns"].combine_chunks()
    if not is_toxic.any():
        return fitted
    columns = column_lists.flatten().to_numpy()
    base_rate = is_toxic.mean()
    lexicon = dict(fitted)
    doc_freq = np.bincount(columns)
    clean_doc_freq = np.bincount(
        columns, ~is_toxic.repeat(column_lists.value_lengths().to_numpy())
    )
    feature_sums = np.bincount(columns, pc.list_flatten(examples["values"]).to_numpy())
    # Larger samples contain more rare words and near-duplicates, so they need higher support to rule out chance.
    has_support = (len(terms) * base_rate**doc_freq < 1) & (
        doc_freq >= np.sqrt(is_toxic.sum())
    )
    for column in np.flatnonzero(has_support & (clean_doc_freq == 0)):
        term = terms[column].as_py()
        # Avoid double-counting a word and its prefixes.
        if not any(
            term.startswith(existing) or existing.startswith(term)
            for existing in lexicon
        ):
            log_odds = np.log((doc_freq[column] + base_rate) / (1 - base_rate))
            lexicon[term] = float(
                max(0, log_odds - bias) * doc_freq[column] / feature_sums[column]
            )
    return lexicon


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
