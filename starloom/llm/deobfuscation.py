"""Noisy-channel deobfuscation of leetspeak, s p a c i n g and repeated characters.

Each character has up to four candidates, each with a cost: the character itself, two letter substitutions, and
deletion. Viterbi decoding finds the path through this lattice that minimizes channel cost plus negative log
likelihood under a character 4-gram model of the corpus's words. Decoding is vectorized across all distinct
segments in a chunk.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import ragged
from starloom.llm.corpus import select_texts

# Maps leetspeak digits and symbols to the letters they can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Costs are negative log probabilities, in eighths of a nat.
COST_SCALE = 8
LEET_COST = 16
DOUBLED_COST = 40
STRETCHED_COST = 1
SPACED_COST = 2
SPLIT_COST = 24
# Prune paths whose cost exceeds that of the best path at the same position by more than this.
BEAM_THRESHOLD = 320

CHUNK_BYTES = 8 << 20
LATTICE_BYTES = 1 << 19

# Model alphabet: a word boundary, a to z, one class for digits, and twelve classes for all other letters.
_NUM_SYMBOLS = 40
_CONTEXT_LENGTH = 3
_NUM_STATES = _NUM_SYMBOLS**_CONTEXT_LENGTH
_SPACE, _NOTHING, _NO_ARC = 0x20, 0, -1


@dataclass(frozen=True)
class CharacterModel:
    """The cost of each symbol given the previous three in the same word. Takes 2.6 MB regardless of corpus size."""

    costs: np.ndarray

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely original texts, as lowercase words separated only by spaces."""
        return ragged.rewrite_pieces(
            texts, _mark_segment_starts(texts), self._restore_stretches
        ).cast(pa.string())

    def _restore_stretches(self, segments: pa.Array) -> pa.Array:
        restored = [pa.array([], pa.large_binary())]
        for chunk in ragged.chunk_slices(segments, LATTICE_BYTES):
            codes, offsets = _to_code_points(segments[chunk])
            candidates, costs = _build_lattice(codes, offsets)
            decoded = self._viterbi(
                candidates, costs, *_find_ambiguous_spans(costs, offsets)
            )
            restored.append(_from_code_points(decoded, offsets))
        return pa.concat_arrays(restored)

    def _viterbi(
        self,
        candidates: np.ndarray,
        costs: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return the best candidate for each character. Characters outside the given spans are unchanged."""
        # The backpointer buffer stores two integers per surviving path step: its arc and the previous step.
        symbols = _to_symbols(candidates)
        backpointers = bytearray()
        final_steps = np.zeros(len(starts), np.int64)
        span = np.arange(len(starts))
        state = np.zeros(len(starts), np.int64)
        path_cost = np.zeros(len(starts), np.int64)
        positions = starts
        steps = np.full(len(starts), -1, np.int64)
        while span.size:
            parent, arc = np.divmod(
                np.flatnonzero(costs.take(positions, axis=0) != _NO_ARC), 4
            )
            span = span[parent]
            state = state[parent]
            positions = positions[parent]
            arcs = 4 * positions + arc
            is_last = positions + 1 == stops[span]
            path_cost = path_cost[parent] + costs.take(arcs)
            self._advance(
                state,
                path_cost,
                np.flatnonzero(candidates.take(arcs) != _NOTHING),
                symbols.take(arcs),
            )
            self._advance(
                state, path_cost, np.flatnonzero(is_last), np.zeros(len(arcs), np.uint8)
            )

            order = np.argsort(
                (span * _NUM_STATES + state) << 20 | path_cost, kind="stable"
            )
            best = order[ragged.run_offsets(span[order], state[order])[:-1]]
            span_offsets = ragged.run_offsets(span[best])
            # Only relative costs matter. Subtract the minimum so they fit in the sort key at any span length.
            path_cost[best] -= np.minimum.reduceat(
                path_cost[best], span_offsets[:-1]
            ).repeat(np.diff(span_offsets))
            best = best[path_cost[best] <= BEAM_THRESHOLD]
            entries = np.column_stack([arcs[best], steps[parent[best]]])
            steps = len(backpointers) // entries[0].nbytes + np.arange(len(best))
            is_finished = is_last[best]
            backpointers += entries.tobytes()
            final_steps[span[best[is_finished]]] = steps[is_finished]
            active = best[~is_finished]
            steps = steps[~is_finished]
            span = span[active]
            state = state[active]
            path_cost = path_cost[active]
            positions = positions[active] + 1

        decoded = candidates[:, 0].copy()
        entries = np.frombuffer(backpointers, np.int64).reshape(-1, 2)
        steps = final_steps
        while steps.size:
            arcs, steps = entries[steps].T
            decoded[arcs // 4] = candidates.take(arcs)
            steps = steps[steps >= 0]
        return decoded

    def _advance(
        self,
        state: np.ndarray,
        path_cost: np.ndarray,
        paths: np.ndarray,
        symbols: np.ndarray,
    ) -> None:
        """Advance the given paths by one symbol, in place. A word boundary resets the state."""
        ngrams = state[paths] * _NUM_SYMBOLS + symbols[paths]
        path_cost[paths] += self.costs.take(ngrams)
        state[paths] = ngrams % _NUM_STATES * (symbols[paths] != 0)


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character 4-gram model with Witten-Bell smoothing on the unobfuscated words of all documents."""
    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(_count_ngrams, "gram bigint, count double")
    )
    # Safe to collect: the number of distinct n-grams is bounded by the model size.
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_STATES * _NUM_SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    counts[0] = 0
    probability = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for order in range(1, 5):
        ngram_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
        backoff_weight = 1 + (ngram_counts > 0).sum(axis=-1, keepdims=True)
        probability = (ngram_counts + backoff_weight * probability) / (
            ngram_counts.sum(axis=-1, keepdims=True) + backoff_weight
        )
    costs = (
        np.minimum(255, np.rint(-COST_SCALE * np.log(probability)))
        .astype(np.uint8)
        .ravel()
    )
    # Consecutive word boundaries add no cost.
    costs[0] = 0
    return CharacterModel(costs)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_STATES * _NUM_SYMBOLS)
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in ragged.chunk_slices(batch["text"], CHUNK_BYTES)
    ):
        words, word_ids, _ = ragged.split_words(texts)
        is_plain = pc.match_substring_regex(
            words, r"^\pP*([\pL\pM]+|\pN+)\pP*$"
        ).to_numpy(zero_copy_only=False)
        codes, offsets = _to_code_points(words.filter(is_plain))
        context = ngrams = np.insert(
            _to_symbols(_blank_non_alphanumeric(codes)), offsets[1:], 0
        ).astype(np.int32)
        for distance in range(1, 4):
            context = np.roll(context, 1) * (context != 0 if distance > 1 else 1)
            ngrams = ngrams + context * _NUM_SYMBOLS**distance
        word_counts = np.bincount(word_ids, minlength=len(words))[is_plain].astype(
            float
        )
        np.add.at(counts, ngrams, word_counts.repeat(np.diff(offsets) + 1))
    yield pa.record_batch(
        {"gram": np.flatnonzero(counts), "count": counts[counts != 0]}
    )


def _mark_segment_starts(texts: pa.Array) -> np.ndarray:
    """Mark unambiguous word boundaries: all whitespace except between two single-character tokens."""
    data, offsets = ragged.to_flat(texts)
    starts = (data == _SPACE) | (data - np.uint8(9) < 5)
    starts[offsets[offsets < len(data)]] = True
    if (positions := np.flatnonzero(starts)).size:
        is_character = (
            ((data | 0x20) - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0xC0)
        )
        is_single_char = np.add.reduceat(is_character, positions, dtype=np.int32) <= 1
        starts[positions[1:][is_single_char[:-1] & is_single_char[1:]]] = False
    return starts


def _build_lattice(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character (itself, two letter substitutions, deletion) and their costs."""
    candidates = np.zeros((len(codes), 4), np.int32)
    costs = np.full((len(codes), 4), _NO_ARC, np.int8)
    candidates[:, 0], costs[:, 0] = _blank_non_alphanumeric(codes), 0
    for leet_char, letters in LEET_SUBSTITUTIONS.items():
        positions = np.flatnonzero(codes == ord(leet_char))
        arcs = slice(1, 1 + len(letters))
        candidates[positions, arcs], costs[positions, arcs] = (
            list(map(ord, letters)),
            LEET_COST,
        )
    is_word_char = (candidates[:, 0] != _SPACE) | (costs[:, 1] != _NO_ARC)

    # A separator between two runs of word characters may be an insertion, especially if both have length one.
    segment_ids = ragged.row_indices(np.diff(offsets))
    run_offsets = ragged.run_offsets(is_word_char, segment_ids)
    lengths = np.diff(run_offsets)
    starts = run_offsets[:-1]
    gaps = 1 + np.flatnonzero(
        ~is_word_char[starts[1:-1]]
        & (segment_ids[starts[:-2]] == segment_ids[starts[2:]])
    )
    gap_costs = np.where(
        (lengths[gaps - 1] == 1) & (lengths[gaps + 1] == 1), SPACED_COST, SPLIT_COST
    )
    costs[ragged.concat_ranges(starts[gaps], lengths[gaps]), 3] = gap_costs.repeat(
        lengths[gaps]
    )

    # A word character may repeat the previous one, either literally or as a leetspeak variant.
    char_runs = ragged.run_offsets(
        np.where(costs[:, 1] != _NO_ARC, candidates[:, 1], codes), segment_ids
    )
    repeated = np.flatnonzero((np.diff(char_runs) > 1) & is_word_char[char_runs[:-1]])
    extra = np.diff(char_runs)[repeated] - 1
    costs[ragged.concat_ranges(char_runs[repeated] + 1, extra), 3] = np.where(
        extra > 1, STRETCHED_COST, DOUBLED_COST
    ).repeat(extra)
    return candidates, costs


def _find_ambiguous_spans(
    costs: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the spans to decode: characters with multiple candidates, plus context.

    All paths converge to the same state after three unambiguous characters, so splitting there does not affect
    the result.
    """
    is_ambiguous = (costs[:, 1] != _NO_ARC) | (costs[:, 3] != _NO_ARC)
    in_context = is_ambiguous.copy()
    for distance in range(1, _CONTEXT_LENGTH + 1):
        in_context[distance:] |= is_ambiguous[:-distance]
        in_context[:-distance] |= is_ambiguous[distance:]
    span_offsets = ragged.run_offsets(in_context, ragged.row_indices(np.diff(offsets)))
    needs_decoding = np.diff(ragged.lengths_to_offsets(is_ambiguous)[span_offsets]) > 0
    return span_offsets[:-1][needs_decoding], span_offsets[1:][needs_decoding]


def _to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if not unicodedata.is_normalized(
        "NFKC", ragged.to_flat(strings)[0].tobytes().decode()
    ):
        # Arrow's own normalization would not compose accents with their base letters.
        strings = pa.array(
            [unicodedata.normalize("NFKC", string) for string in strings.to_pylist()]
        )
    normalized = pc.utf8_lower(strings)
    codes = np.frombuffer(
        ragged.to_flat(normalized)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    return codes, ragged.lengths_to_offsets(pc.utf8_length(normalized).to_numpy())


def _from_code_points(codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data = codes[codes != _NOTHING].astype("<i4").tobytes().decode("utf-32-le").encode()
    widths = sum(
        (codes >= lower_bound).view(np.uint8)
        for lower_bound in (1, 0x80, 0x800, 0x10000)
    )
    return ragged.from_flat(
        np.frombuffer(data, np.uint8), ragged.lengths_to_offsets(widths)[offsets]
    )


def _blank_non_alphanumeric(codes: np.ndarray) -> np.ndarray:
    """Replace every character other than letters, combining marks and digits with a space."""
    table = np.zeros(codes.max(initial=0) + 1, np.int32)
    for code in np.flatnonzero(np.bincount(codes)).tolist():
        table[code] = code if unicodedata.category(chr(code))[0] in "LMN" else _SPACE
    return table.take(codes)


def _to_symbols(codes: np.ndarray) -> np.ndarray:
    table = (28 + np.arange(max(128, codes.max(initial=0) + 1)) % 12).astype(np.uint8)
    table[_SPACE], table[ord("a") : ord("z") + 1], table[ord("0") : ord("9") + 1] = (
        0,
        range(1, 27),
        27,
    )
    return table.take(codes)
