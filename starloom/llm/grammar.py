"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-Line Dictionary-Based Compression").

The most frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass handles a whole
frequency band instead of a single pair, and overlapping occurrences are resolved in favour of the more frequent
pair. Compression stops when no pair is frequent enough to offset the cost of a rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm import ragged

# A rule takes about as much space as four symbols, so replacing a less frequent pair saves nothing.
MIN_PAIR_COUNT = 5
# Each pass lowers the frequency threshold by this factor.
FREQUENCY_BAND = 6


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed shard of token ids.

    Symbol n maps to the token id ``terminals[n]``. Higher symbols are rules, each expanding to two earlier symbols.
    ``lengths`` holds the number of ids that each rule expands to, and ``sequence`` the shard encoded as symbols.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        first_rule = len(self.terminals)
        symbol_lengths = np.concatenate([np.ones(first_rule, np.int64), self.lengths])
        offsets = ragged.lengths_to_offsets(symbol_lengths.take(self.sequence)) - start
        low = np.searchsorted(offsets, 0, "right") - 1
        high = np.searchsorted(offsets, stop - start)
        symbols = self.sequence[low:high]
        positions = offsets[low:high]
        needs_trimming = offsets[low] < 0 or offsets[high] > stop - start
        decoded = np.empty(stop - start, self.sequence.dtype)
        while symbols.size:
            if needs_trimming:
                overlapping = (positions < stop - start) & (
                    positions + symbol_lengths.take(symbols) > 0
                )
                symbols = symbols[overlapping]
                positions = positions[overlapping]
            leaves = np.flatnonzero(symbols < first_rule)
            nonterminals = np.flatnonzero(symbols >= first_rule)
            decoded[positions.take(leaves)] = symbols.take(leaves)
            rules = symbols.take(nonterminals).astype(np.intp) - first_rule
            positions = positions.take(nonterminals)
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            positions = np.concatenate(
                [positions, positions + symbol_lengths.take(left)]
            )
        return self.terminals.take(decoded)


def compress(ids: np.ndarray) -> Grammar:
    """Losslessly compress token ids into a grammar."""
    encoded = pa.array(ids).dictionary_encode()
    terminals, sequence = (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().astype(np.uint32),
    )
    left = right = np.zeros(0, np.uint32)
    symbol_lengths = np.ones(len(terminals), np.uint32)
    min_count = len(ids)
    # Start positions of pairs that may still be frequent. None (all positions) until the lowest band is reached.
    starts = None
    while len(sequence) > MIN_PAIR_COUNT:
        num_symbols = len(symbol_lengths)
        size = len(sequence)
        first_symbols, second_symbols = (
            side if starts is None else side.take(starts)
            for side in (sequence[:-1], sequence[1:])
        )
        keys = first_symbols * (np.uint32 if num_symbols < 2**16 else np.uint64)(
            num_symbols
        )
        keys += second_symbols
        pairs, min_count = _find_frequent_pairs(keys, min_count)
        if not pairs.size:
            break
        candidates, positions, ranks = _find_occurrences(keys, pairs)
        if starts is not None:
            candidates = starts.take(candidates)
            positions = starts.take(positions)
        positions, ranks = _drop_overlaps(positions, ranks)
        is_used = np.bincount(ranks, minlength=len(pairs)) > 1
        to_replace = np.flatnonzero(is_used.take(ranks))
        positions = positions.take(to_replace)
        ranks = ranks.take(to_replace)

        sequence[positions] = (num_symbols + np.cumsum(is_used) - 1).take(ranks)
        keep_mask = np.ones(size, bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        new_left, new_right = np.divmod(pairs[is_used], num_symbols)
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[new_left] + symbol_lengths[new_right]
        )
        if min_count == MIN_PAIR_COUNT:
            # An infrequent pair cannot become frequent, even if its symbols are merged into rules.
            candidates = candidates.compress(keep_mask.take(candidates + 1))
            starts = candidates - np.searchsorted(positions, candidates)
    return Grammar(terminals, left, right, symbol_lengths[len(terminals) :], sequence)


def _find_frequent_pairs(
    keys: np.ndarray, previous_min_count: int
) -> tuple[np.ndarray, int]:
    """Return the pairs in the next frequency band, in ascending order of count, and the band's minimum count."""
    sorted_keys = np.sort(keys)
    run_offsets = ragged.run_offsets(sorted_keys)
    counts = np.diff(run_offsets)
    min_count = max(
        MIN_PAIR_COUNT,
        min(previous_min_count, int(counts.max(initial=0))) // FREQUENCY_BAND,
    )
    # Break ties randomly: in symbol order, a repeated passage would shrink by only one pair per pass.
    selected = np.random.default_rng(0).permutation(np.flatnonzero(counts >= min_count))
    return (
        sorted_keys[run_offsets[selected[np.argsort(counts[selected], kind="stable")]]],
        min_count,
    )


def _find_occurrences(
    keys: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate positions, exact match positions and the rank of each matched pair.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    bits = min(24, len(pairs).bit_length() + 5)
    width = 8 * keys.itemsize
    multiplier = keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - width))
    shift = keys.dtype.type(width - bits)
    rank_in_slot = np.full(1 << bits, -1, np.int32)
    rank_in_slot[(pairs * multiplier) >> shift] = np.arange(len(pairs))
    slots = keys * multiplier
    slots >>= shift
    candidates = np.flatnonzero((rank_in_slot >= 0).take(slots))
    ranks = rank_in_slot.take(slots.take(candidates))
    matches = np.flatnonzero(pairs.take(ranks) == keys.take(candidates))
    return candidates, candidates.take(matches), ranks.take(matches)


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    overlaps = np.diff(positions) == 1
    keep_mask = ragged.select_non_overlapping(overlaps & (ranks[:-1] == ranks[1:]))
    keep_mask[:-1] &= ~(overlaps & (ranks[:-1] < ranks[1:]))
    keep_mask[1:] &= ~(overlaps & (ranks[1:] < ranks[:-1]))
    return positions.compress(keep_mask), ranks.compress(keep_mask)
