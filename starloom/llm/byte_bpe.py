"""Byte-level BPE encoding and decoding, using a priority queue with one bucket per merge rank.

The bytes of the distinct pre-tokens in a chunk of texts are stored as linked lists. Each adjacent pair is queued
under the rank of the token it would form. A hierarchical bitmap finds the lowest non-empty bucket, stale entries
from earlier merges are skipped, and the rest are merged in one batch. Pre-tokens are never scanned for their
best pair, so the cost per byte is no higher for a million-byte pre-token than for a short one.
"""

from __future__ import annotations

from base64 import b64decode
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from starloom.llm import ragged
from starloom.llm.corpus import map_texts, select_texts

# Pre-tokenization pattern used to build the public GPT-2 family of rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added in Unicode 17 and 18. tiktoken uses Unicode 16, so it treats them as neither.
POST_UNICODE_16_CHARACTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
CHUNK_BYTES = 6 << 20
IDS_PER_BATCH = 1 << 20

_WORD_BITS = 64


class RankQueue:
    """Bucket queue of positions by rank. Each bitmap bit flags a non-empty bucket or word in the level below."""

    def __init__(self, size: int) -> None:
        self._ranks = size
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Out-of-range ranks mean no merge and are skipped."""
        valid_indices = np.flatnonzero(ranks < self._ranks)
        order = valid_indices[np.argsort(ranks[valid_indices])]
        ranks, positions = ranks[order], positions[order]
        offsets = ragged.run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._buckets:
                self._buckets[rank], index = [], rank
                for level in self._levels:
                    index, bit = divmod(index, _WORD_BITS)
                    level[index] |= 1 << bit
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            rank = rank * _WORD_BITS + (level[rank] & -level[rank]).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary mapping ranks to token bytes and token pairs to merge ranks. A token's ID is its rank."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.from_ranks({b64decode(token): int(rank) for token, _, rank in lines})

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary from a token-to-rank mapping, which must include all 256 single-byte tokens."""
        vocab_size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, pair_ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, vocab_size)]
        ).T
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(vocab_size)], pa.large_binary()
        )
        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ranks, pair_keys.copy(), pair_ranks.astype(np.int32))

    def encode(self, texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
        """Encode each text as a list of token IDs."""

        def encode_pieces(pieces: pa.Array) -> pa.Array:
            matches = list(
                map(_compile_split_pattern(pattern, pieces).findall, pieces.to_pylist())
            )
            pre_tokens = pa.array(
                list(chain.from_iterable(matches)), pa.large_binary()
            ).dictionary_encode()
            offsets = ragged.lengths_to_offsets(
                np.fromiter(map(len, matches), np.int64)
            )
            return ragged.join_entries(
                self._merge(pre_tokens.dictionary), pre_tokens.indices, offsets
            )

        # The default pattern starts a match at each of these boundaries, so each distinct word is matched only once.
        boundaries = ragged.mark_word_boundaries(texts) & (pattern == SPLIT_PATTERN)
        ids, offsets = ragged.to_flat(
            ragged.rewrite_pieces(texts, boundaries, encode_pieces), "i4"
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        batches = (
            ids[span]
            for span in ragged.bounded_slices(
                np.diff(_list_offsets(ids)), IDS_PER_BATCH
            )
        )
        decoded = (
            ragged.join_entries(self.tokens, batch.flatten(), _list_offsets(batch))
            for batch in batches
        )
        return (
            pa.chunked_array(decoded, pa.large_binary())
            .combine_chunks()
            .cast(pa.binary())
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.int64(left) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], len(self.tokens)
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token. Equivalent to merging its lowest-ranked, leftmost pair until no merges remain."""
        data, offsets = ragged.to_flat(pre_tokens)
        # A sentinel node after the last byte holds no token and is the neighbour at both ends of every pre-token.
        sentinel, end = len(self.tokens), len(data)
        ids = np.append(self.byte_ranks[data], np.int32(sentinel))
        positions = np.arange(end + 1, dtype=np.int32)
        prev_pos = positions - 1
        next_pos = np.minimum(positions + 1, end)
        prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = end
        exact_match_ids = (
            pc.index_in(pre_tokens, self.tokens).fill_null(sentinel).to_numpy()
        )
        ids[:end][np.repeat(exact_match_ids < sentinel, np.diff(offsets))] = sentinel
        ids[offsets[:-1][exact_match_ids < sentinel]] = exact_match_ids[
            exact_match_ids < sentinel
        ]

        merge_ranks = self._rank_of(ids, ids[next_pos])
        queue = RankQueue(sentinel)
        queue.push(merge_ranks, positions)
        while queue:
            rank, candidates = queue.pop()
            if not (
                candidates := np.sort(candidates[merge_ranks[candidates] == rank])
            ).size:
                continue
            pos = candidates[
                ragged.select_non_overlapping(
                    next_pos[candidates[:-1]] == candidates[1:]
                )
            ]
            before, after = prev_pos[pos], next_pos[next_pos[pos]]
            # Emulate left-to-right order: the left neighbour is already merged, but the right one is not.
            adjacent = np.flatnonzero(after[:-1] == pos[1:])
            before_ids = ids[before]
            before[adjacent + 1], before_ids[adjacent + 1] = pos[adjacent], rank
            left, right = self._rank_of(before_ids, rank), self._rank_of(
                rank, ids[after]
            )
            if (has_lower_rank := np.minimum(left, right) < rank).any():
                # A new lower-ranked pair takes priority, so requeue the remaining merges in its pre-token.
                pre_token_idx = np.searchsorted(offsets, pos, "right")
                ready = np.append(
                    True,
                    np.maximum.accumulate(pre_token_idx * has_lower_rank)[:-1]
                    != pre_token_idx[1:],
                )
                pos, before, after, left, right = (
                    array[ready] for array in (pos, before, after, left, right)
                )
                queue.push(merge_ranks[candidates], candidates)
            ids[next_pos[pos]] = merge_ranks[next_pos[pos]] = sentinel
            ids[pos], next_pos[pos], prev_pos[after] = rank, after, pos
            merge_ranks[pos], merge_ranks[before] = right, left
            queue.push(np.concatenate([left, right]), np.concatenate([before, pos]))
        remaining = np.flatnonzero(ids < sentinel)
        return ragged.from_flat(ids[remaining], np.searchsorted(remaining, offsets))


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row, matching ``tiktoken`` without special tokens.

    Each match of ``pattern``, which must have no capturing groups, is encoded independently. Null or empty text
    produces no tokens, and duplicate rows are preserved. No shuffle is required.
    """
    ids = map_texts(
        col("text"),
        lambda texts: vocabulary.encode(texts, pattern),
        "array<int>",
        CHUNK_BYTES,
    )
    encoded = select_texts(docs).select("doc_id", ids.alias("token_ids"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids"
    )


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ID arrays to bytes. Null arrays yield empty bytes; out-of-range IDs raise an error."""
    return arrow_udf(lambda id_lists: vocabulary.decode(id_lists), "binary")(ids)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return each row's ``doc_id``, its token ``ids`` packed as little-endian uint32, and their ``decoded`` bytes.

    Combines :func:`encode_documents` and :func:`decode_ids`, using one Python worker per task instead of two.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts, pattern)
        packed = ragged.from_flat(
            ids.flatten().to_numpy().astype("<u4"), _list_offsets(ids)
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [packed, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    result = map_texts(
        col("text"), encode_and_decode, "struct<ids:binary,decoded:binary>", CHUNK_BYTES
    )
    return (
        select_texts(docs)
        .select("doc_id", result.alias("both"))
        .select("doc_id", "both.*")
    )


def _compile_split_pattern(pattern: str, texts: pa.Array) -> regex.Pattern:
    """Compile ``pattern`` with Unicode 16 letter and number classes. Restricting them is slow, so only do it if needed."""
    if not pc.any(
        pc.match_substring_regex(texts, f"[{POST_UNICODE_16_CHARACTERS}]")
    ).as_py():
        return regex.compile(pattern)
    return regex.compile(
        regex.sub(
            r"\\p\{[LN]\w?\}", rf"[\g<0>--[{POST_UNICODE_16_CHARACTERS}]]", pattern
        ),
        regex.VERSION1,
    )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return ragged.lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
