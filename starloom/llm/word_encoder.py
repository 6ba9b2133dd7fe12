"""Text encoding with the ``tokenizers`` library, tokenizing each distinct word once instead of every full text."""

from __future__ import annotations

import os
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm import ragged

# Size limit for each worker's cache of words and their token ids.
MEMORY_BYTES = 40 << 20
BYTES_PER_CALL = 4_000


class WordEncoder:
    """Encodes texts to the tokenizer's ids, without special tokens, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str, by_word: bool) -> None:
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = by_word
        self._tokenizer = _load_tokenizer(definition)
        self._folded = _build_ascii_normalization_table(self._tokenizer)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value of packed token ids per text."""
        if not self._by_word:
            return self._encode_new(texts)
        data, offsets = ragged.to_flat(texts)
        normalized = np.frombuffer(bytearray(data).translate(self._folded), np.uint8)
        # Let the tokenizer normalize any character that may precede a combining mark, since the two may compose.
        np.copyto(normalized[:-1], data[:-1], where=data[1:] >= 0xCC)
        texts = ragged.from_flat(normalized, offsets)
        return ragged.rewrite_pieces(
            texts, ragged.mark_word_boundaries(texts), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode_new(uncached_words)])
        if self._words.nbytes + uncached_words.nbytes + ids.nbytes <= MEMORY_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        else:
            self._words, self._ids = self._words.filter(
                batch_indices >= 0
            ), self._ids.filter(batch_indices >= 0)
        return ids.take(cache_indices)

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        is_word = (
            pc.match_substring_regex(pieces, r"^ [^\pZ\pC]+$").to_numpy(
                zero_copy_only=False
            )
            & self._by_word
        )
        encoded = [pa.array([], pa.large_binary())]
        for mask, encode in (
            (~is_word, self._encode_each),
            (is_word, self._encode_joined),
        ):
            selected = pieces.filter(mask)
            encoded += [
                encode(selected[chunk].to_pylist())
                for chunk in ragged.chunk_slices(selected, BYTES_PER_CALL)
            ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _encode_each(self, pieces: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return ragged.from_flat(
            np.fromiter(chain.from_iterable(ids), "<u4"),
            ragged.lengths_to_offsets(lengths),
        )

    def _encode_joined(self, words: list[str]) -> pa.Array:
        """Encode space-prefixed words as one concatenated text, which gives the same ids in half the time."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_starts = ragged.lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        return ragged.from_flat(
            np.array(encoding.ids, "<u4"), np.searchsorted(token_starts, word_starts)
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, by_word: bool
) -> Broadcast:
    """Broadcast a tokenizer file (a few megabytes) to the executors."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast({"definition": definition, "by_word": by_word})


def get_worker_encoder(broadcast: Broadcast) -> WordEncoder:
    """Return this worker's encoder, cached in the worker's copy of the broadcast for reuse across tasks."""
    state = broadcast.value
    if "encoder" not in state:
        state["encoder"] = WordEncoder(**state)
    return state["encoder"]


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_ascii_normalization_table(tokenizer: Tokenizer) -> bytearray:
    """Build a byte translation table from the ASCII-to-ASCII mappings of the tokenizer's normalizer."""
    table = bytearray(range(256))
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.normalizer and all(
        token.special or token.normalized for token in added_tokens
    ):
        for code in range(128):
            if (
                len(
                    normalized := tokenizer.normalizer.normalize_str(chr(code)).encode()
                )
                == 1
            ):
                table[code] = normalized[0]
    return table
