"""Ragged arrays: variable-length rows stored as a flat array plus offsets, so tasks avoid per-row Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return np.flatnonzero(is_boundary)


def select_non_overlapping(overlaps_next: np.ndarray) -> np.ndarray:
    """Return a mask that greedily selects non-overlapping items from left to right."""
    is_selected = np.ones(len(overlaps_next) + 1, bool)
    if (overlap_indices := np.flatnonzero(overlaps_next) + 1).size:
        run_lengths = np.diff(
            run_offsets(overlap_indices - np.arange(len(overlap_indices)))
        )
        is_selected[overlap_indices] = concat_ranges(0, run_lengths) % 2 == 1
    return is_selected


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_slices(strings: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices that split ``strings`` into similarly sized chunks of up to about ``max_bytes``."""
    sizes = pc.binary_length(strings).to_numpy().astype(np.int64) + 1
    num_chunks = max(1, -(-int(sizes.sum()) // max_bytes))
    return bounded_slices(
        sizes,
        min(max_bytes, int(sizes.sum()) // num_chunks + int(sizes.max(initial=0))),
    )


def to_flat(
    strings: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a flat array of ``dtype`` and its row offsets."""
    if not len(strings):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def from_flat(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each element holds the raw bytes of one row's values."""
    buffers = [
        offsets.astype(np.int64) * values.itemsize,
        np.ascontiguousarray(values).view(np.uint8),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def join_entries(entries: pa.Array, indices: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the entries at ``indices`` into one binary value per row. ``offsets`` splits ``indices`` into rows."""
    data, entry_offsets = to_flat(entries.take(indices))
    return from_flat(data, entry_offsets[offsets])


def rewrite_pieces(
    texts: pa.Array, is_piece_start: np.ndarray, rewrite: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split texts before the marked bytes, rewrite each distinct piece once, and concatenate the results per text."""
    data, offsets = to_flat(texts)
    is_boundary = np.append(is_piece_start, True)
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = from_flat(data, piece_offsets).dictionary_encode()
    rewritten = rewrite(pieces.dictionary.cast(pa.large_string()))
    return join_entries(
        rewritten, pieces.indices, np.searchsorted(piece_offsets, offsets)
    )


def mark_word_boundaries(texts: pa.Array) -> np.ndarray:
    """Mark bytes at which word-based tokenizers always start a new token.

    These are spaces followed by non-whitespace, and newlines or certain punctuation marks after a Latin letter.
    """
    data, offsets = to_flat(texts)
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    is_non_whitespace = np.append(
        (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2), False
    )
    is_non_whitespace[offsets] = False
    is_boundary = (data == 0x20) & is_non_whitespace[1:]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # All characters with the lead byte C3 are letters, except the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_boundary[1:] |= is_letter[:-1] & reduce(
        np.logical_or, (data[1:] == delimiter for delimiter in b"\n.,!?$%&*#")
    )
    return is_boundary


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's index in it, and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty word.
    if (empty_id := encoded.dictionary.index("").as_py()) < 0:
        return encoded.dictionary, word_ids, np.diff(offsets)
    empty_positions = np.flatnonzero(word_ids == empty_id)
    word_ids = np.delete(word_ids, empty_positions)
    vocabulary = pa.concat_arrays(
        [encoded.dictionary[:empty_id], encoded.dictionary[empty_id + 1 :]]
    )
    return (
        vocabulary,
        word_ids - (word_ids > empty_id),
        np.diff(offsets - np.searchsorted(empty_positions, offsets)),
    )
