"""Trigram posting lists, and the Boolean queries derived from regular expressions to search them.

A text can match ``api_?key`` only if it contains ``api``, ``key`` and the trigrams between them in one of the
two variants. See Cox, "Regular Expression Matching with a Trigram Index", 2012. Trigrams are three UTF-8 bytes
with ASCII letters lowercased, so one index supports patterns of either case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from re import _parser as regex_syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm import ragged

# Subpatterns that match more strings than this are not expanded. The query gets less selective but misses no match.
MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class Query:
    """An AND (``needs_all``) or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset[Query | int] = frozenset()

    def trigrams(self) -> set[int]:
        return {
            code
            for part in self.parts
            for code in (part.trigrams() if isinstance(part, Query) else [part])
        }


class TrigramIndex:
    """An inverted index over a batch of texts, mapping each of the given ``trigrams`` to the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[int]) -> None:
        data, offsets = ragged.to_flat(pc.ascii_lower(texts))
        codes = (
            data[:-2].astype(np.int32) << 16
            | data[1:-1].astype(np.int32) << 8
            | data[2:]
        )
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[list(trigrams)] = True
        positions = np.flatnonzero(is_indexed[codes])
        rows = np.searchsorted(offsets, positions, "right") - 1
        entries = (codes[positions].astype(np.int64) << 32 | rows)[
            positions + 3 <= offsets[rows + 1]
        ]
        self._codes, self._rows = np.divmod(np.unique(entries), 1 << 32)
        self._size = len(texts)

    def candidates(self, query: Query | int) -> np.ndarray:
        """Return the indices of the texts that satisfy a query, in ascending order."""
        if not isinstance(query, Query):
            return self._rows[slice(*np.searchsorted(self._codes, [query, query + 1]))]
        if not query.parts:
            return np.arange(self._size)
        postings = sorted(map(self.candidates, query.parts), key=len)
        return reduce(
            (
                partial(np.intersect1d, assume_unique=True)
                if query.needs_all
                else np.union1d
            ),
            postings,
        )


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text in which ``pattern`` matches under ``re.ASCII``."""
    return _to_query(_analyse(regex_syntax.parse(pattern, re.ASCII)))


def _combine_queries(needs_all: bool, parts: Iterable[Query | int]) -> Query:
    parts, match_all = frozenset(parts), Query(True)
    if needs_all:
        return Query(True, parts - {match_all})
    return match_all if match_all in parts else Query(False, parts)


def _to_query(known: set[bytes] | Query) -> Query:
    if isinstance(known, Query):
        return known
    codes_per_string = (
        [int.from_bytes(string[i : i + 3]) for i in range(len(string) - 2)]
        for string in known
    )
    return _combine_queries(
        False, (_combine_queries(True, codes) for codes in codes_per_string)
    )


def _analyse(items: Iterable[tuple]) -> set[bytes] | Query:
    """Return the exact strings a parsed sequence can match if they are few, or else a query they all satisfy."""
    required, exact_strings = [], {b""}
    for operator, argument in items:
        match_info = _analyse_item(operator.name, argument)
        if isinstance(match_info, Query):
            required += [_to_query(exact_strings), match_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(match_info) > MAX_EXACT_STRINGS:
            required.append(_to_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _combine_queries(True, [*required, _to_query(exact_strings)])
        if required
        else exact_strings
    )


def _analyse_item(operator: str, argument: object) -> set[bytes] | Query:
    match operator, argument:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < MAX_EXACT_STRINGS:
            return _any_of(
                [_analyse_item("LITERAL", code) for code in range(low, high + 1)]
            )
        case "IN", members:
            return _any_of([_analyse([member]) for member in members])
        case "BRANCH", (_, branches):
            return _any_of([_analyse(branch) for branch in branches])
        case "SUBPATTERN", (_, flags, _, items) if not flags & re.UNICODE:
            return _analyse(items)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, items):
            return _any_of([{b""}, _analyse(items)])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (min_repeats, _, items):
            return _to_query(_analyse(list(items) * min(min_repeats, 3)))
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
    return Query(True)


def _any_of(choices: list[set[bytes] | Query]) -> set[bytes] | Query:
    if (
        all(isinstance(choice, set) for choice in choices)
        and len(set().union(*choices)) <= MAX_EXACT_STRINGS
    ):
        return set().union(*choices)
    return _combine_queries(False, map(_to_query, choices))
