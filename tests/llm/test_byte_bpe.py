from __future__ import annotations

from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tiktoken import Encoding

from starloom.llm import queries
from starloom.llm.byte_bpe import SPLIT_PATTERN, RankQueue, Vocabulary
from tests.llm.support import table_rows
from tests.support import for_each_folder, collect_rows


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.load_byte_vocabulary()


def build_reference_encoding(
    vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_rank_queue_pops_buckets_in_rank_order():
    ranks = np.random.default_rng(0).integers(0, 300_001, 5_000)
    queue = RankQueue(300_000)
    popped = []
    queue.push(np.append(ranks, 300_000), np.arange(len(ranks) + 1))
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in sorted(positions)]
    assert popped == sorted(
        (rank, position) for position, rank in enumerate(ranks) if rank < 300_000
    )


@pytest.mark.parametrize("seed", range(12))
def test_encode_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = np.random.default_rng(seed)
    merged_tokens = [
        bytes(word)
        for size in range(2, 6)
        for word in product(b"ab", repeat=size)
        if rng.random() < 0.7
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    vocabulary = Vocabulary.from_ranks(
        dict(zip(tokens, rng.permutation(len(tokens)).tolist()))
    )
    texts = ["".join(rng.choice(list("aaaaabbbb "), size)) for size in range(120)]
    for pattern in (SPLIT_PATTERN, r"(?s).+"):
        expected = list(
            map(build_reference_encoding(vocabulary, pattern).encode_ordinary, texts)
        )
        assert vocabulary.encode(pa.array(texts), pattern).to_pylist() == expected


def test_encode_matches_tiktoken_on_random_characters_and_long_word(vocabulary):
    rng, chars = np.random.default_rng(2), list(
        "    \n\n\r\taAstl'.,!#12é×́\u0085  　\x1c日😀"
    )
    texts = ["".join(rng.choice(chars, n % 30)) for n in range(3_000)]
    texts.append("".join(rng.choice(list("etaoinshr"), 300_000)))
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoding(vocabulary).encode_ordinary, texts)
    )


def test_pretokenization_matches_tiktoken_across_code_points(vocabulary):
    # An apostrophe starts a new pre-token after a letter or number, but extends a run of punctuation or symbols.
    codes = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(f"{chr(code)}'s" for code in codes[start : start + 256])
        for start in range(0, len(codes), 256)
    ]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    reference = build_reference_encoding(vocabulary)
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids != reference.encode_ordinary(text)
    ] == []


def test_document_encoding_matches_tiktoken_and_round_trips(spark, corpora, vocabulary):
    reference = build_reference_encoding(vocabulary)

    def build_expected_row(doc_id, text):
        token_ids = np.array(reference.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(token_ids),
            sha256(token_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    def assert_round_trip(session, folder):
        expected = [
            build_expected_row(doc_id, text or "")
            for doc_id, text, _ in table_rows(folder, "documents")
        ]
        assert collect_rows(
            queries.byte_bpe_round_trip(session, folder)
        ) == collect_rows(expected)

    for_each_folder(spark, corpora, assert_round_trip)
