from __future__ import annotations

from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import grammar, queries, token_files, word_encoder
from starloom.llm.corpus import read_table
from tests.llm.support import EDGE_CASE_TEXTS, table_rows
from tests.support import for_each_folder, collect_rows


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 2**32 - 1]), max_size=5),
            st.integers(0, 40),
        )
    ),
    st.data(),
)
def test_grammar_compression_round_trips_any_slice(phrases, data):
    ids = [value for phrase, repeats in phrases for value in phrase * repeats] + [2]
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    assert (
        grammar.compress(np.array(ids, np.uint32)).extract(start, stop).tolist()
        == ids[start:stop]
    )


def test_repeats_compress_to_nested_rules_with_a_large_vocabulary():
    ids = np.concatenate(
        [
            np.arange(70_000),
            np.tile(np.random.default_rng(0).integers(0, 900, 500), 200),
        ]
    )
    compressed = grammar.compress(ids.astype(np.uint32))
    assert len(compressed.sequence) < 73_000 and compressed.lengths.max() > 50
    assert (compressed.extract(0, len(ids)) == ids).all()


@pytest.mark.parametrize(
    "passage", [np.arange(400), np.random.default_rng(0).integers(0, 50, 400)]
)
def test_short_repeated_passage_in_a_large_shard_is_fully_compressed(passage):
    fillers = np.split(np.arange(1_000, 201_000), grammar.MIN_PAIR_COUNT)
    ids = np.concatenate([chunk for filler in fillers for chunk in (passage, filler)])
    compressed = grammar.compress(ids.astype(np.uint32))
    assert (
        max(Counter(pairwise(compressed.sequence.tolist())).values())
        < grammar.MIN_PAIR_COUNT
    )
    assert (compressed.extract(0, len(ids)) == ids).all()


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("by_word", [True, False])
def test_word_encoder_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(word_encoder, "MEMORY_BYTES", 150_000)
    encoder = word_encoder.WordEncoder(
        Path(queries.resolve_tokenizer_path(name)).read_text(encoding="utf-8"), by_word
    )
    rng, alphabet = np.random.default_rng(1), list("   \n\taAJsSte'.,!#<=1é×É̸̌  Σ日")
    random_batches = [
        ["".join(rng.choice(alphabet, n % 40)) for n in range(500)] for _ in range(4)
    ]
    for texts in [EDGE_CASE_TEXTS[1:], [""], *random_batches]:
        encoded = encoder.encode(pa.array(texts)).to_pylist()
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in encoded
        ] == reference_token_ids(name, texts)


def test_token_files_store_all_documents_in_id_order(spark, corpora):
    def check(session, folder):
        docs = table_rows(folder, "documents")
        encoded = [
            np.array([*ids, 2], "<u4")
            for ids in reference_token_ids(
                queries.WORD_TOKENIZER, [doc[1] for doc in docs]
            )
        ]
        stored = sorted(
            queries.stored_token_ids(session, folder).collect(),
            key=lambda row: row.start,
        )
        expected = collect_rows(
            (doc[0], len(ids), crc32(ids)) for doc, ids in zip(docs, encoded)
        )
        assert (
            collect_rows((row.doc_id, row.n_tokens, row.ids_crc32) for row in stored)
            == expected
        )
        assert [row.start for row in stored] == [
            0,
            *accumulate(row.n_tokens for row in stored),
        ][:-1]
        ids = [row.doc_id for row in stored]
        assert ids == sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))

    for_each_folder(spark, corpora, check)


def test_reads_documents_by_id_across_small_shards(
    spark, sample_dir, tmp_path, spread_out
):
    folder = str(tmp_path / "tokens")
    texts = dict(doc[:2] for doc in table_rows(sample_dir, "documents"))
    tokenizer = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    token_files.write_token_files(
        read_table(spark, sample_dir, "documents"),
        folder,
        tokenizer,
        2,
        shard_tokens=20_000,
    )
    encoded = [
        [*ids, 2]
        for ids in reference_token_ids(
            queries.WORD_TOKENIZER, [texts[n] for n in sorted(texts)]
        )
    ]
    rows = token_files.read_token_files(spark, folder, [0, 57, 58, 199, 404]).collect()
    assert {
        row.doc_id: (row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    } == {n: (sum(map(len, encoded[:n])), encoded[n]) for n in (0, 57, 58, 199)}
    shards = spark.read.parquet(f"{folder}/shards").collect()
    assert len(shards) > 8 and sum(
        len(shard.sequence) for shard in shards
    ) / 2 < 0.9 * sum(map(len, encoded))
