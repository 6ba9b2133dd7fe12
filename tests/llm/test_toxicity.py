from __future__ import annotations

from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, translate

from starloom.llm import deobfuscation, queries, toxicity
from starloom.llm.corpus import read_table
from tests.llm.support import table_rows, write_corpus
from tests.support import for_each_folder, create_df, collect_rows

# Synthetic obfuscated insults, mapped to their expected deobfuscated text.
OBFUSCATED_TEXTS = {
    "the 1d10t of": "the idiot of",
    "a i d i o t. The": "a idiot the",
    "S.T.U.P.I.D and": "stupid and",
    "stuuuupid!!! the": "stupid the",
    "m0r0n, $cum": "moron scum",
    "l-o-s-e-r p4th3t1c": "loser pathetic",
    "5 t u p 1 d": "stupid",
    "ｃｌｏｗｎ tr@$h": "clown trash",
    "réeux réê 2023": "réeux réê 2023",
    "": "",
}


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark, larger_sample_dir) -> toxicity.ToxicityModel:
    return queries.train_toxicity_model(
        spark, read_table(spark, larger_sample_dir, "documents"), larger_sample_dir
    )


def test_restores_obfuscated_text(model):
    restored = model.characters.restore(pa.array(list(OBFUSCATED_TEXTS))).to_pylist()
    assert [" ".join(text.split()) for text in restored] == list(
        OBFUSCATED_TEXTS.values()
    )


def test_restores_obfuscated_word_at_any_offset_in_a_long_span(model):
    # Shift synthetic obfuscated insults across the 96th character of their span.
    spaced = ["." * shift + "t h e , " * 10 + "s t u p 1 d" for shift in range(20)]
    joined = ["." * shift + "the," * 20 + "stup1d" for shift in range(20)]
    for texts in (spaced, joined):
        assert {
            text.split()[-1]
            for text in model.characters.restore(pa.array(texts)).to_pylist()
        } == {"stupid"}


def test_path_costs_do_not_overflow_on_long_spans():
    max_cost_model = deobfuscation.CharacterModel(np.full(40**4, 255, np.uint8))
    assert max_cost_model.restore(pa.array(["a b " * 3_000 + "c"])).to_pylist() == [
        "ab" * 3_000 + "c"
    ]


def test_decoder_finds_the_minimum_cost_path(model):
    def path_cost(path) -> int:
        code_points = np.array([code for code, _ in path if code] + [32])
        total, state = sum(cost for _, cost in path), 0
        for symbol in deobfuscation._to_symbols(code_points).tolist():
            total += int(model.characters.costs[state * 40 + symbol])
            state = (state * 40 + symbol) % 40**3 if symbol else 0
        return total

    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("tthee1!0$.n"), 1 + n % 7)) for n in range(120)]
    for text, restored in zip(
        texts, model.characters.restore(pa.array(texts)).to_pylist()
    ):
        candidates, costs = deobfuscation._build_lattice(
            *deobfuscation._to_code_points(pa.array([text]))
        )
        arcs = [
            [arc for arc in zip(*pair) if arc[1] >= 0]
            for pair in zip(candidates.tolist(), costs.tolist())
        ]
        paths = [
            (path_cost(path), "".join(chr(code) for code, _ in path if code))
            for path in product(*arcs)
        ]
        assert (min(paths)[0], restored) in paths


def test_classifies_held_out_documents_including_leetspeak(
    spark, larger_sample_dir, model
):
    labels = {
        doc_id: toxic
        for doc_id, toxic in table_rows(larger_sample_dir, "labels")
        if is_held_out(doc_id)
    }
    docs = read_table(spark, larger_sample_dir, "documents").filter(
        col("doc_id").isin(list(labels))
    )
    for variant, min_recall in (
        (docs, 0.9),
        (docs.withColumn("text", translate("text", "ios", "10$")), 0.8),
    ):
        retained_ids = {
            row.doc_id for row in toxicity.drop_toxic(variant, model).collect()
        }
        assert (
            np.mean([doc_id not in retained_ids for doc_id in labels if labels[doc_id]])
            >= min_recall
        )
        assert (
            np.mean([doc_id in retained_ids for doc_id in labels if not labels[doc_id]])
            >= 0.97
        )


def test_detects_toxicity_at_the_end_of_a_long_document(spark, model):
    filler = "the rest of it and that " * 4_000
    docs = create_df(
        spark,
        "doc_id bigint, text string",
        [(1, filler), (2, filler + "1d10t m0r0n l o s e r scuuum tr4sh")],
    )
    assert [row.doc_id for row in toxicity.drop_toxic(docs, model).collect()] == [1]


def test_scores_every_row_without_leaking_held_out_labels(
    spark, sample_dir, odd_corpus, empty_corpus, tmp_path
):
    flipped = [
        (doc_id, toxic ^ is_held_out(doc_id))
        for doc_id, toxic in table_rows(sample_dir, "labels")
    ]
    flipped_corpus = write_corpus(
        tmp_path, documents=table_rows(sample_dir, "documents"), labels=flipped
    )
    results = {}

    def check(session, folder):
        scores = results[folder] = queries.toxicity_scores(session, folder).collect()
        ids = [doc[0] for doc in table_rows(folder, "documents")]
        assert collect_rows(row[:2] for row in scores) == collect_rows(
            zip(ids, map(is_held_out, ids))
        )
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
            for row in scores
        )

    for_each_folder(
        spark, [sample_dir, flipped_corpus, odd_corpus, empty_corpus], check
    )
    assert collect_rows(results[flipped_corpus]) == collect_rows(results[sample_dir])


def test_fit_selects_all_predictive_terms():
    num_terms = 600
    doc_terms = [[term] for term in range(num_terms)] * 5 + [[]] * 12_000
    examples = {
        "toxic": [bool(columns) for columns in doc_terms],
        "length": np.zeros(len(doc_terms)),
        "columns": doc_terms,
        "values": [[1.0] * len(columns) for columns in doc_terms],
    }
    *weights, _, bias = toxicity._fit(pa.table(examples), num_terms)
    assert (
        toxicity._sigmoid(bias + np.array(weights)) >= toxicity.THRESHOLD
    ).sum() == num_terms
    assert toxicity._sigmoid(bias) < toxicity.THRESHOLD


def test_detects_each_insult_when_training_terms_are_collinear(spark):
    # The insults are synthetic. "garden" occurs in too few toxic texts to be flagged; "river" also occurs in clean ones.
    toxic = [f"idiot moron scum river {'garden' * (n == 0)} {n}" for n in range(8)]
    clean = [f"{['river', 'meadow'][n % 2]} {n}" for n in range(60)]
    docs = create_df(
        spark, "doc_id bigint, text string", list(enumerate(toxic + clean))
    )
    model = toxicity.train(
        docs, docs.select("doc_id", (col("doc_id") < len(toxic)).alias("toxic"))
    )
    unseen = create_df(
        spark,
        "doc_id bigint, text string",
        list(enumerate(["idiot", "moron", "scum", "garden", "river"])),
    )
    assert sorted(row.text for row in toxicity.drop_toxic(unseen, model).collect()) == [
        "garden",
        "river",
    ]


def test_rare_toxic_only_term_is_not_added_to_the_lexicon():
    doc_terms = [[0, 1, 2, 3]] * 5 + [[0, 1, 2]] * 195 + [[]] * 1_800
    examples = {
        "toxic": list(map(bool, doc_terms)),
        "columns": doc_terms,
        "values": [[1.0] * len(columns) for columns in doc_terms],
    }
    terms = pa.array(["fitted ", "frequent ", "freq", "rare "])
    lexicon = toxicity._add_toxic_only_terms(
        {"fitted ": 9.0}, -5.0, pa.table(examples), terms
    )
    assert list(lexicon) == ["fitted ", "frequent "] and lexicon["fitted "] == 9.0
