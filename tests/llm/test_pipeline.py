from __future__ import annotations

from collections import Counter

import corpus_pipeline
from starloom.llm.byte_bpe import decode_ids
from starloom.llm.corpus import read_table
from starloom.llm.queries import load_byte_vocabulary
from starloom.scratch import materialize
from tests.llm.support import make_edge_case_documents, table_rows, write_corpus
from tests.support import for_each_folder, create_df


def test_each_stage_takes_effect_and_keeps_clean_documents(
    spark, sample_dir, empty_corpus, tmp_path
):
    # The insults and the password are synthetic test data.
    original = " ".join(f"line{n}" for n in range(3_000))
    injected = {
        900: "you 1d10t m0r0n stupid l o s e r trash scum",
        901: original,
        902: original,
    }
    injected |= {
        903: original + " more",
        904: "the password=made-up-for-the-test is here",
    }
    edge_cases = [
        (doc_id and doc_id % 1000 + 1000, text, source)
        for doc_id, text, source in make_edge_case_documents()
    ]
    documents = (
        table_rows(sample_dir, "documents")
        + edge_cases
        + [(*row, "planted") for row in injected.items()]
    )
    augmented_corpus = write_corpus(
        tmp_path, documents=documents, labels=table_rows(sample_dir, "labels")
    )
    results = {}

    def run_pipeline(session, folder):
        if folder == empty_corpus:
            assert corpus_pipeline.run(session, folder).isEmpty()
            return
        source = docs = read_table(session, folder, "documents")
        for name, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == source.dtypes
            docs = materialize(stage(session, docs, folder))
            results[name] = docs.collect()

    for_each_folder(spark, [augmented_corpus, empty_corpus], run_pipeline)
    non_toxic, deduped, redacted, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in results.values()
    )
    clean_ids = [
        doc_id for doc_id, toxic in table_rows(sample_dir, "labels") if not toxic
    ]
    assert 900 not in non_toxic and sum(
        doc_id in non_toxic for doc_id in clean_ids
    ) >= 0.97 * len(clean_ids)
    assert [non_toxic[doc_id] for doc_id in (901, 902, 903, 1007, 1008, None)] == [
        1,
        1,
        1,
        2,
        2,
        1,
    ]
    assert [deduped[doc_id] for doc_id in (901, 902, 903, 1007, 1008, None)] == [
        1,
        0,
        0,
        1,
        2,
        1,
    ]
    assert redacted == deduped and encoded == mixed
    assert {row.text for row in results["secret_scan"] if row.doc_id == 904} == {
        "the [REDACTED] is here"
    }
    assert (
        set(mixed) < set(deduped)
        and max(mixed[doc_id] / deduped[doc_id] for doc_id in mixed) == 3
    )
    ids = create_df(
        spark,
        "ids array<int>",
        [(row.token_ids or None,) for row in results["byte_bpe"]],
    )
    texts = Counter(
        text.decode()
        for (text,) in ids.select(
            decode_ids(ids["ids"], load_byte_vocabulary())
        ).collect()
    )
    assert texts == Counter(row.text or "" for row in results["source_mix"])
