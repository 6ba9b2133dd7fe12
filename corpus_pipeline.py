"""Pipeline that cleans, mixes and tokenizes raw documents into training data.

    spark-submit corpus_pipeline.py SOURCE OUTPUT

Each stage takes a session, the previous stage's output, and the source table directory. All stages except the
last preserve the input columns. Every stage's output is materialized as Parquet in the shared directory, so
losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import byte_bpe, mixing, secret_scan, simhash, toxicity, worker_memory
from starloom.llm.corpus import read_table
from starloom.llm.queries import (
    SOURCE_WEIGHTS,
    load_byte_vocabulary,
    train_toxicity_model,
)
from starloom.scratch import materialize, release
from starloom.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    worker_memory.limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    worker_memory.limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, without dropping any documents."""
    worker_memory.limit_arrow_batch_size(spark)
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match each source's target share of words."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with byte-level BPE, returning ``doc_id``, ``n_tokens`` and ``token_ids``."""
    worker_memory.limit_arrow_batch_size(spark)
    return byte_bpe.encode_documents(docs, load_byte_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean, mix and tokenize a corpus.")
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.source).write.parquet(
        arguments.output
    )
