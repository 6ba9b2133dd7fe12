"""Queries that run each corpus operator on a full table with production settings, given a session and a directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starloom import scratch
from starloom.llm import (
    byte_bpe,
    licenses,
    mixing,
    perplexity,
    secret_scan,
    simhash,
    token_files,
    toxicity,
)
from starloom.llm.corpus import in_fold, read_table
from starloom.llm.embedding_dedup import find_near_duplicate_vectors
from starloom.llm.neighbours import find_nearest_neighbours

SOURCE_WEIGHTS = (1, 2, 3)
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mixture with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, source_dir, "documents")
    mixture = mixing.compute_mixture(
        mixing.measure_documents(docs),
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixture.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def stored_token_ids(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    docs = read_table(spark, source_dir, "documents")
    output_dir = scratch.new_folder(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    stored_tokens = token_files.read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    return find_nearest_neighbours(
        read_table(spark, source_dir, "embeddings"), col("vec_id") % 20 == 0, k=20
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the secrets found in each document: a count per generic kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    return secret_scan.find_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    return byte_bpe.round_trip(
        read_table(spark, source_dir, "documents"), load_byte_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        (length("ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of the first document in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        read_table(spark, source_dir, "documents")
    )
    return clusters.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out for evaluation."""
    docs = read_table(spark, source_dir, "documents")
    scores = toxicity.score_documents(
        docs, train_toxicity_model(spark, docs, source_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _has_held_out_label().alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on 80% of the corpus."""
    scores = perplexity.score_documents(
        read_table(spark, source_dir, "documents"), ~in_fold(1, 5)
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scores.select("doc_id", (~col("training")).alias("held_out"), *metric_cols)


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the known licences found in each document, comma-separated, and whether it contains only licence text."""
    report = licenses.license_report(read_table(spark, source_dir, "documents"))
    license_count = size("licenses").cast("bigint").alias("n_licenses")
    return report.select(
        "doc_id",
        license_count,
        array_join("licenses", ",").alias("licenses"),
        "is_license",
    )


def embedding_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's same-label matches with cosine similarity >= 0.93, and the first vector in its cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, source_dir, "embeddings"), threshold=0.93, within="label"
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model for ``docs`` on the labels in ``source_dir``, excluding the held-out 25%."""
    return toxicity.train(
        docs, read_table(spark, source_dir, "labels").filter(~_has_held_out_label())
    )


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.from_file(
        resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def _has_held_out_label() -> Column:
    return in_fold(2, 4)
