"""Corpus table helpers and column expressions shared by all text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from starloom.llm import ragged, worker_memory

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Writer options for megabyte-sized rows. By default, Parquet checks the page size only every 100 rows.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, sanitized non-null ``text`` and any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text"), *extra_cols
    )


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Assignment is deterministic, and null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int,
) -> Column:
    """Apply ``func`` to whole texts in chunks of about ``chunk_bytes``. It must return one value per text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in ragged.chunk_slices(texts, chunk_bytes):
                yield func(texts[chunk_slice])
        worker_memory.release_unused_memory()

    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call across expressions.
    return arrow_udf(run, result_type).asNondeterministic()(text)
