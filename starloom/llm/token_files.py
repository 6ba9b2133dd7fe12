"""Store token ids as grammar-compressed shards with random access to individual documents.

A folder contains two Parquet tables. ``shards`` has one row per shard, in ascending ``doc_id`` order: the ids and
token counts of its documents, and the arrays of a :class:`~starloom.llm.grammar.Grammar` as little-endian binary
columns. ``terminals`` and ``lengths`` use four bytes per entry; the others use ``symbol_bytes``. ``index`` stores
each shard's ``start`` offset in the global token stream. It is written last, so its presence marks a complete write.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from starloom.llm import ragged
from starloom.llm.corpus import LARGE_ROW_WRITE_OPTIONS, select_texts
from starloom.llm.grammar import Grammar, compress
from starloom.llm.word_encoder import broadcast_encoder, get_worker_encoder
from starloom.operators.ranking import add_exclusive_running_total

SHARD_TOKENS = 1 << 20
CHUNK_BYTES = 10 << 20

_SHARD_SCHEMA = (
    "doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, symbol_bytes int, "
    "terminals binary, left binary, right binary, lengths binary, sequence binary"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    by_word: bool = True,
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and write the shards to a new folder.

    A shard holds whole documents, up to about ``shard_tokens`` tokens; a longer document gets its own shard.
    Repeated words are encoded only once. Disable ``by_word`` for tokenizers that add a prefix space or whose tokens
    can cross word boundaries. Special-token strings are treated as ordinary text.

    A null or empty text is encoded as just ``end_id``. Null document ids sort first, and rows with duplicate ids are
    all written, in an order determined by their text. Empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file, by_word)
    # Include the text hash to reduce partition skew when many rows share an id.
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_docs.mapInArrow(
        partial(_build_shards, encoder, end_id, shard_tokens), _SHARD_SCHEMA
    )
    shards.withColumn("shard", monotonically_increasing_id()).write.options(
        **LARGE_ROW_WRITE_OPTIONS
    ).parquet(f"{folder}/shards")
    sizes = _read_shards(spark, folder).select("shard", "n_tokens")
    add_exclusive_running_total(sizes, [], ["shard"], "n_tokens", "start").drop(
        "n_tokens"
    ).write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``start``, ``n_tokens`` and ``ids`` (packed as little-endian unsigned 32-bit integers).

    If ``doc_ids`` is given, only those documents are returned, and only the grammar rules they overlap are expanded.
    """
    shards = _read_shards(spark, folder)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        shards = shards.filter(
            arrays_overlap("doc_ids", lit(sorted(requested_ids)).cast("array<bigint>"))
        )
    index = spark.read.schema("shard bigint, start bigint").parquet(f"{folder}/index")
    return shards.join(index, "shard").mapInArrow(
        partial(_expand_shards, requested_ids), _DOCUMENT_SCHEMA
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"shard bigint, {_SHARD_SCHEMA}").parquet(
        f"{folder}/shards"
    )


def _array_dtypes(symbol_bytes: int) -> dict[str, str]:
    symbol_dtype = f"<u{symbol_bytes}"
    return {
        "terminals": "<u4",
        "left": symbol_dtype,
        "right": symbol_dtype,
        "lengths": "<u4",
        "sequence": symbol_dtype,
    }


def _build_shards(
    encoder: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[part]
        for batch in batches
        for part in ragged.chunk_slices(batch["text"], CHUNK_BYTES)
    ):
        encoded = get_worker_encoder(encoder).encode(chunk["text"])
        for part in ragged.chunk_slices(encoded, 4 * shard_tokens):
            ids, offsets = ragged.to_flat(encoded[part], "<u4")
            yield _build_shard_row(
                chunk["doc_id"][part],
                np.diff(offsets) + 1,
                compress(np.insert(ids, offsets[1:], end_id)),
            )


def _build_shard_row(
    doc_ids: pa.Array, doc_tokens: np.ndarray, grammar: Grammar
) -> pa.RecordBatch:
    symbol_bytes = 2 if len(grammar.terminals) + len(grammar.lengths) < 2**16 else 4
    row = {
        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
        "doc_tokens": pa.array([doc_tokens]),
        "n_tokens": pa.array([doc_tokens.sum()]),
        "symbol_bytes": pa.array([symbol_bytes], pa.int32()),
    }
    for name, dtype in _array_dtypes(symbol_bytes).items():
        row[name] = pa.array([getattr(grammar, name).astype(dtype).tobytes()])
    return pa.record_batch(row)


def _expand_shards(
    wanted: frozenset[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        dtypes = _array_dtypes(shard["symbol_bytes"])
        grammar = Grammar(
            **{
                name: np.frombuffer(shard[name], dtype)
                for name, dtype in dtypes.items()
            }
        )
        doc_ids, offsets = shard["doc_ids"], ragged.lengths_to_offsets(
            shard["doc_tokens"]
        )
        if wanted is None:
            doc_ranges = [(0, len(doc_ids))]
        else:
            doc_ranges = [
                (i, i + 1) for i, doc_id in enumerate(doc_ids) if doc_id in wanted
            ]
        for start, stop in doc_ranges:
            bounds = offsets[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[start:stop], pa.int64()),
                    "start": shard["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": ragged.from_flat(
                        grammar.extract(bounds[0], bounds[-1]), bounds - bounds[0]
                    ).cast(pa.binary()),
                }
            )
