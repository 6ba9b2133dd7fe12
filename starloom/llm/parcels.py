"""Pack many small numeric entries into a few message rows to reduce shuffle overhead.

A bigram model shuffles as many entries as the corpus has words. With one row per entry, the per-row overhead would
far exceed the few bytes of payload. Instead, a task packs all its entries for one address into a single row, with
one binary value per column, and Spark groups those rows by address. Spark's own ALS uses the same technique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from starloom.llm import ragged
from starloom.llm.corpus import LARGE_ROW_WRITE_OPTIONS
from starloom.operators.aggregates import union_all
from starloom.scratch import materialize

MESSAGE_SCHEMA = "kind string, address bigint, sender bigint, columns array<binary>, figures array<double>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MessageType:
    """A kind of packed message and the NumPy dtypes of its columns."""

    kind: str
    types: tuple[str, ...]

    def send(
        self, sender: int, addresses: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Pack the entries into one message per address, preserving their order."""
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
            kind="stable",
        )
        offsets = ragged.run_offsets(addresses[order])
        return self._rows(
            sender,
            addresses[order[offsets[:-1]]],
            offsets,
            [column[order] for column in columns],
            None,
        )

    def keep(
        self, address: int, *columns: np.ndarray, figures: list[float] | None = None
    ) -> pa.Table:
        """Pack one self-addressed message. Columns may differ in length; :func:`sum_metrics` sums the ``figures``."""
        return self._rows(address, np.array([address]), None, columns, figures)

    def read(self, inbox: pa.Table) -> list[np.ndarray]:
        """Unpack the columns of all messages of this kind, concatenated in sender order."""
        payloads = inbox["columns"].take(self._places(inbox)).combine_chunks()
        return [
            ragged.to_flat(pc.list_element(payloads, i), dtype)[0]
            for i, dtype in enumerate(self.types)
        ]

    def senders(self, inbox: pa.Table) -> np.ndarray:
        """Return the sender of each entry that :meth:`read` returns."""
        indices = self._places(inbox)
        byte_lengths = pc.binary_length(
            pc.list_element(inbox["columns"], 0)
        ).to_numpy()[indices]
        return (
            inbox["sender"]
            .to_numpy()[indices]
            .repeat(byte_lengths // np.dtype(self.types[0]).itemsize)
        )

    def among(self, messages: DataFrame) -> DataFrame:
        return messages.filter(col("kind") == self.kind)

    def _places(self, inbox: pa.Table) -> np.ndarray:
        indices = np.flatnonzero(pc.equal(inbox["kind"], self.kind).to_numpy())
        return indices[np.argsort(inbox["sender"].to_numpy()[indices], kind="stable")]

    def _rows(
        self,
        sender: int,
        addresses: np.ndarray,
        offsets: np.ndarray | None,
        columns: Iterable[np.ndarray],
        figures: list[float] | None,
    ) -> pa.Table:
        num_rows = len(addresses)
        num_cols = len(self.types)
        binaries = [
            ragged.from_flat(
                column.astype(dtype),
                np.array([0, len(column)]) if offsets is None else offsets,
            )
            for column, dtype in zip(columns, self.types, strict=True)
        ]
        row_major = pa.concat_arrays(binaries).take(
            np.arange(num_rows * num_cols).reshape(num_cols, num_rows).T.ravel()
        )
        return pa.table(
            {
                "kind": pa.repeat(self.kind, num_rows),
                "address": addresses.astype(np.int64),
                "sender": np.full(num_rows, sender),
                "columns": pa.ListArray.from_arrays(
                    num_cols * np.arange(num_rows + 1), row_major.cast(pa.binary())
                ),
                "figures": pa.repeat(
                    pa.scalar(figures, pa.list_(pa.float64())), num_rows
                ),
            }
        )


def dispatch_messages(
    handler: Callable[[int, pa.Table], Iterable[pa.Table]], *messages: DataFrame
) -> DataFrame:
    """Group the messages by address, apply ``handler`` to each group and materialize its output."""

    def handle_group(key: tuple[pa.Scalar, ...], inbox: pa.Table) -> pa.Table:
        return pa.concat_tables(handler(key[0].as_py(), inbox))

    return materialize_rows(
        union_all(messages)
        .groupBy("address")
        .applyInArrow(handle_group, MESSAGE_SCHEMA)
    )


def materialize_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and clean up its shuffle files, since only the stored table is read afterwards."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, LARGE_ROW_WRITE_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sum_metrics(messages: DataFrame, num_metrics: int) -> list[float]:
    """Sum each of the first ``num_metrics`` elements of ``figures`` across all messages."""
    return [
        total or 0.0
        for total in messages.agg(
            *(F.sum(get("figures", i)) for i in range(num_metrics))
        ).first()
    ]
