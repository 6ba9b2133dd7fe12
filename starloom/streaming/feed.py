"""Exactly-once ingestion of a file stream into a table store.

State is kept in the stored tables rather than in Spark's state store. No watermark is needed, late data is never
dropped, and the state can be queried and repaired like any other table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom import scratch
from starloom.schema import TableSpec
from starloom.sources import files
from starloom.sources.store import TableStore, Transaction


@dataclass(frozen=True)
class Feed:
    """A source folder that receives complete Parquet files, and the trigger settings for reading it.

    Without ``every`` the job processes the available files and stops; with an interval such as ``"5 minutes"`` it
    keeps running. ``max_files`` limits the number of files per micro-batch.
    """

    folder: str
    every: str | None = None
    max_files: int | None = None


def start_stream(
    feed: Feed,
    spec: TableSpec,
    store: TableStore,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> StreamingQuery:
    """Start the stream called ``name``, which passes each micro-batch to ``process_batch`` in its own transaction.

    The batch ID is committed atomically with the data. If the job fails before Spark checkpoints the batch,
    Spark replays it and the replay is skipped.
    """
    mark = f"increment:{name}"
    checkpoint_path = _get_checkpoint_path(store, name)
    if store.mark(mark) is not None and not files.exists(store.spark, checkpoint_path):
        raise RuntimeError(
            f"{checkpoint_path} is missing, so it is unknown which files {name} has applied"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(store.spark), store.transaction() as transaction:
            if batch_id > transaction.mark(mark, -1):
                process_batch(transaction, batch_df)
                transaction.set_mark(mark, batch_id)

    reader = store.spark.readStream.schema(spec.ddl).option("recursiveFileLookup", True)
    # By default Spark ignores files last modified more than a week before the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if feed.max_files:
        reader = reader.option("maxFilesPerTrigger", feed.max_files)
    writer = reader.parquet(feed.folder).writeStream.foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=feed.every)
        if feed.every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def _get_checkpoint_path(store: TableStore, name: str) -> str:
    """Return the stream's checkpoint path. It is saved in the store, so resetting the store reprocesses all files."""
    mark = f"checkpoint:{name}"
    with store.transaction() as transaction:
        transaction.set_mark(
            mark, transaction.mark(mark, f"_streams/{name}-{uuid4().hex}")
        )
    return f"{store.root}/{store.mark(mark)}"
