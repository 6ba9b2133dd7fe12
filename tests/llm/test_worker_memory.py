from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import col, rpad

from starloom.llm import worker_memory
from starloom.llm.corpus import map_texts


def test_limits_arrow_batch_size_without_dropping_rows(spark):
    session, text_bytes = spark.newSession(), 1 << 20
    worker_memory.limit_arrow_batch_size(session)
    texts = session.range(20, numPartitions=1).select(
        rpad(col("id").cast("string"), text_bytes, "x").alias("text")
    )
    batch_rows = map_texts(
        col("text"),
        lambda batch: pa.array([len(batch)] * len(batch)),
        "bigint",
        1 << 30,
    )
    sizes = [size for (size,) in texts.select(batch_rows).collect()]
    assert (
        len(sizes) == 20
        and max(sizes) * text_bytes <= worker_memory.BATCH_BYTES + text_bytes
    )


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(worker_memory.BATCH_SETTING, "1234")
    worker_memory.limit_arrow_batch_size(session)
    assert session.conf.get(worker_memory.BATCH_SETTING) == "1234"
