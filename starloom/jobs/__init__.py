"""Batch jobs that write tables atomically. An interrupted job leaves each table either unchanged or fully written.

If ``warehouse_dir`` or another output directory is omitted, the job writes to a scratch directory,
and its result remains valid until the Spark application ends.
"""
