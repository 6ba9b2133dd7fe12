"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import TableSpec

RAW_LINE = "raw_line"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to NUL, so a NUL character next to a quote would be parsed incorrectly.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Multiline CSV files are not splittable, so cap their size.
_RECORDS_PER_FILE = 500_000
# Number of partitions a task writes concurrently before falling back to a sort-based write.
_MAX_OPEN_FILES = 32
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def read_lines(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one CSV record per line using the declared schema. Empty fields are read as null.

    ``raw_line`` holds the original line for malformed records (a failed type conversion or the wrong number
    of fields) and is null otherwise. The read fails if a file's header does not match the schema.
    """
    reader = spark.read.schema(spec.with_fields(**{RAW_LINE: "string"}).ddl).options(
        **_CSV_OPTIONS
    )
    return reader.csv(
        path, mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_LINE, enforceSchema=False
    )


def write_table(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Write ``df`` as CSV to a new directory, partitioned by the spec's partition columns, without a shuffle."""
    df, conf = spec.select(df), df.sparkSession.conf
    writer = df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE, quoteAll=True, lineSep="\n"
    )
    previous_limit = conf.get(_MAX_OPEN_FILES_SETTING)
    conf.set(_MAX_OPEN_FILES_SETTING, max(int(previous_limit), _MAX_OPEN_FILES))
    try:
        writer.partitionBy(*spec.partition_by).csv(path)
    finally:
        conf.set(_MAX_OPEN_FILES_SETTING, previous_limit)


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table written by :func:`write_table`, preserving string values exactly.

    The format cannot distinguish an empty string from null, so empty fields are read as empty strings in
    non-nullable string columns and as null elsewhere.
    """
    reader = spark.read.schema(spec.ddl).options(**_CSV_OPTIONS)
    df = reader.csv(path, multiLine=True, lineSep="\n", mode="FAILFAST")
    required_string_cols = [
        field.name
        for field in spec.fields
        if field.type == "string" and not field.nullable
    ]
    return spec.select(df).fillna("", subset=required_string_cols)
