"""Readers and writers for Parquet directories, the catalog, databases, delimited files and the table store."""
