"""Detection of likely duplicate customer accounts, considering every extracted version of each account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from starloom.functions.text import normalize_text, full_name
from starloom.graph.components import components
from starloom.graph.model import Graph
from starloom.operators.joins import Lookup, enrich
from starloom.operators.similarity import similar_pairs
from starloom.sources.tables import parquet_tables

# Two accounts are linked if they match on every column in any one of these groups.
LINK_RULES = (("email",), ("first_name", "last_name", "address_id"))


def group_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Return each ``customer_id`` with the minimum ID and size of its connected component of linked accounts.

    Strings are compared ignoring surrounding spaces and ASCII case; null or empty strings never match.
    """
    normalized = {
        name: nullif(normalize_text(name), lit(""))
        for name in ("first_name", "last_name", "email")
    }
    accounts = customers.withColumns(normalized)
    email_edges, name_address_edges = (
        _link_accounts(accounts, list(rule)) for rule in LINK_RULES
    )
    graph = Graph.single(
        customers.select("customer_id").distinct(),
        email_edges.union(name_address_edges),
    )
    return components(graph).select(
        col("node_id").alias("customer_id"), "group_id", "group_size"
    )


def _link_accounts(accounts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Link each account to the minimum ID with the same key, giving the same components as linking all pairs."""
    account_keys = accounts.select("customer_id", *key_cols).dropna()
    bounds = account_keys.groupBy(key_cols).agg(
        F.min("customer_id").alias("first"), F.max("customer_id").alias("last")
    )
    shared_keys = bounds.filter(col("first") < col("last")).drop("last")
    return enrich(account_keys, Lookup(shared_keys, key_cols)).select(
        "first", "customer_id"
    )


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by a shared email, or by a shared name and address."""
    return group_duplicate_accounts(parquet_tables(spark, source_dir)["renters"])


def similar_customer_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find same-address account pairs with names within edit distance 2, ignoring surrounding spaces and case."""
    customers = parquet_tables(spark, source_dir)["renters"]
    with_name = customers.withColumn(
        "name", full_name(normalize_text("first_name"), normalize_text("last_name"))
    )
    return similar_pairs(
        with_name, block="address_id", identity="customer_id", text="name"
    )
