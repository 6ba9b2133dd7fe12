"""Low-cost rental checks using bounded-size sketches: hot keys, arrival delays and unknown inventory IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from starloom.functions.dates import period_start, seconds_between
from starloom.operators.bloom import BloomFilter
from starloom.schema import TableSpec, required
from starloom.sources.store import TableStore
from starloom.sources.tables import parquet_tables

INVENTORY_BLOOM_FILTER = TableSpec(
    "copy_filter", required(word="bigint", bits="bigint")
)
_WORD_COUNT = f"words:{INVENTORY_BLOOM_FILTER.name}"

DELAY_PERCENTILES = (50, 95, 99)
# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 5_000


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find non-null values that occur in at least ``min_fraction`` of the rows. Columns must share a type.

    A frequent-items sketch yields a bounded candidate set with no false negatives, and a second pass counts only
    those candidates. Neither pass shuffles the full table.
    """
    candidates = df.freqItems(list(columns), min_fraction / 2).first()
    masked = df.select(
        [
            when(col(name).isin(values), col(name)).alias(name)
            for name, values in zip(columns, candidates)
        ]
    )
    values = masked.unpivot([], list(columns), "column_name", "key_value").dropna()
    counts = values.groupBy("column_name", "key_value").agg(
        count("*").alias("estimated_rows")
    )
    return counts.filter(col("estimated_rows") / max(1, df.count()) >= min_fraction)


def arrival_delays(rentals: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of arrival delay, in seconds, per rental month."""
    delay = seconds_between(col("rental_date"), col("last_update")).cast("double")
    quantiles = [percentile / 100 for percentile in DELAY_PERCENTILES]
    by_month = rentals.dropna(subset="rental_date").groupBy(
        period_start("rental_date", "month").alias("month_start")
    )
    monthly_stats = by_month.agg(
        count("*").alias("rentals"),
        F.max(delay).alias("max_seconds"),
        percentile_approx(delay, quantiles, PERCENTILE_ACCURACY).alias("estimates"),
    )
    estimates = {
        f"p{percentile}_seconds": col("estimates")[i]
        for i, percentile in enumerate(DELAY_PERCENTILES)
    }
    return monthly_stats.withColumns(estimates).drop("estimates")


def write_inventory_bloom_filter(store: TableStore, inventory: DataFrame) -> None:
    """Build a Bloom filter of existing inventory IDs and write it to the store."""
    bloom = BloomFilter.of(inventory, "inventory_id")
    with store.transaction() as transaction:
        transaction.replace(INVENTORY_BLOOM_FILTER, bloom.words)
        transaction.set_mark(_WORD_COUNT, bloom.word_count)


def find_unknown_inventory(store: TableStore, rentals: DataFrame) -> DataFrame:
    """Find rented inventory IDs absent from the stored Bloom filter, with their ``rentals`` and ``first_seen``."""
    if store.mark(_WORD_COUNT) is None:
        raise ValueError(f"{store.root} holds no filter of copies")
    bloom = BloomFilter(store.read(INVENTORY_BLOOM_FILTER), store.mark(_WORD_COUNT))
    by_inventory = rentals.dropna(subset="inventory_id").groupBy("inventory_id")
    rental_stats = by_inventory.agg(
        count("*").alias("rentals"), F.min("last_update").alias("first_seen")
    )
    return bloom.surely_absent(rental_stats, "inventory_id")


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find staff, customer and inventory IDs that account for at least 1% of rentals and will cause join skew."""
    return find_hot_keys(
        parquet_tables(spark, source_dir)["rentals"],
        ["staff_id", "customer_id", "inventory_id"],
    )


def approx_arrival_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate rental arrival delays by month, to help size the lookback window of a refresh."""
    return arrival_delays(parquet_tables(spark, source_dir)["rentals"])


def approx_foreign_key_screen(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find orphan inventory IDs in rentals. About 1 in 500 orphans is missed; valid IDs are never reported."""
    tables = parquet_tables(spark, source_dir)
    store = TableStore(spark, warehouse_dir)
    write_inventory_bloom_filter(store, tables["inventory"])
    return find_unknown_inventory(store, tables["rentals"])
