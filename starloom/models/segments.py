"""RFM-style customer segmentation by rental recency, frequency and volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from starloom.operators.ranking import number_rows
from starloom.reports.customers import dated_rentals
from starloom.scratch import materialize
from starloom.sources.tables import parquet_tables

MEASURES = ["recency_days", "active_days", "rentals"]


def segment_customers(
    rentals: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's three measures and ``segment``, assigned by k-means on their standardized logarithms.

    Training uses the distinct points, weighted by customer count, as there are far fewer of them than customers.
    """
    rental_days = dated_rentals(rentals)
    (latest_day,) = rental_days.agg(F.max(unix_date("day"))).first()
    customers = materialize(
        rental_days.groupBy("customer_id").agg(
            (lit(latest_day).cast("int") - F.max(unix_date("day"))).alias(
                "recency_days"
            ),
            count_distinct("day").alias("active_days"),
            count("*").alias("rentals"),
        )
    )
    points = materialize(customers.groupBy(MEASURES).count())
    if points.count() <= num_segments:
        point_segments = number_rows(points.drop("count"), MEASURES, "segment", start=0)
        return customers.join(point_segments, MEASURES).select(
            *customers.columns, col("segment").cast("int")
        )

    features = _standardize_features(customers)
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        weightCol="count",
        predictionCol="segment",
    )
    model = kmeans.fit(points.withColumn("features", features))
    return model.transform(customers.withColumn("features", features)).drop("features")


def _standardize_features(customers: DataFrame) -> Column:
    logs = [log1p(measure) for measure in MEASURES]
    stats = customers.agg(
        *(struct(avg(log), stddev_pop(log), F.min(log) < F.max(log)) for log in logs)
    ).first()
    z_scores = [
        (log - mean) / std if has_variance else lit(0.0)
        for log, (mean, std, has_variance) in zip(logs, stats)
    ]
    return array_to_vector(array(z_scores))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster all customers with rentals into five segments. Recency is measured from the latest rental date."""
    return segment_customers(parquet_tables(spark, source_dir)["rentals"])
