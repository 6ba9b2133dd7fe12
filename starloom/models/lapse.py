"""Lapse (churn) prediction: the probability that a customer rents nothing in the next quarter.

A logistic regression is trained on the quarter before the cutoff, using features as of the start of that quarter
and its known outcomes as labels. The model then scores the features as of the cutoff.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    datediff,
    exists,
    lit,
    log1p,
    size,
    transform,
)

from starloom.models import DEFAULT_CUTOFF
from starloom.reports.customers import dated_rentals
from starloom.scratch import materialize
from starloom.sources.tables import parquet_tables

log = logging.getLogger(__name__)

QUARTER_DAYS = 92


def predict_lapse(rentals: DataFrame, cutoff: date) -> DataFrame:
    """Return ``recency_days``, ``lapsed`` and lapse ``probability`` for each customer who rented before ``cutoff``.

    If the training quarter has fewer than two label classes, fall back to a score that grows with ``recency_days``.
    """
    activity = materialize(
        dated_rentals(rentals)
        .groupBy("customer_id")
        .agg(collect_set("day").alias("days"))
    )
    current = _build_labeled_features(activity, cutoff)
    previous = _build_labeled_features(activity, cutoff - timedelta(days=QUARTER_DAYS))
    training = materialize(
        previous.select("features", col("lapsed").cast("double").alias("label"))
    )

    if training.select("label").distinct().count() < 2:
        log.warning(
            "the quarter before %s shows only one outcome, so scores follow recency alone",
            cutoff,
        )
        scored = current.withColumn(
            "prediction", col("recency_days") / (col("recency_days") + QUARTER_DAYS)
        )
    else:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3
        )
        scored = regression.fit(training).transform(current)
    return scored.select(
        "customer_id", "recency_days", "lapsed", col("prediction").alias("probability")
    )


def _build_labeled_features(activity: DataFrame, cutoff: date) -> DataFrame:
    """Build each customer's ``features`` as of the cutoff and the ``lapsed`` label for the following quarter."""
    quarter_end = cutoff + timedelta(days=QUARTER_DAYS - 1)
    prior_days = F.filter("days", lambda day: day < cutoff)
    labeled = activity.select(
        "customer_id",
        transform(prior_days, lambda day: datediff(lit(cutoff), day)).alias("days_ago"),
        (~exists("days", lambda day: day.between(cutoff, quarter_end))).alias("lapsed"),
    )
    eligible = labeled.filter(size("days_ago") > 0)
    return eligible.withColumns(
        {
            "recency_days": array_min("days_ago"),
            "features": _build_feature_vector(col("days_ago")),
        }
    )


def _build_feature_vector(days_ago: Column) -> Column:
    """Build a customer's feature vector from the ages, in days, of their rental dates."""

    def active_days_within(days: int) -> Column:
        return size(F.filter(days_ago, lambda age: age <= days))

    recency = array_min(days_ago)
    tenure = array_max(days_ago)
    active_days = size(days_ago)
    # Expected number of visits since the last rental, at the customer's historical visit rate.
    missed_visits = recency * active_days / (tenure - recency + QUARTER_DAYS)
    counts = (
        recency,
        tenure,
        active_days,
        active_days_within(QUARTER_DAYS),
        active_days_within(2 * QUARTER_DAYS),
        missed_visits,
    )
    return array_to_vector(array(recency / QUARTER_DAYS, *map(log1p, counts)))


def customer_lapse_scores(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each customer's predicted lapse probability and actual outcome for the 92 days from ``cutoff``."""
    return predict_lapse(parquet_tables(spark, source_dir)["rentals"], cutoff)
