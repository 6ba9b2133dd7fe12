"""Top-down forecasting of daily rentals per store.

A single store's daily counts are too sparse to show a pattern, so the chain's total is forecast and then allocated
to stores. The full history is used, with time-decayed weights. Days without rentals are treated as missing, and
the level is estimated from quantiles, because a missing or duplicated extract looks like a real day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    when,
)

from starloom.functions.dates import to_calendar_date, timestamp_literal
from starloom.models import DEFAULT_CUTOFF
from starloom.plans.facts import join_inventory
from starloom.scratch import materialize
from starloom.sources.tables import parquet_tables

HORIZON_WEEKS = 4
YEAR_DAYS = 52 * 7
# Decay half-lives in days: one for the level, one for the weekday pattern and store shares.
LEVEL_HALF_LIFE = 21
PATTERN_HALF_LIFE = 140
QUANTILES = (0.25, 0.375, 0.5, 0.625, 0.75)
# Last year's seasonal factor is clamped to these bounds and damped by this weight.
SEASONALITY_WEIGHT = 0.7
SEASONALITY_BOUNDS = (0.8, 1.25)


def forecast_chain(daily: DataFrame, cutoff: date) -> list[float]:
    """Forecast chain-wide rentals for each day of the horizon as weekday baseline * level * seasonal factor."""
    days = materialize(
        daily.groupBy("sk_date", "age").agg(F.sum("rentals").alias("rentals"))
    )
    days = days.withColumn("weekday", F.weekday("sk_date"))
    weight = _decay_weight(col("age"), PATTERN_HALF_LIFE)
    baselines = days.groupBy("weekday").agg(
        (F.sum(weight * col("rentals")) / F.sum(weight)).alias("usual")
    )

    age_last_year = datediff(lit(cutoff), "sk_date") - YEAR_DAYS
    half_horizon = 7 * HORIZON_WEEKS / 2
    weight_before = when(
        age_last_year > 0, _decay_weight(age_last_year, LEVEL_HALF_LIFE)
    ).otherwise(0.0)
    weight_after = _decay_weight((age_last_year + half_horizon) ** 2, half_horizon**2)
    levels = map(
        _weighted_level,
        (_decay_weight(col("age"), LEVEL_HALF_LIFE), weight_before, weight_after),
    )
    has_last_year = least(F.sum(weight_before), F.sum(weight_after)) >= half_horizon
    with_baseline = days.join(baselines, "weekday")
    level, year_ago_before, year_ago_after, use_seasonality = with_baseline.agg(
        *levels, has_last_year
    ).first()
    seasonality = (
        sorted([*SEASONALITY_BOUNDS, year_ago_after / year_ago_before])[1]
        if use_seasonality
        else 1.0
    )

    expected = {
        weekday: mean * level * seasonality**SEASONALITY_WEIGHT
        for weekday, mean in baselines.collect()
    }
    return [
        expected.get((cutoff.weekday() + days_ahead) % 7, 0.0)
        for days_ahead in range(7 * HORIZON_WEEKS)
    ]


def _decay_weight(age: Column, half_life: float) -> Column:
    return greatest(F.pow(0.5, age / half_life), lit(1e-9))


def _weighted_level(weight: Column) -> Column:
    """Estimate the level by averaging weighted quantiles of the ratio of rentals to the weekday baseline."""
    quantiles = percentile(
        col("rentals") / col("usual"), list(QUANTILES), ceil(weight * 1e9)
    )
    return aggregate(quantiles, lit(0.0), lambda acc, x: acc + x) / len(QUANTILES)


def forecast_stores(daily: DataFrame, cutoff: date) -> DataFrame:
    """Compute a daily ``forecast`` for each store with history before the cutoff, from its daily ``rentals``."""
    history = daily.filter(col("sk_date") < cutoff)
    (gap_days,) = history.agg(datediff(lit(cutoff), F.max("sk_date"))).first()
    history = history.withColumn(
        "age", datediff(lit(cutoff), "sk_date") - (gap_days or 0)
    )
    weight = F.sum(col("rentals") * _decay_weight(col("age"), PATTERN_HALF_LIFE))
    (total_weight,) = history.agg(weight).first()

    chain_totals = posexplode(lit(forecast_chain(history, cutoff))).alias(
        "days_ahead", "total"
    )
    return (
        history.groupBy("store_id")
        .agg(weight.alias("weight"))
        .select("*", chain_totals)
        .select(
            "store_id",
            date_add(lit(cutoff), "days_ahead").alias("sk_date"),
            (col("total") * col("weight") / lit(total_weight)).alias("forecast"),
        )
    )


def rental_demand_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Backtest the forecast: return actual and forecast rentals per store for the 28 days from ``cutoff``."""
    tables = parquet_tables(spark, source_dir)
    rentals = tables["rentals"].filter(
        col("rental_date") < timestamp_literal(cutoff + timedelta(weeks=HORIZON_WEEKS))
    )
    rental_dates = rentals.select(
        "inventory_id", to_calendar_date("rental_date").alias("sk_date")
    )
    by_store_day = join_inventory(
        rental_dates, tables["inventory"], "store_id"
    ).groupBy("store_id", "sk_date")
    daily = materialize(by_store_day.agg(count("*").alias("rentals")))

    actuals = daily.filter(col("sk_date") >= cutoff).withColumnRenamed(
        "rentals", "actual"
    )
    backtest = forecast_stores(daily, cutoff).join(
        actuals, ["store_id", "sk_date"], "left"
    )
    return backtest.select("store_id", "sk_date", "actual", "forecast").fillna(
        {"actual": 0}
    )
