"""Test that models beat simple baselines on held-out rentals, avoid data leakage and handle edge cases."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from math import isfinite
from random import Random

import numpy as np
import pytest
from starloom.models.forecast import forecast_stores, rental_demand_forecast
from starloom.models.lapse import customer_lapse_scores
from starloom.models.segments import MEASURES, customer_segments
from tests.support import create_df, collect_rows, sql_rows, write_tables

CUTOFF = date(2024, 10, 1)
INVENTORY_RENTALS_SQL = (
    "FROM rentals JOIN inventory USING (inventory_id) WHERE rental_date IS NOT NULL"
)
DATED_RENTALS_SQL = (
    "FROM rentals WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL"
)


def films_by_customer(source_dir: str, comparison_op: str) -> dict[int, set[int]]:
    predicate = f"customer_id IS NOT NULL AND film_id IS NOT NULL AND rental_date {comparison_op} '{CUTOFF}'"
    rows = sql_rows(
        source_dir,
        f"SELECT customer_id, list(film_id) {INVENTORY_RENTALS_SQL} AND {predicate} GROUP BY 1",
    )
    return {customer_id: set(film_ids) for customer_id, film_ids in rows}


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def random_history(spark, history_sizes: list[int], num_films: int):
    rng = Random(5)
    history = [
        (
            customer_id,
            rng.choice([customer_id % 60] * 4 + [0, None]),
            film_id,
            rng.randint(1, 3),
        )
        for customer_id, size in enumerate(history_sizes)
        for film_id in {int(num_films * rng.random() ** 2) for _ in range(size)}
    ]
    return create_df(
        spark,
        "customer_id bigint, store_id bigint, film_id bigint, rentals bigint",
        history,
    )


def test_forecast_is_unbiased_with_short_history_and_includes_old_rentals(spark):
    def get_expected_demand(day: date) -> int:
        return 300 if day.weekday() > 4 else 100

    recent_rows = [
        (1, day, get_expected_demand(day))
        for day in (CUTOFF - timedelta(days_ago) for days_ago in range(1, 31))
    ]
    old_rows = [
        (store_id, date(2022, 3, 1), rentals)
        for store_id, rentals in [(2, 20), (3, 80)]
    ]
    daily_df = create_df(
        spark, "store_id int, sk_date date, rentals int", recent_rows + old_rows
    )
    forecast = forecast_stores(daily_df, CUTOFF).toPandas()
    by_day, by_store = (
        forecast.groupby(group_col).forecast.sum()
        for group_col in ("sk_date", "store_id")
    )
    assert list(by_day) == pytest.approx(list(map(get_expected_demand, by_day.index)))
    assert by_store[3] / by_store[2] == pytest.approx(4)


def test_forecast_covers_four_weeks_for_all_stores_seen_before_cutoff(
    spark, source_dir
):
    counts = Counter(
        sql_rows(
            source_dir,
            f"SELECT store_id, rental_date::DATE {INVENTORY_RENTALS_SQL} AND store_id IS NOT NULL",
        )
    )
    store_ids = {store_id for store_id, day in counts if day < CUTOFF}
    days = [CUTOFF + timedelta(n) for n in range(28)]
    forecast = rental_demand_forecast(spark, source_dir).collect()
    assert collect_rows(row[:3] for row in forecast) == collect_rows(
        (s, day, counts[s, day]) for s in store_ids for day in days
    )
    assert all(isfinite(row.forecast) and row.forecast >= 0 for row in forecast)


def test_forecast_beats_mean_baseline_by_day_and_store(spark, larger_sample_dir):
    lookback_filter = (
        f"store_id IS NOT NULL AND DATE '{CUTOFF}' - rental_date::DATE BETWEEN 1 AND 56"
    )
    ((daily_mean,),) = sql_rows(
        larger_sample_dir,
        f"SELECT count(*) / 56 {INVENTORY_RENTALS_SQL} AND {lookback_filter}",
    )
    forecast = rental_demand_forecast(spark, larger_sample_dir).toPandas()
    for group_col in ("sk_date", "store_id"):
        totals = forecast.groupby(group_col)[["actual", "forecast"]].sum()
        baseline = 28 * daily_mean / len(totals)
        assert (totals.actual - totals.forecast).abs().sum() < 0.9 * (
            totals.actual - baseline
        ).abs().sum()


def test_segments_cover_all_customers(spark, source_dir):
    expected_features = sql_rows(
        source_dir,
        f"""SELECT customer_id, max(max(rental_date::DATE)) OVER () - max(rental_date::DATE),
            count(DISTINCT rental_date::DATE), count(*) {DATED_RENTALS_SQL} GROUP BY 1""",
    )
    assignments = customer_segments(spark, source_dir).collect()
    assert collect_rows(row[:4] for row in assignments) == collect_rows(
        expected_features
    )
    assert {row.segment for row in assignments} <= set(range(5))
    assert len({row[1:] for row in assignments}) == len(
        {row[1:4] for row in assignments}
    )


@pytest.mark.parametrize("folder", ["sample_dir", "larger_sample_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, folder):
    assignments = customer_segments(spark, request.getfixturevalue(folder)).toPandas()
    log_features = np.log1p(assignments[MEASURES].to_numpy())
    segments = assignments.segment.to_numpy()
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == segments
    ).mean() >= 0.97
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.3 * (
        scaled_features**2
    ).sum()


def test_lapse_scores_cover_all_customers_seen_before_cutoff(spark, source_dir):
    expected = sql_rows(
        source_dir,
        f"""SELECT customer_id, DATE '{CUTOFF}' - max(rental_date::DATE) FILTER (rental_date < '{CUTOFF}') AS recency,
            NOT bool_or(rental_date::DATE BETWEEN '{CUTOFF}' AND '2024-12-31')
            {DATED_RENTALS_SQL} GROUP BY 1 HAVING recency IS NOT NULL""",
    )
    scores = customer_lapse_scores(spark, source_dir).collect()
    assert collect_rows(row[:3] for row in scores) == collect_rows(expected)
    assert all(0 <= row.probability <= 1 for row in scores)


def test_lapse_scores_beat_recency_and_constant_baselines(spark, larger_sample_dir):
    scores = customer_lapse_scores(spark, larger_sample_dir).toPandas()
    labels = scores.lapsed.to_numpy()
    probabilities = scores.probability.to_numpy()
    assert area_under_curve(probabilities, labels) > area_under_curve(
        scores.recency_days.to_numpy(), labels
    )
    assert ((probabilities - labels) ** 2).mean() < 0.8 * labels.var()


@pytest.mark.parametrize("model", [rental_demand_forecast, customer_lapse_scores])
def test_held_out_rentals_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, model
):
    train_only_dir = write_tables(
        tmp_path,
        rentals=sql_rows(
            sample_dir, f"SELECT * FROM rentals WHERE rental_date < '{CUTOFF}'"
        ),
        inventory=sql_rows(sample_dir, "SELECT * FROM inventory"),
    )
    full_predictions = sorted(
        model(spark, sample_dir).drop("actual", "lapsed").collect()
    )
    train_only_predictions = sorted(
        model(spark, train_only_dir).drop("actual", "lapsed").collect()
    )
    assert [row[:-1] for row in full_predictions] == [
        row[:-1] for row in train_only_predictions
    ]
    assert [row[-1] for row in full_predictions] == pytest.approx(
        [row[-1] for row in train_only_predictions]
    )


@pytest.mark.parametrize("model", [customer_segments, customer_lapse_scores])
def test_identical_customers_get_identical_predictions(spark, tmp_path, model):
    rental_date = datetime(2024, 1, 1)
    input_dir = write_tables(
        tmp_path, rentals=[(n, rental_date, 1, 1, n, rental_date) for n in range(7)]
    )
    assert list(collect_rows(model(spark, input_dir).drop("customer_id")).values()) == [
        7
    ]
