"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through these counts. They are conditionally independent given
the restaurant's auxiliary Gamma variable and the dish's parent probability: c customers occupy t tables with
probability proportional to S(c, t) * rate ** t, where S denotes the generalized Stirling numbers for the discount.
All dishes can therefore be resampled in parallel. See Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney".
"""

from __future__ import annotations

import numpy as np

from starloom.llm import ragged

# Larger customer counts use the saddle-point approximation, which is very accurate at that size.
MAX_EXACT_CUSTOMERS = 512
CHOICES_PER_BATCH = 1 << 19


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of tables for each dish: at least one if it has customers, and at most one per customer."""
    tables = np.minimum(customers, 1)
    rates = np.maximum(rates, 1e-200)
    if (
        exact_idx := np.flatnonzero(
            (customers > 1) & (customers <= MAX_EXACT_CUSTOMERS)
        )
    ).size:
        stirling = log_stirling(int(customers[exact_idx].max()), discount)
        for part in ragged.bounded_slices(customers[exact_idx], CHOICES_PER_BATCH):
            tables[exact_idx[part]] = _sample_exact(
                customers[exact_idx[part]], rates[exact_idx[part]], stirling, rng
            )
    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    tables[approx_idx] = _sample_approximate(
        customers[approx_idx], rates[approx_idx], discount, rng
    )
    return tables


def sample_auxiliary_variable(
    tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable from its table count. Multiply by the parent probability for a rate."""
    return discount * rng.gamma(strength / discount + tables)


def log_stirling(customers: int, discount: float) -> np.ndarray:
    """Return a lookup table of log S(c, t) for c up to ``customers``."""
    log_s = np.full((customers + 1, customers + 1), -np.inf)
    log_s[1, 1] = 0.0
    for c in range(1, customers):
        previous = log_s[c, 1 : c + 1]
        log_s[c + 1, 1 : c + 1] = previous + np.log(c - discount * np.arange(1, c + 1))
        log_s[c + 1, 2 : c + 2] = np.logaddexp(log_s[c + 1, 2 : c + 2], previous)
    return log_s


def _sample_exact(
    customers: np.ndarray,
    rates: np.ndarray,
    stirling: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    offsets = ragged.lengths_to_offsets(customers)
    table_counts = ragged.concat_ranges(1, customers)
    log_weights = stirling[
        customers.repeat(customers), table_counts
    ] + table_counts * np.log(rates).repeat(customers)
    cum_weights = np.append(
        0,
        np.cumsum(
            np.exp(
                log_weights
                - np.maximum.reduceat(log_weights, offsets[:-1]).repeat(customers)
            )
        ),
    )
    samples = cum_weights[offsets[:-1]] + rng.random(len(customers)) * np.diff(
        cum_weights[offsets]
    )
    return np.clip(np.searchsorted(cum_weights, samples) - offsets[:-1], 1, customers)


def _sample_approximate(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample approximate table counts, exponentially tilting table sizes so their expected sum is ``customers``."""
    log_odds = np.zeros(len(customers))
    for _ in range(30):
        log_tilt = -np.logaddexp(0, -log_odds)
        log_complement = -np.logaddexp(0, log_odds)
        residual = (
            np.log(rates / customers) + log_tilt + (discount - 1) * log_complement
        )
        log_odds -= residual / (
            np.exp(log_complement) + (1 - discount) * np.exp(log_tilt)
        )
    mean = -rates / discount * np.expm1(discount * log_complement)
    variance = mean - customers * np.exp(log_complement) / (
        np.exp(log_complement) + (1 - discount) * np.exp(log_tilt)
    )
    # The first table always exists, and its contribution is larger when there are fewer other tables.
    samples = rng.normal(mean + np.exp(log_tilt), np.sqrt(np.maximum(variance, 0)))
    return np.clip(np.rint(samples), 1, customers).astype(np.int64)
