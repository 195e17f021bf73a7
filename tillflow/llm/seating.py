"""Vectorised Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process.

Only the table count of each dish is stored, since predictions depend on no other part of the seating arrangement.
With ``c`` customers, ``t`` tables have probability proportional to ``S(c, t) * weight ** t``, where the generalised
Stirling number ``S`` sums over all arrangements. The weight is the dish's probability under the parent distribution
times the restaurant's auxiliary Gamma variable. Given those, dishes are conditionally independent and can be
resampled in parallel.
"""

import math
from functools import lru_cache

import numpy as np

# Stirling numbers are tabulated up to this customer count; larger counts use a saddle-point approximation.
MAX_TABULATED_CUSTOMERS = 256
BISECTION_STEPS = 60
# Candidate strength values for each Gibbs sweep, log-spaced to match their log-uniform prior.
STRENGTH_GRID = np.geomspace(0.1, 1e5, 49)


def log_stirling_numbers(discount: float, customers: int) -> np.ndarray:
    """Compute ``log S(c, t)`` for ``c`` and ``t`` from 0 to ``customers``."""
    log_stirling = np.full((customers + 1, customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for n in range(customers):
        tables = np.arange(1, n + 1)
        existing_table_term = log_stirling[n, tables] + np.log(n - discount * tables)
        log_stirling[n + 1, tables] = np.logaddexp(
            log_stirling[n, tables - 1], existing_table_term
        )
        log_stirling[n + 1, n + 1] = 0
    return log_stirling


@lru_cache(maxsize=4)
def _log_stirling_numbers(discount: float) -> np.ndarray:
    """Return the log Stirling numbers with one row per table count."""
    return np.ascontiguousarray(
        log_stirling_numbers(discount, MAX_TABULATED_CUSTOMERS).T
    )


def _sample_extra_tables_approx(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first from a binomial matching the saddle-point mean and variance."""
    extra_customers = customers - 1.0
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    for _ in range(BISECTION_STEPS):
        log_gap = (low + high) / 2
        below_root = np.log(weights * -np.expm1(log_gap)) + (
            discount - 1
        ) * log_gap > np.log(extra_customers)
        low = np.where(below_root, log_gap, low)
        high = np.where(below_root, high, log_gap)
    mean = weights / discount * -np.expm1(discount * low)
    variance_deficit = extra_customers / (1 + (1 - discount) * np.expm1(-low))
    trials = np.ceil(mean / (variance_deficit / mean).clip(1e-6, 1))
    return np.minimum(
        rng.binomial(trials.astype(np.int64), mean / trials), customers - 1
    )


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count for each dish. Zero customers always give 0 tables, and one customer gives 1."""
    tables = np.minimum(customers, 1)
    weights = np.maximum(weights, 1e-100, dtype=np.float64)
    pending = np.flatnonzero(customers > 1)
    max_customers = 2
    while max_customers <= MAX_TABULATED_CUSTOMERS:
        in_batch = customers[pending] <= max_customers
        dish_idx = pending.compress(in_batch)
        pending = pending.compress(~in_batch)
        logits = _log_stirling_numbers(discount)[1 : max_customers + 1].take(
            customers[dish_idx], axis=1
        )
        logits += np.outer(np.arange(float(max_customers)), np.log(weights[dish_idx]))
        logits -= logits.max(axis=0)
        cumulative = np.exp(logits, out=logits)
        # Adding whole rows is much faster than `cumsum` over many short columns.
        for row in range(1, max_customers):
            cumulative[row] += cumulative[row - 1]
        tables[dish_idx] = 1 + (
            cumulative < rng.random(len(dish_idx)) * cumulative[-1]
        ).sum(axis=0)
        max_customers *= 2
    tables[pending] = 1 + _sample_extra_tables_approx(
        customers[pending], weights[pending], discount, rng
    )
    return tables


def strength_log_likelihoods(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute the log-likelihood of each ``STRENGTH_GRID`` value, up to a constant, from per-restaurant totals."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def sum_log_rising_factorials(bases: np.ndarray, totals: np.ndarray) -> np.ndarray:
        values, counts = np.unique(totals[totals > 1], return_counts=True)
        return (
            log_gamma(bases[:, None] + values) - log_gamma(bases + 1)[:, None]
        ) @ counts

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, tables
    ) - sum_log_rising_factorials(STRENGTH_GRID, customers)
