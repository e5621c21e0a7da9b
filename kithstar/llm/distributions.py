"""Exact quantiles of discrete distributions, as column expressions."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERMS_PER_CHUNK = 4096
# At or above this value, two terms of Stirling's series give a factorial to double precision.
_STIRLING_THRESHOLD = 256


def poisson_quantile(q: Column, mean: Column) -> Column:
    """Return the smallest k with P(X <= k) > q, for a Poisson variable X with positive mean.

    Only terms around the mode are summed, so the cost is O(sqrt(mean)).
    """
    lower_bound = F.floor(mean - _poisson_tail_width(mean))
    skip_lower_tail = lower_bound >= _STIRLING_THRESHOLD
    k = lower_bound.cast("double")
    stirling = F.log(2 * math.pi * k) / 2 + 1 / (12 * k) - 1 / (360 * k**3)
    lower_log_pmf = k * F.log1p((mean - k) / k) - (mean - k) - stirling
    min_k = F.when(skip_lower_tail, lower_bound).otherwise(0)
    first_log_pmf = F.when(skip_lower_tail, lower_log_pmf).otherwise(-mean)
    return _discrete_quantile(
        q, min_k, first_log_pmf, lambda k: mean / (k + 1), poisson_upper_bound(mean)
    )


def poisson_upper_bound(mean: Column) -> Column:
    """Return an upper bound on the result of `poisson_quantile`."""
    return F.ceil(mean + _poisson_tail_width(mean))


def binomial_quantile(q: Column, trials: Column, success_prob: float) -> Column:
    """Return the smallest k with P(X <= k) > q, for a binomial variable X and q < 1/2."""
    odds = success_prob / (1 - success_prob)
    median_bound = F.least(F.ceil(trials * success_prob), trials)
    first_log_pmf = trials * math.log1p(-success_prob)
    min_k = F.lit(0).cast("long")
    return _discrete_quantile(
        q, min_k, first_log_pmf, lambda k: (trials - k) / (k + 1) * odds, median_bound
    )


def _poisson_tail_width(mean: Column) -> Column:
    """Return the distance from the mean beyond which the tail mass is below double precision."""
    return 9 * F.sqrt(mean) + 12


def _discrete_quantile(
    q: Column,
    min_k: Column,
    first_log_pmf: Column,
    pmf_ratio: Callable[[Column], Column],
    max_k: Column,
) -> Column:
    """Return the smallest k >= `min_k` whose cumulative probability exceeds q, capped at `max_k`.

    Terms are tracked in log space because the first ones underflow when the mean is large.
    """

    def make_state(log_term: Column, total: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), total.alias("total"), count.alias("count")
        )

    def add_term(acc: Column, k: Column) -> Column:
        total = acc["total"] + F.exp(acc["log_term"])
        count = acc["count"] + (total <= q).cast("long")
        return make_state(acc["log_term"] + F.log(pmf_ratio(k)), total, count)

    def add_chunk(acc: Column, start: Column) -> Column:
        k_values = F.sequence(start, F.least(start + _TERMS_PER_CHUNK - 1, max_k))
        return F.aggregate(k_values, acc, add_term)

    chunk_starts = F.sequence(min_k, max_k, F.lit(_TERMS_PER_CHUNK))
    final_state = F.aggregate(
        chunk_starts, make_state(first_log_pmf, F.lit(0.0), min_k), add_chunk
    )
    return F.least(final_state["count"], max_k)
