"""Slow, scalar reference implementation of t-test power, independent of the library's methods.

Evaluates the noncentral t distribution as a series of incomplete beta functions (Lenth, Applied
Statistics, 1989) and finds all roots by bisection.
"""

import math
from functools import cache


def power(effect_size, first_arm_size, alpha, ratio=1, sides=2):
    freedom = first_arm_size * (1 + ratio) - 2
    noncentrality = effect_size * math.sqrt(first_arm_size * ratio / (1 + ratio))
    t_critical = _critical_value(alpha / sides, freedom)
    return sum(
        _upper_tail(t_critical, freedom, sign * noncentrality)
        for sign in (1, -1)[:sides]
    )


def first_arm(effect_size, alpha, target_power, ratio=1, sides=2):
    def meets_target_power(size):
        return power(effect_size, size, alpha, ratio, sides) >= target_power

    min_size = 2 / min(ratio, 1)
    return (
        min_size
        if meets_target_power(min_size)
        else _bisect(meets_target_power, min_size, 2 * min_size)
    )


def is_nearest_size(size, effect_size, alpha, target_power):
    """Return whether ``size`` is the integer nearest the exact per-arm size for two equal arms."""
    lower_bound_holds = (
        size == 2 or power(effect_size, size - 0.5001, alpha) < target_power
    )
    return (
        lower_bound_holds and power(effect_size, size + 0.5001, alpha) >= target_power
    )


@cache
def _critical_value(level, freedom):
    if level > 0.5:
        return -_critical_value(1 - level, freedom)
    return _bisect(lambda t: _upper_tail(t, freedom, 0) <= level, 0, 1)


def _bisect(predicate, low, high):
    while not predicate(high):
        low, high = high, 2 * high
    for _ in range(44):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _upper_tail(t, freedom, noncentrality):
    if t < 0:
        return 1 - _upper_tail(-t, freedom, -noncentrality)
    x = t * t / (t * t + freedom)
    poisson_mean = noncentrality * noncentrality / 2
    cdf = math.erfc(noncentrality / math.sqrt(2)) / 2
    for k in range(
        int(2 * poisson_mean + 20 * math.sqrt(poisson_mean) + 40) if poisson_mean else 1
    ):
        weight = math.exp(
            (k / 2 * math.log(poisson_mean) if k else 0)
            - poisson_mean
            - math.lgamma(k / 2 + 1)
        )
        cdf += (
            math.copysign(1, noncentrality) ** k
            * weight
            * _incomplete_beta(x, (k + 1) / 2, freedom / 2)
            / 2
        )
    return 1 - cdf


def _incomplete_beta(x, a, b):
    """Evaluate the regularised incomplete beta function using its power series."""
    total, term, n = 1.0, 1.0, 0
    while term > 1e-17 * total:
        term *= x * (a + b + n) / (a + 1 + n)
        total, n = total + term, n + 1
    log_prefactor = (
        a * math.log(x)
        + b * math.log1p(-x)
        + _log_gamma_ratio(b, a)
        - math.lgamma(a + 1)
    )
    return math.exp(log_prefactor) * total


def _log_gamma_ratio(b, a):
    """Return log(Gamma(b + a) / Gamma(b)). Stirling's series avoids cancellation for large b."""
    if b < 1000:
        return math.lgamma(b + a) - math.lgamma(b)
    return (
        (b + a - 0.5) * math.log1p(a / b) + a * math.log(b) - a - a / (12 * b * (b + a))
    )
