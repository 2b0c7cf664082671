"""Tail probabilities of the distributions that tests refer to."""

from __future__ import annotations

import math


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution for integer degrees of freedom."""
    if df <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    half = x / 2.0
    if df % 2 == 0:
        term = 1.0
        total = 1.0
        for i in range(1, df // 2):
            term *= half / i
            total += term
        return math.exp(-half) * total
    total = math.erfc(math.sqrt(half))
    # odd df: add sum_{i=1}^{(df-1)/2} half^(i-1/2) e^-half / Gamma(i+1/2)
    for i in range(1, (df - 1) // 2 + 1):
        total += math.exp((i - 0.5) * math.log(half) - half - math.lgamma(i + 0.5))
    return total


def normal_two_sided(z: float) -> float:
    """Chance that a standard normal value is at least as far from 0 as ``z``."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def student_two_sided(t: float, df: int) -> float:
    """Chance that a value of Student's t distribution is at least as far from 0 as ``t``.

    This is the regularised incomplete beta function at df / (df + t^2), computed from
    its continued fraction on the side where that converges fast.
    """
    x = df / (df + t * t)
    a, b = df / 2.0, 0.5
    if x >= 1.0:
        return 1.0
    if x <= 0.0:
        return 0.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction of the incomplete beta function, evaluated from the front."""
    tiny = 1e-300
    numerator, denominator = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    denominator = 1.0 / (denominator or tiny)
    value = denominator
    m = 0
    change = 0.0
    while abs(change - 1.0) > 1e-15 and m < 10_000:
        m += 1
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for step in (even, odd):
            denominator = 1.0 / ((1.0 + step * denominator) or tiny)
            numerator = (1.0 + step / numerator) or tiny
            change = numerator * denominator
            value *= change
    return value
