"""Confidence intervals for rates and proportions.

The exact Poisson interval needs chi-square (gamma) quantiles, which Spark SQL does not provide.  They are
computed by a vectorised pandas UDF that only ever sees already-aggregated rows (one per reporting group),
so it is never on a hot path.  The Wilson interval is a closed-form column expression.
"""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arthrolink.functions.derive import wilson_bounds

__all__ = ["gamma_quantile", "gamma_quantile_col", "poisson_pct_bounds", "wilson_bounds"]

_EPS = 1e-15


def _log_front(a: float, x: float) -> float:
    """Logarithm of x^a e^-x / Gamma(a); for large a without the difference of huge numbers."""
    if a < 1e4:
        return -x + a * math.log(x) - math.lgamma(a)
    u = (x - a) / a
    return a * (math.log1p(u) - u) + 0.5 * math.log(a / (2 * math.pi)) - 1 / (12 * a)


def _lower_regularised_gamma(a: float, x: float) -> float:
    """P(a, x), the regularised lower incomplete gamma function (series / continued fraction), until it settles."""
    if x <= 0.0:
        return 0.0
    front = math.exp(_log_front(a, x))
    if x < a + 1.0:
        term = acc = 1.0 / a
        k = a
        while term > acc * _EPS:
            k += 1.0
            term *= x / k
            acc += term
        return min(1.0, acc * front)
    # Lentz's continued fraction for Q(a, x).
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    h = d = 1.0 / b
    i, delta = 0, 0.0
    while abs(delta - 1.0) > _EPS:
        i += 1
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) >= tiny else tiny)
        c = b + an / c
        c = c if abs(c) >= tiny else tiny
        delta = d * c
        h *= delta
    return max(0.0, 1.0 - front * h)


def gamma_quantile(p: float, shape: float) -> float:
    """Quantile of the unit-scale gamma distribution; 0 for shape 0 (the degenerate case).

    Newton steps from the Wilson-Hilferty approximation, kept inside a bracket that shrinks with every step.
    """
    if shape is None or p is None or math.isnan(shape) or math.isnan(p):
        return float("nan")
    if shape <= 0.0:
        return 0.0
    z = NormalDist().inv_cdf(p)
    x = max(shape * (1 - 1 / (9 * shape) + z / (3 * math.sqrt(shape))) ** 3, 1e-3 * shape)
    low, high = 0.0, math.inf
    while True:
        miss = _lower_regularised_gamma(shape, x) - p
        low, high = (x, high) if miss < 0 else (low, x)
        following = x - miss * x / max(math.exp(_log_front(shape, x)), 1e-300)
        if not low < following < high:
            following = (low + high) / 2 if high < math.inf else 2 * x
        if abs(following - x) <= 1e-12 * x or high - low <= 1e-12 * x:
            return following
        x = following


# Python workers may not have this package installed (e.g. a job submitted without --py-files), so the UDF
# ships the quantile code of this module with each task instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.DoubleType())
def gamma_quantile_col(p: pd.Series, shape: pd.Series) -> pd.Series:
    """Vectorised :func:`gamma_quantile` for a pair of columns."""
    return pd.Series([gamma_quantile(float(a), float(b)) for a, b in zip(p, shape)], dtype="float64")


def poisson_pct_bounds(x: Column, n: Column, level: float = 0.95) -> tuple[Column, Column]:
    """Exact Poisson interval of ``100*x/n`` in percent.

    lower = 100*chi2(alpha/2; 2x)/(2n), upper = 100*chi2(1-alpha/2; 2x+2)/(2n); the chi-square quantile
    over two equals the unit gamma quantile of half the degrees of freedom.
    """
    alpha = 1.0 - level
    xd = x.cast("double")
    lower = F.when(x == 0, F.lit(0.0)).otherwise(100.0 * gamma_quantile_col(F.lit(alpha / 2), xd) / n)
    upper = 100.0 * gamma_quantile_col(F.lit(1 - alpha / 2), xd + 1.0) / n
    return lower, upper
