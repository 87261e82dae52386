"""Distribution functions for the test statistics, vectorised with NumPy.

Spark SQL has no incomplete beta or Student-t quantile, so these run inside
Arrow-batched pandas UDFs on the per-group tables (one row per experiment
and metric, or per calibration split), never on user rows.

* ``betainc``: regularized incomplete beta I_x(a, b), continued fraction.
* ``t_two_sided_p``: P(|T_df| >= |t|) = I_{df/(df+t^2)}(df/2, 1/2).
* ``t_quantile``: inverse of the Student-t distribution function.
* ``t_test_power``: P(|T'| > c) for the non-central t of a two-sample test,
  as a Poisson mixture of incomplete betas (the non-central F with one
  numerator degree of freedom).
* ``required_n1``: real control-arm size at which that power is reached.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TINY = 1e-300
_lgamma = np.vectorize(math.lgamma, otypes=[float])
_erfc = np.vectorize(math.erfc, otypes=[float])


def _stirling_rest(x: np.ndarray) -> np.ndarray:
    """What Stirling's formula leaves out of ln Gamma(x), for x >= 10 (DLMF 5.11.1)."""
    return 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)


def log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """ln B(a, b); the large terms cancel on paper, not in floating point."""
    small, large = np.minimum(a, b), np.maximum(a, b)
    big = np.maximum(large, 10.0)
    asymptotic = (_lgamma(small) + _stirling_rest(big) - _stirling_rest(big + small)
                  - (big - 0.5) * np.log1p(small / big) - small * np.log(big + small) + small)
    return np.where(large >= 10, asymptotic, _lgamma(small) + _lgamma(large) - _lgamma(small + large))


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of DLMF 8.17.22.

    Successive convergents are ratios of two sequences that share a recurrence; only
    the ratios of neighbours are kept, and steps end once none changes the value.
    """
    upper, lower, value = np.ones_like(x), np.zeros_like(x), np.ones_like(x)
    for m in range(int(100 + 10 * math.sqrt(max(a.max(), b.max())))):
        before = value
        coefficients = [-(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))]
        if m:
            coefficients.insert(0, m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)))
        for d in coefficients:
            upper, lower = 1 + d / upper, 1 / (1 + d * lower)
            value = value * upper * lower
        if (np.abs(value - before) <= 1e-15 * np.abs(value)).all():
            break
    return 1 / value


def betainc(a, b, x) -> np.ndarray:
    """Regularized incomplete beta I_x(a, b) for arrays (NaN where undefined)."""
    a, b, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float), np.asarray(x, float))
    valid = np.isfinite(a + b + x) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out = np.where(valid, x, np.nan)  # right at 0 and 1
    inner = valid & (x > 0) & (x < 1)
    if inner.any():
        p, q, y = a[inner], b[inner], x[inner]
        front = np.exp(p * np.log(y) + q * np.log1p(-y) - log_beta(p, q))
        mirrored = y > (p + 1) / (p + q + 2)  # the fraction converges fast below the mean
        p, q, y = np.where(mirrored, q, p), np.where(mirrored, p, q), np.where(mirrored, 1 - y, y)
        part = front * _beta_fraction(p, q, y) / p
        out[inner] = np.clip(np.where(mirrored, 1 - part, part), 0, 1)
    return out


def t_two_sided_p(t, df) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t, df = np.asarray(t, float), np.asarray(df, float)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        x = df / (df + t * t)
    return betainc(df / 2.0, 0.5, x)


def t_cdf(t, df) -> np.ndarray:
    t, df = np.asarray(t, float), np.asarray(df, float)
    tail = 0.5 * t_two_sided_p(t, df)
    return np.where(t >= 0, 1.0 - tail, tail)


def t_pdf(t, df) -> np.ndarray:
    t, df = np.asarray(t, float), np.asarray(df, float)
    log_norm = _lgamma((df + 1.0) / 2.0) - _lgamma(df / 2.0) - 0.5 * np.log(df * math.pi)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        return np.exp(log_norm - (df + 1.0) / 2.0 * np.log1p(t * t / df))


def t_quantile(p, df, iterations: int = 60) -> np.ndarray:
    """q with P(T_df <= q) = p: Newton steps from a Cornish-Fisher start,
    kept inside a bisection bracket."""
    p, df = np.broadcast_arrays(np.asarray(p, float), np.asarray(df, float))
    p, df = p.astype(float), df.astype(float)
    ok = np.isfinite(p) & np.isfinite(df) & (df > 0) & (p > 0) & (p < 1)
    out = np.full(p.shape, np.nan)
    if not ok.any():
        return out
    pu, du = np.where(p[ok] >= 0.5, p[ok], 1.0 - p[ok]), df[ok]
    nd = NormalDist()
    z = np.array([nd.inv_cdf(v) for v in pu])
    q = z + (z ** 3 + z) / (4 * du) + (5 * z ** 5 + 16 * z ** 3 + 3 * z) / (96 * du * du)
    lo, hi = np.zeros(pu.shape), np.full(pu.shape, np.inf)
    for _ in range(iterations):
        f = t_cdf(q, du) - pu
        lo = np.where(f < 0, np.maximum(lo, q), lo)
        hi = np.where(f > 0, np.minimum(hi, q), hi)
        step = f / np.maximum(t_pdf(q, du), _TINY)
        nxt = q - step
        bad = ~np.isfinite(nxt) | (nxt <= lo) | (nxt >= hi)
        mid = np.where(np.isfinite(hi), 0.5 * (lo + hi), np.maximum(2.0 * q, 1.0))
        nxt = np.where(bad, mid, nxt)
        done = (np.abs(nxt - q) <= 1e-13 * np.maximum(1.0, np.abs(q))) | (np.abs(f) <= 2e-16)
        q = np.where(f == 0, q, nxt)
        if done.all():
            break
    out[ok] = np.where(p[ok] >= 0.5, q, -q)
    return out


def t_test_power(n1, ratio, effect, alpha) -> np.ndarray:
    """Power of the two-sided two-sample t-test with n1 and ratio*n1 users."""
    n1, ratio, effect, alpha = (np.asarray(v, float) for v in (n1, ratio, effect, alpha))
    df = n1 * (1.0 + ratio) - 2.0
    nc2 = effect * effect * n1 * ratio / (1.0 + ratio)
    c = t_quantile(1.0 - alpha / 2.0, df)
    x = c * c / (c * c + df)
    half, b = nc2 / 2.0, df / 2.0
    terms = int(np.nanmax(half + 10.0 * np.sqrt(half) + 20.0)) if half.size else 20
    # I_x(a + 1, b) = I_x(a, b) - x^a (1 - x)^b / (a B(a, b)), so one incomplete beta serves all terms.
    part = betainc(0.5, b, x)
    with np.errstate(divide="ignore", invalid="ignore"):
        step = np.exp(0.5 * np.log(x) + b * np.log1p(-x) - log_beta(np.full(b.shape, 0.5), b)) / 0.5
    cdf, log_poisson = np.zeros(df.shape), -half
    for j in range(terms):
        cdf = cdf + np.exp(log_poisson) * np.maximum(part, 0)
        part, step = part - step, step * x * (0.5 + b + j) / (1.5 + j)
        log_poisson = log_poisson + np.log(np.maximum(half, _TINY)) - math.log(j + 1)
    return 1.0 - cdf


def required_n1(effect, ratio, alpha, power, iterations: int = 100) -> np.ndarray:
    """Real control size n1 at which ``t_test_power`` reaches ``power``.

    The bracket starts from the normal approximation
    (1 + 1/r) (z_{1-alpha/2} + z_power)^2 / d^2.
    """
    effect, ratio, alpha, power = np.broadcast_arrays(*(np.asarray(v, float) for v in (effect, ratio, alpha, power)))
    out = np.full(effect.shape, np.nan)
    ok = np.isfinite(effect) & (effect != 0) & np.isfinite(ratio) & (ratio > 0) & (alpha > 0) & (alpha < 1) & (power > 0) & (power < 1)
    if not ok.any():
        return out
    d, r, a, pw = np.abs(effect[ok]), ratio[ok], alpha[ok], power[ok]
    nd = NormalDist()
    z = np.array([nd.inv_cdf(1 - ai / 2) + nd.inv_cdf(pi) for ai, pi in zip(a, pw)])
    guess = (1.0 + 1.0 / r) * z * z / (d * d)
    floor = 2.0 / (1.0 + r) + 1e-9
    lo = np.maximum(floor, guess / 2.0)
    hi = np.maximum(guess * 2.0, floor * 2.0)
    for _ in range(200):
        under = t_test_power(hi, r, d, a) < pw
        if not under.any():
            break
        hi = np.where(under, hi * 2.0, hi)
    for _ in range(200):
        over = (t_test_power(lo, r, d, a) >= pw) & (lo > floor)
        if not over.any():
            break
        lo = np.where(over, np.maximum(floor, lo / 2.0), lo)
    f_lo, f_hi = t_test_power(lo, r, d, a) - pw, t_test_power(hi, r, d, a) - pw
    for _ in range(iterations):
        # Illinois-style regula falsi on the bracket [lo, hi].
        mid = hi - f_hi * (hi - lo) / np.where(f_hi - f_lo == 0, np.inf, f_hi - f_lo)
        mid = np.where(np.isfinite(mid) & (mid > lo) & (mid < hi), mid, 0.5 * (lo + hi))
        f_mid = t_test_power(mid, r, d, a) - pw
        below = f_mid < 0
        lo, f_lo = np.where(below, mid, lo), np.where(below, f_mid, f_lo * np.where(below, 1.0, 0.5))
        hi, f_hi = np.where(below, hi, mid), np.where(below, f_hi * 0.5, f_mid)
        if np.all((hi - lo <= 1e-10 * hi) | (f_mid == 0)):
            break
    out[ok] = 0.5 * (lo + hi)
    return out


def detectable_effect(n1, ratio, alpha, power, iterations: int = 60) -> np.ndarray:
    """Effect size above 0 at which ``t_test_power`` reaches ``power`` with n1 control users."""
    n1, ratio, alpha, power = np.broadcast_arrays(*(np.asarray(v, float) for v in (n1, ratio, alpha, power)))
    out = np.full(n1.shape, np.nan)
    ok = np.isfinite(n1) & (ratio > 0) & (n1 * (1 + ratio) > 2) & (alpha > 0) & (alpha < power) & (power < 1)
    if not ok.any():
        return out
    n, r, a, pw = n1[ok], ratio[ok], alpha[ok], power[ok]
    lo, hi = np.zeros(n.shape), 3 * np.sqrt((1 + 1 / r) / n)
    while (short := t_test_power(n, r, hi, a) < pw).any():
        lo, hi = np.where(short, hi, lo), np.where(short, 1.5 * hi, hi)
    for _ in range(iterations):
        mid = (lo + hi) / 2
        short = t_test_power(n, r, mid, a) < pw
        lo, hi = np.where(short, mid, lo), np.where(short, hi, mid)
        if np.all(hi - lo <= 1e-12 * hi):
            break
    out[ok] = hi
    return out


def erfc(x) -> np.ndarray:
    x = np.asarray(x, float)
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(x) | np.isinf(x)
    out[ok] = _erfc(x[ok]) if ok.any() else out[ok]
    return out


def _series(values: np.ndarray) -> pd.Series:
    return pd.Series(values, dtype="float64")


@F.pandas_udf(DoubleType())
def t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _series(t_two_sided_p(t.to_numpy(float, na_value=np.nan), df.to_numpy(float, na_value=np.nan)))


@F.pandas_udf(DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _series(t_quantile(p.to_numpy(float, na_value=np.nan), df.to_numpy(float, na_value=np.nan)))


@F.pandas_udf(DoubleType())
def required_n1_udf(effect: pd.Series, ratio: pd.Series, alpha: pd.Series, power: pd.Series) -> pd.Series:
    arrays = [s.to_numpy(float, na_value=np.nan) for s in (effect, ratio, alpha, power)]
    return _series(required_n1(*arrays))


@F.pandas_udf(DoubleType())
def detectable_effect_udf(n1: pd.Series, ratio: pd.Series, alpha: pd.Series, power: pd.Series) -> pd.Series:
    return _series(detectable_effect(*[s.to_numpy(float, na_value=np.nan) for s in (n1, ratio, alpha, power)]))


@F.pandas_udf(DoubleType())
def erfc_udf(x: pd.Series) -> pd.Series:
    return _series(erfc(x.to_numpy(float, na_value=np.nan)))
