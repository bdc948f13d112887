"""Tail probabilities of the F and studentized range distributions.

These run inside Arrow-batched UDFs over already aggregated rows (one row per
group or per pair of groups), never per input row.
"""

from __future__ import annotations

import math

import numpy as np

_SQRT2 = math.sqrt(2.0)
_erf = np.frompyfunc(math.erf, 1, 1)


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(np.asarray(x, dtype=float) / _SQRT2).astype(float))


def _norm_pdf(x: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def chi_square_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with a whole number of degrees of freedom."""
    half = max(x, 0.0) / 2
    if half == 0:
        return 1.0
    tail, start = (math.exp(-half), 2) if df % 2 == 0 else (math.erfc(math.sqrt(half)), 1)
    return min(1.0, tail + sum(math.exp(d / 2 * math.log(half) - half - math.lgamma(d / 2 + 1)) for d in range(start, df, 2)))


def betainc_reg(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F > f) of the F distribution with (d1, d2) degrees of freedom."""
    if f is None or not math.isfinite(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc_reg(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


# Gauss-Legendre nodes on [-1, 1], reused by every quadrature below.
_GL_X, _GL_W = np.polynomial.legendre.leggauss(96)
_GL_XS, _GL_WS = np.polynomial.legendre.leggauss(24)


def _gl(lo: float, hi: float, nodes=None) -> tuple[np.ndarray, np.ndarray]:
    x, w = nodes or (_GL_X, _GL_W)
    half = 0.5 * (hi - lo)
    return lo + half * (x + 1.0), half * w


def _range_cdf(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals <= w), vectorised over w."""
    z, wz = _gl(-8.5, 8.5)
    phi_z = _norm_pdf(z)
    cdf_z = _norm_cdf(z)
    w = np.atleast_1d(np.asarray(w, dtype=float))
    inner = np.clip(cdf_z[None, :] - _norm_cdf(z[None, :] - w[:, None]), 0.0, 1.0)
    return np.clip(k * (inner ** (k - 1) * phi_z[None, :]) @ wz, 0.0, 1.0)


def studentized_range_cdf(q: float, k: int, df: float) -> float:
    """P(Q <= q) for the studentized range of k means with df error degrees of freedom.

    Integrates the range distribution against the density of s = chi_df / sqrt(df),
    written in u = log s; the outer grid narrows as 1 / sqrt(2 df) so large df stay accurate.
    """
    if q is None or not math.isfinite(q) or k < 2 or df <= 0:
        return float("nan")
    if q <= 0:
        return 0.0
    tau = 1.0 / math.sqrt(2.0 * df)
    lo = -max(14.0 * tau, 40.0 / df)
    hi = max(14.0 * tau, 0.5 * math.log(80.0 / df + 1.0) + 14.0 * tau)
    edges = np.linspace(lo, hi, 9)
    parts = [_gl(a, b, (_GL_XS, _GL_WS)) for a, b in zip(edges[:-1], edges[1:])]
    u = np.concatenate([p[0] for p in parts])
    wu = np.concatenate([p[1] for p in parts])
    half = df / 2.0
    log_g = half * math.log(df) - math.lgamma(half) - (half - 1.0) * math.log(2.0) + df * u - df * np.exp(2.0 * u) / 2.0
    g = np.exp(log_g)
    inner = _range_cdf(q * np.exp(u), k)
    return float(min(1.0, max(0.0, np.sum(g * inner * wu))))


def studentized_range_sf(q: float, k: int, df: float) -> float:
    """Upper tail P(Q > q)."""
    c = studentized_range_cdf(q, k, df)
    return c if math.isnan(c) else max(0.0, 1.0 - c)


def studentized_range_ppf(prob: float, k: int, df: float) -> float:
    """The q with P(Q <= q) = prob, by bracketing and bisection."""
    if k < 2 or df <= 0 or not (0.0 < prob < 1.0):
        return float("nan")
    lo, hi = 0.0, 4.0
    while studentized_range_cdf(hi, k, df) < prob:
        lo, hi = hi, hi * 2.0
        if hi > 1e4:
            return float("nan")
    for _ in range(80):
        mid = 0.5 * (lo + hi)
        if studentized_range_cdf(mid, k, df) < prob:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-10 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)
