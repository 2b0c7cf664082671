"""Profiled maximum-likelihood deviance of a linear mixed model, with exact derivatives.

The model is ``y = X b + Z u + e`` with ``u_i ~ N(0, sigma^2 D)`` per subject and
``e ~ N(0, sigma^2 I)``. ``Z_i`` is ``[1, s]`` with a 0/1 column ``s``; a model with one
random intercept has zeros in D for the second effect. For a given D the fixed effects
and sigma are profiled out (Bates, Maechler, Bolker and Walker, J. Stat. Softw. 67(1), 2015):

    K_i = (I + D A_i)^-1 D,   S = C - sum_i B_i' K_i B_i
    b = Sxx^-1 Sxy,   r2 = Syy - Sxy' b,
    deviance = sum_i log det(I + D A_i) + n (1 + log(2 pi r2 / n))

with ``U = [X y]``, ``C = U'U``, ``A_i = Z_i' Z_i`` and ``B_i = Z_i' U_i``. Both sums run over
subjects, and so do those of their derivatives with respect to D; ``subject_terms`` gives
what one subject adds. Everything else works on matrices of the size of the model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# The entries of D: variance of the intercept, covariance, variance of the slope.
DIRECTIONS = np.array([[[1.0, 0.0], [0.0, 0.0]], [[0.0, 1.0], [1.0, 0.0]], [[0.0, 0.0], [0.0, 1.0]]])
# Takes the effects of intercept and slope to those on rows with s = 0 and on rows with s = 1.
BY_CONDITION = np.array([[1.0, 0.0], [1.0, 1.0]])
PAIRS = [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)]


def subject_terms(n0: np.ndarray, n1: np.ndarray, d: np.ndarray, derivatives: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """K and log det of each subject (n0 rows with s = 0, n1 with s = 1), then their first and second derivatives.

    K applies to the sums over the rows with s = 0 and over those with s = 1. For these A_i is
    diagonal, so K and the determinant are sums of terms that do not cancel, however large D is.
    """
    a = np.zeros((len(n0), 2, 2))
    a[:, 0, 0], a[:, 1, 1] = n0, n1
    det_d = d[0, 0] * d[1, 1] - d[0, 1] * d[1, 0]
    d = BY_CONDITION @ d @ BY_CONDITION.T
    det = 1.0 + d[0, 0] * n0 + d[1, 1] * n1 + det_d * n0 * n1
    k = np.empty_like(a)
    k[:, 0, 0], k[:, 1, 1] = d[0, 0] + det_d * n1, d[1, 1] + det_d * n0
    k[:, 0, 1] = k[:, 1, 0] = d[0, 1]
    out = [(k / det[:, None, None], np.log(det))]
    if derivatives:
        q = np.empty_like(a)
        q[:, 0, 0], q[:, 1, 1], q[:, 0, 1], q[:, 1, 0] = 1.0 + d[1, 1] * n1, 1.0 + d[0, 0] * n0, -d[0, 1] * n1, -d[1, 0] * n0
        q /= det[:, None, None]
        p, qt = a @ q, np.transpose(q, (0, 2, 1))
        directions = BY_CONDITION @ DIRECTIONS @ BY_CONDITION.T
        out += [(q @ e @ qt, np.trace(p @ e, axis1=1, axis2=2)) for e in directions]
        for i, j in PAIRS:
            e, f = directions[i], directions[j]
            half = q @ e @ p @ f @ qt
            out.append((-half - np.transpose(half, (0, 2, 1)), -np.trace(p @ e @ p @ f, axis1=1, axis2=2)))
    return out


def covariance_ratio(theta: np.ndarray) -> np.ndarray:
    """D from its Cholesky factor, given as one number (intercept only) or three."""
    if len(theta) == 1:
        return np.array([[theta[0] ** 2, 0.0], [0.0, 0.0]])
    a, b, d = theta
    return np.array([[a * a, a * b], [a * b, b * b + d * d]])


def _chain(theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the entries of D with respect to the Cholesky factor."""
    if len(theta) == 1:
        return np.array([[2.0 * theta[0]], [0.0], [0.0]]), np.array([[[2.0]], [[0.0]], [[0.0]]])
    a, b, d = theta
    first = np.array([[2 * a, 0, 0], [b, a, 0], [0, 2 * b, 2 * d]], dtype=float)
    second = np.zeros((3, 3, 3))
    second[0, 0, 0] = second[2, 1, 1] = second[2, 2, 2] = 2.0
    second[1, 0, 1] = second[1, 1, 0] = 1.0
    return first, second


@dataclass
class Profile:
    """Deviance at one D with the profiled estimates; gradient and Hessian in the Cholesky factor if known."""

    theta: np.ndarray
    deviance: float
    beta: np.ndarray
    r2: float
    sxx: np.ndarray
    gradient: np.ndarray | None = None
    hessian: np.ndarray | None = None


def profile(theta: np.ndarray, c: np.ndarray, n: float, sums: np.ndarray, logdet: np.ndarray) -> Profile:
    """The profile at ``theta`` from ``c = U'U`` (y last), the sums of B'KB and those of log det.

    Where rounding leaves no positive definite ``Sxx``, the deviance is infinite, so that no
    search settles there.
    """
    s = c - sums[0]
    sxx, sxy = s[:-1, :-1], s[:-1, -1]
    if np.linalg.eigvalsh(sxx)[0] <= 0.0:
        return Profile(theta, math.inf, np.full(len(sxy), math.nan), math.nan, np.full_like(sxx, math.nan))
    beta = np.linalg.solve(sxx, sxy)
    r2 = max(float(s[-1, -1] - sxy @ beta), 1e-300)
    out = Profile(theta, float(logdet[0]) + n * (1.0 + math.log(2.0 * math.pi * r2 / n)), beta, r2, sxx)
    if len(sums) > 1:
        v = np.append(-beta, 1.0)
        sv = -sums[1:4] @ v
        first = sv @ v
        second = np.zeros((3, 3))
        for (i, j), m in zip(PAIRS, sums[4:]):
            second[i, j] = second[j, i] = -v @ m @ v - 2.0 * sv[i, :-1] @ np.linalg.solve(sxx, sv[j, :-1])
        logs = np.zeros((3, 3))
        for (i, j), value in zip(PAIRS, logdet[4:]):
            logs[i, j] = logs[j, i] = value
        by_d = logdet[1:4] + n * first / r2
        twice = logs + n * (second / r2 - np.outer(first, first) / r2**2)
        chain, curve = _chain(theta)
        out.gradient = chain.T @ by_d
        out.hessian = chain.T @ twice @ chain + np.einsum("i,ijk->jk", by_d, curve)
    return out
