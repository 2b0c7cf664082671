"""Maximum-likelihood search over variance parameters, with every evaluation on Spark.

A pass evaluates any number of candidates for any number of models in one aggregate over
the per-subject moments. Only sums of the size of a model come back, however many subjects
there are. A first pass over a wide grid picks a start for each model; Newton steps with
exact derivatives follow, several step lengths at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restwave.models.profiled import Profile, covariance_ratio, profile, subject_terms

# A search ends when another Newton step can gain no more than this, and no direction bends down.
# Where rounding keeps it from getting there, it has converged if the gain is this small a share of the deviance.
GAIN_TOL = 1e-12
CONVERGED_SHARE = 1e-10
MAX_STEPS = 60
STEP_LENGTHS = (1.0, 0.3, 0.03)
# Deviances this close, relative to their size, differ by rounding.
ROUNDING = 1e-12
# Spreads, relative to that of the residual, that searches may start from.
START_SPREADS = np.logspace(-1, 4, 13)


@dataclass
class Problem:
    """One model to fit: its columns (y last), number of variance parameters and the part left out, if any."""

    columns: list[int]
    n_theta: int
    c: np.ndarray
    n: float
    without: int | None = None


@dataclass
class Found:
    best: Profile
    steps: int
    converged: bool


def evaluate(subjects: DataFrame, width: int, problems: list[Problem], points: list[tuple[int, np.ndarray]], derivatives: bool = True) -> list[Profile]:
    """The profile of each of ``points`` (number of the problem, theta), all from one pass over ``subjects``.

    ``subjects`` has a row for each subject: its part, its rows with s = 0 and s = 1 (n0,
    n1), and the sums of each of ``width`` columns over both (r0_i, r1_i).
    """
    orders = 10 if derivatives else 1
    wanted = [(problems[k].columns, problems[k].without, covariance_ratio(theta)) for k, theta in points]
    triangles = [np.triu_indices(len(columns)) for columns, _, _ in wanted]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((orders, len(t[0]) + 1)) for t in triangles]
        for batch in batches:
            part, n0, n1 = (batch[c].to_numpy() for c in ("part", "n0", "n1"))
            zero, one = (np.array([batch[f"{r}_{i}"].to_numpy() for i in range(width)]).T for r in ("r0", "r1"))
            for total, triangle, (columns, without, d) in zip(totals, triangles, wanted):
                rows = slice(None) if without is None else part != without
                r0, r1 = zero[rows][:, columns], one[rows][:, columns]
                terms = subject_terms(n0[rows].astype(float), n1[rows].astype(float), d, derivatives)
                for order, (k, logdet) in enumerate(terms):
                    cross = (r0 * k[:, 0, 1, None]).T @ r1
                    matrix = (r0 * k[:, 0, 0, None]).T @ r0 + cross + cross.T + (r1 * k[:, 1, 1, None]).T @ r1
                    total[order] += np.append(matrix[triangle], logdet.sum())
        values = np.concatenate([t.ravel() for t in totals])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    columns = ["part", "n0", "n1", *[f"{r}_{i}" for r in ("r0", "r1") for i in range(width)]]
    summed = subjects.select(*columns).mapInArrow(added, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    values = np.zeros(sum(orders * (len(t[0]) + 1) for t in triangles))
    values[summed["at"].to_numpy()] = summed["value"].to_numpy()
    out, start = [], 0
    for (k, theta), triangle in zip(points, triangles):
        size = len(triangle[0]) + 1
        block = values[start : start + orders * size].reshape(orders, size)
        start += orders * size
        p = len(problems[k].columns)
        sums = np.zeros((orders, p, p))
        sums[:, triangle[0], triangle[1]] = sums[:, triangle[1], triangle[0]] = block[:, :-1]
        out.append(profile(theta, problems[k].c, problems[k].n, sums, block[:, -1]))
    return out


def _starts(n_theta: int) -> list[np.ndarray]:
    if n_theta == 1:
        return [np.array([a]) for a in START_SPREADS]
    return [np.array([a, 0.0, b]) for a in START_SPREADS for b in START_SPREADS]


def _newton(at: Profile) -> tuple[np.ndarray, float]:
    """The Newton step and what it can gain."""
    values, vectors = np.linalg.eigh(at.hessian)
    top = max(np.abs(values).max(), 1e-300)
    slope = vectors.T @ at.gradient
    bent = np.maximum(np.abs(values), 1e-12 * top)
    if values[0] < -1e-7 * top and 0.5 * np.sum(slope**2 / bent) <= GAIN_TOL:
        # A saddle, such as a variance of zero that should not be zero: leave it where it bends down.
        return vectors[:, 0] * 0.1 * max(1.0, np.abs(at.theta).max()), np.inf
    return -vectors @ (slope / bent), float(0.5 * np.sum(slope**2 / bent))


def _better(best: Profile, tried: list[Profile]) -> Profile:
    """The least deviance; where only rounding tells them apart, the point that Newton would leave least."""
    least = min(at.deviance for at in [best, *tried])
    equal = [at for at in [best, *tried] if at.deviance <= least + ROUNDING * abs(least)]
    return min(equal, key=lambda at: _newton(at)[1])


def search(subjects: DataFrame, width: int, problems: list[Problem], max_steps: int = MAX_STEPS) -> list[Found]:
    """The least deviance of every problem, and whether it is proven to be a minimum.

    Without rows there is nothing to find, and all values are NaN. A search stops unconverged after ``max_steps`` steps, when no step length gains
    anything, or when the deviance has no minimum because a model fits exactly.
    """
    none = [np.full(k, np.nan) for k in (1, 3)]
    found = {k: Found(Profile(none[p.n_theta > 1], np.nan, np.full(len(p.columns) - 1, np.nan), np.nan, np.full((len(p.columns) - 1,) * 2, np.nan)), 0, False) for k, p in enumerate(problems) if not p.n}
    filled = [k for k, p in enumerate(problems) if p.n]
    if not filled:
        return [found[k] for k in range(len(problems))]
    grid = [(k, theta) for k in filled for theta in _starts(problems[k].n_theta)]
    first: dict[int, Profile] = {}
    for (k, _), at in zip(grid, evaluate(subjects, width, problems, grid, derivatives=False)):
        if k not in first or at.deviance < first[k].deviance:
            first[k] = at
    now = evaluate(subjects, width, problems, [(k, first[k].theta) for k in filled])
    found |= {k: Found(at, 0, False) for k, at in zip(filled, now)}
    scale = dict.fromkeys(filled, 1.0)
    active = {k for k in filled if np.isfinite(found[k].best.deviance)}
    while active:
        points = []
        for k in sorted(active):
            step, gain = _newton(found[k].best)
            exact = found[k].best.r2 <= 1e-13 * problems[k].c[-1, -1]
            found[k].converged = gain <= max(GAIN_TOL, CONVERGED_SHARE * abs(found[k].best.deviance)) and not exact
            if gain <= GAIN_TOL or exact or found[k].steps >= max_steps or scale[k] < 1e-6:
                active.discard(k)
            else:
                points += [(k, found[k].best.theta + scale[k] * length * step) for length in STEP_LENGTHS]
        tried: dict[int, list[Profile]] = {}
        for (k, _), at in zip(points, evaluate(subjects, width, problems, points) if points else []):
            tried.setdefault(k, []).append(at)
        for k, profiles in tried.items():
            best = _better(found[k].best, profiles)
            scale[k] = scale[k] * STEP_LENGTHS[-1] if best is found[k].best else 1.0
            found[k].best = best
            found[k].steps += 1
    return [found[k] for k in range(len(problems))]
