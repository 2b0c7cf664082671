"""Mixed-model fits: a closed-form golden, a full-covariance likelihood check, and nesting."""

from __future__ import annotations

import math

import numpy as np
import pytest

from restwave.models.fit import fit_from_moments, fit_many, compute_moments, model_rows
from restwave.models.tails import chi2_sf
from restwave.models.terms import RANDOM_INTERCEPT, RANDOM_SLOPE, ModelSpec, ladder_specs


def test_balanced_random_intercept(spark):
    rows = [(1, 0, 1.0), (1, 0, 3.0), (2, 0, 5.0), (2, 0, 7.0), (3, 0, 9.0), (3, 0, 11.0)]
    df = spark.createDataFrame(rows, "id long, sleepy int, y double")
    fit = fit_many(spark, df, [ModelSpec("b", "y", (), RANDOM_INTERCEPT)])["b"]
    assert fit.beta["(Intercept)"] == pytest.approx(6.0, abs=1e-8)
    assert fit.sigma ** 2 == pytest.approx(2.0, abs=1e-6)
    assert fit.cov[0, 0] == pytest.approx(29.0 / 3.0, abs=1e-5)
    assert fit.deviance == pytest.approx(28.287516, abs=1e-5)
    assert fit.aic == pytest.approx(34.287516, abs=1e-5)
    assert fit.bic == pytest.approx(33.662795, abs=1e-5)
    effects = {r["id"]: r["u_intercept"] for r in fit.subject_effects.collect()}
    assert effects[1] == pytest.approx(-3.625, abs=1e-5)
    assert effects[2] == pytest.approx(0.0, abs=1e-6)
    assert effects[3] == pytest.approx(3.625, abs=1e-5)


def _simulate(seed=3, subjects=14):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(subjects):
        u0, u1 = rng.normal(0, 4), rng.normal(0, 2)
        for s in (0, 1):
            n = int(rng.integers(5, 30))
            for t in range(2, 2 + n):
                fd = abs(rng.normal(0.1, 0.05))
                y = 100 + 0.05 * t + 3 * s + 10 * fd + u0 + u1 * s + rng.normal(0, 1.5)
                out.append((i, s, t, fd, float(y)))
    return out


def _marginal_deviance(data, beta, sigma, cov, terms):
    total = 0.0
    ids = sorted({r[0] for r in data})
    for i in ids:
        rows = [r for r in data if r[0] == i]
        y = np.array([r[4] for r in rows])
        cols = {"time": [r[2] for r in rows], "sleepy": [r[1] for r in rows], "fd": [r[3] for r in rows]}
        x = np.column_stack([np.ones(len(rows))] + [np.array(cols[t], float) for t in terms])
        z = np.column_stack([np.ones(len(rows)), np.array(cols["sleepy"], float)])
        v = z @ cov @ z.T + sigma ** 2 * np.eye(len(rows))
        r = y - x @ beta
        sign, logdet = np.linalg.slogdet(v)
        total += logdet + r @ np.linalg.solve(v, r) + len(rows) * math.log(2 * math.pi)
    return total


def test_random_slope_matches_full_covariance(spark):
    data = _simulate()
    df = spark.createDataFrame(data, "id long, sleepy int, time int, fd double, y double")
    terms = ("time", "sleepy", "fd")
    fit = fit_many(spark, df, [ModelSpec("rs", "y", terms, RANDOM_SLOPE)])["rs"]
    beta = np.array([fit.beta["(Intercept)"]] + [fit.beta[t] for t in terms])
    direct = _marginal_deviance(data, beta, fit.sigma, fit.cov, terms)
    assert fit.deviance == pytest.approx(direct, rel=1e-9, abs=1e-6)
    assert fit.beta["sleepy"] == pytest.approx(3.0, abs=2.5)
    assert fit.beta["time"] == pytest.approx(0.05, abs=0.03)
    # no nearby covariance does better once beta and sigma are re-profiled
    rows = model_rows(df, "y", list(terms))
    mom = compute_moments(rows, "y", list(terms))
    spec = ModelSpec("rs", "y", terms, RANDOM_SLOPE)
    rng = np.random.default_rng(0)
    for _ in range(6):
        theta = fit.theta + rng.normal(0, 0.02, 3)
        other = fit_from_moments(spark, mom, spec, fixed_theta=theta)
        assert other.deviance >= fit.deviance - 1e-7
    # subject effects are the conditional means given the data
    ids = sorted({r[0] for r in data})
    effects = {r["id"]: (r["u_intercept"], r["u_sleepy"]) for r in fit.subject_effects.collect()}
    for i in ids[:4]:
        rows_i = [r for r in data if r[0] == i]
        y = np.array([r[4] for r in rows_i])
        x = np.column_stack([np.ones(len(rows_i)), [r[2] for r in rows_i], [r[1] for r in rows_i], [r[3] for r in rows_i]])
        z = np.column_stack([np.ones(len(rows_i)), [r[1] for r in rows_i]])
        v = z @ fit.cov @ z.T + fit.sigma ** 2 * np.eye(len(rows_i))
        blup = fit.cov @ z.T @ np.linalg.solve(v, y - x @ beta)
        assert effects[i][0] == pytest.approx(blup[0], abs=1e-6)
        assert effects[i][1] == pytest.approx(blup[1], abs=1e-6)


def test_nested_ladder_deviance_does_not_rise(spark):
    data = _simulate(seed=11, subjects=10)
    rows = [(i, s, t, fd, y, int(t < 12)) for i, s, t, fd, y in data]
    df = spark.createDataFrame(rows, "id long, sleepy int, time int, fd double, global_signal double, eyes_closed int")
    fits = fit_many(spark, df, ladder_specs())
    chain = ["m2", "m3", "m4", "m5", "m6", "m7"]
    for a, b in zip(chain, chain[1:]):
        assert fits[b].deviance <= fits[a].deviance + 1e-6
    assert fits["m1"].deviance <= fits["m0"].deviance + 1e-6
    assert len({f.n_obs for f in fits.values()}) == 1


def test_constant_term_is_dropped(spark):
    data = [(i, s, t, 0.5, y) for i, s, t, _, y in _simulate(seed=5, subjects=6)]
    df = spark.createDataFrame(data, "id long, sleepy int, time int, fd double, y double")
    fit = fit_many(spark, df, [ModelSpec("c", "y", ("time", "fd"), RANDOM_SLOPE)])["c"]
    assert fit.dropped == ["fd"]
    assert "fd" not in fit.beta


def test_chi_square_tail():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(7.814727903251178, 3) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(0.0, 4) == 1.0
