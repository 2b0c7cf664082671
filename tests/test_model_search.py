"""The distributed search, significance and cross-validation against calculations with whole matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from restwave.models.fit import compute_moments, dependent_terms, fit_all, fit_many
from restwave.models.profiled import profile, subject_terms
from restwave.models.tails import normal_two_sided, student_two_sided
from restwave.models.terms import RANDOM_INTERCEPT, RANDOM_SLOPE, ModelSpec
from restwave.plans.models import coefficient_tests, cross_validated_errors
from tests.test_models import _simulate

ROW = "id long, sleepy int, time int, fd double, global_signal double"
TERMS = ("time", "sleepy", "fd")


def test_subjects_far_apart_are_fitted_beyond_any_fixed_ratio(spark):
    rng = np.random.default_rng(1)
    y = rng.normal(0, 1e5, 8)[:, None] + rng.normal(0, 5, (8, 5))
    rows = [(i, 0, float(v)) for i in range(8) for v in y[i]]
    fit = fit_many(spark, spark.createDataFrame(rows, "id long, sleepy int, y double"), [ModelSpec("far", "y", (), RANDOM_INTERCEPT)])["far"]
    # With equally many rows for each subject the estimates have a closed form.
    within = ((y - y.mean(1, keepdims=True)) ** 2).sum() / (8 * 4)
    between = y.mean(1).var() - within / 5
    assert fit.converged and fit.theta[0] > 1e4
    assert fit.sigma == pytest.approx(math.sqrt(within), rel=1e-3)
    assert fit.sd()[0] == pytest.approx(math.sqrt(between), rel=1e-3)


def test_unfinished_and_unbounded_fits_are_reported(spark):
    df = spark.createDataFrame(_simulate(), ROW)
    mom = compute_moments(df, "global_signal", list(TERMS))
    spec = ModelSpec("m", "global_signal", TERMS, RANDOM_SLOPE)
    assert not fit_all(mom, [(spec, None)], max_steps=0)[0].converged
    assert fit_all(mom, [(spec, None)])[0].converged
    exact = spark.createDataFrame([(i, 0, float(i)) for i in range(6) for _ in range(4)], "id long, sleepy int, y double")
    assert not fit_many(spark, exact, [ModelSpec("x", "y", (), RANDOM_INTERCEPT)])["x"].converged


def test_terms_made_of_earlier_ones_are_found(spark):
    rows = [(i, s, t, 2.0 * t - 3.0 * s, y) for i, s, t, _, y in _simulate(subjects=5)]
    mom = compute_moments(spark.createDataFrame(rows, ROW), "global_signal", ["fd", "time", "sleepy", "time2"])
    assert dependent_terms(mom, ["time", "sleepy", "fd", "time2"]) == ["fd"]
    assert dependent_terms(mom, ["fd", "sleepy", "time", "time2"]) == ["time"]


def _design(rows):
    x = np.array([[1.0, r[2], r[1], r[3]] for r in rows])
    return x, np.array([r[4] for r in rows])


def test_standard_errors_equal_those_of_the_whole_covariance(spark):
    data = _simulate(seed=7)
    fit = fit_many(spark, spark.createDataFrame(data, ROW), [ModelSpec("m", "global_signal", TERMS, RANDOM_SLOPE)])["m"]
    x, _ = _design(data)
    ids = np.array([r[0] for r in data])
    z = x[:, [0, 2]]
    v = np.where(ids[:, None] == ids, z @ fit.cov @ z.T, 0.0) + fit.sigma**2 * np.eye(len(data))
    expected = np.sqrt(np.diag(np.linalg.inv(x.T @ np.linalg.solve(v, x))))
    found = coefficient_tests(spark, {"m": fit, "n": fit}, {"n": "fd"}).collect()
    assert [r["std_error"] for r in found[:4]] == pytest.approx(expected, rel=1e-6)
    assert all(r["p_value"] == pytest.approx(normal_two_sided(r["estimate"] / r["std_error"])) for r in found)
    assert [r["term"] for r in found[4:]] == ["(Intercept)", "time", "sleepy"]


def test_left_out_subjects_are_predicted_by_fits_on_the_others(spark):
    data = _simulate(seed=9, subjects=11)
    specs = [ModelSpec("all", "global_signal", TERMS, RANDOM_SLOPE), ModelSpec("none", "global_signal", (), RANDOM_SLOPE)]
    found = {r["model"]: r for r in cross_validated_errors(spark.createDataFrame(data, ROW), specs, folds=2).collect()}
    for spec, columns in zip(specs, ([0, 1, 2, 3], [0])):
        errors = []
        for fold in (0, 1):
            fit = fit_many(spark, spark.createDataFrame([r for r in data if r[0] % 2 != fold], ROW), [spec])[spec.name]
            for i in {r[0] for r in data if r[0] % 2 == fold}:
                x, y = _design([r for r in data if r[0] == i])
                error = x[:, columns] @ np.array(list(fit.beta.values())) - y
                errors += list(error - error.mean())
        assert found[spec.name]["n_obs"] == len(data)
        assert found[spec.name]["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-6)
        assert found[spec.name]["mae"] == pytest.approx(np.mean(np.abs(errors)), rel=1e-6)
    assert (found["all"]["position"] == 1) == (found["all"]["rmse"] < found["none"]["rmse"])


def test_tails_equal_tabulated_values():
    assert normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert student_two_sided(2.2281388519649385, 10) == pytest.approx(0.05, abs=1e-10)
    assert student_two_sided(12.706204736432095, 1) == pytest.approx(0.05, abs=1e-10)
    assert student_two_sided(2.6006, 200) == pytest.approx(0.01, abs=1e-5)
    assert student_two_sided(0.0, 5) == 1.0


def test_large_variances_leave_subjects_with_one_condition_exact():
    n0, n1 = np.array([0.0, 500.0]), np.array([500.0, 0.0])
    a, b = 3831.1868495572893**2, 1467.7992676220691**2
    k, logdet = subject_terms(n0, n1, np.array([[a, 0.0], [0.0, b]]), False)[0]
    rows, variance = n0 + n1, np.array([a + b, a])
    assert logdet == pytest.approx(np.log1p(variance * rows), rel=1e-14)
    # What the random effects leave of a constant column.
    left = rows - n0 * n0 * k[:, 0, 0] - 2 * n0 * n1 * k[:, 0, 1] - n1 * n1 * k[:, 1, 1]
    assert left == pytest.approx(rows / (1 + variance * rows), abs=1e-12)


def test_points_that_rounding_spoils_are_never_settled_on():
    c = np.diag([5.0, 7.0])
    spoilt = profile(np.array([1.0]), c, 5.0, np.array([np.diag([5.0, 1.0])]), np.zeros(1))
    assert spoilt.deviance == math.inf
