"""Fitting linear mixed models on Spark.

Spark does every pass over rows: one aggregate for the centring and scaling of
the terms and one per-subject moment aggregate. The search for the variance
parameters runs over the subjects' moments, also on Spark (see ``search``), so
only sums of the size of a model reach the driver. Subject effects and
predictions are column expressions and a join on ``id``; they are never collected.

Several specifications share one moment aggregate over the union of their
terms, and one search, so a ladder of models costs one pass over the rows. Rows
can be split in parts by subject; a fit may then leave out one part.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.models.profiled import covariance_ratio
from restwave.models.search import MAX_STEPS, Found, Problem, evaluate, search
from restwave.session import cut_lineage
from restwave.models.terms import INTERCEPT, RANDOM_INTERCEPT, ModelSpec, base_columns, term_column

# Share of a term's variance that earlier terms must leave over, or it is dropped.
DEPENDENT_TOL = 1e-9
# Relative scale below which a term is treated as constant (and dropped).
CONSTANT_TOL = 1e-12


def _u(i: int) -> str:
    return f"_u{i}"


@dataclass
class Part:
    """``U'U`` over the rows of a part (intercept first, response last), with its rows and subjects."""

    c: np.ndarray
    n_obs: int
    n_groups: int


@dataclass
class Moments:
    """Centred and scaled moments of one response and a list of terms."""

    response: str
    terms: list[str]
    group: str
    slope: str
    centre: np.ndarray
    scale: np.ndarray
    constant: list[str]
    subjects: DataFrame
    parts: dict[int, Part]

    def total(self, without: int | None = None) -> Part:
        """The moments of all parts but ``without``."""
        used = [p for k, p in self.parts.items() if k != without]
        width = len(self.terms) + 2
        return Part(sum((p.c for p in used), np.zeros((width, width))), sum(p.n_obs for p in used), sum(p.n_groups for p in used))


@dataclass
class MixedModelFit:
    """A fitted model: coefficients, variance parameters, likelihood and subject effects."""

    spec: ModelSpec
    terms: list[str]
    dropped: list[str]
    beta: dict[str, float]
    sigma: float
    cov: np.ndarray
    theta: np.ndarray
    deviance: float
    n_obs: int
    n_groups: int
    converged: bool
    steps: int
    beta_cov: np.ndarray
    subject_effects: DataFrame = field(repr=False)

    @property
    def loglik(self) -> float:
        return -self.deviance / 2.0

    @property
    def n_params(self) -> int:
        return len(self.beta) + self.spec.n_random_params

    @property
    def aic(self) -> float:
        return self.deviance + 2.0 * self.n_params

    @property
    def bic(self) -> float:
        return self.deviance + self.n_params * math.log(self.n_obs)

    def sd(self) -> list[float]:
        return [math.sqrt(max(self.cov[i, i], 0.0)) for i in range(self.cov.shape[0])]

    def std_errors(self) -> dict[str, float]:
        """Standard error of every coefficient, from the inverse of ``X' V^-1 X``."""
        return {name: math.sqrt(max(v, 0.0)) for name, v in zip([INTERCEPT, *self.terms], np.diag(self.beta_cov))}

    def corr(self) -> float | None:
        if self.cov.shape[0] < 2:
            return None
        sd0, sd1 = self.sd()
        if sd0 == 0.0 or sd1 == 0.0:
            return None
        return float(self.cov[0, 1] / (sd0 * sd1))

    def fixed_prediction(self) -> F.Column:
        """Population prediction ``X b`` as a column expression over the base columns."""
        expr = F.lit(self.beta[INTERCEPT])
        for t in self.terms:
            expr = expr + F.lit(self.beta[t]) * term_column(t)
        return expr

    def predict(self, df: DataFrame, fe: str = "pred_fe", re: str = "pred_re") -> DataFrame:
        """Add population and subject-level predictions; subjects without effects get the population one."""
        g = self.spec.group
        effects = self.subject_effects.select(g, "u_intercept", "u_sleepy")
        out = df.withColumn(fe, self.fixed_prediction()).join(effects, g, "left")
        slope = F.coalesce(F.col("u_sleepy"), F.lit(0.0)) * F.col(self.spec.slope).cast("double")
        return out.withColumn(re, F.col(fe) + F.coalesce(F.col("u_intercept"), F.lit(0.0)) + slope).drop(
            "u_intercept", "u_sleepy"
        )

    def parameter_rows(self, counts: bool = True) -> list[tuple[str, float | None]]:
        rows: list[tuple[str, float | None]] = [(INTERCEPT, self.beta[INTERCEPT])]
        rows += [(t, self.beta[t]) for t in self.terms]
        sds = self.sd()
        if self.spec.random == RANDOM_INTERCEPT:
            rows.append(("sd_id", sds[0]))
        else:
            rows += [("sd_intercept", sds[0]), ("sd_sleepy", sds[1]), ("corr", self.corr())]
        rows += [("sigma", self.sigma), ("loglik", self.loglik)]
        if counts:
            rows += [("n_obs", float(self.n_obs)), ("n_groups", float(self.n_groups))]
        return rows


def model_rows(df: DataFrame, response: str, terms: list[str], group: str = "id", slope: str = "sleepy") -> DataFrame:
    """Complete rows for a fit: the response, the group, the slope and every base column non-NULL."""
    needed = [response, group, slope, *base_columns(terms)]
    needed = list(dict.fromkeys(needed))
    return df.dropna(subset=needed)


def compute_moments(
    df: DataFrame, response: str, terms: list[str], group: str = "id", slope: str = "sleepy", part: Column | None = None
) -> Moments:
    """Centre and scale terms and response, then aggregate per subject and per part of them (by default one)."""
    cols = [term_column(t) for t in terms] + [F.col(response).cast("double")]
    stats = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    k = len(cols)
    centre = np.array([stats[f"m{i}"] for i in range(k)], dtype=float)
    scale = np.array([stats[f"s{i}"] for i in range(k)], dtype=float)
    constant = [t for i, t in enumerate(terms) if not scale[i] > CONSTANT_TOL * max(1.0, abs(centre[i]))]
    if scale[-1] == 0:
        scale[-1] = 1.0
    kept = [t for t in terms if t not in constant]
    idx = [terms.index(t) for t in kept] + [k - 1]
    centre, scale = centre[idx], scale[idx]
    ucols = [F.lit(1.0)] + [
        (c - F.lit(float(centre[j]))) / F.lit(float(scale[j]))
        for j, c in enumerate([cols[i] for i in idx])
    ]
    p = len(ucols)
    s = F.col(slope).cast("double")
    part = F.lit(0) if part is None else part
    scaled = df.select(F.col(group).alias("g"), part.cast("int").alias("part"), s.alias("s"), *[u.alias(_u(i)) for i, u in enumerate(ucols)])
    one = F.col("s") == 1.0
    aggs = [
        F.count(F.when(~one, F.lit(1))).alias("n0"),
        F.count(F.when(one, F.lit(1))).alias("n1"),
    ]
    for i in range(p):
        aggs.append(F.sum(F.when(~one, F.col(_u(i))).otherwise(0.0)).alias(f"r0_{i}"))
        aggs.append(F.sum(F.when(one, F.col(_u(i))).otherwise(0.0)).alias(f"r1_{i}"))
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(F.col(_u(i)) * F.col(_u(j))).alias(f"c_{i}_{j}"))
    subjects = cut_lineage(scaled.groupBy("g", "part").agg(*aggs))
    upper = [(i, j) for i in range(p) for j in range(i, p)]
    sums = [F.sum(f"c_{i}_{j}") for i, j in upper]
    parts = {}
    for row in subjects.groupBy("part").agg(F.sum(F.col("n0") + F.col("n1")), F.count(F.lit(1)), *sums).collect():
        c = np.zeros((p, p))
        for (i, j), value in zip(upper, row[3:]):
            c[i, j] = c[j, i] = value
        parts[row["part"]] = Part(c, row[1], row[2])
    return Moments(response, kept, group, slope, centre, scale, constant, subjects, parts)


def independent_columns(c: np.ndarray, candidates: list[int]) -> list[int]:
    """The intercept and those ``candidates`` that are no linear combination of it and earlier ones.

    Each column in turn is freed of what the kept ones explain; what is left of its
    variance tells whether it is new.
    """
    keep = [0]
    for j in candidates:
        known = c[np.ix_(keep, keep)]
        left = c[j, j] - c[keep, j] @ np.linalg.solve(known, c[keep, j])
        if left > DEPENDENT_TOL * c[j, j]:
            keep.append(j)
    return keep


def dependent_terms(mom: Moments, order: list[str]) -> list[str]:
    """Which terms of ``order`` are linear combinations of the intercept and earlier ones on the fitted rows."""
    varying = [t for t in order if t in mom.terms]
    keep = independent_columns(mom.total().c, [1 + mom.terms.index(t) for t in varying])
    return [t for t in order if t not in mom.terms or 1 + mom.terms.index(t) not in keep]


def fit_from_moments(spark: SparkSession, mom: Moments, spec: ModelSpec, fixed_theta=None) -> MixedModelFit:
    """Fit ``spec`` (its terms must be among the moments' terms), at a given relative factor if one is named."""
    if fixed_theta is None:
        return fit_all(mom, [(spec, None)])[0]
    return fit_at(mom, spec, [fixed_theta])[0]


def fit_at(mom: Moments, spec: ModelSpec, thetas: list) -> list[MixedModelFit]:
    """``spec`` with each of the relative factors ``thetas`` held fixed, from one pass over the subjects."""
    problem = _problem(mom, spec, None)
    points = [(0, np.array(t, dtype=float)) for t in thetas]
    profiles = evaluate(mom.subjects, len(mom.terms) + 2, [problem], points, derivatives=False)
    return [_finished(mom, spec, None, problem, Found(at, 0, True)) for at in profiles]


def fit_all(mom: Moments, wanted: list[tuple[ModelSpec, int | None]], max_steps: int = MAX_STEPS) -> list[MixedModelFit]:
    """Fit each model of ``wanted``, leaving out the part named with it, in one common search."""
    problems = [_problem(mom, spec, without) for spec, without in wanted]
    found = search(mom.subjects, len(mom.terms) + 2, problems, max_steps)
    return [_finished(mom, spec, without, p, f) for (spec, without), p, f in zip(wanted, problems, found)]


def _problem(mom: Moments, spec: ModelSpec, without: int | None) -> Problem:
    total = mom.total(without)
    candidates = [1 + mom.terms.index(t) for t in spec.terms if t in mom.terms]
    columns = [*independent_columns(total.c, candidates), len(mom.terms) + 1]
    return Problem(columns, 1 if spec.random == RANDOM_INTERCEPT else 3, total.c[np.ix_(columns, columns)], float(total.n_obs), without)


def _finished(mom: Moments, spec: ModelSpec, without: int | None, problem: Problem, found: Found) -> MixedModelFit:
    """The fit in the units of the terms and the response."""
    at = found.best
    used = [mom.terms[i - 1] for i in problem.columns[1:-1]]
    y_centre, y_scale = float(mom.centre[-1]), float(mom.scale[-1])
    # Coefficients of the terms as they are, from those of the centred and scaled ones.
    back = np.zeros((len(used) + 1, len(used) + 1))
    back[0, 0] = y_scale
    for i, t in enumerate(used, start=1):
        j = mom.terms.index(t)
        back[i, i] = y_scale / mom.scale[j]
        back[0, i] = -y_scale * mom.centre[j] / mom.scale[j]
    beta = back @ at.beta
    beta[0] += y_centre
    sigma2 = at.r2 / problem.n if problem.n else math.nan
    ratio = covariance_ratio(at.theta)[: 1 if problem.n_theta == 1 else 2, : 1 if problem.n_theta == 1 else 2]
    sigma = float(y_scale * math.sqrt(sigma2))
    total = mom.total(without)
    effects = _subject_effects(mom, problem.columns, np.append(-at.beta, 1.0), ratio, y_scale)
    return MixedModelFit(
        spec, used, [t for t in spec.terms if t not in used], dict(zip([INTERCEPT, *used], map(float, beta))), sigma,
        sigma**2 * ratio, at.theta, float(at.deviance + 2.0 * problem.n * math.log(y_scale)), total.n_obs, total.n_groups,
        found.converged, found.steps, sigma2 * back @ np.linalg.inv(at.sxx) @ back.T, effects,
    )


def _subject_effects(mom: Moments, idx: list[int], coef: np.ndarray, ratio: np.ndarray, y_scale: float) -> DataFrame:
    """Conditional means of each subject's random effects, as a DataFrame (never collected)."""
    w_all = F.lit(0.0)
    w_one = F.lit(0.0)
    for c, i in zip(coef, idx):
        w_all = w_all + F.lit(float(c)) * (F.col(f"r0_{i}") + F.col(f"r1_{i}"))
        w_one = w_one + F.lit(float(c)) * F.col(f"r1_{i}")
    n = (F.col("n0") + F.col("n1")).cast("double")
    n1 = F.col("n1").cast("double")
    d = np.zeros((2, 2))
    d[: len(ratio), : len(ratio)] = ratio
    d00, d01, d11 = (F.lit(float(v)) for v in (d[0, 0], d[0, 1], d[1, 1]))
    # (I + D A) u = D w with A = [[n, n1], [n1, n1]]
    m00, m01 = d00 * n + d01 * n1 + 1.0, (d00 + d01) * n1
    m10, m11 = d01 * n + d11 * n1, (d01 + d11) * n1 + 1.0
    right0, right1 = d00 * w_all + d01 * w_one, d01 * w_all + d11 * w_one
    det = m00 * m11 - m01 * m10
    u0 = (m11 * right0 - m01 * right1) / det * F.lit(y_scale)
    u1 = (m00 * right1 - m10 * right0) / det * F.lit(y_scale)
    return mom.subjects.select(
        F.col("g").alias(mom.group), F.col("n0").alias("n_full"), F.col("n1").alias("n_deprived"),
        u0.alias("u_intercept"), u1.alias("u_sleepy"),
    )


def fit_many(spark: SparkSession, df: DataFrame, specs: list[ModelSpec]) -> dict[str, MixedModelFit]:
    """Fit several specifications of one response on the same complete rows with one moment pass."""
    response = specs[0].response
    terms: list[str] = []
    for s in specs:
        if s.response != response:
            raise ValueError("all specifications must share a response")
        terms += [t for t in s.terms if t not in terms]
    rows = model_rows(df, response, terms, specs[0].group, specs[0].slope)
    mom = compute_moments(rows, response, terms, specs[0].group, specs[0].slope)
    return {s.name: fit for s, fit in zip(specs, fit_all(mom, [(s, None) for s in specs]))}


def fit_one(spark: SparkSession, df: DataFrame, spec: ModelSpec) -> MixedModelFit:
    return fit_many(spark, df, [spec])[spec.name]


def known(value: float | None) -> float | None:
    return None if value is None or math.isnan(value) else float(value)


def parameters_frame(spark: SparkSession, rows: list[tuple[str, float | None]]) -> DataFrame:
    """A (name, value) table of fitted parameters; what a fit without rows leaves open is NULL."""
    return spark.createDataFrame([(n, known(v)) for n, v in rows], "name string, value double")
