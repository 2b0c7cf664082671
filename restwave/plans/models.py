"""Mixed-model jobs on the model frame of the global signal.

All fits use the rows of the model frame with non-NULL global signal, sleepy
and displacement, and full (not restricted) maximum likelihood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restwave.models.fit import MixedModelFit, compute_moments, dependent_terms, fit_all, fit_at, fit_many, fit_one, known, model_rows, parameters_frame
from restwave.models.search import MAX_STEPS
from restwave.models.tails import chi2_sf, normal_two_sided
from restwave.models.terms import (
    TERM_ORDER,
    CATALOG_FIXED,
    CUBIC_TERMS,
    INTERCEPT,
    LADDER_TERMS,
    RANDOM_INTERCEPT,
    RANDOM_SLOPE,
    ModelSpec,
    catalog_spec,
    ladder_specs,
    term_column,
)
from restwave.functions.conditions import condition_label
from restwave.operators.joins import sized_lookup
from restwave.operators.screening import model_frame
from restwave.plans.frames import frames_of
from restwave.session import cut_lineage

RESPONSE = "global_signal"

# Pairs of nested ladder models tested by likelihood ratio.
LRT_PAIRS = [("m0", "m1"), ("m1", "m2"), ("m2", "m3"), ("m3", "m4"), ("m4", "m5"), ("m5", "m6")]

# Subjects are dealt to this many folds by id when term sets are compared.
FOLDS = 5

# A random effect this small beside the residual, or a correlation this close to 1, is at the edge.
ZERO_SPREAD = 0.001
FULL_CORRELATION = 0.999

# Fixed ratios of subject to residual spread for the profiled-deviance grid.
THETA_GRID = (0.0, 0.25, 0.5, 1.0, 2.0, 4.0)


def fit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-frame rows usable by every fit, materialised in the shared folder."""
    m = model_frame(frames_of(spark, base_dir))
    rows = m.dropna(subset=[RESPONSE, "sleepy", "fd"]).select(
        "id", "session", "sleepy", "condition", "time", "eyes_closed", "fd", RESPONSE
    )
    return cut_lineage(rows)


def _params(spark: SparkSession, fit: MixedModelFit) -> DataFrame:
    return parameters_frame(spark, fit.parameter_rows())


def fit_random_intercept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global signal on time and motion with one random intercept per subject."""
    fit = fit_one(spark, fit_rows(spark, base_dir), ModelSpec("ri", RESPONSE, ("time", "fd"), RANDOM_INTERCEPT))
    return _params(spark, fit)


def fit_random_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global signal on time, condition and motion with a correlated subject intercept and condition effect."""
    fit = fit_one(spark, fit_rows(spark, base_dir), ModelSpec("rs", RESPONSE, ("time", "sleepy", "fd"), RANDOM_SLOPE))
    return _params(spark, fit)


def cubic_fit(spark: SparkSession, rows: DataFrame) -> MixedModelFit:
    return fit_one(spark, rows, ModelSpec("cubic", RESPONSE, CUBIC_TERMS, RANDOM_SLOPE))


def cubic_model_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parameters of the selected cubic model with a correlated subject condition effect."""
    return _params(spark, cubic_fit(spark, fit_rows(spark, base_dir)))


def subject_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-subject predicted baseline and deprivation effect from the cubic model."""
    return cubic_fit(spark, fit_rows(spark, base_dir)).subject_effects.select(
        "id", F.col("n_full").cast("bigint").alias("n_full"), F.col("n_deprived").cast("bigint").alias("n_deprived"),
        "u_intercept", "u_sleepy",
    )


def ladder_fits(spark: SparkSession, rows: DataFrame) -> dict[str, MixedModelFit]:
    return fit_many(spark, rows, ladder_specs(RESPONSE))


def compare_model_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve specifications with fit criteria and successive likelihood-ratio tests."""
    fits = ladder_fits(spark, fit_rows(spark, base_dir))
    order = sorted(fits, key=lambda k: (fits[k].n_params, int(k[1:])))
    out = []
    prev = None
    for pos, name in enumerate(order, start=1):
        f = fits[name]
        chisq = df = p = None
        if prev is not None:
            chisq = max(0.0, prev.deviance - f.deviance)
            df = f.n_params - prev.n_params
            p = chi2_sf(chisq, df) if df > 0 else None
        out.append((pos, name, f.n_params, f.n_obs, f.loglik, f.deviance, f.aic, f.bic, chisq, df, p))
        prev = f
    return spark.createDataFrame(
        out,
        "position int, model string, n_params int, n_obs bigint, loglik double, deviance double, aic double, "
        "bic double, chisq double, df int, p_value double",
    )


def likelihood_ratio_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likelihood-ratio tests of six named pairs of nested models."""
    rows = fit_rows(spark, base_dir)
    specs = [s for s in ladder_specs(RESPONSE) if s.name in {a for p in LRT_PAIRS for a in p}]
    fits = fit_many(spark, rows, specs)
    out = []
    for small, large in LRT_PAIRS:
        a, b = fits[small], fits[large]
        chisq = max(0.0, a.deviance - b.deviance)
        df = b.n_params - a.n_params
        out.append((small, large, a.deviance, b.deviance, chisq, df, chi2_sf(chisq, df) if df > 0 else None))
    return spark.createDataFrame(
        out,
        "smaller string, larger string, deviance_smaller double, deviance_larger double, chisq double, df int, p_value double",
    )


def profile_deviance_grid(spark: SparkSession, base_dir: str, thetas=THETA_GRID) -> DataFrame:
    """Profiled deviance of the random-intercept model at fixed spread ratios."""
    rows = model_rows(fit_rows(spark, base_dir), RESPONSE, ["time", "fd"])
    mom = compute_moments(rows, RESPONSE, ["time", "fd"])
    spec = ModelSpec("ri", RESPONSE, ("time", "fd"), RANDOM_INTERCEPT)
    out = [
        (float(t), f.deviance, f.beta["(Intercept)"], f.beta["time"], f.beta["fd"], f.sigma)
        for t, f in zip(thetas, fit_at(mom, spec, [[t] for t in thetas]))
    ]
    return spark.createDataFrame(out, "theta double, deviance double, b0 double, b1 double, b2 double, sigma double")


def score_frames_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the largest ladder model for every modelled frame, with absolute residuals."""
    return _scored_ladder(spark, fit_rows(spark, base_dir))[0].select(
        "id", "session", "time", "sleepy", RESPONSE, "pred_fe", "pred_re", "abs_res"
    )


def _scored_ladder(spark: SparkSession, rows: DataFrame):
    spec = ModelSpec("m11", RESPONSE, LADDER_TERMS["m11"], RANDOM_SLOPE)
    fit = fit_one(spark, rows, spec)
    scored = fit.predict(rows).withColumn("abs_res", F.abs(F.col("pred_re") - F.col(RESPONSE)))
    return cut_lineage(scored), fit


def variability_ladder_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit the largest ladder model to its absolute residuals (does deprivation change variability?)."""
    scored, _ = _scored_ladder(spark, fit_rows(spark, base_dir))
    fit = fit_one(spark, scored, ModelSpec("v11", "abs_res", LADDER_TERMS["m11"], RANDOM_SLOPE))
    return parameters_frame(spark, fit.parameter_rows(counts=False))


def level_and_variability_frames(spark: SparkSession, rows: DataFrame):
    """Cubic level fit, prediction at mean motion, residuals, variability refit and its predictions."""
    level = cubic_fit(spark, rows)
    mean_fd = rows.agg(F.avg("fd")).collect()[0][0]
    held = rows.withColumn("fd", F.lit(float(mean_fd)))
    scored = level.predict(held)
    scored = scored.withColumn("res", F.col("pred_re") - F.col(RESPONSE)).withColumn("abs_res", F.abs(F.col("res")))
    scored = cut_lineage(scored)
    var_spec = ModelSpec("cubic_var", "abs_res", CUBIC_TERMS, RANDOM_SLOPE)
    variability = fit_one(spark, scored, var_spec)
    out = variability.predict(scored, "pred_var_fe", "pred_var_re")
    return out, level, variability


def level_and_variability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole second-model job: level fit, mean-motion predictions, residuals, variability fit, scores."""
    out, _, _ = level_and_variability_frames(spark, fit_rows(spark, base_dir))
    return out.select(
        "id", "session", "sleepy", "time", RESPONSE, "fd", "pred_fe", "pred_re", "res", "abs_res",
        "pred_var_fe", "pred_var_re",
    )


def cubic_variability_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parameters of the absolute-residual model of the cubic fit at mean motion."""
    _, _, variability = level_and_variability_frames(spark, fit_rows(spark, base_dir))
    rows = variability.parameter_rows(counts=False)
    rows.append(("fd_dropped", 1.0 if "fd" in variability.dropped else 0.0))
    return parameters_frame(spark, rows)


def predicted_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted level and variability over scan time for each condition, at mean motion."""
    out, _, _ = level_and_variability_frames(spark, fit_rows(spark, base_dir))
    return out.groupBy(condition_label(F.col("sleepy")).alias("condition"), "time").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.avg("pred_fe").alias("pred_fe"),
        F.avg("pred_var_fe").alias("pred_var_fe"),
        F.avg("pred_re").alias("mean_pred_re"),
        F.avg("pred_var_re").alias("mean_pred_var_re"),
    )


def residual_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed residual (prediction minus observation) of the cubic model over time, at mean motion."""
    rows = fit_rows(spark, base_dir)
    level = cubic_fit(spark, rows)
    mean_fd = rows.agg(F.avg("fd")).collect()[0][0]
    scored = level.predict(rows.withColumn("fd", F.lit(float(mean_fd))))
    return scored.select(
        "id", "session", condition_label(F.col("sleepy")).alias("condition"), "time",
        (F.col("pred_re") - F.col(RESPONSE)).alias("res"),
    )


def fit_catalog_model(
    spark: SparkSession, base_dir: str, response: str = RESPONSE, fixed: str = "qube", random: str = RANDOM_SLOPE
) -> DataFrame:
    """Fit a response with one of the named fixed-term sets and random structures of the catalog."""
    if fixed not in CATALOG_FIXED:
        raise KeyError(f"unknown fixed-term set {fixed!r}; choose from {sorted(CATALOG_FIXED)}")
    rows = fit_rows(spark, base_dir)
    fit = fit_one(spark, rows, catalog_spec(response, fixed, random))
    return parameters_frame(spark, fit.parameter_rows())


def coefficient_tests(spark: SparkSession, fits: dict[str, MixedModelFit], left_out: dict[str, str]) -> DataFrame:
    """(model, term, estimate, std_error, z, p_value) of every fixed term of the named ``fits``.

    Terms that a fit dropped, and all terms of a fit without rows, have NULLs. A term that
    a model does not have by design is named in ``left_out``.
    """
    out = []
    for name, fit in fits.items():
        errors = fit.std_errors()
        for term in [INTERCEPT, *fit.spec.terms]:
            if term != left_out.get(name):
                estimate, error = known(fit.beta.get(term)), known(errors.get(term))
                z = estimate / error if error else None
                out.append((name, term, estimate, error, z, None if z is None else normal_two_sided(z)))
    return spark.createDataFrame(out, "model string, term string, estimate double, std_error double, z double, p_value double")


def fixed_effect_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether deprivation or scan time changes the signal, its variability or its deviation from the mean.

    Wald tests of every fixed term: of the cubic model, of the model of its absolute
    residuals, and of the cubic model with the deviation from the subject's mean as response.
    """
    frame = cut_lineage(model_frame(frames_of(spark, base_dir)).select("id", "session", "sleepy", "time", "eyes_closed", "fd", RESPONSE, "res"))
    rows = frame.dropna(subset=[RESPONSE, "sleepy", "fd"])
    _, level, variability = level_and_variability_frames(spark, rows)
    deviation = fit_one(spark, frame, ModelSpec("deviation", "res", CUBIC_TERMS, RANDOM_SLOPE))
    return coefficient_tests(spark, {"level": level, "variability": variability, "deviation": deviation}, {"variability": "fd"})


def convergence_rows(spark: SparkSession, fits: dict[str, tuple[MixedModelFit, list[str]]]) -> DataFrame:
    """One row for each fit and its dropped terms: rows, deviance, steps, convergence and variances at the edge."""
    out = []
    for name, (fit, dropped) in fits.items():
        small = [sd < ZERO_SPREAD * fit.sigma for sd in fit.sd()]
        corr = fit.corr()
        singular = any(small) or (corr is not None and abs(corr) > FULL_CORRELATION)
        out.append((name, fit.n_obs, known(fit.deviance), fit.steps, fit.converged, small[0], small[1] if len(small) > 1 else None, singular, dropped))
    return spark.createDataFrame(
        out,
        "model string, n_obs bigint, deviance double, iterations int, converged boolean, zero_intercept boolean, "
        "zero_sleepy boolean, singular boolean, dropped array<string>",
    )


def model_convergence_report(spark: SparkSession, base_dir: str, max_steps: int = MAX_STEPS) -> DataFrame:
    """State of every fit of the signal: steps, proven convergence, zero variances and dropped terms.

    Covers the twelve models of the ladder, the variability models of the largest of them
    and of the cubic model, and the cubic model itself. A fit that is not finished after
    ``max_steps`` stays in the report as not converged.
    """
    rows = fit_rows(spark, base_dir)

    def fitted(df: DataFrame, specs: list[ModelSpec]) -> dict[str, tuple[MixedModelFit, list[str]]]:
        terms = [t for t in TERM_ORDER if any(t in s.terms for s in specs)]
        mom = compute_moments(model_rows(df, specs[0].response, terms), specs[0].response, terms)
        fits = fit_all(mom, [(s, None) for s in specs], max_steps)
        return {s.name: (f, dependent_terms(mom, [t for t in TERM_ORDER if t in s.terms])) for s, f in zip(specs, fits)}

    levels = fitted(rows, [*ladder_specs(RESPONSE), ModelSpec("cubic", RESPONSE, CUBIC_TERMS)])
    size = F.abs(F.col("pred_re") - F.col(RESPONSE))
    ladder = cut_lineage(levels["m11"][0].predict(rows).withColumn("abs_res", size))
    mean_fd = rows.agg(F.avg("fd")).first()[0]
    held = rows.withColumn("fd", F.lit(mean_fd).cast("double"))
    cubic = cut_lineage(levels["cubic"][0].predict(held).withColumn("abs_res", size))
    found = levels | fitted(ladder, [ModelSpec("mv1", "abs_res", LADDER_TERMS["m11"])])
    found |= fitted(cubic, [ModelSpec("cubic_variability", "abs_res", CUBIC_TERMS)])
    return convergence_rows(spark, found)


def cross_validated_errors(rows: DataFrame, specs: list[ModelSpec], folds: int = FOLDS) -> DataFrame:
    """(model, n_obs, rmse, mae, position): how well each of ``specs`` predicts subjects it was not fitted on.

    A subject's fold is its id modulo ``folds``. All fits come from one pass over the
    rows, since the moments of the other folds are those of all without one. Errors are
    taken from the subject's mean error, so that a subject's baseline does not matter.
    """
    response = specs[0].response
    terms = [t for t in TERM_ORDER if any(t in s.terms for s in specs)]
    rows = model_rows(rows, response, terms)
    fold = F.pmod("id", F.lit(folds)).cast("int")
    mom = compute_moments(rows, response, terms, part=fold)
    wanted = [(s, k) for s in specs for k in sorted(mom.parts)]
    fits = {(s.name, k): f for (s, k), f in zip(wanted, fit_all(mom, wanted))}

    def error(spec: ModelSpec) -> Column:
        value = -F.col(response)
        for term in [INTERCEPT, *spec.terms]:
            by_fold = F.create_map(*[F.lit(v) for k in sorted(mom.parts) for v in (k, fits[spec.name, k].beta.get(term, 0.0))])
            value = value + by_fold[fold] * (F.lit(1.0) if term == INTERCEPT else term_column(term))
        return value

    errors = rows.select("id", *[error(s).alias(s.name) for s in specs])
    means = cut_lineage(errors.groupBy(F.col("id").alias("_id")).agg(*[F.avg(s.name).alias(f"_{s.name}") for s in specs]))
    joined = errors.join(sized_lookup(means), F.col("id") == F.col("_id"))
    centred = F.explode(F.array(*[F.struct(F.lit(s.name).alias("model"), (F.col(s.name) - F.col(f"_{s.name}")).alias("error")) for s in specs]))
    scores = joined.select(centred.alias("e")).groupBy("e.model").agg(
        F.count(F.lit(1)).alias("n_obs"), F.sqrt(F.avg(F.col("e.error") ** 2)).alias("rmse"), F.avg(F.abs("e.error")).alias("mae")
    )
    return scores.withColumn("position", F.row_number().over(Window.orderBy("rmse", "model")))


def cross_validate_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six term sets of the catalog ranked by their errors on the signal of subjects left out."""
    specs = [ModelSpec(name, RESPONSE, terms, RANDOM_SLOPE) for name, terms in CATALOG_FIXED.items()]
    return cross_validated_errors(fit_rows(spark, base_dir), specs)
