"""Frame screening: condition labels, motion flags, centring and censoring.

All operators take and return DataFrames keyed by ``(id, session, time)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restwave.config import MOTION_CENSOR_LIMIT, MOTION_FLAG_LIMIT, PHASE_BOUNDARY_FRAME
from restwave.functions.conditions import condition_label, positive_log
from restwave.operators.joins import sized_lookup
from restwave.session import cut_lineage


def screen(frames: DataFrame, limit: float = MOTION_FLAG_LIMIT) -> DataFrame:
    """Frames with known displacement, flagged above ``limit`` and split into clean and flagged signal."""
    known = frames.where(F.col("framewise_displacement").isNotNull())
    flag = (F.col("framewise_displacement") > F.lit(limit)).cast("int")
    out = known.withColumn("filter", flag)
    return out.select(
        "id", "session", condition_label(F.col("sleepy")).alias("condition"), "time", "global_signal",
        "framewise_displacement", "filter",
        F.when(F.col("filter") == 0, F.col("global_signal")).alias("global_signal_clean"),
        F.when(F.col("filter") == 1, F.col("global_signal")).alias("global_signal_displacement"),
        "sleepy",
    )


def group_means(frames: DataFrame) -> DataFrame:
    """Mean raw and log signal per (id, sleepy); NULL when any value of the group is NULL.

    A group aggregate (partially aggregated before the shuffle), so a subject
    with very many frames does not end up in one task.
    """
    log_gs = positive_log(F.col("global_signal"))
    return frames.groupBy("id", "sleepy").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.when(F.count("global_signal") == F.count(F.lit(1)), F.avg("global_signal")).alias("mean"),
        F.when(F.count(log_gs) == F.count(F.lit(1)), F.avg(log_gs)).alias("mean_log"),
    )


def attach_group_means(frames: DataFrame) -> DataFrame:
    """Join the (id, sleepy) means back onto every frame; a NULL sleepy matches NULL.

    The means (one row per subject and condition) are materialised in the
    shared folder, so their size is known cheaply; they are broadcast when
    proven small, and the frames of a subject with very many frames then never
    meet in one task.
    """
    means = group_means(frames).withColumnRenamed("id", "_gid").withColumnRenamed("sleepy", "_gsleepy")
    means = sized_lookup(cut_lineage(means))
    cond = (F.col("id") == F.col("_gid")) & F.col("sleepy").eqNullSafe(F.col("_gsleepy"))
    return frames.join(means, cond, "left").drop("_gid", "_gsleepy", "n_frames")


def model_frame(
    frames: DataFrame,
    censor_limit: float = MOTION_CENSOR_LIMIT,
    phase_boundary: int = PHASE_BOUNDARY_FRAME,
) -> DataFrame:
    """Centre, label and censor frames into the table the mixed models fit.

    Group means are taken over all frames before any is dropped; then frame 1
    is dropped (without renumbering) and only displacement strictly below the
    limit is kept.
    """
    centred = attach_group_means(frames)
    log_gs = positive_log(F.col("global_signal"))
    out = centred.select(
        "id", "session", "sleepy", condition_label(F.col("sleepy")).alias("condition"), "time",
        "framewise_displacement", "global_signal", log_gs.alias("global_signal_log"), "mean", "mean_log",
        F.abs(F.col("global_signal") - F.col("mean")).alias("res"),
        F.abs(log_gs - F.col("mean_log")).alias("res_log"),
        (F.col("time") < F.lit(int(phase_boundary))).cast("int").alias("eyes_closed"),
    )
    kept = out.where((F.col("time") > 1) & (F.col("framewise_displacement") < F.lit(censor_limit)))
    return kept.withColumn("fd", F.col("framewise_displacement"))
