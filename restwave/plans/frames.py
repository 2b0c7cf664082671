"""Jobs over the landed scanner confound table and the design lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.config import (
    CENSOR_THRESHOLDS,
    FRAME_SESSION_OFFSET,
    HISTOGRAM_BINS,
    HISTOGRAM_UPPER,
    MOTION_CENSOR_LIMIT,
    MOTION_FLAG_LIMIT,
)
from restwave.functions.conditions import condition_label, crossover_condition
from restwave.operators.histogram import histogram
from restwave.operators.joins import join_lookup
from restwave.operators.screening import group_means, model_frame, screen
from restwave.session import run_dir
from restwave.sources import frames as fr_src
from restwave.sources.designs import design_conflicts, harmonise, read_designs
from restwave.sources.tables import write_table

FRAME_COLUMNS = [
    "id", "session", "sleepy", "time", "global_signal", "framewise_displacement",
    "dvars", "csf", "white_matter", "trans_x", "rot_z", "randomization",
]


def harmonise_designs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One condition order per subject from both design lists, ordered by id."""
    pilot, main = read_designs(spark, base_dir)
    return harmonise(pilot, main).orderBy("id")


def design_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects with missing, invalid, contradictory or doubly listed orders, and unusable lines."""
    pilot, main = read_designs(spark, base_dir)
    return design_conflicts(pilot, main)


def ingest_frame_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and load confound files into a keyed frame table, written with its quarantine."""
    out_dir = out_dir or run_dir(spark, "frame-ingest")
    path = fr_src.run_frame_ingest(spark, base_dir, out_dir)
    return spark.read.parquet(path)


def label_frames(frames: DataFrame, design: DataFrame) -> DataFrame:
    """Study session (scanner number minus 1), randomization and sleepy for keyed frames."""
    session = F.col("scan_session") + F.lit(FRAME_SESSION_OFFSET)
    withkeys = frames.withColumn("session", session.cast("int"))
    joined = join_lookup(withkeys, design.select("id", "randomization"), "id", "left")
    return joined.withColumn("sleepy", crossover_condition(F.col("session"), F.col("randomization")))


def frames_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed, condition-labelled frame table of one folder (not written)."""
    pilot, main = read_designs(spark, base_dir)
    keyed = fr_src.ingest_frames(fr_src.landed_frames(spark, base_dir))
    return label_frames(keyed, harmonise(pilot, main)).select(*FRAME_COLUMNS)


def prepare_frames(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole frame job: confound files to one keyed, labelled frame table, written for the analyses."""
    out_dir = out_dir or run_dir(spark, "prepare-frames")
    path = f"{out_dir}/frames"
    write_table(frames_of(spark, base_dir), path)
    write_table(fr_src.quarantine_frame_files(fr_src.landed_frames(spark, base_dir)), f"{out_dir}/quarantine/bad_names")
    return spark.read.parquet(path)


def screen_frames(spark: SparkSession, base_dir: str, limit: float = MOTION_FLAG_LIMIT) -> DataFrame:
    """Frames with known displacement, flagged above the limit, signal split into clean and flagged."""
    return screen(frames_of(spark, base_dir), limit).drop("sleepy")


def build_model_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centred, labelled and motion-censored frames: the table the mixed models fit."""
    return model_frame(frames_of(spark, base_dir)).select(
        "id", "session", "sleepy", "condition", "time", "framewise_displacement", "global_signal",
        "global_signal_log", "mean", "mean_log", "res", "res_log", "eyes_closed", "fd",
    )


def motion_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of displacement below 1 mm in 30 equal bins over all scans."""
    keyed = fr_src.ingest_frames(fr_src.landed_frames(spark, base_dir))
    return histogram(spark, keyed, "framewise_displacement", 0.0, HISTOGRAM_UPPER, HISTOGRAM_BINS)


def signal_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long table of global signal: 'all' frames, plus 'clean' or 'flagged' per screened frame."""
    s = screen(frames_of(spark, base_dir))
    second = F.when(F.col("filter") == 1, F.lit("flagged")).otherwise(F.lit("clean"))
    pairs = F.array(
        F.struct(F.lit("all").alias("series"), F.col("global_signal").alias("value")),
        F.struct(second.alias("series"), F.col("global_signal").alias("value")),
    )
    long = s.select("id", "session", "condition", "time", F.explode(pairs).alias("p"))
    return long.select("id", "session", "condition", "time", "p.series", "p.value").where(
        F.col("value").isNotNull()
    )


def scan_motion_summary_of(frames: DataFrame) -> DataFrame:
    """Per-scan motion and data-quality summary of a keyed frame table with ``session``."""
    fd = F.col("framewise_displacement")
    return frames.groupBy("id", "session").agg(
        F.count_distinct("time").alias("n_frames"),
        F.count(F.when(fd.isNull(), F.lit(1))).alias("n_unknown"),
        F.count(F.when(fd > F.lit(MOTION_FLAG_LIMIT), F.lit(1))).alias("n_flagged"),
        F.count(F.when((F.col("time") > 1) & (fd < F.lit(MOTION_CENSOR_LIMIT)), F.lit(1))).alias("n_retained"),
        F.avg(fd).alias("mean_fd"),
        F.max(fd).alias("max_fd"),
        F.avg("global_signal").alias("mean_gs"),
        F.count(F.when(F.col("global_signal") == 0.0, F.lit(1))).alias("n_zero_gs"),
    )


def scan_motion_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-scan frames, unknown, flagged and retained counts, mean displacement and signal."""
    keyed = fr_src.ingest_frames(fr_src.landed_frames(spark, base_dir))
    keyed = keyed.withColumn("session", (F.col("scan_session") + F.lit(FRAME_SESSION_OFFSET)).cast("int"))
    return scan_motion_summary_of(keyed)


def condition_frame_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean global signal by condition at each frame: all screened frames and low-motion frames."""
    s = screen(frames_of(spark, base_dir))
    clean = (F.col("filter") == 0) & F.col("global_signal").isNotNull()
    return s.groupBy("condition", "time").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.avg("global_signal").alias("mean_all"),
        F.count(F.when(clean, F.lit(1))).alias("n_clean"),
        F.avg(F.when(clean, F.col("global_signal"))).alias("mean_clean"),
    )


def condition_signal_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean raw and log signal per subject and condition over all frames (the centring values)."""
    return group_means(frames_of(spark, base_dir)).select("id", "sleepy", "n_frames", "mean", "mean_log")


def motion_censor_sensitivity(
    spark: SparkSession, base_dir: str, thresholds: tuple[float, ...] = CENSOR_THRESHOLDS
) -> DataFrame:
    """Frames and subjects kept per condition by each candidate censoring limit."""
    s = frames_of(spark, base_dir).where(F.col("time") > 1)
    s = s.withColumn("condition", condition_label(F.col("sleepy")))
    fd = F.col("framewise_displacement")
    aggs = [F.count(F.lit(1)).alias("n_frames")]
    for i, t in enumerate(thresholds):
        kept = fd < F.lit(float(t))
        aggs.append(F.count(F.when(kept, F.lit(1))).alias(f"k{i}"))
        aggs.append(F.count_distinct(F.when(kept, F.col("id"))).alias(f"s{i}"))
    per = s.groupBy("condition").agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(float(t)).alias("threshold"), F.col(f"k{i}").alias("n_kept"), F.col(f"s{i}").alias("n_subjects_kept")
        )
        for i, t in enumerate(thresholds)
    ])
    long = per.select("condition", "n_frames", F.explode(rows).alias("r"))
    return long.select(
        "condition", "r.threshold", "n_frames", "r.n_kept",
        (F.col("r.n_kept") / F.col("n_frames")).alias("share_kept"), "r.n_subjects_kept",
    )


def subject_condition_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-subject mean signal after full sleep and after deprivation on modelled frames, and the difference."""
    m = model_frame(frames_of(spark, base_dir)).where(F.col("sleepy").isNotNull())
    full = F.col("sleepy") == 0
    dep = F.col("sleepy") == 1
    per = m.groupBy("id").agg(
        F.count(F.when(full, F.lit(1))).alias("n_full"),
        F.count(F.when(dep, F.lit(1))).alias("n_deprived"),
        F.avg(F.when(full, F.col("global_signal"))).alias("mean_full"),
        F.avg(F.when(dep, F.col("global_signal"))).alias("mean_deprived"),
        F.avg(F.when(full, F.col("res"))).alias("res_full"),
        F.avg(F.when(dep, F.col("res"))).alias("res_deprived"),
    )
    return per.select(
        "id", "n_full", "n_deprived", "mean_full", "mean_deprived",
        (F.col("mean_deprived") - F.col("mean_full")).alias("diff"), "res_full", "res_deprived",
    )


def approx_motion_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate displacement quartiles and 95th percentile per condition over screened frames."""
    s = screen(frames_of(spark, base_dir))
    q = F.percentile_approx("framewise_displacement", [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = s.groupBy("condition").agg(F.count("framewise_displacement").alias("n_frames"), q.alias("q"))
    return agg.select(
        "condition", "n_frames",
        *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q95"])],
    )
