"""Audits across all landed tables: deliveries, coverage of the crossover design, volumes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restwave.config import FRAME_SESSION_OFFSET, SIGNALS
from restwave.operators.joins import join_lookup
from restwave.sources import events as ev_src
from restwave.sources import frames as fr_src
from restwave.sources.designs import harmonise, read_designs
from restwave.sources.tables import read_table


def _landings(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    """Rows of each landed table as (source, file_name, line_no, landed_at, value).

    ``value`` is the line's content as text (all non-key columns), so that lines
    can be compared across landings with NULL equal to NULL.
    """
    parts = []
    for s in SIGNALS:
        df = read_table(spark, base_dir, s.table)
        parts.append(df.select(
            F.lit(s.table).alias("source"), "file_name", "line_no", "landed_at",
            F.col(s.value_column).cast("string").alias("value"),
        ))
    frames = read_table(spark, base_dir, "confound_frames")
    parts.append(frames.select(
        F.lit("confound_frames").alias("source"), "file_name", "line_no", "landed_at",
        F.to_json(F.struct(*[F.col(c) for c in fr_src.FRAME_VALUES])).alias("value"),
    ))
    return parts


def delivery_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landing of each file: rows, lines, copies, new lines, changed lines, line range.

    Copies within a landing collapse first (one row per landing and line); then
    each line is compared with its latest earlier landing by a window over
    (file, line), which is fine-grained whatever the size of a file.
    """
    logs = []
    for part in _landings(spark, base_dir):
        per_line = part.groupBy("source", "file_name", "line_no", "landed_at").agg(
            F.count(F.lit(1)).alias("n"), F.first("value").alias("value")
        )
        w = Window.partitionBy("source", "file_name", "line_no").orderBy("landed_at")
        prev = F.lag("value").over(w)
        first_seen = F.lag("landed_at").over(w).isNull()
        marked = per_line.select(
            "source", "file_name", "line_no", "landed_at", "n",
            first_seen.alias("is_new"),
            (~first_seen & ~F.col("value").eqNullSafe(prev)).alias("is_changed"),
        )
        logs.append(marked.groupBy("source", "file_name", "landed_at").agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("is_new"), F.lit(1))).alias("n_new"),
            F.count(F.when(F.col("is_changed"), F.lit(1))).alias("n_changed"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        ))
    out = reduce(DataFrame.unionByName, logs)
    return out.select(
        "source", "file_name", "landed_at", F.col("n_rows").cast("bigint").alias("n_rows"), "n_lines",
        (F.col("n_rows") - F.col("n_lines")).cast("bigint").alias("n_copies"), "n_new", "n_changed",
        "first_line", "last_line",
    )


def _recording_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(signal, id, session) of validly named files with at least one row."""
    raw = ev_src.landed_events(spark, base_dir)
    names = ev_src.event_file_names(raw).where("valid_name")
    files = join_lookup(raw.select("source", "file_name").distinct(), names, ["source", "file_name"])
    events = files.select(F.col("modality").alias("signal"), "id", "session")
    fr = fr_src.frame_file_names(fr_src.landed_frames(spark, base_dir)).where("valid_name")
    frames = fr.select(
        F.lit("frames").alias("signal"), "id",
        (F.col("scan_session") + F.lit(FRAME_SESSION_OFFSET)).cast("int").alias("session"),
    )
    return events.unionByName(frames).distinct()


def session_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subject: sessions that arrived per signal, the harmonised order, and completeness."""
    recs = _recording_sessions(spark, base_dir)
    per_id = recs.groupBy("id").agg(
        *[
            F.array_sort(F.collect_set(F.when(F.col("signal") == sig, F.col("session")))).alias(f"{name}_sessions")
            for sig, name in (("cardiac", "cardiac"), ("respiratory", "respiratory"), ("frames", "frame"))
        ]
    )
    pilot, main = read_designs(spark, base_dir)
    design = harmonise(pilot, main).select("id", "randomization")
    ids = per_id.select("id").unionByName(design.select("id")).distinct()
    out = ids.join(per_id, "id", "left").join(design, "id", "left")
    empty = F.array().cast("array<int>")
    cols = {c: F.coalesce(F.col(c), empty) for c in ("cardiac_sessions", "respiratory_sessions", "frame_sessions")}
    out = out.withColumns(cols)
    two = (F.size("cardiac_sessions") >= 2) | (F.size("respiratory_sessions") >= 2) | (F.size("frame_sessions") >= 2)
    return out.select(
        "id", "cardiac_sessions", "respiratory_sessions", "frame_sessions", "randomization",
        (two & F.col("randomization").isNotNull()).alias("complete"),
    )


def approx_distinct_subjects(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows, and approximate distinct subjects and recordings, landed per table and month."""
    ev = ev_src.keyed_rows(ev_src.landed_events(spark, base_dir)).select("source", "id", "session", "landed_at")
    raw_frames = fr_src.landed_frames(spark, base_dir)
    names = fr_src.frame_file_names(raw_frames).where("valid_name").select("file_name", "id", "scan_session")
    fr = join_lookup(raw_frames, names, "file_name").select(
        F.lit("confound_frames").alias("source"), "id", F.col("scan_session").alias("session"), "landed_at"
    )
    rows = ev.unionByName(fr)
    month = F.to_date(F.date_trunc("month", F.col("landed_at")))
    return rows.groupBy("source", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", rsd).alias("n_subjects"),
        F.approx_count_distinct(F.struct("id", "session"), rsd).alias("n_recordings"),
    )
