"""Landed scanner confound files: validation, latest delivery per line, typed motion values.

Each row is one frame (volume) of a resting-state scan; the file line number is
the frame number. Displacement arrives as text ('n/a' on the first frame).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.functions.conditions import lenient_number
from restwave.functions.names import frame_match, frame_match_keys, once
from restwave.sources.events import latest_lines
from restwave.session import cut_lineage
from restwave.operators.joins import join_lookup
from restwave.sources.tables import read_table, write_table

FRAME_VALUES = ["global_signal", "framewise_displacement", "dvars", "csf", "white_matter", "trans_x", "rot_z"]
FRAME_KEYS = ["id", "scan_session", "time"]


def landed_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "confound_frames")


def with_frame_keys(df: DataFrame) -> DataFrame:
    return _with_keys(df.select("*", once(frame_match(F.col("file_name"))).alias("_match"))).drop("_match")


def _with_keys(df: DataFrame) -> DataFrame:
    keys = frame_match_keys(F.col("_match"))
    out = df.withColumns({"id": keys["id"], "scan_session": keys["scan_session"]})
    valid = F.col("id").isNotNull() & F.col("scan_session").isNotNull()
    return out.withColumn("valid_name", F.coalesce(valid, F.lit(False)))


def frame_file_names(raw: DataFrame) -> DataFrame:
    """Distinct confound file names with their keys and validity, materialised in the shared folder."""
    return cut_lineage(with_frame_keys(raw.select("file_name").distinct()))


def ingest_frames(raw: DataFrame) -> DataFrame:
    """Keyed frame table: one row per (id, scan_session, time) of validly named files.

    The latest delivery of each file line counts; displacement text is parsed as
    a number after trimming, with 'n/a', junk and NULL read as NULL.
    """
    matched = raw.select("*", once(frame_match(F.col("file_name"))).alias("_match"))
    typed = _with_keys(matched).where("valid_name").select(
        "file_name", "_match", "line_no", "landed_at",
        F.col("global_signal").cast("double").alias("global_signal"),
        lenient_number(F.col("framewise_displacement")).alias("framewise_displacement"),
        *[F.col(c).cast("double").alias(c) for c in ["dvars", "csf", "white_matter", "trans_x", "rot_z"]],
    )
    lines = _with_keys(latest_lines(typed, ["file_name", "_match", "line_no"], FRAME_VALUES, raw.count()))
    return lines.select(
        "id", "scan_session", F.col("line_no").cast("int").alias("time"), *FRAME_VALUES, "landed_at",
    )


def quarantine_frame_files(raw: DataFrame) -> DataFrame:
    """Confound files whose names cannot be keyed, with their row counts."""
    bad = frame_file_names(raw).where(~F.col("valid_name")).select("file_name")
    counts = raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("line_no").alias("n_lines"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return join_lookup(counts, bad, "file_name", "left_semi")


def run_frame_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the keyed frame table and the quarantine of malformed names; returns the table path."""
    raw = landed_frames(spark, base_dir)
    path = f"{out_dir}/frames"
    write_table(ingest_frames(raw), path)
    write_table(quarantine_frame_files(raw), f"{out_dir}/quarantine/bad_names")
    return path
