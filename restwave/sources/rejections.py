"""The list of recordings rejected after visual inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.functions.conditions import normalise_space
from restwave.operators.joins import join_lookup
from restwave.sources.tables import read_table

# A rejection phrase may end with dots or ellipses and a "(see notes)" marker between them.
PHRASE_TAIL_PATTERN = r"[\s.…]*+(?:\(see notes\)[\s.…]*+)?\z"


def read_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rejected_recordings")


def rejected_keys(rejected: DataFrame) -> DataFrame:
    """Distinct (modality, id, session) keys to remove from the event tables."""
    return rejected.select(
        F.col("signal").alias("modality"), F.col("id").cast("bigint").alias("id"),
        F.col("session").cast("int").alias("session"),
    ).distinct()


def remove_rejected(df: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join of a table keyed by (modality, id, session) with the rejection list."""
    return join_lookup(df, rejected_keys(rejected), ["modality", "id", "session"], "left_anti")


def rejection_audit(rejected: DataFrame, recordings: DataFrame, event_counts: DataFrame) -> DataFrame:
    """Per distinct rejection key: entries, distinct reasons, whether it hit a recording, events.

    ``recordings`` holds (modality, id, session) of validly named files;
    ``event_counts`` holds (modality, id, session, n_events).
    """
    reasons = normalise_space(F.col("reason"))
    entries = rejected.groupBy("signal", "id", "session").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct(reasons).alias("n_reasons"),
    )
    rec = recordings.select(
        F.col("modality").alias("signal"), "id", "session", F.lit(True).alias("matched")
    ).distinct()
    counts = event_counts.select(F.col("modality").alias("signal"), "id", "session", "n_events")
    out = entries.join(rec, ["signal", "id", "session"], "left").join(
        counts, ["signal", "id", "session"], "left"
    )
    return out.select(
        "signal", F.col("id").cast("bigint").alias("id"), F.col("session").cast("int").alias("session"),
        "n_entries", "n_reasons",
        F.coalesce("matched", F.lit(False)).alias("matched"),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
    )


def rejection_phrases(rejected: DataFrame) -> DataFrame:
    """One row per normalised phrase of each rejection line.

    Reasons are split on ';'; each phrase is trimmed, lower-cased and loses a
    trailing "(see notes)" marker and trailing dots or ellipses. Empty phrases
    and NULL reasons give no row. ``line`` identifies the rejection line.
    """
    rows = rejected.withColumn("line", F.monotonically_increasing_id())
    exploded = rows.where(F.col("reason").isNotNull()).select(
        "signal", "id", "session", "reviewer", "line",
        F.explode(F.split(F.col("reason"), ";")).alias("raw"),
    )
    phrase = F.lower(normalise_space(F.col("raw")))
    phrase = normalise_space(F.regexp_replace(phrase, PHRASE_TAIL_PATTERN, ""))
    return exploded.select("signal", "id", "session", "reviewer", "line", phrase.alias("phrase")).where(
        F.col("phrase") != ""
    )


def rejection_reasons(rejected: DataFrame) -> DataFrame:
    """Phrase counts per signal: lines, distinct recordings and distinct reviewers."""
    return rejection_phrases(rejected).groupBy("signal", "phrase").agg(
        F.count_distinct("line").alias("n_lines"),
        F.count_distinct("id", "session").alias("n_recordings"),
        F.count_distinct("reviewer").alias("n_reviewers"),
    )
