"""File names, list ids and rejection phrases that end unusually, made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from restwave.functions.names import event_name_keys, frame_name_keys
from restwave.sources.rejections import PHRASE_TAIL_PATTERN


def test_names_with_a_final_newline_are_invalid(spark):
    event, frame = "sub-1_ses-2_task-rest_recording-cardiac_physio.tsv", "sub-1_ses-2_task-rest_desc-confounds_regressors.tsv"
    rows = spark.createDataFrame([(event, frame), (event + "\n", frame + "\n")], "event string, frame string")
    found = rows.select(event_name_keys(F.col("event"))["id"].alias("a"), frame_name_keys(F.col("frame"))["id"].alias("b")).collect()
    assert [tuple(r) for r in found] == [(1, 1), (None, None)]


def test_phrases_lose_dots_on_both_sides_of_the_marker(spark):
    phrases = ["noisy… (see notes).", "noisy (see notes)", "noisy...", "noisy", "a. b (see notes) c", "(see notes)"]
    rows = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    found = rows.select(F.regexp_replace("phrase", PHRASE_TAIL_PATTERN, "").alias("phrase")).collect()
    assert [r["phrase"] for r in found] == ["noisy", "noisy", "noisy", "noisy", "a. b (see notes) c", ""]
