"""What one task holds does not grow with the lines that have landed or with the length of a file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from restwave.operators.rates import event_neighbours, event_rates
from restwave.plans.events import recording_extent, recording_quality, sample_grid_fill
from restwave.sources import events as ev_src

FILE = "sub-{}_ses-2_task-rest_recording-{}_physio.tsv"
LANDED = datetime(2026, 1, 5)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _write(spark, folder, table, column, rows):
    schema = f"file_name string, line_no bigint, {column} bigint, landed_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")


def test_lines_are_shuffled_in_runs_before_they_are_settled(spark, monkeypatch):
    monkeypatch.setattr(ev_src, "LINES_PER_TASK", 1000)
    monkeypatch.setattr(ev_src, "LINE_RUN", 100)
    name = FILE.format(1, "cardiac")
    first = spark.range(1, 10_001).select(F.lit(name).alias("file_name"), F.col("id").alias("line_no"), F.col("id").alias("value"), F.lit(1).alias("landed_at"))
    again = first.where("line_no <= 10").withColumns({"value": F.lit(0).cast("bigint"), "landed_at": F.lit(2)})
    found = ev_src.latest_lines(first.unionByName(again), ["file_name", "line_no"], ["value"])
    assert "HashAggregate" not in _plan(found).rpartition("Exchange")[2]
    assert found.select("line_no").distinct().count() == found.count() == 10_000
    assert found.agg(F.sum("value")).first()[0] == sum(range(11, 10_001))
    held = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(held) > 5 and max(held) < 5000


def test_lines_are_shuffled_once_and_tasks_hold_no_rows_to_sort_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ev_src, "LINES_PER_TASK", 1)
    monkeypatch.setattr(ev_src, "LINE_RUN", 10)
    beats = [(FILE.format(1, "cardiac"), i, 80 * i, LANDED) for i in range(1, 301)]
    # A breath file that landed among the beats, made up for the test.
    _write(spark, tmp_path, "heartbeats", "cardiac", [*beats, (FILE.format(1, "respiratory"), 1, 7, LANDED)])
    _write(spark, tmp_path, "breaths", "respiratory", [(FILE.format(1, "respiratory"), 1, 9, LANDED)])
    found = ev_src.ingest_events(spark, str(tmp_path))
    # One shuffle of the lines, and two of the names: to tell them apart, and to their lines.
    plan = _plan(found.where("modality = 'cardiac'"))
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count(f", {ev_src.MAX_LINE_TASKS}), REPARTITION_BY_NUM") == 2
    assert sorted(r["epoch"] for r in found.collect()) == sorted([9, *(b[2] for b in beats)])


def test_repeated_events_are_dropped_without_a_table_of_all(spark):
    rows = [("cardiac", 1, 2, e) for e in (5, 5, 9, 20, 20, 20, 31)]
    found = event_neighbours(spark.createDataFrame(rows, "modality string, id bigint, session int, epoch bigint"), block_samples=10)
    assert "HashAggregate" not in _plan(found)
    got = sorted(tuple(r) for r in found.select("epoch", "prev1", "prev2", "next_epoch").collect())
    assert got == [(5, None, None, 9), (9, 5, None, 20), (20, 9, 5, 31), (31, 20, 9, None)]


def test_samples_are_made_where_their_events_are_and_long_gaps_are_filled(spark, tmp_path):
    beats = [*range(10, 2000, 70), 3000]
    _write(spark, tmp_path, "heartbeats", "cardiac", [(FILE.format(1, "cardiac"), i + 1, e, LANDED) for i, e in enumerate(beats)])
    _write(spark, tmp_path, "breaths", "respiratory", [(FILE.format(1, "respiratory"), 1, 3, LANDED)])
    grid = sample_grid_fill(spark, str(tmp_path), chunk_samples=100).where("modality = 'cardiac'")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = grid.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r["epoch"] for r in rows) == list(range(1, 3001))
    assert len({r["task"] for r in rows if r["epoch"] < beats[-2]}) == 1
    held = {r["epoch"]: r["bpm_fill"] for r in rows}
    assert held[79] is None and held[beats[-2]] == held[2999] and abs(held[3000] - 6000 / (3000 - beats[-2])) < 1e-9


def test_lines_of_a_recording_are_counted_in_many_tasks(spark, tmp_path):
    rest, again = FILE.format(1, "cardiac"), FILE.format(1, "cardiac").replace("rest", "again")
    beats = [(rest, 1, 0), (rest, 2, 80), (rest, 3, 80), (rest, 4, None), (again, 2, 160), (again, 4, None), (again, 5, 80)]
    _write(spark, tmp_path, "heartbeats", "cardiac", [(*b, LANDED) for b in beats])
    _write(spark, tmp_path, "breaths", "respiratory", [(FILE.format(1, "respiratory"), 1, None, LANDED)])
    extent = recording_extent(spark, str(tmp_path))
    # One row per line and one per event, each dealt out by its own number, before anything is counted.
    assert "Expand" not in _plan(extent)
    assert [tuple(r)[:8] for r in extent.collect()] == [("cardiac", 1, 2, 5, 1, 2, 80, 160)]
    quality = recording_quality(spark, str(tmp_path)).first()
    assert (quality["n_rates"], quality["n_repeat"], quality["zero_start"]) == (1, 1, True)
