"""Landed beat and breath files: validation, de-duplication of deliveries, quarantine.

Each landed table has one row per file line: ``file_name``, ``line_no``, the
event value (a sample index) and ``landed_at``. Files can land twice in the same
delivery (exact copies) or be re-sent later; for every ``(file_name, line_no)``
only the latest delivery counts. Keys come from the file name alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.config import LINE_RUN, LINES_PER_TASK, MAX_LINE_TASKS, SIGNALS, Signal
from restwave.functions.names import event_match, event_match_keys, once
from restwave.operators.joins import join_lookup
from restwave.session import cut_lineage
from restwave.sources.tables import read_table, write_table

RECORDING = ["modality", "id", "session"]


def landed_signal(spark: SparkSession, base_dir: str, signal: Signal) -> DataFrame:
    """Rows of one event table with a common schema: source, file_name, line_no, value, landed_at."""
    df = read_table(spark, base_dir, signal.table)
    return df.select(
        F.lit(signal.table).alias("source"),
        F.lit(signal.modality).alias("table_modality"),
        "file_name",
        "line_no",
        F.col(signal.value_column).cast("bigint").alias("value"),
        "landed_at",
    )


def landed_events(spark: SparkSession, base_dir: str, signals=SIGNALS) -> DataFrame:
    """Both event tables stacked, keeping each row's source table."""
    parts = [landed_signal(spark, base_dir, s) for s in signals]
    return reduce(DataFrame.unionByName, parts)


def with_event_keys(df: DataFrame) -> DataFrame:
    """Add id, session, task and modality from the file name, and ``valid_name``.

    A name is valid when it matches the event pattern exactly and its recording
    word is the signal of the table it landed in.
    """
    return _with_keys(df.select("*", once(event_match(F.col("file_name"))).alias("_match"))).drop("_match")


def _with_keys(df: DataFrame) -> DataFrame:
    keys = event_match_keys(F.col("_match"))
    out = df.withColumns(
        {"id": keys["id"], "session": keys["session"], "task": keys["task"], "modality": keys["recording"]}
    )
    valid = (
        F.col("id").isNotNull()
        & F.col("session").isNotNull()
        & (F.col("modality") == F.col("table_modality"))
    )
    return out.withColumn("valid_name", F.coalesce(valid, F.lit(False)))


def event_file_names(raw: DataFrame) -> DataFrame:
    """Distinct landed file names with their keys and validity, materialised in the shared folder."""
    return cut_lineage(with_event_keys(raw.select("source", "table_modality", "file_name").distinct()))


def keyed_rows(raw: DataFrame) -> DataFrame:
    """Landed rows of validly named files with their keys.

    Names are parsed on every row. A join with a table of names would gather a file that
    holds a large share of all lines in one task once there are too many names to broadcast.
    """
    return with_event_keys(raw).where("valid_name").drop("table_modality", "valid_name")


def latest_lines(df: DataFrame, keys: list[str], value_columns: list[str], n_rows: int | None = None) -> DataFrame:
    """For each ``keys`` group keep the values of the latest ``landed_at``.

    Rows of one landing with equal keys are exact copies, so ``max_by`` over
    ``landed_at`` picks the latest delivery's values. The last of ``keys`` is the
    line number; ``file_name`` is among the others.

    Hardly any two rows are of the same line, so an aggregate before the shuffle would
    hold every row that a task reads. Rows are therefore shuffled first, in runs of
    lines, to as many tasks as their number asks for, up to ``MAX_LINE_TASKS``: what a
    task holds depends neither on how much it reads nor on how long a file is.
    ``n_rows`` is their number, or more, where the caller knows it.
    """
    n_tasks = line_tasks(df.count() if n_rows is None else n_rows)
    return _latest_in_runs(df, keys, value_columns, n_tasks).drop("_run")


def line_tasks(n_rows: int) -> int:
    """The number of tasks that settle ``n_rows`` landed lines."""
    return min(-(-n_rows // LINES_PER_TASK) or 1, MAX_LINE_TASKS)


def _latest_in_runs(df: DataFrame, keys: list[str], value_columns: list[str], n_tasks: int) -> DataFrame:
    """``latest_lines`` with ``_run``, spread over the tasks by file name and run."""
    runs = df.withColumn("_run", _run_of(keys[-1])).repartition(n_tasks, "file_name", "_run")
    aggs = [F.max_by(c, "landed_at").alias(c) for c in value_columns]
    return runs.groupBy(*keys, "_run").agg(F.max("landed_at").alias("landed_at"), *aggs)


def _run_of(line: str) -> Column:
    return F.expr(f"`{line}` div {LINE_RUN}")


def _latest_keyed(raw: DataFrame) -> DataFrame:
    """Latest delivery of every line of validly named files, with the keys of the name.

    A name is parsed once for each run of lines, and joined where the lines of that run are:
    no line is shuffled again, and a long file stays spread over many tasks. The signal is that
    of the table, which a valid name repeats, so a filter on it reads the lines of one table only.
    """
    n_tasks = line_tasks(raw.count())
    lines = _latest_in_runs(raw, ["source", "table_modality", "file_name", "line_no"], ["value"], n_tasks)
    names = raw.select("file_name", _run_of("line_no").alias("_run")).distinct().repartition(n_tasks, "file_name", "_run")
    keys = event_match_keys(F.col("_match"))
    names = names.select("*", once(event_match(F.col("file_name"))).alias("_match")).select(
        "file_name", "_run", keys["id"].alias("id"), keys["session"].alias("session"), keys["task"].alias("task"),
        keys["recording"].alias("_recording"),
    ).where("id IS NOT NULL AND session IS NOT NULL")
    # A plain equality would become a further key of the join, and all lines would be shuffled again for it.
    same_signal = F.coalesce(F.col("_recording") == F.col("table_modality"), F.lit(False))
    keyed = lines.join(names.hint("shuffle_hash"), ["file_name", "_run"]).where(same_signal)
    return keyed.select(
        "source", "file_name", "line_no", "landed_at", "value", "id", "session", "task", F.col("table_modality").alias("modality")
    )


def valid_event_lines(spark: SparkSession, base_dir: str, signals=SIGNALS) -> DataFrame:
    """Latest delivery of every line of validly named event files (values may be NULL)."""
    return _latest_keyed(landed_events(spark, base_dir, signals))


def ingest_events(spark: SparkSession, base_dir: str, signals=SIGNALS) -> DataFrame:
    """Keyed, de-duplicated event table: one row per (modality, id, session, line_no) with a value.

    Columns: modality, id, session, task, line_no, epoch, landed_at. Values 0 and
    repeated epochs are kept; line order is kept as ``line_no``.
    """
    return ingest_landed(landed_events(spark, base_dir, signals))


def ingest_landed(raw: DataFrame) -> DataFrame:
    """``ingest_events`` over landed rows (source, table_modality, file_name, line_no, value, landed_at)."""
    lines = _latest_keyed(raw)
    return lines.where(F.col("value").isNotNull()).select(
        "modality", "id", "session", "task", "line_no",
        F.col("value").alias("epoch"), "landed_at",
    )


def event_series(ingested: DataFrame) -> DataFrame:
    """Event sample indices >= 1 per recording: (modality, id, session, epoch).

    Repeated indices are kept here; the rate operator drops them in the same
    shuffle that orders each recording.
    """
    return ingested.where(F.col("epoch") >= 1).select(*RECORDING, "epoch")


def recordings(ingested: DataFrame) -> DataFrame:
    """Distinct recordings holding at least one non-NULL value."""
    return ingested.select(*RECORDING).distinct()


def quarantine_event_files(spark: SparkSession, base_dir: str, signals=SIGNALS) -> DataFrame:
    """Landed event files whose names cannot be keyed, with row counts, for follow-up."""
    return quarantine_landed(landed_events(spark, base_dir, signals))


def quarantine_landed(raw: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """``quarantine_event_files`` over landed rows, optionally with their parsed name table."""
    names = event_file_names(raw) if names is None else names
    bad = names.where(~F.col("valid_name")).select("source", "file_name")
    counts = raw.groupBy("source", "file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("line_no").alias("n_lines"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return join_lookup(counts, bad, ["source", "file_name"], "left_semi")


def blank_value_lines(spark: SparkSession, base_dir: str, signals=SIGNALS) -> DataFrame:
    """Lines of validly named files whose latest delivery holds no value."""
    return valid_event_lines(spark, base_dir, signals).where(F.col("value").isNull())


def stage_event_lines(spark: SparkSession, base_dir: str, out_dir: str, signals=SIGNALS) -> DataFrame:
    """Write the latest delivery of every validly named line (blanks included) and both quarantines.

    The lines table is written once, partitioned by modality; the event table,
    the blank-value quarantine and everything downstream read it back instead of
    de-duplicating the landed rows again. Returns the written lines.
    """
    raw = landed_events(spark, base_dir, signals)
    names = event_file_names(raw)
    path = f"{out_dir}/_lines"
    write_table(_latest_keyed(raw), path, ["modality"])
    lines = spark.read.parquet(path)
    write_table(quarantine_landed(raw, names), f"{out_dir}/quarantine/bad_names")
    write_table(lines.where(F.col("value").isNull()), f"{out_dir}/quarantine/blank_values")
    return lines


def lines_to_events(lines: DataFrame) -> DataFrame:
    """The keyed event table from latest lines: rows with a value, value as ``epoch``."""
    return lines.where(F.col("value").isNotNull()).select(
        "modality", "id", "session", "task", "line_no", F.col("value").alias("epoch"), "landed_at"
    )


def run_event_ingest(spark: SparkSession, base_dir: str, out_dir: str, signals=SIGNALS) -> str:
    """Write the event table partitioned by modality, plus both quarantine tables.

    Returns the path of the event table.
    """
    events_path = f"{out_dir}/events"
    lines = stage_event_lines(spark, base_dir, out_dir, signals)
    write_table(lines_to_events(lines), events_path, ["modality"])
    return events_path
