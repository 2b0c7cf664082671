"""Jobs over the landed beat and breath tables.

Every job reads the event tables of one folder, keeps only validly named files,
lets the latest delivery of each file line count, and works per recording
``(modality, id, session)``. Signals are processed separately because their
sampling rates, and so their window lengths, differ; results are stacked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.config import (
    DEFAULT_BLOCK_SAMPLES,
    DOUBLE_TRIGGER_SAMPLES,
    MAX_TICKS,
    OVERNIGHT_FILE,
    SIGNALS,
    Signal,
)
from restwave.functions.conditions import condition_label, crossover_condition, mask_outside, positive_log, within
from restwave.operators.blocks import spread
from restwave.operators.rates import event_rates as rates_of
from restwave.operators.joins import join_lookup
from restwave.operators.rolling import rolling_summary, tick_points
from restwave.session import cut_lineage, run_dir
from restwave.sources import events as ev_src
from restwave.sources.designs import pilot_orders
from restwave.sources.rejections import read_rejections, rejected_keys, rejection_audit, rejection_reasons
from restwave.sources.tables import read_table, write_table

RECORDING = ["modality", "id", "session"]
STATS = ["mean_30s", "sd_30s", "mean_fill_30s", "sd_fill_30s", "auc_30s", "auc_sd_30s"]
RATE_COLUMNS = ["time", "time_delta", "bpm", "bpm_auc_epoch", "bpm_auc_1sec"]


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _signal_series(ingested: DataFrame, signal: Signal) -> DataFrame:
    return ev_src.event_series(ingested.where(F.col("modality") == signal.modality))


def signal_rates(ingested: DataFrame, signal: Signal, block_samples: int = DEFAULT_BLOCK_SAMPLES) -> DataFrame:
    """Rates of one signal's events (keeps ``block`` and ``next_epoch`` for later windows)."""
    return rates_of(_signal_series(ingested, signal), signal.hz, RECORDING, block_samples)


def all_rates(ingested: DataFrame, block_samples: int = DEFAULT_BLOCK_SAMPLES) -> DataFrame:
    """Rates of every event of both signals."""
    return _stack([signal_rates(ingested, s, block_samples) for s in SIGNALS])


def recording_sleepy(recs: DataFrame, pilot: DataFrame, session_offset: int = 0) -> DataFrame:
    """Attach ``order`` and ``sleepy`` to recordings keyed by (…, id, session)."""
    orders = pilot_orders(pilot)
    joined = join_lookup(recs, orders, "id", "left")
    return joined.withColumn(
        "sleepy", crossover_condition(F.col("session") + F.lit(int(session_offset)), F.col("order"))
    )


def _with_sleepy(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    """Add ``sleepy`` to rows keyed by recording, from the design lookup (no join on recordings)."""
    return recording_sleepy(rows, read_table(spark, base_dir, "pilot_design")).drop("order")


def _sleepy_table(spark: SparkSession, base_dir: str, ingested: DataFrame) -> DataFrame:
    recs = ev_src.recordings(ingested)
    return recording_sleepy(recs, read_table(spark, base_dir, "pilot_design")).select(*RECORDING, "sleepy")


def _clean(df: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    return join_lookup(df, rejected_keys(read_rejections(spark, base_dir)), RECORDING, "left_anti")


# ---------------------------------------------------------------------------
# ingestion and keys


def ingest_event_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load landed event rows into one keyed, de-duplicated table, written partitioned by modality.

    Rows of malformed file names and lines whose latest delivery is blank are
    written to quarantine tables beside it.
    """
    out_dir = out_dir or run_dir(spark, "event-ingest")
    path = ev_src.run_event_ingest(spark, base_dir, out_dir)
    return spark.read.parquet(path).select(
        "modality", "id", "session", "task", "line_no", "epoch", "landed_at"
    )


def quarantine_event_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed event files whose names cannot be keyed, with their row counts."""
    return ev_src.quarantine_event_files(spark, base_dir)


def recording_conditions(spark: SparkSession, base_dir: str, session_offset: int = 0) -> DataFrame:
    """Condition (sleep deprived or not) of every event recording from the design and session."""
    ingested = ev_src.ingest_events(spark, base_dir)
    recs = ev_src.recordings(ingested)
    out = recording_sleepy(recs, read_table(spark, base_dir, "pilot_design"), session_offset)
    return out.select(*RECORDING, "order", "sleepy", condition_label(F.col("sleepy")).alias("label"))


def recording_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted clean event recordings per signal, with their condition."""
    ingested = ev_src.ingest_events(spark, base_dir)
    clean = _clean(_sleepy_table(spark, base_dir, ingested), spark, base_dir)
    return clean.orderBy(*RECORDING)


def distinct_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings per signal and condition, before and after removing rejected ones."""
    ingested = ev_src.ingest_events(spark, base_dir)
    recs = _sleepy_table(spark, base_dir, ingested)
    marked = recs.join(
        rejected_keys(read_rejections(spark, base_dir)).withColumn("rejected", F.lit(True)), RECORDING, "left"
    )
    return marked.groupBy("modality", "sleepy").agg(
        F.count(F.lit(1)).alias("n_recordings"),
        F.count(F.when(F.col("rejected").isNull(), F.lit(1))).alias("n_clean"),
        F.count_distinct("id").alias("n_subjects"),
    )


def recording_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, span and event count of every event recording."""
    lines = ev_src.valid_event_lines(spark, base_dir)
    hz = _hz_col()
    is_event = F.col("value") >= 1
    # Files of one recording may repeat line numbers and values, so each is first brought to one row.
    by_line = spread(lines, *RECORDING, "line_no").groupBy(*RECORDING, "line_no").agg(
        F.max(F.col("value").isNull().cast("int")).alias("blank"),
        F.count("value").alias("n_values"),
        F.max("landed_at").alias("last_landed"),
    )
    sizes = by_line.groupBy(*RECORDING).agg(
        F.count("line_no").alias("n_lines"),
        F.sum("blank").alias("n_null"),
        F.sum("n_values").alias("n_values"),
        F.max("last_landed").alias("last_landed"),
    )
    events = spread(lines.where(is_event).select(*RECORDING, "value"), *RECORDING, "value").distinct()
    spans = events.groupBy(*RECORDING).agg(
        F.count("value").alias("n_events"), F.min("value").alias("first_epoch"), F.max("value").alias("last_epoch")
    )
    agg = sizes.join(spans, RECORDING, "left").fillna(0, ["n_events"])
    return agg.where(F.col("n_values") > 0).select(
        *RECORDING, "n_lines", "n_null", "n_events", "first_epoch", "last_epoch",
        ((F.col("last_epoch") - F.col("first_epoch")) / hz).alias("duration_s"),
        "last_landed",
    )


# ---------------------------------------------------------------------------
# rates and rolling statistics


def event_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instantaneous rates and trapezoid areas per event of every validly named recording."""
    ingested = ev_src.ingest_events(spark, base_dir)
    return all_rates(ingested).select(*RECORDING, "epoch", *RATE_COLUMNS)


def _rolling_all(
    ingested: DataFrame,
    stats: tuple[str, ...],
    with_ticks: bool = False,
    carry: tuple[str, ...] = (),
    rate_mask: bool = False,
    max_ticks: int | None = MAX_TICKS,
    block_samples: int = DEFAULT_BLOCK_SAMPLES,
    signals: tuple[Signal, ...] = SIGNALS,
    early_area: bool = False,
) -> DataFrame:
    parts = []
    # Rates feed the event rows, the halo rows, the partition list and the tick
    # list; they are materialised once for all signals (one plan, so the
    # de-duplication of landed rows is shared) instead of recomputed for each.
    all_signal_rates = cut_lineage(_stack([signal_rates(ingested, s, block_samples) for s in signals]))
    for s in signals:
        rates = all_signal_rates.where(F.col("modality") == s.modality)
        rate_column = "bpm"
        if rate_mask:
            rates = rates.withColumn("bpm_masked", mask_outside(F.col("bpm"), s.plausible_lo, s.plausible_hi))
            rate_column = "bpm_masked"
        ticks = None
        if with_ticks:
            extent = rates.groupBy(*RECORDING).agg(F.max("epoch").alias("last_epoch"))
            ticks = tick_points(extent, s.window, RECORDING, max_ticks).drop("k")
        parts.append(
            rolling_summary(
                rates, s.window, s.hz, RECORDING, ticks, stats, rate_column, block_samples, carry, early_area
            )
        )
    return _stack(parts)


def rolling_event_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-weighted trailing 30-second mean and SD of the rate at every event."""
    ingested = ev_src.ingest_events(spark, base_dir)
    out = _rolling_all(ingested, ("event",))
    return out.select(*RECORDING, "epoch", "n_window", "mean_30s", "sd_30s")


def rolling_filled_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time-weighted trailing 30-second mean and SD of the carried-forward rate at every event."""
    ingested = ev_src.ingest_events(spark, base_dir)
    out = _rolling_all(ingested, ("fill",))
    return out.select(*RECORDING, "epoch", "n_filled", "mean_fill_30s", "sd_fill_30s")


def rolling_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 30-second area under the rate per second, and its SD, at every event."""
    ingested = ev_src.ingest_events(spark, base_dir)
    out = _rolling_all(ingested, ("auc",), early_area=True)
    return out.select(*RECORDING, "epoch", "auc_30s", "auc_sd_30s")


def masked_rolling_event_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing rate mean and SD with implausible rates removed before windowing, clean recordings."""
    ingested = _clean(ev_src.ingest_events(spark, base_dir), spark, base_dir)
    out = _rolling_all(ingested, ("event",), rate_mask=True)
    return out.select(*RECORDING, "epoch", "n_window", "mean_30s", "sd_30s")


def observed_and_ticks(spark: SparkSession, base_dir: str, with_events: bool = True) -> DataFrame:
    """Rolling statistics of all recordings at events and ticks, with sleepy and the rates."""
    ingested = ev_src.ingest_events(spark, base_dir)
    return observed_of(ingested, read_table(spark, base_dir, "pilot_design"), with_events)


def observed_of(
    ingested: DataFrame, pilot: DataFrame, with_events: bool = True, with_ticks: bool = True,
    max_ticks: int | None = MAX_TICKS,
) -> DataFrame:
    """Rolling statistics at events (and ticks) of a keyed event table, with sleepy and the rates."""
    carry = ("bpm", "bpm_auc_epoch", "bpm_auc_1sec") if with_events else ()
    rolled = _rolling_all(
        ingested, ("event", "fill", "auc"), with_ticks=with_ticks, carry=carry, max_ticks=max_ticks
    )
    if not with_events:
        rolled = rolled.where("is_tick")
    # The condition depends only on the subject's order and the session, so it is
    # attached per row from the (size-checked) design lookup, never by a join
    # keyed on recordings, which would put a long recording into one task.
    return recording_sleepy(rolled, pilot).drop("order")


def run_prepare_events(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Whole event job: write raw and clean observed and tick tables, partitioned by modality.

    Landed rows are de-duplicated once (with both quarantines written beside
    them); the rolling pass runs once and is written, then split into the four
    tables.
    """
    ingested = ev_src.lines_to_events(ev_src.stage_event_lines(spark, base_dir, out_dir))
    rolled = observed_of(ingested, read_table(spark, base_dir, "pilot_design"))
    stage = f"{out_dir}/_rolled"
    write_table(rolled, stage, ["modality"])
    staged = spark.read.parquet(stage)
    observed = staged.where("is_event").select(
        *RECORDING, "sleepy", "time", "epoch", "bpm", "bpm_auc_epoch", "bpm_auc_1sec", *STATS
    )
    ticks = staged.where("is_tick").select(*RECORDING, "sleepy", "time", "epoch", *STATS)
    rejected = rejected_keys(read_rejections(spark, base_dir))
    paths = {}
    for name, df in (("observed", observed), ("summary30s", ticks)):
        write_table(df, f"{out_dir}/{name}", ["modality"])
        raw_table = spark.read.parquet(f"{out_dir}/{name}")
        write_table(join_lookup(raw_table, rejected, RECORDING, "left_anti"), f"{out_dir}/{name}_clean", ["modality"])
        paths[name] = f"{out_dir}/{name}"
        paths[f"{name}_clean"] = f"{out_dir}/{name}_clean"
    return paths


def prepare_event_observed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-event rates and trailing 30-second statistics of clean recordings, both signals."""
    out_dir = out_dir or run_dir(spark, "prepare-events")
    paths = run_prepare_events(spark, base_dir, out_dir)
    return spark.read.parquet(paths["observed_clean"]).select(
        "modality", "id", "session", "sleepy", "time", "epoch", "bpm", "bpm_auc_epoch", "bpm_auc_1sec", *STATS
    )


def run_prepare_ticks(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write raw and clean tick tables (statistics every 30 s), partitioned by modality."""
    ingested = ev_src.lines_to_events(ev_src.stage_event_lines(spark, base_dir, out_dir))
    ticks = observed_of(ingested, read_table(spark, base_dir, "pilot_design"), with_events=False).select(
        *RECORDING, "sleepy", "time", "epoch", *STATS
    )
    write_table(ticks, f"{out_dir}/summary30s", ["modality"])
    raw = spark.read.parquet(f"{out_dir}/summary30s")
    rejected = rejected_keys(read_rejections(spark, base_dir))
    write_table(join_lookup(raw, rejected, RECORDING, "left_anti"), f"{out_dir}/summary30s_clean", ["modality"])
    return {"summary30s": f"{out_dir}/summary30s", "summary30s_clean": f"{out_dir}/summary30s_clean"}


def prepare_event_ticks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trailing 30-second statistics at ticks every 30 s of each clean recording, both signals."""
    out_dir = out_dir or run_dir(spark, "prepare-ticks")
    paths = run_prepare_ticks(spark, base_dir, out_dir)
    return spark.read.parquet(paths["summary30s_clean"]).select(
        "modality", "id", "session", "sleepy", "time", "epoch", *STATS
    )


def clean_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick statistics of clean recordings with ``k`` (tick number) and sleepy, not written."""
    ticks = _clean(observed_and_ticks(spark, base_dir, with_events=False), spark, base_dir)
    k = F.round(F.col("time") / F.lit(30.0)).cast("int")
    return ticks.withColumn("k", k)


def condition_tick_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean 30-second rate by condition at each tick across clean recordings."""
    ticks = clean_ticks(spark, base_dir)
    return ticks.groupBy("modality", "sleepy", "k").agg(
        F.count(F.lit(1)).alias("n_recordings"),
        F.avg("mean_30s").alias("mean_rate"),
        F.stddev_samp("mean_30s").alias("sd_rate"),
        F.avg("mean_fill_30s").alias("mean_fill"),
    )


def heart_breath_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heart and breathing summaries of the same subject and session at common ticks."""
    ticks = clean_ticks(spark, base_dir)
    hr = ticks.where(F.col("modality") == "cardiac").select(
        "id", "session", "k", "sleepy", F.col("mean_30s").alias("hr_mean"), F.col("mean_fill_30s").alias("hr_fill")
    )
    br = ticks.where(F.col("modality") == "respiratory").select(
        "id", "session", "k", F.col("mean_30s").alias("br_mean"), F.col("mean_fill_30s").alias("br_fill")
    )
    return hr.join(br, ["id", "session", "k"]).select(
        "id", "session", "k", "sleepy", "hr_mean", "hr_fill", "br_mean", "br_fill"
    )


# ---------------------------------------------------------------------------
# grid, traces and screens


def sample_grid_fill(spark: SparkSession, base_dir: str, chunk_samples: int = 65536) -> DataFrame:
    """One row per sample of every recording with the last known rate carried forward.

    Each event covers the samples up to the next event (the first event also
    covers the samples before it, with no rate). Coverage longer than ``chunk_samples``
    is cut into chunks that are spread over tasks before being expanded, so a long
    gap does not expand inside one task. All other samples are made where their events
    are, so no event is shuffled again for them.
    """
    ingested = ev_src.ingest_events(spark, base_dir)
    rates = all_rates(ingested).select(*RECORDING, "epoch", "next_epoch", "bpm", "time_delta")
    first = F.col("time_delta").isNull()
    spans = rates.select(
        *RECORDING, "epoch", "bpm",
        F.when(first, F.lit(1).cast("bigint")).otherwise(F.col("epoch")).alias("lo"),
        F.coalesce(F.col("next_epoch") - F.lit(1), F.col("epoch")).alias("hi"),
    )
    c = int(chunk_samples)
    long = F.col("hi") - F.col("lo") >= F.lit(c)
    chunks = spans.where(long).select(
        *RECORDING, "epoch", "bpm", "lo", "hi",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(hi - lo) div {c}"))).alias("chunk"),
    ).repartition(*RECORDING, "epoch", "chunk")
    chunks = spans.where(~long).withColumn("chunk", F.lit(0).cast("bigint")).unionByName(chunks)
    start = F.col("lo") + F.col("chunk") * F.lit(c)
    stop = F.least(F.col("hi"), start + F.lit(c - 1))
    grid = chunks.select(*RECORDING, "epoch", "bpm", F.explode(F.sequence(start, stop)).alias("s"))
    is_event = F.col("s") == F.col("epoch")
    return grid.select(
        *RECORDING,
        F.col("s").alias("epoch"),
        is_event.alias("is_event"),
        F.when(is_event, F.col("bpm")).alias("bpm"),
        F.when(F.col("s") >= F.col("epoch"), F.col("bpm")).alias("bpm_fill"),
    )


def _plausible(modality_col: str = "modality"):
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for s in SIGNALS:
        lo = F.when(F.col(modality_col) == s.modality, F.lit(s.plausible_lo)).otherwise(lo)
        hi = F.when(F.col(modality_col) == s.modality, F.lit(s.plausible_hi)).otherwise(hi)
    return lo, hi


def rate_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate over time per clean recording, raw and masked to the plausible range, on a log scale."""
    ingested = _clean(ev_src.ingest_events(spark, base_dir), spark, base_dir)
    rates = all_rates(ingested).where(F.col("bpm").isNotNull())
    rates = _with_sleepy(spark, base_dir, rates)
    lo, hi = _plausible()
    bpm_filter = F.when((F.col("bpm") >= lo) & (F.col("bpm") <= hi), F.col("bpm"))
    label = F.coalesce(condition_label(F.col("sleepy")), F.lit("unknown"))
    series = F.concat(F.lit("sub-"), F.col("id").cast("string"), F.lit(" ses-"), F.col("session").cast("string"), F.lit(" "), label)
    return rates.select(
        *RECORDING, series.alias("series"), "time", "bpm", bpm_filter.alias("bpm_filter"),
        positive_log(F.col("bpm")).alias("log_bpm"), positive_log(bpm_filter).alias("log_bpm_filter"),
    )


def recording_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-recording artefact screen: implausible share, double triggers, longest gap, repeats."""
    ingested = ev_src.ingest_events(spark, base_dir)
    return recording_quality_of(ingested)


def recording_quality_of(ingested: DataFrame) -> DataFrame:
    """Quality screen from a keyed event table (see ``ingest_events``)."""
    rates = all_rates(ingested)
    lo, hi = _plausible()
    interval = F.col("epoch") - F.col("prev_epoch")
    rated = rates.groupBy(*RECORDING).agg(
        F.count("bpm").alias("n_rates"),
        F.count(F.when(~((F.col("bpm") >= lo) & (F.col("bpm") <= hi)), F.lit(1))).alias("n_out"),
        F.count(F.when(interval <= F.lit(DOUBLE_TRIGGER_SAMPLES), F.lit(1))).alias("n_double"),
        F.max("time_delta").alias("max_gap_s"),
    )
    # An epoch is repeated when several lines hold it: its first line is then not its last.
    epochs = spread(ingested.select(*RECORDING, "epoch", "line_no"), *RECORDING, "epoch").groupBy(*RECORDING, "epoch").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
        F.max((F.col("line_no") == 1) & (F.col("epoch") == 0)).alias("zero_start"),
    )
    screened = epochs.groupBy(*RECORDING).agg(
        F.count(F.when(F.col("first_line") < F.col("last_line"), F.lit(1))).alias("n_repeat"),
        F.max("zero_start").alias("zero_start"),
    )
    out = screened.join(rated, RECORDING, "left")
    return out.select(
        *RECORDING,
        F.coalesce("n_rates", F.lit(0)).cast("bigint").alias("n_rates"),
        F.try_divide(F.col("n_out").cast("double"), F.col("n_rates").cast("double")).alias("share_out"),
        F.coalesce("n_double", F.lit(0)).cast("bigint").alias("n_double"),
        "max_gap_s",
        F.col("n_repeat").cast("bigint").alias("n_repeat"),
        F.coalesce("zero_start", F.lit(False)).alias("zero_start"),
    )


def _hz_col(modality_col: str = "modality"):
    hz = F.lit(None).cast("double")
    for s in SIGNALS:
        hz = F.when(F.col(modality_col) == s.modality, F.lit(float(s.hz))).otherwise(hz)
    return hz


def subject_condition_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean plausible rate per subject and condition over clean recordings, and the paired difference."""
    ingested = _clean(ev_src.ingest_events(spark, base_dir), spark, base_dir)
    rates = _with_sleepy(spark, base_dir, all_rates(ingested))
    lo, hi = _plausible()
    ok = (F.col("bpm") >= lo) & (F.col("bpm") <= hi)
    full = ok & (F.col("sleepy") == 0)
    dep = ok & (F.col("sleepy") == 1)
    per_id = rates.groupBy("modality", "id").agg(
        F.count(F.when(full, F.lit(1))).alias("n_full"),
        F.count(F.when(dep, F.lit(1))).alias("n_deprived"),
        F.avg(F.when(full, F.col("bpm"))).alias("mean_full"),
        F.avg(F.when(dep, F.col("bpm"))).alias("mean_deprived"),
    )
    subjects = ev_src.recordings(ingested).select("modality", "id").distinct()
    out = subjects.join(per_id, ["modality", "id"], "left")
    return out.select(
        "modality", "id",
        F.coalesce("n_full", F.lit(0)).cast("bigint").alias("n_full"),
        F.coalesce("n_deprived", F.lit(0)).cast("bigint").alias("n_deprived"),
        "mean_full", "mean_deprived",
        (F.col("mean_deprived") - F.col("mean_full")).alias("diff"),
    )


def overnight_hourly(spark: SparkSession, base_dir: str, file_name: str = OVERNIGHT_FILE) -> DataFrame:
    """Hour-by-hour beat count and rate of the continuous overnight cardiac recording."""
    raw = ev_src.landed_signal(spark, base_dir, SIGNALS[0]).where(F.col("file_name") == file_name)
    lines = ev_src.latest_lines(raw, ["file_name", "line_no"], ["value"])
    events = lines.where(F.col("value") >= 1).select(
        F.lit("cardiac").alias("modality"), F.lit(0).cast("bigint").alias("id"), F.lit(0).alias("session"),
        F.col("value").alias("epoch"),
    )
    rates = rates_of(events, SIGNALS[0].hz)
    hour = F.expr("(epoch - 1) div 360000")
    implausible = ~within(F.col("bpm"), SIGNALS[0].plausible_lo, SIGNALS[0].plausible_hi)
    return rates.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_beats"),
        F.avg("bpm").alias("mean_bpm"),
        F.min("bpm").alias("min_bpm"),
        F.max("bpm").alias("max_bpm"),
        F.count(F.when(implausible, F.lit(1))).alias("n_implausible"),
    )


def approx_rate_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th rate percentiles per signal and condition, clean recordings."""
    ingested = _clean(ev_src.ingest_events(spark, base_dir), spark, base_dir)
    rates = _with_sleepy(spark, base_dir, all_rates(ingested))
    q = F.percentile_approx("bpm", [0.05, 0.5, 0.95], accuracy)
    agg = rates.groupBy("modality", "sleepy").agg(F.count("bpm").alias("n_rates"), q.alias("q"))
    return agg.select(
        "modality", "sleepy", "n_rates",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )


# ---------------------------------------------------------------------------
# rejection list


def rejection_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which rejections hit a landed recording, which hit nothing, which were entered twice."""
    raw = ev_src.landed_events(spark, base_dir)
    names = ev_src.event_file_names(raw).where("valid_name")
    recs = join_lookup(raw.select("source", "file_name").distinct(), names, ["source", "file_name"]).select(*RECORDING).distinct()
    lines = ev_src.valid_event_lines(spark, base_dir)
    counts = lines.groupBy(*RECORDING).agg(F.count_distinct("value").alias("n_events"))
    return rejection_audit(read_rejections(spark, base_dir), recs, counts)


def rejection_reasons_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised rejection phrases per signal with line, recording and reviewer counts."""
    return rejection_reasons(read_rejections(spark, base_dir))


# ---------------------------------------------------------------------------
# caller-supplied statistics and transforms


def rolling_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 30-second maximum rate at every event, skipping NULL rates and propagating them.

    An example of turning a reducer into a trailing sample-window statistic with
    ``operators.per_recording.rolling_aggregate``.
    """
    from restwave.operators.per_recording import rolling_aggregate as rolled

    ingested = ev_src.ingest_events(spark, base_dir)
    parts = []
    for s in SIGNALS:
        rates = signal_rates(ingested, s).select(*RECORDING, "epoch", "bpm")
        skip = rolled(rates, "bpm", F.max, s.window, RECORDING, True, "max_bpm_30s")
        parts.append(rolled(skip, "bpm", F.max, s.window, RECORDING, False, "max_bpm_30s_strict"))
    return _stack(parts).select(*RECORDING, "epoch", "bpm", "max_bpm_30s", "max_bpm_30s_strict")


def trailing_event_count(window: int):
    """A pandas transform: number of events in the trailing window of each event."""
    import numpy as np
    import pandas as pd

    def transform(pdf: pd.DataFrame) -> pd.DataFrame:
        e = pdf["epoch"].to_numpy()
        first = np.searchsorted(e, e - window, side="right")
        out = pdf[["modality", "id", "session", "epoch"]].copy()
        out["n_events_30s"] = (np.arange(len(e)) - first + 1).astype("int64")
        return out

    return transform


def apply_per_recording(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply a caller's pandas transform (here: trailing 30-second event counts) to every recording."""
    from restwave.operators.per_recording import apply_per_recording as apply

    ingested = ev_src.ingest_events(spark, base_dir)
    schema = "modality string, id bigint, session int, epoch bigint, n_events_30s bigint"
    parts = []
    for s in SIGNALS:
        series = spread(_signal_series(ingested, s), *RECORDING, "epoch").distinct()
        parts.append(apply(series, trailing_event_count(s.window), schema, s.window - 1, RECORDING))
    return _stack(parts)
