"""Each job with a SQL statement of its result matches DuckDB on small and odd tables."""

from __future__ import annotations

import os

import pytest

from restwave.plans import audits, audits_sql, events, events_sql, frames, frames_sql
from tests.compare import assert_same_rows

CASES = {
    "quarantine_event_files": (events.quarantine_event_files, events_sql.QUARANTINE_EVENT_FILES_SQL),
    "ingest_event_files": (events.ingest_event_files, events_sql.INGEST_EVENT_FILES_SQL),
    "recording_conditions": (events.recording_conditions, events_sql.RECORDING_CONDITIONS_SQL),
    "recording_keys": (events.recording_keys, events_sql.RECORDING_KEYS_SQL),
    "distinct_recordings": (events.distinct_recordings, events_sql.DISTINCT_RECORDINGS_SQL),
    "recording_extent": (events.recording_extent, events_sql.RECORDING_EXTENT_SQL),
    "event_rates": (events.event_rates, events_sql.EVENT_RATES_SQL),
    "rolling_event_stats": (events.rolling_event_stats, events_sql.ROLLING_EVENT_STATS_SQL),
    "masked_rolling_event_stats": (events.masked_rolling_event_stats, events_sql.MASKED_ROLLING_EVENT_STATS_SQL),
    "rate_traces": (events.rate_traces, events_sql.RATE_TRACES_SQL),
    "recording_quality": (events.recording_quality, events_sql.RECORDING_QUALITY_SQL),
    "subject_condition_rates": (events.subject_condition_rates, events_sql.SUBJECT_CONDITION_RATES_SQL),
    "overnight_hourly": (events.overnight_hourly, events_sql.OVERNIGHT_HOURLY_SQL),
    "rejection_audit": (events.rejection_audit_job, events_sql.REJECTION_AUDIT_SQL),
    "rejection_reasons": (events.rejection_reasons_job, events_sql.REJECTION_REASONS_SQL),
    "harmonise_designs": (frames.harmonise_designs, frames_sql.HARMONISE_DESIGNS_SQL),
    "design_conflicts": (frames.design_conflicts_job, frames_sql.DESIGN_CONFLICTS_SQL),
    "ingest_frame_files": (frames.ingest_frame_files, frames_sql.INGEST_FRAME_FILES_SQL),
    "prepare_frames": (frames.prepare_frames, frames_sql.PREPARE_FRAMES_SQL),
    "screen_frames": (frames.screen_frames, frames_sql.SCREEN_FRAMES_SQL),
    "build_model_frame": (frames.build_model_frame, frames_sql.BUILD_MODEL_FRAME_SQL),
    "motion_histogram": (frames.motion_histogram, frames_sql.MOTION_HISTOGRAM_SQL),
    "signal_traces": (frames.signal_traces, frames_sql.SIGNAL_TRACES_SQL),
    "scan_motion_summary": (frames.scan_motion_summary, frames_sql.SCAN_MOTION_SUMMARY_SQL),
    "condition_frame_profile": (frames.condition_frame_profile, frames_sql.CONDITION_FRAME_PROFILE_SQL),
    "condition_signal_means": (frames.condition_signal_means, frames_sql.CONDITION_SIGNAL_MEANS_SQL),
    "motion_censor_sensitivity": (frames.motion_censor_sensitivity, frames_sql.MOTION_CENSOR_SENSITIVITY_SQL),
    "subject_condition_signal": (frames.subject_condition_signal, frames_sql.SUBJECT_CONDITION_SIGNAL_SQL),
    "delivery_log": (audits.delivery_log, audits_sql.DELIVERY_LOG_SQL),
    "session_coverage": (audits.session_coverage, audits_sql.SESSION_COVERAGE_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, base), base, sql)
