"""Reference SQL (DuckDB dialect) stating what the whole-study jobs return."""

from __future__ import annotations

from restwave.plans.events_sql import EVENT_BASE
from restwave.plans.frames_sql import FRAME_BASE

# Condition by study session, which is the file name's number minus 1.
STUDY_SLEEPY = "CAST(((session - 1 = 1 AND ord = 2) OR (session - 1 = 2 AND ord = 1)) AS INTEGER)"

HEART_RATE_VARIABILITY_SQL = EVENT_BASE + f""",
beats AS (
    SELECT id, session, 10 * (epoch - lag(epoch) OVER w) AS own, 10 * (lag(epoch) OVER w - lag(epoch, 2) OVER w) AS before
    FROM events WHERE modality = 'cardiac' AND (modality, id, session) NOT IN (SELECT (modality, id, session) FROM rejected)
    WINDOW w AS (PARTITION BY id, session ORDER BY epoch)
),
steps AS (
    SELECT id, session, CASE WHEN own BETWEEN 600 AND 2000 THEN own END AS ms,
        CASE WHEN own BETWEEN 600 AND 2000 AND before BETWEEN 600 AND 2000 THEN own - before END AS step
    FROM beats
),
measures AS (
    SELECT id, session, count(ms) AS n_intervals, avg(ms) AS mean_ms, stddev_samp(ms) AS sdnn_ms, count(step) AS n_pairs,
        sqrt(avg(step * step)) AS rmssd_ms, avg(CASE WHEN step IS NOT NULL THEN CAST(abs(step) > 50 AS DOUBLE) END) AS pnn50
    FROM steps GROUP BY id, session
)
SELECT m.id, session, {STUDY_SLEEPY} AS sleepy, n_intervals, mean_ms, sdnn_ms, n_pairs, rmssd_ms, pnn50
FROM measures m LEFT JOIN orders o ON m.id = o.id
"""

# All columns of the sleep-loss effects but the p-value, for which there is no SQL function.
SLEEP_LOSS_DIFFERENCES_SQL = f"""
WITH event_means AS (
    SELECT * FROM ({EVENT_BASE}
        SELECT CASE modality WHEN 'cardiac' THEN 'heart_rate' ELSE 'breathing_rate' END AS measure, r.id, {STUDY_SLEEPY} AS sleepy, avg(bpm) AS value
        FROM rates2 r LEFT JOIN orders o ON r.id = o.id
        WHERE (modality, r.id, session) NOT IN (SELECT (modality, id, session) FROM rejected)
            AND CASE modality WHEN 'cardiac' THEN bpm BETWEEN 30 AND 100 ELSE bpm BETWEEN 7 AND 30 END
        GROUP BY ALL)
),
frame_means AS (
    SELECT * FROM ({FRAME_BASE}
        SELECT id, sleepy, avg(global_signal) AS global_signal, avg(res) AS signal_deviation, avg(fd) AS motion FROM mframe GROUP BY ALL)
),
means AS (
    SELECT * FROM event_means
    UNION ALL SELECT 'global_signal', id, sleepy, global_signal FROM frame_means
    UNION ALL SELECT 'signal_deviation', id, sleepy, signal_deviation FROM frame_means
    UNION ALL SELECT 'motion', id, sleepy, motion FROM frame_means
),
pairs AS (
    SELECT a.measure, a.value AS full_sleep, b.value AS deprived
    FROM means a JOIN means b ON a.measure = b.measure AND a.id = b.id
    WHERE a.sleepy = 0 AND b.sleepy = 1 AND a.value IS NOT NULL AND b.value IS NOT NULL
),
found AS (
    SELECT measure, count(*) AS n, avg(full_sleep) AS f, avg(deprived) AS d, avg(deprived - full_sleep) AS diff, stddev_samp(deprived - full_sleep) AS sd
    FROM pairs GROUP BY measure
)
SELECT names.measure, coalesce(n, 0) AS n_subjects, f AS mean_full, d AS mean_deprived, diff AS mean_diff, sd AS sd_diff,
    diff * sqrt(n) / nullif(sd, 0) AS t
FROM (VALUES ('heart_rate'), ('breathing_rate'), ('global_signal'), ('signal_deviation'), ('motion')) names(measure)
LEFT JOIN found ON names.measure = found.measure
"""
