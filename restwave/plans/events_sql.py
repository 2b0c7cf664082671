"""Reference SQL (DuckDB dialect) stating what the event jobs return.

Each constant is a complete query over the landed tables registered as views
under their table names. Tests run them next to the Spark jobs and compare.
"""

from __future__ import annotations

EVENT_NAME = r"^sub-([0-9]+)_ses-([0-9]+)_task-([A-Za-z]+)_recording-([a-z]+)_physio\.tsv$"

EVENT_BASE = f"""
WITH landed AS (
    SELECT 'heartbeats' AS source, 'cardiac' AS table_modality, file_name, line_no, CAST(cardiac AS BIGINT) AS value, landed_at
    FROM heartbeats
    UNION ALL
    SELECT 'breaths', 'respiratory', file_name, line_no, CAST(respiratory AS BIGINT), landed_at FROM breaths
),
keyed AS (
    SELECT *,
        TRY_CAST(regexp_extract(file_name, '{EVENT_NAME}', 1) AS BIGINT) AS id,
        TRY_CAST(regexp_extract(file_name, '{EVENT_NAME}', 2) AS INTEGER) AS session,
        regexp_extract(file_name, '{EVENT_NAME}', 3) AS task,
        regexp_extract(file_name, '{EVENT_NAME}', 4) AS modality,
        regexp_full_match(file_name, '{EVENT_NAME}') AS matched
    FROM landed
),
valid AS (
    SELECT * FROM keyed
    WHERE matched AND modality = table_modality AND id IS NOT NULL AND session IS NOT NULL
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source, file_name, line_no ORDER BY landed_at DESC) AS rn
        FROM valid
    ) WHERE rn = 1
),
ingested AS (
    SELECT modality, id, session, task, line_no, value AS epoch, landed_at FROM latest WHERE value IS NOT NULL
),
recs AS (SELECT DISTINCT modality, id, session FROM ingested),
events AS (SELECT DISTINCT modality, id, session, epoch FROM ingested WHERE epoch >= 1),
timed AS (
    SELECT *, epoch / CASE modality WHEN 'cardiac' THEN 100.0 ELSE 25.0 END AS time,
        CASE modality WHEN 'cardiac' THEN 100 ELSE 25 END AS hz
    FROM events
),
d1 AS (
    SELECT *, time - lag(time) OVER (PARTITION BY modality, id, session ORDER BY epoch) AS time_delta,
        epoch - lag(epoch) OVER (PARTITION BY modality, id, session ORDER BY epoch) AS gap
    FROM timed
),
d2 AS (
    SELECT *, 60.0 / time_delta AS bpm FROM d1
),
rates AS (
    SELECT *, time_delta * (bpm + lag(bpm) OVER (PARTITION BY modality, id, session ORDER BY epoch)) / 2.0 AS bpm_auc_epoch
    FROM d2
),
rates2 AS (SELECT *, bpm_auc_epoch / time_delta AS bpm_auc_1sec FROM rates),
pilot_lines AS (
    SELECT id, CASE WHEN order_1fullsleepfirst_2sleepdeprivedfirst IN (1, 2)
        THEN order_1fullsleepfirst_2sleepdeprivedfirst END AS o
    FROM pilot_design
),
orders AS (
    SELECT id, CASE WHEN count(*) = count(o) AND min(o) = max(o) THEN min(o) END AS ord
    FROM pilot_lines GROUP BY id
),
conditions AS (
    SELECT r.modality, r.id, r.session, o.ord,
        CAST(((r.session = 1 AND o.ord = 2) OR (r.session = 2 AND o.ord = 1)) AS INTEGER) AS sleepy
    FROM recs r LEFT JOIN orders o ON r.id = o.id
),
rejected AS (SELECT DISTINCT signal AS modality, id, session FROM rejected_recordings),
clean AS (
    SELECT c.* FROM conditions c
    WHERE NOT EXISTS (SELECT 1 FROM rejected x WHERE x.modality = c.modality AND x.id = c.id AND x.session = c.session)
),
plausible AS (
    SELECT 'cardiac' AS modality, 30.0 AS lo, 100.0 AS hi UNION ALL SELECT 'respiratory', 7.0, 30.0
)
"""

QUARANTINE_EVENT_FILES_SQL = EVENT_BASE + """
SELECT source, file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM keyed
WHERE NOT (matched AND modality = table_modality AND id IS NOT NULL AND session IS NOT NULL)
GROUP BY source, file_name
"""

INGEST_EVENT_FILES_SQL = EVENT_BASE + """
SELECT modality, id, session, task, line_no, epoch, landed_at FROM ingested
"""

RECORDING_CONDITIONS_SQL = EVENT_BASE + """
SELECT modality, id, session, ord AS "order", sleepy,
    CASE sleepy WHEN 1 THEN 'sleep deprived' WHEN 0 THEN 'full sleep' END AS label
FROM conditions
"""

RECORDING_KEYS_SQL = EVENT_BASE + """
SELECT modality, id, session, sleepy FROM clean ORDER BY modality, id, session
"""

DISTINCT_RECORDINGS_SQL = EVENT_BASE + """
SELECT c.modality, c.sleepy, count(*) AS n_recordings,
    count(*) FILTER (WHERE x.id IS NULL) AS n_clean, count(DISTINCT c.id) AS n_subjects
FROM conditions c LEFT JOIN rejected x ON x.modality = c.modality AND x.id = c.id AND x.session = c.session
GROUP BY c.modality, c.sleepy
"""

RECORDING_EXTENT_SQL = EVENT_BASE + """
SELECT modality, id, session,
    count(DISTINCT line_no) AS n_lines,
    count(DISTINCT line_no) FILTER (WHERE value IS NULL) AS n_null,
    count(DISTINCT value) FILTER (WHERE value >= 1) AS n_events,
    min(value) FILTER (WHERE value >= 1) AS first_epoch,
    max(value) FILTER (WHERE value >= 1) AS last_epoch,
    (max(value) FILTER (WHERE value >= 1) - min(value) FILTER (WHERE value >= 1))
        / CASE modality WHEN 'cardiac' THEN 100.0 ELSE 25.0 END AS duration_s,
    max(landed_at) AS last_landed
FROM latest
GROUP BY modality, id, session
HAVING count(value) > 0
"""

EVENT_RATES_SQL = EVENT_BASE + """
SELECT modality, id, session, epoch, time, time_delta, bpm, bpm_auc_epoch, bpm_auc_1sec FROM rates2
"""

ROLLING_EVENT_STATS_SQL = EVENT_BASE + """
, win AS (
    SELECT modality, id, session, epoch, hz,
        count(bpm) OVER w AS n_window, avg(bpm) OVER w AS m, stddev_samp(bpm) OVER w AS s
    FROM rates2
    WINDOW w AS (PARTITION BY modality, id, session ORDER BY epoch
                 RANGE BETWEEN (30 * hz - 1) PRECEDING AND CURRENT ROW)
)
SELECT modality, id, session, epoch,
    CASE WHEN epoch >= 30 * hz THEN n_window END AS n_window,
    CASE WHEN epoch >= 30 * hz THEN m END AS mean_30s,
    CASE WHEN epoch >= 30 * hz THEN s END AS sd_30s
FROM win
"""

MASKED_ROLLING_EVENT_STATS_SQL = EVENT_BASE + """
, masked AS (
    SELECT r.*, CASE WHEN r.bpm BETWEEN p.lo AND p.hi THEN r.bpm END AS bpm_masked
    FROM rates2 r JOIN plausible p ON p.modality = r.modality
    WHERE EXISTS (SELECT 1 FROM clean c WHERE c.modality = r.modality AND c.id = r.id AND c.session = r.session)
),
win AS (
    SELECT modality, id, session, epoch, hz,
        count(bpm_masked) OVER w AS n_window, avg(bpm_masked) OVER w AS m, stddev_samp(bpm_masked) OVER w AS s
    FROM masked
    WINDOW w AS (PARTITION BY modality, id, session ORDER BY epoch
                 RANGE BETWEEN (30 * hz - 1) PRECEDING AND CURRENT ROW)
)
SELECT modality, id, session, epoch,
    CASE WHEN epoch >= 30 * hz THEN n_window END AS n_window,
    CASE WHEN epoch >= 30 * hz THEN m END AS mean_30s,
    CASE WHEN epoch >= 30 * hz THEN s END AS sd_30s
FROM win
"""

RATE_TRACES_SQL = EVENT_BASE + """
, traced AS (
    SELECT r.*, c.sleepy, CASE WHEN r.bpm BETWEEN p.lo AND p.hi THEN r.bpm END AS bpm_filter
    FROM rates2 r JOIN clean c ON c.modality = r.modality AND c.id = r.id AND c.session = r.session
    JOIN plausible p ON p.modality = r.modality
    WHERE r.bpm IS NOT NULL
)
SELECT modality, id, session,
    'sub-' || CAST(id AS VARCHAR) || ' ses-' || CAST(session AS VARCHAR) || ' ' ||
        coalesce(CASE sleepy WHEN 1 THEN 'sleep deprived' WHEN 0 THEN 'full sleep' END, 'unknown') AS series,
    time, bpm, bpm_filter,
    CASE WHEN bpm > 0 THEN ln(bpm) END AS log_bpm,
    CASE WHEN bpm_filter > 0 THEN ln(bpm_filter) END AS log_bpm_filter
FROM traced
"""

RECORDING_QUALITY_SQL = EVENT_BASE + """
, rated AS (
    SELECT r.modality, r.id, r.session, count(r.bpm) AS n_rates,
        count(*) FILTER (WHERE NOT (r.bpm BETWEEN p.lo AND p.hi)) AS n_out,
        count(*) FILTER (WHERE r.gap <= 5) AS n_double,
        max(r.time_delta) AS max_gap_s
    FROM rates2 r JOIN plausible p ON p.modality = r.modality
    GROUP BY r.modality, r.id, r.session
),
repeats AS (
    SELECT modality, id, session, count(*) FILTER (WHERE n > 1) AS n_repeat FROM (
        SELECT modality, id, session, epoch, count(DISTINCT line_no) AS n FROM ingested GROUP BY ALL
    ) GROUP BY ALL
),
zero AS (
    SELECT modality, id, session, bool_or(line_no = 1 AND epoch = 0) AS zero_start FROM ingested GROUP BY ALL
)
SELECT z.modality, z.id, z.session, coalesce(r.n_rates, 0) AS n_rates,
    CAST(r.n_out AS DOUBLE) / nullif(r.n_rates, 0) AS share_out,
    coalesce(r.n_double, 0) AS n_double, r.max_gap_s, q.n_repeat, coalesce(z.zero_start, false) AS zero_start
FROM zero z JOIN repeats q USING (modality, id, session)
LEFT JOIN rated r USING (modality, id, session)
"""

SUBJECT_CONDITION_RATES_SQL = EVENT_BASE + """
, joined AS (
    SELECT r.modality, r.id, c.sleepy, CASE WHEN r.bpm BETWEEN p.lo AND p.hi THEN r.bpm END AS ok_bpm
    FROM rates2 r JOIN clean c ON c.modality = r.modality AND c.id = r.id AND c.session = r.session
    JOIN plausible p ON p.modality = r.modality
),
per AS (
    SELECT modality, id,
        count(ok_bpm) FILTER (WHERE sleepy = 0) AS n_full,
        count(ok_bpm) FILTER (WHERE sleepy = 1) AS n_deprived,
        avg(ok_bpm) FILTER (WHERE sleepy = 0) AS mean_full,
        avg(ok_bpm) FILTER (WHERE sleepy = 1) AS mean_deprived
    FROM joined GROUP BY modality, id
),
subjects AS (SELECT DISTINCT modality, id FROM clean)
SELECT s.modality, s.id, coalesce(p.n_full, 0) AS n_full, coalesce(p.n_deprived, 0) AS n_deprived,
    p.mean_full, p.mean_deprived, p.mean_deprived - p.mean_full AS diff
FROM subjects s LEFT JOIN per p USING (modality, id)
"""

OVERNIGHT_HOURLY_SQL = """
WITH lines AS (
    SELECT * FROM (
        SELECT line_no, cardiac AS value,
            row_number() OVER (PARTITION BY line_no ORDER BY landed_at DESC) AS rn
        FROM heartbeats WHERE file_name = 'sub-800000_ses-2_task-overnight_recording-cardiac_physio.tsv'
    ) WHERE rn = 1
),
ev AS (SELECT DISTINCT value AS epoch FROM lines WHERE value >= 1),
r AS (SELECT epoch, 60.0 / (epoch / 100.0 - lag(epoch / 100.0) OVER (ORDER BY epoch)) AS bpm FROM ev)
SELECT (epoch - 1) // 360000 AS hour, count(*) AS n_beats, avg(bpm) AS mean_bpm, min(bpm) AS min_bpm,
    max(bpm) AS max_bpm, count(*) FILTER (WHERE NOT (bpm BETWEEN 30 AND 100)) AS n_implausible
FROM r GROUP BY 1
"""

REJECTION_AUDIT_SQL = EVENT_BASE + """
, vrecs AS (SELECT DISTINCT modality, id, session FROM valid),
counts AS (SELECT modality, id, session, count(DISTINCT value) AS n_events FROM latest GROUP BY ALL),
entries AS (
    SELECT signal, id, session, count(*) AS n_entries,
        count(DISTINCT regexp_replace(reason, '^\\s+|\\s+$', '', 'g')) AS n_reasons
    FROM rejected_recordings GROUP BY signal, id, session
)
SELECT e.signal, CAST(e.id AS BIGINT) AS id, CAST(e.session AS INTEGER) AS session, e.n_entries, e.n_reasons,
    v.id IS NOT NULL AS matched, coalesce(c.n_events, 0) AS n_events
FROM entries e
LEFT JOIN vrecs v ON v.modality = e.signal AND v.id = e.id AND v.session = e.session
LEFT JOIN counts c ON c.modality = e.signal AND c.id = e.id AND c.session = e.session
"""

REJECTION_REASONS_SQL = """
WITH lines AS (SELECT row_number() OVER () AS line, * FROM rejected_recordings WHERE reason IS NOT NULL),
parts AS (SELECT line, signal, id, session, reviewer, unnest(string_split(reason, ';')) AS raw FROM lines),
norm AS (
    SELECT *, regexp_replace(
        regexp_replace(lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')), '[\\s.…]*(\\(see notes\\)[\\s.…]*)?$', ''),
        '^\\s+|\\s+$', '', 'g') AS phrase
    FROM parts
)
SELECT signal, phrase, count(DISTINCT line) AS n_lines, count(DISTINCT (id, session)) AS n_recordings,
    count(DISTINCT reviewer) AS n_reviewers
FROM norm WHERE phrase <> '' GROUP BY signal, phrase
"""
