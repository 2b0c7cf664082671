"""Reference SQL (DuckDB dialect) stating what the audit jobs return."""

from __future__ import annotations

from restwave.plans.events_sql import EVENT_NAME
from restwave.plans.frames_sql import DESIGN_BASE, FRAME_NAME

DELIVERY_LOG_SQL = """
WITH rows AS (
    SELECT 'heartbeats' AS source, file_name, line_no, landed_at, CAST(cardiac AS VARCHAR) AS value FROM heartbeats
    UNION ALL SELECT 'breaths', file_name, line_no, landed_at, CAST(respiratory AS VARCHAR) FROM breaths
    UNION ALL SELECT 'confound_frames', file_name, line_no, landed_at,
        CAST(row(global_signal, framewise_displacement, dvars, csf, white_matter, trans_x, rot_z) AS VARCHAR)
    FROM confound_frames
),
per_line AS (
    SELECT source, file_name, line_no, landed_at, count(*) AS n, min(value) AS value FROM rows GROUP BY ALL
),
marked AS (
    SELECT *, lag(landed_at) OVER w IS NULL AS is_new,
        lag(landed_at) OVER w IS NOT NULL AND value IS DISTINCT FROM lag(value) OVER w AS is_changed
    FROM per_line WINDOW w AS (PARTITION BY source, file_name, line_no ORDER BY landed_at)
)
SELECT source, file_name, landed_at, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_lines,
    CAST(sum(n) - count(*) AS BIGINT) AS n_copies, count(*) FILTER (WHERE is_new) AS n_new,
    count(*) FILTER (WHERE is_changed) AS n_changed, min(line_no) AS first_line, max(line_no) AS last_line
FROM marked GROUP BY source, file_name, landed_at
"""

SESSION_COVERAGE_SQL = DESIGN_BASE + f"""
, ev AS (
    SELECT 'cardiac' AS table_modality, file_name FROM heartbeats
    UNION ALL SELECT 'respiratory', file_name FROM breaths
),
evrec AS (
    SELECT DISTINCT regexp_extract(file_name, '{EVENT_NAME}', 4) AS signal,
        TRY_CAST(regexp_extract(file_name, '{EVENT_NAME}', 1) AS BIGINT) AS id,
        TRY_CAST(regexp_extract(file_name, '{EVENT_NAME}', 2) AS INTEGER) AS session
    FROM ev WHERE regexp_full_match(file_name, '{EVENT_NAME}')
        AND regexp_extract(file_name, '{EVENT_NAME}', 4) = table_modality
),
frrec AS (
    SELECT DISTINCT 'frames' AS signal, TRY_CAST(regexp_extract(file_name, '{FRAME_NAME}', 1) AS BIGINT) AS id,
        TRY_CAST(regexp_extract(file_name, '{FRAME_NAME}', 2) AS INTEGER) - 1 AS session
    FROM confound_frames WHERE regexp_full_match(file_name, '{FRAME_NAME}')
),
recs AS (SELECT * FROM evrec WHERE id IS NOT NULL AND session IS NOT NULL
         UNION ALL SELECT * FROM frrec WHERE id IS NOT NULL AND session IS NOT NULL),
per_id AS (
    SELECT id,
        list_sort(coalesce(list(DISTINCT session) FILTER (WHERE signal = 'cardiac'), [])) AS cardiac_sessions,
        list_sort(coalesce(list(DISTINCT session) FILTER (WHERE signal = 'respiratory'), [])) AS respiratory_sessions,
        list_sort(coalesce(list(DISTINCT session) FILTER (WHERE signal = 'frames'), [])) AS frame_sessions
    FROM recs GROUP BY id
),
ids AS (SELECT id FROM per_id UNION SELECT id FROM design)
SELECT i.id,
    CAST(coalesce(p.cardiac_sessions, []) AS INTEGER[]) AS cardiac_sessions,
    CAST(coalesce(p.respiratory_sessions, []) AS INTEGER[]) AS respiratory_sessions,
    CAST(coalesce(p.frame_sessions, []) AS INTEGER[]) AS frame_sessions,
    d.randomization,
    (len(coalesce(p.cardiac_sessions, [])) >= 2 OR len(coalesce(p.respiratory_sessions, [])) >= 2
        OR len(coalesce(p.frame_sessions, [])) >= 2) AND d.randomization IS NOT NULL AS complete
FROM ids i LEFT JOIN per_id p ON p.id = i.id LEFT JOIN design d ON d.id = i.id
"""
