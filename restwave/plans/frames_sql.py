"""Reference SQL (DuckDB dialect) stating what the design and frame jobs return."""

from __future__ import annotations

FRAME_NAME = r"^sub-([0-9]+)_ses-([0-9]+)_task-([A-Za-z]+)_desc-confounds_regressors\.tsv$"

DESIGN_BASE = r"""
WITH pilot_lines AS (
    SELECT CAST(id AS BIGINT) AS id, CAST(CASE WHEN order_1fullsleepfirst_2sleepdeprivedfirst IN (1, 2)
        THEN order_1fullsleepfirst_2sleepdeprivedfirst END AS INTEGER) AS randomization, 'pilot' AS list
    FROM pilot_design
),
main_all AS (
    SELECT CASE WHEN regexp_full_match(id, '^.*[_-]([0-9]+)$')
            THEN TRY_CAST(regexp_extract(id, '^.*[_-]([0-9]+)$', 1) AS BIGINT) END AS id,
        id AS raw_id,
        CAST(CASE lower(regexp_replace(first_condition, '^\s+|\s+$', '', 'g'))
            WHEN 'fullsleep' THEN 1 WHEN 'sleepdeprived' THEN 2 END AS INTEGER) AS randomization,
        'main' AS list
    FROM main_design
),
lines AS (
    SELECT id, randomization, list FROM pilot_lines
    UNION ALL SELECT id, randomization, list FROM main_all WHERE id IS NOT NULL
),
design AS (
    SELECT id,
        CASE WHEN count(*) = count(randomization) AND min(randomization) = max(randomization)
            THEN min(randomization) END AS randomization,
        CASE WHEN count(DISTINCT list) > 1 THEN 'both' ELSE min(list) END AS source,
        count(*) AS n_lines
    FROM lines GROUP BY id
)
"""

FRAME_BASE = DESIGN_BASE + f"""
, fkeyed AS (
    SELECT *,
        TRY_CAST(regexp_extract(file_name, '{FRAME_NAME}', 1) AS BIGINT) AS id,
        TRY_CAST(regexp_extract(file_name, '{FRAME_NAME}', 2) AS INTEGER) AS scan_session
    FROM confound_frames WHERE regexp_full_match(file_name, '{FRAME_NAME}')
),
flatest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC) AS rn FROM fkeyed
        WHERE id IS NOT NULL AND scan_session IS NOT NULL
    ) WHERE rn = 1
),
fingest AS (
    SELECT id, scan_session, CAST(line_no AS INTEGER) AS time, global_signal,
        CASE WHEN lower(regexp_replace(framewise_displacement, '^\\s+|\\s+$', '', 'g')) = 'n/a' THEN NULL
             WHEN isfinite(TRY_CAST(regexp_replace(framewise_displacement, '^\\s+|\\s+$', '', 'g') AS DOUBLE))
             THEN TRY_CAST(regexp_replace(framewise_displacement, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END
            AS framewise_displacement,
        dvars, csf, white_matter, trans_x, rot_z, landed_at
    FROM flatest
),
frames AS (
    SELECT f.id, CAST(f.scan_session - 1 AS INTEGER) AS session,
        CAST(((f.scan_session - 1 = 1 AND d.randomization = 2) OR (f.scan_session - 1 = 2 AND d.randomization = 1)) AS INTEGER) AS sleepy,
        f.time, f.global_signal, f.framewise_displacement, f.dvars, f.csf, f.white_matter, f.trans_x, f.rot_z,
        d.randomization
    FROM fingest f LEFT JOIN design d ON d.id = f.id
),
screened AS (
    SELECT id, session, CASE sleepy WHEN 1 THEN 'sleep deprived' WHEN 0 THEN 'full sleep' END AS condition,
        time, global_signal, framewise_displacement,
        CAST(framewise_displacement > 0.2 AS INTEGER) AS filter,
        CASE WHEN framewise_displacement <= 0.2 THEN global_signal END AS global_signal_clean,
        CASE WHEN framewise_displacement > 0.2 THEN global_signal END AS global_signal_displacement,
        sleepy
    FROM frames WHERE framewise_displacement IS NOT NULL
),
gmeans AS (
    SELECT id, sleepy, count(*) AS n_frames,
        CASE WHEN count(global_signal) = count(*) THEN avg(global_signal) END AS mean,
        CASE WHEN count(CASE WHEN global_signal > 0 THEN ln(global_signal) END) = count(*)
            THEN avg(CASE WHEN global_signal > 0 THEN ln(global_signal) END) END AS mean_log
    FROM frames GROUP BY id, sleepy
),
mframe AS (
    SELECT f.id, f.session, f.sleepy, CASE f.sleepy WHEN 1 THEN 'sleep deprived' WHEN 0 THEN 'full sleep' END AS condition,
        f.time, f.framewise_displacement, f.global_signal,
        CASE WHEN f.global_signal > 0 THEN ln(f.global_signal) END AS global_signal_log,
        g.mean, g.mean_log,
        abs(f.global_signal - g.mean) AS res,
        abs(CASE WHEN f.global_signal > 0 THEN ln(f.global_signal) END - g.mean_log) AS res_log,
        CAST(f.time < 150 AS INTEGER) AS eyes_closed,
        f.framewise_displacement AS fd
    FROM frames f LEFT JOIN gmeans g ON g.id = f.id AND g.sleepy IS NOT DISTINCT FROM f.sleepy
    WHERE f.time > 1 AND f.framewise_displacement < 0.3
)
"""

HARMONISE_DESIGNS_SQL = DESIGN_BASE + """
SELECT id, randomization, source, n_lines FROM design ORDER BY id
"""

DESIGN_CONFLICTS_SQL = DESIGN_BASE + """
SELECT id, CAST(NULL AS VARCHAR) AS raw_id, count(*) AS n_lines, count(DISTINCT randomization) AS n_values,
    count(*) > count(randomization) AS has_null, count(DISTINCT list) > 1 AS in_both
FROM lines GROUP BY id
HAVING count(DISTINCT randomization) <> 1 OR count(*) > count(randomization) OR count(DISTINCT list) > 1
UNION ALL
SELECT CAST(NULL AS BIGINT), raw_id, 1, 0, true, false FROM main_all WHERE id IS NULL
"""

INGEST_FRAME_FILES_SQL = FRAME_BASE + """
SELECT id, scan_session, time, global_signal, framewise_displacement, dvars, csf, white_matter, trans_x, rot_z, landed_at
FROM fingest
"""

PREPARE_FRAMES_SQL = FRAME_BASE + """
SELECT * FROM frames
"""

SCREEN_FRAMES_SQL = FRAME_BASE + """
SELECT id, session, condition, time, global_signal, framewise_displacement, filter, global_signal_clean,
    global_signal_displacement
FROM screened
"""

BUILD_MODEL_FRAME_SQL = FRAME_BASE + """
SELECT * FROM mframe
"""

MOTION_HISTOGRAM_SQL = FRAME_BASE + """
, bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)),
counted AS (
    SELECT b.bin, count(f.framewise_displacement) AS n_frames
    FROM bins b LEFT JOIN fingest f
        ON f.framewise_displacement >= (b.bin - 1) * 1.0 / 30 AND f.framewise_displacement < b.bin * 1.0 / 30
    GROUP BY b.bin
)
SELECT bin, (bin - 1) * 1.0 / 30 AS bin_lo, bin * 1.0 / 30 AS bin_hi, n_frames FROM counted
"""

SIGNAL_TRACES_SQL = FRAME_BASE + """
SELECT id, session, condition, time, 'all' AS series, global_signal AS value FROM screened WHERE global_signal IS NOT NULL
UNION ALL
SELECT id, session, condition, time, CASE WHEN filter = 1 THEN 'flagged' ELSE 'clean' END, global_signal
FROM screened WHERE global_signal IS NOT NULL
"""

SCAN_MOTION_SUMMARY_SQL = FRAME_BASE + """
SELECT id, CAST(scan_session - 1 AS INTEGER) AS session, count(DISTINCT time) AS n_frames,
    count(*) FILTER (WHERE framewise_displacement IS NULL) AS n_unknown,
    count(*) FILTER (WHERE framewise_displacement > 0.2) AS n_flagged,
    count(*) FILTER (WHERE time > 1 AND framewise_displacement < 0.3) AS n_retained,
    avg(framewise_displacement) AS mean_fd, max(framewise_displacement) AS max_fd,
    avg(global_signal) AS mean_gs, count(*) FILTER (WHERE global_signal = 0) AS n_zero_gs
FROM fingest GROUP BY id, scan_session
"""

CONDITION_FRAME_PROFILE_SQL = FRAME_BASE + """
SELECT condition, time, count(*) AS n_frames, avg(global_signal) AS mean_all,
    count(global_signal) FILTER (WHERE filter = 0) AS n_clean,
    avg(global_signal) FILTER (WHERE filter = 0) AS mean_clean
FROM screened GROUP BY condition, time
"""

CONDITION_SIGNAL_MEANS_SQL = FRAME_BASE + """
SELECT id, sleepy, n_frames, mean, mean_log FROM gmeans
"""

MOTION_CENSOR_SENSITIVITY_SQL = FRAME_BASE + """
, f AS (SELECT *, CASE sleepy WHEN 1 THEN 'sleep deprived' WHEN 0 THEN 'full sleep' END AS condition FROM frames WHERE time > 1),
per AS (
    SELECT condition, count(*) AS n_frames,
        count(*) FILTER (WHERE framewise_displacement < 0.1) AS k1, count(DISTINCT id) FILTER (WHERE framewise_displacement < 0.1) AS s1,
        count(*) FILTER (WHERE framewise_displacement < 0.2) AS k2, count(DISTINCT id) FILTER (WHERE framewise_displacement < 0.2) AS s2,
        count(*) FILTER (WHERE framewise_displacement < 0.3) AS k3, count(DISTINCT id) FILTER (WHERE framewise_displacement < 0.3) AS s3,
        count(*) FILTER (WHERE framewise_displacement < 0.5) AS k5, count(DISTINCT id) FILTER (WHERE framewise_displacement < 0.5) AS s5,
        count(*) FILTER (WHERE framewise_displacement < 1.0) AS k10, count(DISTINCT id) FILTER (WHERE framewise_displacement < 1.0) AS s10
    FROM f GROUP BY condition
)
SELECT condition, CAST(0.1 AS DOUBLE) AS threshold, n_frames, k1 AS n_kept, k1 / n_frames AS share_kept, s1 AS n_subjects_kept FROM per
UNION ALL SELECT condition, CAST(0.2 AS DOUBLE), n_frames, k2, k2 / n_frames, s2 FROM per
UNION ALL SELECT condition, CAST(0.3 AS DOUBLE), n_frames, k3, k3 / n_frames, s3 FROM per
UNION ALL SELECT condition, CAST(0.5 AS DOUBLE), n_frames, k5, k5 / n_frames, s5 FROM per
UNION ALL SELECT condition, CAST(1.0 AS DOUBLE), n_frames, k10, k10 / n_frames, s10 FROM per
"""

SUBJECT_CONDITION_SIGNAL_SQL = FRAME_BASE + """
SELECT id,
    count(*) FILTER (WHERE sleepy = 0) AS n_full, count(*) FILTER (WHERE sleepy = 1) AS n_deprived,
    avg(global_signal) FILTER (WHERE sleepy = 0) AS mean_full, avg(global_signal) FILTER (WHERE sleepy = 1) AS mean_deprived,
    avg(global_signal) FILTER (WHERE sleepy = 1) - avg(global_signal) FILTER (WHERE sleepy = 0) AS diff,
    avg(res) FILTER (WHERE sleepy = 0) AS res_full, avg(res) FILTER (WHERE sleepy = 1) AS res_deprived
FROM mframe WHERE sleepy IS NOT NULL GROUP BY id
"""
