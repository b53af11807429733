"""DuckDB reference queries for the jobs in :mod:`speechtables.plans.speech`."""

from speechtables.plans.shared_sql import (
    SCORED_FRAMES,
    VALID_INTERVAL,
    merged,
    speech_runs_sql,
)

VAD_HYSTERESIS_REGIONS = f"""
WITH {speech_runs_sql(0.7, 0.3, "trunc")}
SELECT rec_id, start_ms, end_ms, n_merged AS n_runs FROM {merged("runs", "rec_id", 100)}
WHERE end_ms - start_ms >= 250
"""

VAD_SMOOTH_TIER = f"""
WITH regions AS (SELECT * FROM annotations WHERE tier = '_vad' AND {VALID_INTERVAL})
SELECT * FROM {merged("regions", "rec_id", 100)} WHERE end_ms - start_ms >= 250
"""

VAD_THRESHOLD_SWEEP = f"""
WITH {SCORED_FRAMES},
marked AS (SELECT * FROM annotations WHERE tier = 'hand_lang' AND {VALID_INTERVAL}),
truth AS (
    SELECT score, bool_or(16.875 * frame_idx >= start_ms AND 16.875 * frame_idx < end_ms) AS is_speech
    FROM frames JOIN marked USING (rec_id) GROUP BY rec_id, frame_idx, score
),
counts AS (
    SELECT pct::INT AS threshold_pct,
           (SELECT count(*) FROM truth WHERE is_speech AND score > pct / 100) AS tp,
           (SELECT count(*) FROM truth WHERE NOT is_speech AND score > pct / 100) AS fp,
           (SELECT count(*) FROM truth WHERE is_speech AND score <= pct / 100) AS fn,
           (SELECT count(*) FROM truth WHERE NOT is_speech AND score <= pct / 100) AS tn
    FROM range(5, 100, 5) thresholds(pct)
)
SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM counts
"""

REGION_SCORE_STATS = f"""
WITH {SCORED_FRAMES},
intervals AS (
    SELECT DISTINCT rec_id, tier, start_ms, end_ms FROM annotations
    WHERE {VALID_INTERVAL} AND rec_id IN (SELECT rec_id FROM vad_scores)
)
SELECT i.*, count(score) AS n_frames, count(*) FILTER (score > 0.5) AS n_speech,
       avg(score) AS mean_score, max(score) AS max_score
FROM intervals i LEFT JOIN frames f
  ON f.rec_id = i.rec_id AND 16.875 * frame_idx < end_ms AND 16.875 * (frame_idx + 1) > start_ms
GROUP BY ALL
"""

SCORE_SERIES_AUDIT = """
WITH frames AS (
    SELECT rec_id, count(DISTINCT score) > 1 AS conflicts,
           frame_idx - lag(frame_idx) OVER (PARTITION BY rec_id ORDER BY frame_idx) - 1 AS gap
    FROM vad_scores WHERE score BETWEEN 0 AND 1 GROUP BY rec_id, frame_idx
),
sizes AS (
    SELECT rec_id, count(*) AS n_rows, count(*) - count(*) FILTER (score BETWEEN 0 AND 1) AS n_unusable
    FROM vad_scores GROUP BY ALL
)
SELECT rec_id, n_rows, n_unusable, count(conflicts) AS n_frames, count(*) FILTER (conflicts) AS n_conflicting,
       coalesce(sum(gap), 0)::BIGINT AS n_missing, coalesce(max(gap), 0) AS longest_gap
FROM sizes LEFT JOIN frames USING (rec_id) GROUP BY ALL
"""
