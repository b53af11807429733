"""DuckDB reference queries for the expected results of the streaming jobs once all rows have arrived."""

from speechtables.plans.evaluation_sql import SCORED_PAIRS
from speechtables.plans.shared_sql import GREEDY_TEXTS, VALID_INTERVAL, speech_runs_sql

STREAM_SPEECH_REGIONS = """
WITH speech AS (
    SELECT rec_id, frame_idx, max(score) AS score,
           coalesce(frame_idx - lag(frame_idx) OVER (PARTITION BY rec_id ORDER BY frame_idx) > 6, true) AS opens
    FROM vad_scores WHERE score > 0.5 AND score <= 1 GROUP BY rec_id, frame_idx
)
SELECT rec_id, round_even(16.875::DOUBLE * min(frame_idx), 0)::BIGINT AS start_ms,
       round_even(16.875::DOUBLE * (max(frame_idx) + 1), 0)::BIGINT AS end_ms, max(score) AS peak_score
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY rec_id ORDER BY frame_idx) AS island FROM speech)
GROUP BY rec_id, island
"""

STREAM_HYSTERESIS_REGIONS = (
    f"WITH {speech_runs_sql(0.7, 0.3, 'trunc')} SELECT * FROM runs"
)

STREAM_SCORING_PROGRESS = """
SELECT rec_id, date_trunc('hour', scored_at AT TIME ZONE 'UTC') AS hour_start,
       count(*) FILTER (score BETWEEN 0 AND 1) AS n_scored, count(*) FILTER (score > 0.5 AND score <= 1) AS n_speech,
       count(*) - n_scored AS n_unusable, max(frame_idx) AS last_frame
FROM (SELECT DISTINCT * FROM vad_scores) GROUP BY 1, 2
"""

STREAM_REGION_TRANSCRIPTS = f"""
WITH regions AS (
    SELECT DISTINCT rec_id, start_ms, end_ms FROM annotations WHERE tier = '_sli' AND annotation = 'eng' AND {VALID_INTERVAL}
),
{GREEDY_TEXTS}
SELECT * FROM texts
"""

STREAM_RUN_ERROR_RATES = f"""
WITH {SCORED_PAIRS}
SELECT run_id, count(*) AS n_pairs, sum(ref_words)::BIGINT AS ref_words, sum(word_edits)::BIGINT AS word_edits,
       sum(word_edits) / nullif(sum(ref_words), 0) AS wer
FROM pairs WHERE hyp_id IS NOT NULL GROUP BY run_id
"""
