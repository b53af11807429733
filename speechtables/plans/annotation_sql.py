"""DuckDB SQL equivalents of the jobs in :mod:`speechtables.plans.annotation` that do not need a classifier."""

from speechtables.plans.shared_sql import GREEDY_TEXTS, VALID_INTERVAL, speech_runs_sql


def _has_tier_sql(tier: str) -> str:
    return f"rec_id IN (SELECT rec_id FROM annotations WHERE tier = '{tier}')"


def _new_texts_sql(region_tier: str, pattern: str, recording_filter: str) -> str:
    return f"""
due AS (
    SELECT rec_id FROM recordings WHERE rec_id IN (SELECT rec_id FROM asr_logits) AND {_has_tier_sql(region_tier)} AND {recording_filter}
),
regions AS (
    SELECT rec_id, start_ms, end_ms, bool_or(annotation = 'eng') AS is_english
    FROM annotations JOIN due USING (rec_id)
    WHERE tier = '{region_tier}' AND {VALID_INTERVAL} AND regexp_matches(annotation, '{pattern}') GROUP BY ALL
),
{GREEDY_TEXTS},
added AS (
    SELECT rec_id, '_asr' AS tier, start_ms, end_ms, if(is_english, coalesce(transcription, ''), '') AS annotation
    FROM regions LEFT JOIN texts USING (rec_id, start_ms, end_ms)
)"""


VAD_ANNOTATE_NEW = f"""
WITH {speech_runs_sql(0.5, 0.5, "trunc")}
SELECT rec_id, '_vad' AS tier, start_ms, end_ms, '' AS annotation
FROM runs JOIN recordings USING (rec_id) WHERE NOT {_has_tier_sql("_vad")}
"""

VAD_ANNOTATE_OVERWRITE = f"""
WITH {speech_runs_sql(0.5, 0.5, "round_even")},
due AS (SELECT rec_id FROM recordings WHERE rec_id IN (SELECT rec_id FROM vad_scores))
SELECT * FROM annotations WHERE tier <> '_vad' OR rec_id NOT IN (FROM due)
UNION ALL SELECT rec_id, '_vad', start_ms, end_ms, if(start_ms IS NULL, NULL, '') FROM due LEFT JOIN runs USING (rec_id)
"""

ASR_ANNOTATE_NEW = f"""
WITH {_new_texts_sql("_sli", "eng", "NOT " + _has_tier_sql("_asr"))}
SELECT * FROM added
"""

ASR_ANNOTATE_OVERWRITE = f"""
WITH {_new_texts_sql("hand_lang", "^eng", "true")}
SELECT * FROM annotations WHERE tier = '_asr' AND rec_id NOT IN (FROM due)
UNION ALL SELECT rec_id, '_asr', start_ms, end_ms, annotation FROM due LEFT JOIN added USING (rec_id)
"""

STAGE_WORK_PLAN = f"""
WITH stages AS (
    SELECT rec_id, unnest(['_vad', '_sli', '_asr']) AS stage, unnest([NULL, '_vad', '_sli']) AS source FROM recordings
),
verdicts AS (
    SELECT *, CASE WHEN EXISTS (FROM annotations a WHERE a.rec_id = s.rec_id AND tier = stage) THEN 'skip'
                   WHEN source IS NULL THEN 'run'
                   WHEN EXISTS (FROM annotations a WHERE a.rec_id = s.rec_id AND tier = source) THEN 'run'
                   ELSE 'blocked' END AS verdict
    FROM stages s
),
regions AS (
    SELECT DISTINCT rec_id, tier AS source, 'run' AS verdict, start_ms, end_ms FROM annotations
    WHERE {VALID_INTERVAL} AND (tier = '_vad' OR contains(annotation, 'eng'))
)
SELECT rec_id, stage, verdict, count(start_ms) AS n_regions,
       coalesce(sum(16 * (end_ms - greatest(0, start_ms - if(stage = '_sli', 250, 0)))), 0)::BIGINT AS n_samples
FROM verdicts LEFT JOIN regions USING (rec_id, source, verdict) GROUP BY ALL
"""
