"""DuckDB reference queries for the jobs in :mod:`speechtables.plans.languages` that do not sample or fit models."""

from speechtables.plans.shared_sql import VALID_INTERVAL, is_valid_vector_sql

_VALIDATED_CLIPS = f"""
screened AS (
    SELECT *, CASE WHEN NOT regexp_full_match(wav_path, 'clips/[^/]+/[^/]+') THEN 'misplaced'
                   WHEN starts_with(split_part(wav_path, '/', 3), '.') THEN 'hidden'
                   WHEN NOT ends_with(wav_path, '.wav') THEN 'not_wav'
                   WHEN NOT {is_valid_vector_sql("embedding", 256)} THEN 'bad_embedding'
                   ELSE 'ok' END AS status,
           if(status IN ('ok', 'bad_embedding'), split_part(wav_path, '/', 2), NULL) AS lang
    FROM clips
)"""

CLIP_LABEL_SCAN = f"WITH {_VALIDATED_CLIPS} SELECT clip_id, lang, status FROM screened"

CLASS_WEIGHTS = f"""
WITH {_VALIDATED_CLIPS}
SELECT lang, count(*) AS n_clips, coalesce(sum(n_samples / sample_rate) FILTER (sample_rate > 0), 0) AS audio_seconds,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM screened WHERE status = 'ok' GROUP BY lang
"""

REGION_EMBEDDINGS = f"""
WITH regions AS (
    SELECT DISTINCT rec_id, start_ms, end_ms FROM annotations
    WHERE tier = '_vad' AND {VALID_INTERVAL} AND rec_id IN (SELECT rec_id FROM sli_windows)
),
windows AS (SELECT DISTINCT * FROM sli_windows WHERE {is_valid_vector_sql("embedding", 256)}),
gathered AS (
    SELECT r.*, count(embedding) AS n_windows, list(embedding) AS vectors
    FROM regions r LEFT JOIN windows w
      ON w.rec_id = r.rec_id AND w.start_ms < r.end_ms AND w.end_ms > greatest(0, r.start_ms - 250)
    GROUP BY ALL
)
SELECT * EXCLUDE (vectors),
       if(n_windows > 0, [list_avg([v[place]::DOUBLE FOR v IN vectors]) FOR place IN range(1, 257)], NULL) AS embedding
FROM gathered
"""
