"""DuckDB SQL equivalents of the jobs in :mod:`speechtables.plans.tiers`."""

from speechtables.plans.shared_sql import (
    VALID_INTERVAL,
    edit_distance_sql,
    merged,
    scoring_words_sql,
)

_VALID_ROWS = f"valid AS (SELECT DISTINCT * FROM annotations WHERE {VALID_INTERVAL})"

_MATCHED_LABELS = f"""{_VALID_ROWS},
checked AS (
    SELECT p.rec_id, p.start_ms, p.end_ms, p.annotation AS predicted_lang,
           first(t.annotation ORDER BY least(p.end_ms, t.end_ms) - greatest(p.start_ms, t.start_ms) DESC,
                                       t.annotation) AS true_lang
    FROM valid p JOIN valid t ON t.rec_id = p.rec_id AND t.start_ms < p.end_ms AND p.start_ms < t.end_ms
    WHERE p.tier = '_sli' AND t.tier = 'hand_lang' AND p.annotation IS NOT NULL AND t.annotation IS NOT NULL
    GROUP BY ALL
)"""

TIER_INVENTORY = f"""
WITH {_VALID_ROWS},
sizes AS (
    SELECT rec_id, tier,
           count(*) FILTER (start_ms IS NOT NULL OR end_ms IS NOT NULL OR annotation IS NOT NULL) AS n_rows,
           n_rows - count(*) FILTER {VALID_INTERVAL} AS n_invalid
    FROM annotations GROUP BY rec_id, tier
)
SELECT rec_id, tier, n_rows, n_invalid, coalesce(sum(n_merged), 0)::BIGINT AS n_intervals,
       coalesce(sum(end_ms - start_ms), 0)::BIGINT AS covered_ms
FROM sizes LEFT JOIN {merged("valid", "rec_id, tier", 1)} USING (rec_id, tier) GROUP BY ALL
"""

TIER_OVERLAP_AUDIT = f"""
WITH {_VALID_ROWS}
SELECT DISTINCT rec_id, tier, a.start_ms, a.end_ms, b.start_ms AS other_start_ms, b.end_ms AS other_end_ms,
       least(a.end_ms, b.end_ms) - b.start_ms AS overlap_ms
FROM valid a JOIN valid b USING (rec_id, tier)
WHERE (a.start_ms, a.end_ms) < (b.start_ms, b.end_ms) AND b.start_ms < a.end_ms
"""

STALE_TIER_AUDIT = f"""
WITH tiers AS (
    SELECT rec_id, tier,
           list_distinct(list(if({VALID_INTERVAL}, [start_ms, end_ms], NULL))) AS present,
           list_distinct(list(if({VALID_INTERVAL} AND (tier = '_vad' OR contains(annotation, 'eng')),
                                 [start_ms, end_ms], NULL))) AS expected
    FROM annotations GROUP BY rec_id, tier
)
SELECT rec_id, derived.tier, len(list_intersect(source.expected, derived.present)) AS n_matched,
       len(source.expected) - n_matched AS n_missing, len(derived.present) - n_matched AS n_extra,
       n_missing + n_extra > 0 AS is_stale
FROM tiers derived JOIN tiers source USING (rec_id)
WHERE (derived.tier, source.tier) IN (('_sli', '_vad'), ('_asr', '_sli'))
"""

REGION_TRANSCRIPT_VIEW = f"""
SELECT rec_id, wav_path, row_number() OVER in_order AS region_no, start_ms, end_ms,
       max(annotation) FILTER (tier = '_sli') AS lang, max(annotation) FILTER (tier = '_asr') AS transcription,
       start_ms - lag(end_ms) OVER in_order AS pause_ms
FROM annotations JOIN recordings USING (rec_id) WHERE tier IN ('_vad', '_sli', '_asr') AND {VALID_INTERVAL}
GROUP BY rec_id, wav_path, start_ms, end_ms
WINDOW in_order AS (PARTITION BY rec_id ORDER BY start_ms, end_ms)
"""

LANGUAGE_TIME_BY_COLLECTION = f"""
WITH labels AS (SELECT *, coalesce(annotation, '(none)') AS lang FROM annotations WHERE tier = '_sli' AND {VALID_INTERVAL}),
totals AS (
    SELECT coalesce(collection_name, '(none)') AS collection_name, lang, count(DISTINCT rec_id) AS n_recordings,
           sum(n_merged)::BIGINT AS n_regions, sum(end_ms - start_ms)::BIGINT AS speech_ms
    FROM {merged("labels", "rec_id, lang", 1)} JOIN recordings USING (rec_id) GROUP BY 1, 2
)
SELECT *, speech_ms / sum(speech_ms) OVER (PARTITION BY collection_name) AS time_share FROM totals
"""

VAD_DETECTION_ERROR = f"""
WITH {_VALID_ROWS},
unions AS {merged("valid", "rec_id, tier", 1)},
lengths AS (
    SELECT rec_id,
           (SELECT coalesce(sum(end_ms - start_ms), 0) FROM unions u WHERE u.rec_id = r.rec_id AND tier = 'hand_lang')
               AS spoken,
           (SELECT coalesce(sum(end_ms - start_ms), 0) FROM unions u WHERE u.rec_id = r.rec_id AND tier = '_vad')
               AS detected,
           (SELECT coalesce(sum(greatest(0, least(t.end_ms, d.end_ms) - greatest(t.start_ms, d.start_ms))), 0)
            FROM unions t JOIN unions d USING (rec_id)
            WHERE t.rec_id = r.rec_id AND t.tier = 'hand_lang' AND d.tier = '_vad') AS shared
    FROM (SELECT rec_id FROM annotations WHERE tier = '_vad'
          INTERSECT SELECT rec_id FROM annotations WHERE tier = 'hand_lang') r
)
SELECT rec_id, spoken::BIGINT AS true_ms, (spoken - shared)::BIGINT AS missed_ms,
       (detected - shared)::BIGINT AS false_alarm_ms, (missed_ms + false_alarm_ms) / nullif(spoken, 0) AS error_rate
FROM lengths
"""

SLI_TIER_CONFUSION = f"""
WITH {_MATCHED_LABELS}
SELECT true_lang, predicted_lang, count(*) AS n_regions, sum(end_ms - start_ms)::BIGINT AS region_ms,
       count(*) / sum(count(*)) OVER (PARTITION BY true_lang) AS true_share
FROM checked GROUP BY true_lang, predicted_lang
"""

SLI_CLASSIFICATION_REPORT = f"""
WITH {_MATCHED_LABELS},
labels AS (
    SELECT coalesce(collection_name, '(none)') AS collection_name, true_lang, predicted_lang,
           unnest(list_distinct([true_lang, predicted_lang])) AS lang
    FROM checked LEFT JOIN recordings USING (rec_id)
),
counts AS (
    SELECT collection_name, lang, count(*) FILTER (lang = true_lang) AS support,
           count(*) FILTER (lang = predicted_lang) AS n_predicted, count(*) FILTER (true_lang = predicted_lang) AS hits
    FROM labels GROUP BY ALL
)
SELECT * EXCLUDE (hits), coalesce(hits / nullif(n_predicted, 0), 0) AS precision_rate,
       coalesce(hits / nullif(support, 0), 0) AS recall_rate, 2 * hits / (support + n_predicted) AS f1,
       sum(f1 * support) OVER whole / sum(support) OVER whole AS weighted_f1
FROM counts WINDOW whole AS (PARTITION BY collection_name)
"""

ASR_TIER_ERROR_RATES = f"""
WITH texts AS (SELECT DISTINCT * FROM annotations WHERE {VALID_INTERVAL} AND annotation IS NOT NULL),
pairs AS (
    SELECT t.rec_id, t.annotation AS typed,
           string_agg(m.annotation, ' ' ORDER BY m.start_ms, m.end_ms, m.annotation) AS recognised
    FROM texts t JOIN texts l USING (rec_id, start_ms, end_ms)
    LEFT JOIN texts m ON m.rec_id = t.rec_id AND m.tier = '_asr'
                     AND (m.start_ms + m.end_ms) / 2 >= t.start_ms AND (m.start_ms + m.end_ms) / 2 < t.end_ms
    WHERE t.tier = 'hand_text' AND l.tier = 'hand_lang' AND l.annotation = 'eng'
    GROUP BY t.rec_id, t.start_ms, t.end_ms, t.annotation
),
words AS (SELECT rec_id, {scoring_words_sql("typed")} AS ref, {scoring_words_sql("recognised")} AS hyp FROM pairs)
SELECT rec_id, count(*) AS n_references, sum(len(ref))::BIGINT AS ref_words,
       sum({edit_distance_sql("ref", "hyp")})::BIGINT AS word_edits, word_edits / nullif(ref_words, 0) AS wer
FROM words WHERE rec_id IN (SELECT rec_id FROM annotations WHERE tier = '_asr') GROUP BY rec_id
"""
