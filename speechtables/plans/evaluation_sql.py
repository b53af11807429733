"""DuckDB SQL equivalents of the jobs in :mod:`speechtables.plans.evaluation` that do not need alignment."""

from speechtables.plans.language_models_sql import DECODER_MODEL, sentence_scores_sql
from speechtables.plans.shared_sql import edit_distance_sql, scoring_words_sql

_LATEST_HYPOTHESES = "newest AS (SELECT DISTINCT ON (run_id, wav_path) * FROM hypotheses ORDER BY decoded_at DESC, hyp_id DESC)"

_LINES = f"""
lines AS (
    SELECT run_id, line_id, wav_path, {scoring_words_sql("sentence")} AS ref
    FROM eval_runs JOIN transcripts ON tsv_path = test_tsv WHERE sentence IS NOT NULL AND wav_path IS NOT NULL
)"""

SCORED_PAIRS = f"""{_LATEST_HYPOTHESES}, {_LINES},
texts AS (
    SELECT *, coalesce(array_to_string(ref, ' '), '') AS ref_text, coalesce(array_to_string(hyp, ' '), '') AS hyp_text
    FROM (SELECT *, {scoring_words_sql("transcription")} AS hyp FROM lines LEFT JOIN newest USING (run_id, wav_path))
),
pairs AS (
    SELECT *, len(ref)::INT AS ref_words, ({edit_distance_sql("ref", "hyp")})::INT AS word_edits,
           length(ref_text)::INT AS ref_chars,
           levenshtein(translate(ref_text, letters, codes), translate(hyp_text, letters, codes))::INT AS char_edits
    FROM (
        SELECT *, array_to_string(list_distinct(string_split(ref_text || hyp_text || ' ', '')), '') AS letters,
               if(length(letters) > 127, error('too many different characters for one byte each'),
                  array_to_string([chr(code::INT) FOR code IN range(1, 128)], '')) AS codes
        FROM texts
    )
),
rated AS (
    SELECT r.*, count(line_id) AS n_pairs, count(line_id) - count(transcription) AS n_missing,
           sum(word_edits) / nullif(sum(ref_words), 0) AS wer, sum(char_edits) / nullif(sum(ref_chars), 0) AS cer
    FROM eval_runs r LEFT JOIN pairs USING (run_id) GROUP BY ALL
)"""

_BEST_CANDIDATES = f"""{_LATEST_HYPOTHESES}, {DECODER_MODEL},
candidates AS (
    SELECT *, {scoring_words_sql("candidate")} AS words
    FROM (SELECT run_id, wav_path, generate_subscripts(nbest, 1)::INT AS candidate_no, unnest(nbest, recursive := true)
          FROM newest)
    WHERE candidate IS NOT NULL AND isfinite(am_score)
),
{sentence_scores_sql("candidates", "run_id, wav_path, candidate_no")},
totals AS (
    SELECT *, am_score + weight_pct / 100 * ln(10) * log10_prob + 1.5 * n_words AS total_score
    FROM (SELECT *, unnest([0, 25, 50, 75, 100]) AS weight_pct FROM candidates)
    JOIN scores USING (run_id, wav_path, candidate_no)
    QUALIFY total_score >= max(total_score) OVER (PARTITION BY run_id, wav_path, weight_pct) - 1e-9
),
winners AS (SELECT DISTINCT ON (run_id, wav_path, weight_pct) * FROM totals ORDER BY candidate_no)"""

ASR_EVALUATE_RUNS = f"""
WITH {SCORED_PAIRS}
SELECT run_id, split_part(model_path, '/', -1) AS model, model_lm, split_part(test_tsv, '/', -1) AS testset,
       n_pairs, n_missing, wer, cer
FROM rated
"""

UTTERANCE_ERROR_COUNTS = f"""
WITH {SCORED_PAIRS}
SELECT run_id, line_id, ref_text, hyp_text, ref_words, word_edits, ref_chars, char_edits FROM pairs
"""

LM_EFFECT_BY_FOLD = f"""
WITH {SCORED_PAIRS}
SELECT plain.run_id AS plain_run_id, lm.run_id AS lm_run_id,
       count(*) FILTER (b.word_edits < a.word_edits) AS n_better,
       count(*) FILTER (b.word_edits > a.word_edits) AS n_worse,
       count(*) FILTER (b.word_edits = a.word_edits) AS n_same, plain.wer AS plain_wer, lm.wer AS lm_wer
FROM rated plain JOIN rated lm USING (train_tsv, test_tsv)
LEFT JOIN pairs a ON a.run_id = plain.run_id LEFT JOIN pairs b ON b.run_id = lm.run_id AND b.line_id = a.line_id
WHERE lm.model_lm AND NOT plain.model_lm AND plain.checkpoint_step IS NULL AND lm.checkpoint_step IS NULL
GROUP BY ALL
"""

BEST_CHECKPOINT = f"""
WITH RECURSIVE {SCORED_PAIRS},
turns AS (
    SELECT *, row_number() OVER (PARTITION BY model_path, test_tsv ORDER BY checkpoint_step, run_id) AS turn
    FROM rated WHERE checkpoint_step IS NOT NULL AND wer IS NOT NULL
),
walk AS (
    SELECT model_path, test_tsv, turn, checkpoint_step AS best_step, wer AS best_wer, checkpoint_step AS last_step,
           0 AS n_stalled
    FROM turns WHERE turn = 1
    UNION ALL
    SELECT model_path, test_tsv, turns.turn, if(wer < best_wer, checkpoint_step, best_step), least(wer, best_wer),
           checkpoint_step, if(wer < best_wer, 0, n_stalled + 1)
    FROM walk JOIN turns USING (model_path, test_tsv) WHERE turns.turn = walk.turn + 1 AND n_stalled < 3
)
SELECT DISTINCT ON (model_path, test_tsv)
       model_path, test_tsv, best_step, best_wer, last_step, n_stalled = 3 AS stopped_early
FROM walk ORDER BY turn DESC
"""

NBEST_RESCORE = f"""
WITH {_BEST_CANDIDATES}
SELECT run_id, wav_path, candidate, candidate_no, total_score FROM winners WHERE weight_pct = 50
"""

NBEST_WEIGHT_SWEEP = f"""
WITH {_BEST_CANDIDATES}, {_LINES},
distances AS (
    SELECT run_id, wav_path, line_id, candidate_no, len(ref) AS ref_words, {edit_distance_sql("ref", "words")} AS edits
    FROM lines JOIN candidates USING (run_id, wav_path)
)
SELECT run_id, weight_pct, count(*) AS n_pairs, sum(edits) / nullif(sum(ref_words), 0) AS wer,
       sum(fewest) / nullif(sum(ref_words), 0) AS oracle_wer
FROM (SELECT *, min(edits) OVER (PARTITION BY run_id, line_id) AS fewest FROM distances)
JOIN winners USING (run_id, wav_path, candidate_no) GROUP BY ALL
"""
