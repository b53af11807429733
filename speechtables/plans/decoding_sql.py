"""DuckDB SQL equivalent of the word timings job in :mod:`speechtables.plans.decoding`."""

from speechtables.plans.shared_sql import BEST_TOKENS, TOKEN_TEXT

CTC_WORD_TIMINGS = f"""
WITH {BEST_TOKENS},
islands AS (
    SELECT *, 1 / list_sum([exp(x::DOUBLE - list_max(logits)) FOR x IN logits]) AS probability,
           row_number() OVER (PARTITION BY rec_id ORDER BY frame_idx)
               - row_number() OVER (PARTITION BY rec_id, token ORDER BY frame_idx) AS island
    FROM tokens
),
spoken AS (
    SELECT rec_id, token, min(frame_idx) AS first_frame, max(frame_idx) AS last_frame,
           sum(probability) AS total, count(*) AS n_frames
    FROM islands WHERE token <> 0 GROUP BY rec_id, token, island
),
breaks AS (
    SELECT *, coalesce(lag(token) OVER in_order = 4 OR first_frame - lag(last_frame) OVER in_order > 10, true) AS opens
    FROM spoken WINDOW in_order AS (PARTITION BY rec_id ORDER BY first_frame)
),
words AS (SELECT *, sum(opens::INT) OVER (PARTITION BY rec_id ORDER BY first_frame) AS word_no FROM breaks)
SELECT rec_id, 20 * min(first_frame) AS start_ms, 20 * (max(last_frame) + 1) AS end_ms,
       string_agg({TOKEN_TEXT}, '' ORDER BY first_frame) AS word, sum(total) / sum(n_frames) AS confidence
FROM words WHERE token <> 4 GROUP BY rec_id, word_no
"""
