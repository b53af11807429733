"""DuckDB reference queries for the error-rate reports in :mod:`speechtables.plans.reports`."""

from speechtables.plans.evaluation_sql import SCORED_PAIRS

REPORT_TRAINING_SIZE = f"""
WITH {SCORED_PAIRS}
SELECT run_id, split_part(model_path, '/', -1) AS model, model_lm,
       (SELECT coalesce(sum(n_samples / sample_rate / 60), 0) FROM transcripts JOIN clips USING (wav_path)
        WHERE tsv_path = train_tsv AND sample_rate > 0) AS train_minutes,
       wer, cer
FROM rated WHERE checkpoint_step IS NULL AND test_tsv = 'sets/test.tsv'
"""

REPORT_CROSS_VALIDATION = f"""
WITH {SCORED_PAIRS},
folds AS (
    SELECT train_tsv IS NULL AS is_baseline, if(model_lm, '2-gram', 'None') AS language_model, 100 * wer AS x
    FROM rated WHERE checkpoint_step IS NULL AND test_tsv <> 'sets/test.tsv' AND wer IS NOT NULL
),
boxes AS (
    SELECT is_baseline, language_model, count(*) AS n_runs, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM folds GROUP BY ALL
),
placed AS (
    SELECT *, greatest(q1 - x, x - q3) <= 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM boxes JOIN folds USING (is_baseline, language_model)
)
SELECT * EXCLUDE (x, inside), min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM placed GROUP BY ALL
"""
