"""DuckDB reference query for the job in :mod:`speechtables.plans.sidecars` that does not parse XML."""

SIDECAR_RESOLVE = r"""
WITH paths AS (
    SELECT rec_id, regexp_replace(wav_path, '(?s)^((?:.*/)?\.*[^./][^/]*)\.[^./]*$', '\1') || '.eaf' AS eaf_path
    FROM recordings
),
saves AS (SELECT eaf_path, last(save_id ORDER BY saved_at, save_id) AS save_id FROM eaf_files GROUP BY eaf_path)
SELECT rec_id, eaf_path, save_id IS NOT NULL AS eaf_exists, save_id, count(*) OVER (PARTITION BY eaf_path) AS n_sharing
FROM paths LEFT JOIN saves USING (eaf_path)
"""
