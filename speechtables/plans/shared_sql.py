"""SQL fragments shared by the DuckDB reference queries. They favour readability over performance."""

VALID_INTERVAL = "(start_ms >= 0 AND start_ms < end_ms)"

CLEANED_SENTENCE = """regexp_replace(sentence, '[,?.!;:"“%‘”�-]', '', 'g')"""

SCORED_FRAMES = """
frames AS (
    SELECT rec_id, frame_idx, max(score) AS score FROM vad_scores WHERE score BETWEEN 0 AND 1 GROUP BY ALL
)"""

TOKEN_TEXT = """
CASE token WHEN 0 THEN '' WHEN 1 THEN '<s>' WHEN 2 THEN '</s>' WHEN 3 THEN '<unk>' WHEN 4 THEN ' '
           WHEN 31 THEN '''' ELSE chr(92 + token) END"""


def is_valid_vector_sql(column: str, dim: int) -> str:
    """Build a predicate that checks whether a list column contains exactly ``dim`` numbers, all finite."""
    return f"coalesce(len({column}) = {dim} AND len([x FOR x IN {column} IF isfinite(x)]) = {dim}, false)"


BEST_TOKENS = f"""
tokens AS (
    SELECT DISTINCT rec_id, frame_idx, logits, list_position(logits, list_max(logits)) - 1 AS token
    FROM asr_logits WHERE {is_valid_vector_sql("logits", 32)}
)"""

# Requires a ``regions`` relation of distinct intervals.
GREEDY_TEXTS = f"""{BEST_TOKENS},
paths AS (
    SELECT r.rec_id, start_ms, end_ms, frame_idx, token,
           lag(token) OVER (PARTITION BY r.rec_id, start_ms, end_ms ORDER BY frame_idx) AS previous
    FROM regions r JOIN tokens t ON t.rec_id = r.rec_id AND 20 * frame_idx >= start_ms AND 20 * frame_idx < end_ms
),
texts AS (
    SELECT rec_id, start_ms, end_ms, count(*) AS n_frames,
           trim(string_agg(if(token = previous, '', {TOKEN_TEXT}), '' ORDER BY frame_idx), ' ') AS transcription
    FROM paths GROUP BY ALL
)"""


def speech_runs_sql(onset: float, offset: float, round_func: str) -> str:
    """Build CTEs defining the speech ``runs``; ``round_func`` names a SQL function taking ``(value, decimals)``."""
    return f"""{SCORED_FRAMES},
states AS (
    SELECT *, coalesce(last_value(CASE WHEN score > {onset} THEN true WHEN score < {offset} THEN false END
                                  IGNORE NULLS) OVER (PARTITION BY rec_id ORDER BY frame_idx), false) AS speaking
    FROM frames
),
islands AS (
    SELECT *, sum((NOT speaking)::INT) OVER (PARTITION BY rec_id ORDER BY frame_idx) AS island FROM states
),
runs AS (
    SELECT rec_id, {round_func}(16.875::DOUBLE * min(frame_idx), 0)::BIGINT AS start_ms,
           {round_func}(16.875::DOUBLE * (max(frame_idx) + 1), 0)::BIGINT AS end_ms, count(*) AS n_frames
    FROM islands WHERE speaking GROUP BY rec_id, island
)"""


def merged(intervals: str, keys: str, min_gap_ms: int) -> str:
    """Build a subquery that merges each key's distinct intervals when they are less than ``min_gap_ms`` apart."""
    return f"""(
    SELECT {keys}, min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) AS n_merged
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY {keys} ORDER BY start_ms, end_ms) AS island
        FROM (
            SELECT *, coalesce(start_ms - max(end_ms) OVER (PARTITION BY {keys} ORDER BY start_ms, end_ms
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= {min_gap_ms}, true) AS opens
            FROM (SELECT DISTINCT {keys}, start_ms, end_ms FROM {intervals})
        )
    )
    GROUP BY {keys}, island
)"""


def scoring_words_sql(text: str) -> str:
    return f"[word FOR word IN string_split(lower(coalesce({text}, '')), ' ') IF word <> '']"


def edit_distance_sql(ref: str, hyp: str) -> str:
    """Build an expression for the edit distance between two lists.

    DuckDB's ``levenshtein`` compares bytes, so it is only used when each distinct reference item can be encoded
    as a single byte. Otherwise, the dynamic programming table is computed row by row.
    """

    def encode_as_string(items: str) -> str:
        codes = f"[chr(1 + coalesce(list_position(list_sort(list_distinct({ref})), item), 0)) FOR item IN {items}]"
        return f"coalesce(array_to_string({codes}, ''), '')"

    return f"""
CASE WHEN len(list_distinct({ref})) < 127 THEN levenshtein({encode_as_string(ref)}, {encode_as_string(hyp)})
     ELSE list_reduce(
         list_prepend(range(len({hyp}) + 1), [[(said <> heard)::BIGINT FOR heard IN {hyp}] FOR said IN {ref}]),
         lambda above, swaps: [
             list_min([least(above[k + 1] + 1, above[k] + swaps[k]) + j - k FOR k IN range(j + 1)])
             FOR j IN range(len(above))
         ])[-1] END"""
