"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`speechtables.plans.language_models`."""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_ENTRY_LINES = rf"""
entry_lines AS (
    SELECT * FROM (
        SELECT file_path, line_no, split_part(line_text, chr(9), 2) AS ngram, len(string_split(ngram, ' '))::INT AS n,
               TRY_CAST(split_part(line_text, chr(9), 1) AS DOUBLE) AS log10_prob,
               TRY_CAST(split_part(line_text, chr(9), 3) AS DOUBLE) AS backoff
        FROM lm_lines
        WHERE ends_with(file_path, '.arpa')
          AND regexp_full_match(line_text, '{_NUMBER_PATTERN}\t[^ \t]+( [^ \t]+)*(\t{_NUMBER_PATTERN})?')
    )
    WHERE isfinite(log10_prob) AND isfinite(coalesce(backoff, 0))
),
entries AS (
    SELECT DISTINCT ON (file_path, ngram) file_path, ngram, n, log10_prob, backoff FROM entry_lines ORDER BY line_no
)"""

DECODER_MODEL = f"{_ENTRY_LINES}, model AS (SELECT * EXCLUDE (file_path) FROM entries WHERE file_path = 'lm/main.arpa')"


def _corpus_words_sql(text: str) -> str:
    return rf"[w FOR w IN regexp_split_to_array({text}, '[ \t-\r]+') IF w NOT IN ('', '<s>', '</s>', '<unk>')]"


_CORPUS = f"""
corpus AS (
    SELECT file_path, line_no, {_corpus_words_sql("line_text")} AS words FROM lm_lines
    WHERE ends_with(file_path, '.txt') AND len(words) > 0
)"""

_ESTIMATED_MODEL = f"""{_CORPUS},
pair_counts AS (
    SELECT previous, word, count(*) AS c
    FROM (SELECT unnest(['<s>'] || words) AS previous, unnest(words || ['</s>']) AS word FROM corpus) GROUP BY ALL
),
counts AS (
    SELECT 2 AS n, * FROM pair_counts
    UNION ALL SELECT 1, NULL, word, count(*) FROM pair_counts GROUP BY word
    UNION ALL SELECT 1, NULL, '<unk>', 0
),
discounts AS (
    SELECT n, count(*) FILTER (c = 1) AS n1, count(*) FILTER (c = 2) AS n2, count(*) FILTER (c = 3) AS n3,
           count(*) FILTER (c = 4) AS n4, n1 / nullif(n1 + 2 * n2, 0) AS y, 1 - 2 * y * n2 / nullif(n1, 0) AS d1,
           2 - 3 * y * n3 / nullif(n2, 0) AS d2, 3 - 4 * y * n4 / nullif(n3, 0) AS d3,
           if(d1 > 0 AND d2 > 0 AND d3 > 0, [0, d1, d2, d3], [0, 0.5, 0.5, 0.5]) AS amounts
    FROM counts GROUP BY n
),
discounted AS (SELECT n, previous, word, c, amounts[least(c, 3) + 1] AS d FROM counts JOIN discounts USING (n)),
alone AS (
    SELECT word, (c - d + sum(d) OVER () / count(*) OVER ()) / sum(c) OVER () AS p FROM discounted WHERE n = 1
),
contexts AS (SELECT previous, sum(c) AS total, sum(d) / sum(c) AS g FROM discounted WHERE n = 2 GROUP BY previous),
model AS (
    SELECT 1 AS n, word AS ngram, log10_prob, coalesce(log10(g), 0) AS backoff
    FROM (SELECT word, log10(p) AS log10_prob FROM alone UNION ALL SELECT '<s>', -99)
    LEFT JOIN contexts ON previous = word
    UNION ALL
    SELECT 2, previous || ' ' || word, log10((c - d) / total + g * p), NULL
    FROM discounted JOIN contexts USING (previous) JOIN alone USING (word)
)"""


def sentence_scores_sql(sentences: str, keys: str) -> str:
    """Build CTEs defining ``scores``, which scores the ``words`` of each sentence against the ``model`` relation."""
    return f"""
tokens AS (
    SELECT {keys}, place, place < n_words AND ngram IS NULL AS is_oov, coalesce(ngram, '<unk>') AS token,
           lag(coalesce(ngram, '<unk>'), 1, '<s>') OVER (PARTITION BY {keys} ORDER BY place) AS previous
    FROM (SELECT {keys}, len(words) AS n_words, unnest(words || ['</s>']) AS word,
                 unnest(range(len(words) + 1)) AS place FROM {sentences})
    LEFT JOIN model ON ngram = word
),
scores AS (
    SELECT {keys}, (count(*) - 1)::INT AS n_words, (count(*) FILTER (is_oov))::INT AS n_oov,
           sum(coalesce(pair.log10_prob, coalesce(context.backoff, 0) + coalesce(single.log10_prob, -100)))
               AS log10_prob
    FROM tokens LEFT JOIN model pair ON pair.ngram = previous || ' ' || token
                LEFT JOIN model context ON context.ngram = previous
                LEFT JOIN model single ON single.ngram = token
    GROUP BY {keys}
)"""


NGRAM_COUNTS = f"""
WITH {_CORPUS},
grams AS (
    SELECT file_path, 1 AS n, unnest(['<s>'] || words || ['</s>']) AS ngram FROM corpus
    UNION ALL SELECT file_path, 2, unnest(['<s>'] || words) || ' ' || unnest(words || ['</s>']) FROM corpus
)
SELECT n, ngram, count(*) AS frequency, count(DISTINCT file_path) AS n_files FROM grams GROUP BY ALL
"""

LM_BUILD_BIGRAM = f"WITH {_ESTIMATED_MODEL} SELECT * FROM model"

LM_SCORE_SENTENCES = f"""
WITH {DECODER_MODEL}, {_CORPUS}, {sentence_scores_sql("corpus", "file_path, line_no")}
SELECT * FROM scores
"""

LM_PERPLEXITY = f"""
WITH {_ESTIMATED_MODEL},
sentences AS (SELECT *, {_corpus_words_sql("sentence")} AS words FROM transcripts WHERE len(words) > 0),
{sentence_scores_sql("sentences", "tsv_path, line_id")}
SELECT tsv_path, count(*) AS n_sentences, sum(n_words)::BIGINT AS n_words, sum(n_oov)::BIGINT AS n_oov,
       pow(10, -sum(log10_prob) / sum(n_words + 1)) AS perplexity
FROM scores GROUP BY tsv_path
"""

ARPA_IMPORT = f"WITH {_ENTRY_LINES} SELECT * FROM entries"

ARPA_VALIDATE = f"""
WITH {_ENTRY_LINES},
found AS (
    SELECT e.file_path, e.n, count(*) AS n_entries, count(DISTINCT e.ngram) AS n_distinct,
           count(DISTINCT e.ngram) FILTER (e.n > 1 AND context.ngram IS NULL) AS n_orphans
    FROM entry_lines e LEFT JOIN entries context
      ON context.file_path = e.file_path AND context.ngram = regexp_replace(e.ngram, ' [^ ]+$', '')
    GROUP BY ALL
),
declared AS (
    SELECT file_path, regexp_extract(line_text, '[0-9]+')::INT AS n,
           first(split_part(line_text, '=', 2)::BIGINT ORDER BY line_no) AS n_declared
    FROM lm_lines WHERE ends_with(file_path, '.arpa') AND regexp_full_match(line_text, 'ngram [0-9]+=[0-9]+')
    GROUP BY ALL
)
SELECT file_path, n, n_declared, coalesce(n_entries, 0) AS n_entries, coalesce(n_distinct, 0) AS n_distinct,
       coalesce(n_orphans, 0) AS n_orphans,
       coalesce(n_declared = n_entries AND n_entries = n_distinct AND n_orphans = 0, false) AS is_sound
FROM declared FULL JOIN found USING (file_path, n)
"""

ARPA_ADD_END_TOKEN = """
WITH lines AS (
    SELECT *, if(count(*) FILTER (split_part(line_text, chr(9), 2) = '</s>') OVER file > 0, NULL,
                 min(line_no) FILTER (split_part(line_text, chr(9), 2) = '<s>') OVER file) AS copied_line
    FROM lm_lines WHERE ends_with(file_path, '.arpa') WINDOW file AS (PARTITION BY file_path)
),
repaired AS (
    SELECT file_path, 2 * line_no AS place,
           if(line_no < copied_line AND regexp_full_match(line_text, 'ngram 1=[0-9]+'),
              'ngram 1=' || (split_part(line_text, '=', 2)::BIGINT + 1), line_text) AS line_text
    FROM lines
    UNION ALL
    SELECT file_path, 2 * line_no + 1, replace(line_text, '<s>', '</s>') FROM lines WHERE line_no = copied_line
)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY place) AS line_no, line_text FROM repaired
"""
