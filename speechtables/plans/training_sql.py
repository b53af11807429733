"""DuckDB SQL equivalents of the jobs in :mod:`speechtables.plans.training` that do not use random sampling."""

from speechtables.plans.shared_sql import CLEANED_SENTENCE

_SYMBOLS = f"regexp_extract_all(replace({CLEANED_SENTENCE}, '|', ' '), '(?s).')"

_STOCK_LABELS = f"""
[CASE WHEN c = ' ' THEN 4 WHEN c BETWEEN 'a' AND 'z' THEN ord(c) - 92 WHEN c = '''' THEN 31 ELSE 3 END
 FOR c IN {_SYMBOLS}]"""

_ALPHABET = f"list_sort(list_distinct(list_append(flatten(list({_SYMBOLS})), ' ')))"

_TOKENS = (
    "[replace(c, ' ', '|') FOR c IN alphabet] || ['<s>', '</s>', '<unk>', '<pad>']"
)

_EXAMPLES = """
examples AS (
    SELECT line_id, tsv_path, sentence,
           if(sample_rate > 0, ceil(n_samples * 16000 / sample_rate), NULL)::BIGINT AS input_length
    FROM transcripts JOIN clips USING (wav_path) WHERE sentence IS NOT NULL
)"""

_BATCHED = f"""{_EXAMPLES},
batched AS (
    SELECT *, row_number() OVER (PARTITION BY tsv_path ORDER BY input_length DESC, line_id) - 1 AS place,
           place // 32 AS batch_no
    FROM examples WHERE input_length IS NOT NULL
)"""

ASR_PREPARE_TRAINING_SET = f"""
WITH {_EXAMPLES},
used AS (SELECT * FROM examples WHERE tsv_path IN ('sets/train.tsv', 'sets/test.tsv'))
SELECT line_id, if(tsv_path = 'sets/train.tsv', 'train', 'eval') AS split, {CLEANED_SENTENCE} AS sentence,
       [list_position(alphabet, c) - 1 FOR c IN {_SYMBOLS}] AS labels, input_length
FROM (SELECT *, (SELECT {_ALPHABET} FROM used) AS alphabet FROM used)
"""

ASR_PREPARE_SWEEP = f"""
WITH {_EXAMPLES},
labels AS (SELECT tsv_path, unnest({_STOCK_LABELS}) AS label FROM examples),
counts AS (
    SELECT run_id,
           (SELECT count(*) FROM examples WHERE tsv_path = train_tsv) AS n_train,
           (SELECT count(*) FROM examples WHERE tsv_path = test_tsv) AS n_eval,
           (SELECT count(*) FROM labels WHERE tsv_path = train_tsv) AS n_labels,
           (SELECT count(*) FROM labels WHERE tsv_path = train_tsv AND label = 3) AS n_unknown
    FROM eval_runs WHERE train_tsv IS NOT NULL AND checkpoint_step IS NULL
)
SELECT *, 50 * ((n_train + 31) // 32) AS total_steps, 5 * ((n_train + 31) // 32) AS eval_steps,
       least(100, 25 * ((n_train + 31) // 32)) AS warmup_steps
FROM counts
"""

CHAR_VOCABULARY = f"""
WITH alphabets AS (
    SELECT run_id, {_ALPHABET} AS alphabet
    FROM eval_runs LEFT JOIN transcripts ON tsv_path IN (train_tsv, test_tsv)
    WHERE train_tsv IS NOT NULL AND checkpoint_step IS NULL GROUP BY run_id
)
SELECT run_id, unnest({_TOKENS}) AS token, unnest(range(len(alphabet) + 4))::INT AS token_id FROM alphabets
"""

CHAR_INVENTORY = """
SELECT tsv_path, ord(symbol) AS code_point, symbol, count(*) AS n_occurrences, count(DISTINCT line_id) AS n_lines,
       CASE WHEN contains(',?.!-;:"“%‘”�', symbol) THEN 'deleted'
            WHEN regexp_full_match(symbol, '[ |a-z'']') THEN 'known' ELSE 'unknown' END AS fate
FROM (SELECT *, unnest(regexp_extract_all(sentence, '(?s).')) AS symbol FROM transcripts) GROUP BY tsv_path, symbol
"""

DECODER_VOCABULARY = f"""
WITH alphabets AS (
    SELECT {_ALPHABET} AS alphabet FROM transcripts WHERE tsv_path IN ('sets/train.tsv', 'sets/test.tsv')
),
tokens AS (SELECT lower(unnest({_TOKENS})) AS token, unnest(range(len(alphabet) + 4))::INT AS token_id FROM alphabets)
SELECT token, (row_number() OVER (ORDER BY min(token_id)) - 1)::INT AS label_no,
       list(token_id ORDER BY token_id) AS token_ids, count(*) > 1 AS collides
FROM tokens GROUP BY token
"""

LABEL_ROUND_TRIP = f"""
SELECT line_id, {_STOCK_LABELS} AS labels,
       trim(regexp_replace(replace({CLEANED_SENTENCE}, '|', ' '), '[^ a-z'']', '<unk>', 'g'), ' ') AS decoded,
       len(regexp_extract_all({CLEANED_SENTENCE}, '[^ |a-z'']'))::INT AS n_unknown
FROM transcripts WHERE sentence IS NOT NULL
"""

LENGTH_BATCH_PLAN = f"""
WITH {_BATCHED}
SELECT tsv_path, batch_no, count(*)::INT AS n_examples, min(input_length) AS min_length,
       max(input_length) AS max_length, (n_examples * max_length - sum(input_length))::BIGINT AS padding_samples
FROM batched WHERE tsv_path IN (SELECT train_tsv FROM eval_runs) GROUP BY tsv_path, batch_no
"""

PADDED_LABEL_BATCHES = f"""
WITH {_BATCHED}
SELECT line_id, batch_no, (place % 32)::INT AS slot, list_resize(ids, max(len(ids)) OVER batch, -100) AS labels,
       max(input_length) OVER batch - input_length AS input_padding
FROM (SELECT *, {_STOCK_LABELS} AS ids FROM batched WHERE tsv_path = 'sets/train.tsv')
WINDOW batch AS (PARTITION BY batch_no)
"""
