"""Tests for building, writing, repairing and scoring with n-gram language models."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from itertools import product
from random import Random

import pytest

from speechtables.operators import language_model
from speechtables.operators.language_model import Discounts
from speechtables.plans import language_models
from tests.support import (
    read_archive_rows,
    as_rows,
    assert_same_rows,
    get_exchange_row_counts,
    session_settings,
    read_parquet_rows,
    write_archive,
)


def test_builds_valid_arpa_model_from_text_file(spark, tmp_path, caplog):
    (tmp_path / "texts.txt").write_text(
        "good day\n\nday by day\n<s> good\tnight </s>\n"
    )

    entries_df = language_models.build_bigram_from_files(
        spark, f"{tmp_path}/texts.txt", output_dir=f"{tmp_path}/out"
    )

    header, *sections, footer = (tmp_path / "out/bigram.arpa").read_text().split("\n\n")
    assert (header, footer) == ("\\data\\\nngram 1=7\nngram 2=8", "\\end\\\n")
    assert [section.split("\n")[0] for section in sections] == [
        "\\1-grams:",
        "\\2-grams:",
    ]
    unigrams, bigrams = (
        [line.split("\t") for line in section.split("\n")[1:]] for section in sections
    )
    unigram_rows = [
        (1, word, float(p), float(backoff)) for p, word, backoff in unigrams
    ]
    assert_same_rows(
        entries_df,
        unigram_rows + [(2, bigram, float(p), None) for p, bigram in bigrams],
        0,
    )

    bigram_log_probs = {bigram: float(p) for p, bigram in bigrams}
    for _, context, _, backoff in unigram_rows:
        log10_probs = [
            bigram_log_probs.get(f"{context} {word}", backoff + unigram_log_prob)
            for _, word, unigram_log_prob, _ in unigram_rows
        ]
        assert sum(10**value for value in log10_probs) == pytest.approx(1)
    assert json.loads((tmp_path / "out/report.json").read_text())["discounts"]["2"][
        "is_fallback"
    ]
    assert "allow no estimate of the discounts" in caplog.text


@pytest.mark.parametrize(
    ("n_with_count", "amounts"),
    [
        ((6, 2, 1, 1), (0.6, 1.1, 0.6)),
        ((6, 2, 1, 0), (0.6, 1.1, 3)),
        ((6, 0, 1, 1), (0.5,) * 3),
        ((6, 1, 9, 1), (0.5,) * 3),
    ],
)
def test_discounts_fall_back_when_undefined_or_out_of_range(n_with_count, amounts):
    assert Discounts.estimate(n_with_count).amounts == pytest.approx(amounts)


def test_missing_special_tokens_get_default_log_prob(spark, tmp_path):
    lines = [("lm/main.arpa", 1, "-1\tba\t-0.5"), ("a.txt", 1, "ba zu")]
    scores_df = language_models.lm_score_sentences(
        spark, write_archive(tmp_path, lm_lines=lines)
    )
    assert as_rows(scores_df) == [("a.txt", 1, 2, 1, -1 + (-0.5 - 100) - 100)]


def test_scoring_skips_null_text_and_aggregates_duplicate_line_numbers(spark, tmp_path):
    entries = ["-99\t<s>", "-2\t</s>", "-1\tba\t-0.5", "-0.25\t<s> ba"]
    texts = [(1, None), (2, " <s> "), (3, "ba"), (3, "ba"), (None, "ba zu")]
    lines = [
        *(("lm/main.arpa", *entry) for entry in enumerate(entries)),
        *(("a.txt", *text) for text in texts),
    ]
    scores_df = language_models.lm_score_sentences(
        spark, write_archive(tmp_path, lm_lines=lines)
    )
    assert_same_rows(
        scores_df,
        [
            ("a.txt", 3, 3, 0, 2 * (-0.25 - 2.5)),
            ("a.txt", None, 2, 1, -0.25 - 100.5 - 2),
        ],
        0,
    )


def test_broadcasts_only_frequent_bigrams_to_avoid_shuffling_them(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(language_model, "MAX_COMMON_ENTRIES", 3)
    common_entries = [
        "-99\t<s>",
        "-1\t</s>",
        "-1\tba",
        "-1\t<s> ba",
        "-1\tba ba",
        "-1\tba </s>",
    ]
    rare_entries = [entry for n in range(10) for entry in (f"-5\tw{n}", f"-4\tba w{n}")]
    lines = [
        ("lm/main.arpa", *entry) for entry in enumerate(rare_entries + common_entries)
    ]
    data_dir = write_archive(
        tmp_path, lm_lines=lines + [("a.txt", n, "ba " * 30) for n in range(200)]
    )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores_df = language_models.lm_score_sentences(spark, data_dir)
        assert 200 <= sum(get_exchange_row_counts(scores_df)) < 300
        assert max(get_exchange_row_counts(scores_df, "Broadcast")) == 3
    assert_same_rows(scores_df, [("a.txt", n, 30, 0, -31.0) for n in range(200)], 0)


def test_arpa_repair_preserves_order_across_input_splits_and_is_idempotent(
    spark, tmp_path
):
    entries = [f"-{i}\tword{i}" for i in range(300)]
    original = "\n".join(
        [
            "\\data\\",
            "ngram 1=301",
            "",
            *entries[:150],
            "0\t<s>\t-0.3",
            *entries[150:],
            "\\end\\",
            "",
        ]
    )
    (tmp_path / "model.arpa").write_text(original)
    repaired = original.replace("=301", "=302").replace(
        "<s>\t-0.3\n", "<s>\t-0.3\n0\t</s>\t-0.3\n"
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        language_models.repair_arpa_files(
            spark, f"{tmp_path}/model.arpa", f"{tmp_path}/once"
        )
    language_models.repair_arpa_files(spark, f"{tmp_path}/once", f"{tmp_path}/twice")

    contents = [
        (tmp_path / folder / "model.arpa").read_text()
        for folder in ("", "once", "twice")
    ]
    assert contents == [original, repaired, repaired]
    with pytest.raises(FileExistsError):
        language_models.repair_arpa_files(
            spark, f"{tmp_path}/model.arpa", str(tmp_path)
        )


def test_unparsable_lines_are_quarantined_with_path_and_line_number(spark, tmp_path):
    lines = [
        ("m.arpa", line_no, text)
        for line_no, text in enumerate(
            ["\\data\\", "ngram 1=1", None, "-1\tba", "ba\t-1"], 1
        )
    ]
    language_models.arpa_import(
        spark, write_archive(tmp_path, lm_lines=lines), output_dir=f"{tmp_path}/out"
    )
    assert read_parquet_rows(tmp_path / "out/quarantine") == [
        ("m.arpa", 5, "ba\t-1", "unparsable")
    ]


def compute_reference_perplexity(
    entries: dict[tuple, tuple], sentences: list[list[str]]
) -> tuple:
    order = max(map(len, entries))
    n_full_order = 0
    total_log_prob = 0.0

    def score_ngram(ngram: tuple) -> float:
        if ngram in entries or len(ngram) == 1:
            return entries.get(ngram, (-100,))[0]
        return (entries.get(ngram[:-1], (0, 0))[1] or 0) + score_ngram(ngram[1:])

    for words in sentences:
        tokens = (
            "<s>",
            *(word if (word,) in entries else "<unk>" for word in (*words, "</s>")),
        )
        for ngram in (
            tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)
        ):
            total_log_prob += score_ngram(ngram)
            n_full_order += len(ngram) == order and ngram in entries
    n_words = sum(map(len, sentences))
    n_oov = sum((word,) not in entries for words in sentences for word in words)
    return (
        order,
        len(sentences),
        n_words,
        n_oov,
        n_full_order,
        total_log_prob,
        10 ** (-total_log_prob / (n_words + len(sentences))),
    )


def test_random_models_of_any_order_match_reference_perplexity(spark, tmp_path):
    rng = Random(0)
    tokens = ["a", "b", "c", "<s>", "</s>", "<unk>"]
    sentences = [rng.choices("abcd", k=rng.randint(1, 7)) for _ in range(60)]
    (tmp_path / "test.tsv").write_text(
        "\nx\t".join(["path\tsentence", "<s>", *map(" ".join, sentences)])
    )
    (tmp_path / "models").mkdir()
    expected = []
    for model_id in range(24):
        ngrams = [
            ngram
            for n in range(model_id % 4 + 1)
            for ngram in product(tokens, repeat=n + 1)
            if rng.random() < 0.6
        ]
        entries = {ngram: (-rng.random(), -rng.random()) for ngram in [("a",), *ngrams]}
        arpa_text = "".join(
            f"{p}\t{' '.join(ngram)}\t{backoff}\n"
            for ngram, (p, backoff) in entries.items()
        )
        (tmp_path / f"models/{model_id}.arpa").write_text(arpa_text)
        expected.append(
            (f"{model_id}.arpa", *compute_reference_perplexity(entries, sentences))
        )
    assert_same_rows(
        language_models.evaluate_arpa_files(
            spark, f"{tmp_path}/models", f"{tmp_path}/test.tsv"
        ),
        expected,
    )


@pytest.mark.parametrize("marks", [("<s>", "</s>", "<unk>"), ()])
def test_scores_are_independent_of_broadcast_limit(spark, tmp_path, monkeypatch, marks):
    rng = Random(0)
    bigrams = [
        ngram
        for ngram in product([*"abcde", "<s>", "</s>", "<unk>"], repeat=2)
        if rng.random() < 0.6
    ]
    entries = {
        ngram: (-rng.random(), -rng.random())
        for ngram in [*zip([*"abcd", *marks]), *bigrams]
    }
    sentences = [rng.choices("abcde", k=rng.randint(1, 7)) for _ in range(80)]
    files = {
        "lm/main.arpa": [
            f"{p}\t{' '.join(ngram)}\t{backoff}"
            for ngram, (p, backoff) in entries.items()
        ],
        "a.txt": map(" ".join, sentences),
    }
    data_dir = write_archive(
        tmp_path,
        lm_lines=[(path, *line) for path in files for line in enumerate(files[path])],
    )

    scores = as_rows(language_models.lm_score_sentences(spark, data_dir))
    expected = [
        (
            "a.txt",
            line_no,
            len(words),
            words.count("e"),
            compute_reference_perplexity(entries, [words])[5],
        )
        for line_no, words in enumerate(sentences)
    ]
    assert_same_rows(scores, expected)
    for limit in (0, 3):
        monkeypatch.setattr(language_model, "MAX_COMMON_ENTRIES", limit)
        assert_same_rows(language_models.lm_score_sentences(spark, data_dir), scores, 0)


def test_archive_models_match_reference_perplexity(spark, sample_dir):
    models = defaultdict(dict)
    for entry in language_models.arpa_import(spark, sample_dir).collect():
        models[entry.file_path][tuple(entry.ngram.split(" "))] = (
            entry.log10_prob,
            entry.backoff,
        )
    texts = [
        row[3]
        for row in read_archive_rows(sample_dir, "transcripts")
        if row[1] == "sets/test.tsv" and row[3]
    ]
    tokenized = (
        [
            w
            for w in re.findall(r"\S+", text, re.ASCII)
            if w not in ("<s>", "</s>", "<unk>")
        ]
        for text in texts
    )
    sentences = list(filter(None, tokenized))
    expected = [
        (path, *compute_reference_perplexity(entries, sentences))
        for path, entries in models.items()
    ]
    assert_same_rows(language_models.arpa_evaluate_models(spark, sample_dir), expected)


def test_trigram_model_evaluates_on_empty_test_set_but_is_rejected_by_bigram_scorer(
    spark, tmp_path
):
    data_dir = write_archive(
        tmp_path, lm_lines=[("lm/3.arpa", 1, "-1\ta"), ("lm/3.arpa", 2, "-1\ta a a")]
    )
    assert as_rows(language_models.arpa_evaluate_models(spark, data_dir)) == [
        ("lm/3.arpa", 3, 0, 0, 0, 0, 0.0, None)
    ]
    with pytest.raises(ValueError, match="no bigram model"):
        language_models.lm_score_sentences(spark, data_dir, model_file="lm/3.arpa")
