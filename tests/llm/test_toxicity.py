"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

from __future__ import annotations

import random
import string
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from speechtables.llm import deobfuscation, jobs, toxicity
from speechtables.llm.corpus import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    compute_held_out_f1,
    labels,
    make_prose,
)

INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "10s3r": "loser",
    "w0rth1e55": "worthless",
    "i d i o t": "idiot",
    "M.O.R.O.N": "moron",
    "l - o - s - e - r": "loser",
    "m 0 r 0 n": "moron",
    "stu_pid": "stupid",
    "stuuuuupid": "stupid",
    "iiddiioott": "idiot",
    "worthlessssss!!!": "worthless",
    "m0000r0nnn": "moron",
}


@pytest.fixture(scope="module")
def model(spark):
    clean_texts = [make_prose(seed, 300) + " a good book" for seed in range(200)]
    toxic_texts = [
        f"{make_prose(seed, 40)} {INSULTS[seed % 5]} {make_prose(-seed, 40)}"
        for seed in range(300, 400)
    ]
    return toxicity.fit_toxicity_model(
        make_documents_df(spark, clean_texts + toxic_texts),
        labels(spark, "toxic", [0] * 200 + [1] * 100),
    )


@pytest.mark.parametrize(
    "lengths, settled_share",
    [([1, 6, 3, 7, 2, 5] * 3, 0), ([2, 20, 4, 35, 9] * 6, 0.88)],
)
def test_viterbi_finds_minimum_cost_path(lengths, settled_share):
    rng = np.random.default_rng(0)
    lengths = np.array(lengths)
    surprisal = rng.random(deobfuscation.N_GRAMS) * 4
    symbols = rng.integers(0, 4, (lengths.sum(), 4))
    costs = rng.random((lengths.sum(), 4)) * [1, 1, 1, 5]
    costs[:, 1:][rng.random((lengths.sum(), 3)) < 0.3] = np.inf
    costs[rng.random(lengths.sum()) < settled_share, 1:] = np.inf

    def compute_path_cost(start, path):
        total, word = 0, []
        for position, candidate in enumerate(path, start):
            total += costs[position, candidate]
            if candidate != deobfuscation.LEFT_OUT:
                word.append(symbols[position, candidate])
                total += surprisal[
                    sum(symbol * 32**lag for lag, symbol in enumerate(word[::-1][:4]))
                ]
                word = word if word[-1] else []
        return total

    best_paths = deobfuscation.viterbi_decode(symbols, costs, lengths, surprisal)
    for start, length in zip(np.cumsum(lengths) - lengths, lengths, strict=True):
        candidates = map(np.flatnonzero, np.isfinite(costs[start : start + length]))
        min_cost = min(compute_path_cost(start, path) for path in product(*candidates))
        assert compute_path_cost(
            start, best_paths[start : start + length]
        ) == pytest.approx(min_cost)


def test_windowed_decoding_matches_full_lattice(model, monkeypatch):
    obfuscated = " ".join(
        make_prose(3, 200).replace(" ", "").translate(str.maketrans("aeio", "4310"))
    )
    windowed_result = deobfuscation.deobfuscate_texts([obfuscated], model.surprise)
    monkeypatch.setattr(deobfuscation, "WINDOW_PLACES", 2 * len(obfuscated))
    assert (
        deobfuscation.deobfuscate_texts([obfuscated], model.surprise) == windowed_result
    )


def test_character_model_probabilities_sum_to_one(model):
    assert np.allclose(
        np.exp(-model.surprise).reshape(-1, deobfuscation.N_SYMBOLS)[1:].sum(axis=1),
        1,
        atol=1e-4,
    )


def test_restores_obfuscated_words_and_preserves_plain_words(model):
    restored = deobfuscation.deobfuscate_texts(
        [f"tari {obfuscated} mone" for obfuscated in OBFUSCATED_INSULTS], model.surprise
    )
    assert restored == [f"tari {word} mone" for word in OBFUSCATED_INSULTS.values()]
    plain_text = make_prose(1000, 2000)
    assert deobfuscation.deobfuscate_texts([plain_text], model.surprise) == [
        plain_text.replace(",", "").replace(".", "")
    ]
    assert deobfuscation.deobfuscate_texts(
        ["A good book! (1984) $15", "", "7"], model.surprise
    ) == ["a good book", "", ""]


def test_restores_spaced_leetspeak_at_text_boundaries_and_next_to_numbers(spark):
    corpus = [
        f"{make_prose(seed, 40)} {INSULTS[seed % 5]} {make_prose(-seed, 40)}"
        for seed in range(300, 400)
    ]
    surprisal = deobfuscation.fit_character_model(make_documents_df(spark, corpus))
    # Synthetic obfuscations whose leading or trailing digits are far from the nearest letter.
    obfuscations = {
        "1 0 5 3 r": "loser",
        "1 d 1 0 7": "idiot",
        "w 0 r 7 h 1 3 5 5": "worthless",
    }
    for number in ("", "1984", "1234567890" * 30):
        texts = [
            f"{number} {obfuscated} {number}".strip() for obfuscated in obfuscations
        ]
        assert deobfuscation.deobfuscate_texts(texts, surprisal) == list(
            obfuscations.values()
        )


def test_skipping_interior_digits_of_long_numbers_does_not_change_output(
    model, monkeypatch
):
    # Synthetic obfuscations adjacent to a number.
    number = "".join(random.Random(1).choices(string.digits, k=500))
    texts = [f"x{number} 1d10t", f"{number}10s3r", f"w0rth1e55{number}m0r0n"]
    result_with_skipping = deobfuscation.deobfuscate_texts(texts, model.surprise)
    monkeypatch.setattr(
        deobfuscation, "_far_from_letters", lambda observed, positions: positions[:0]
    )
    assert (
        deobfuscation.deobfuscate_texts(texts, model.surprise) == result_with_skipping
    )


def test_deobfuscation_is_independent_of_batching(model):
    texts = [
        *OBFUSCATED_INSULTS,
        *EDGE_CASE_TEXTS[1:],
        "i",
        "d",
        "i o",
        "t",
        "a",
        "",
        "b c",
        "!",
        "oo",
        "m" + "107" * 5,
        "a",
    ]
    unbatched = [
        deobfuscation.deobfuscate_texts([text], model.surprise)[0] for text in texts
    ]
    assert deobfuscation.deobfuscate_texts(texts, model.surprise) == unbatched


def test_restores_words_after_long_numbers_and_hex_dumps(model):
    rng = random.Random(0)
    number, hex_dump = (
        "".join(rng.choices(alphabet, k=400_000))
        for alphabet in (string.digits, string.hexdigits)
    )
    number_result, hex_dump_result = deobfuscation.deobfuscate_texts(
        [f"x{number} 1d10t", f"{hex_dump} 1d10t"], model.surprise
    )
    assert number_result.endswith(" idiot") and len(number_result) < 20
    assert hex_dump_result.endswith(" idiot") and len(hex_dump_result) > 100_000


def test_handles_edge_cases_long_texts_and_column_collisions(spark, model):
    long_text = make_prose(7, 150_000)
    clean_texts = [*EDGE_CASE_TEXTS, long_text, "a" * 100_000]
    toxic_texts = [*OBFUSCATED_INSULTS, f"{long_text} you 1d10t"]
    docs_df = make_documents_df(spark, clean_texts + toxic_texts).withColumns(
        {"score": F.lit("mine"), "restored": F.lit(0)}
    )
    rows = toxicity.score_toxicity(docs_df.union(docs_df), model).collect()
    assert [row.score >= 0.5 for row in rows] == 2 * (
        [False] * len(clean_texts) + [True] * len(toxic_texts)
    )
    assert all(0 <= row.score <= 1 for row in rows) and rows[0].restored == ""
    assert toxicity.score_toxicity(docs_df.limit(0), model).count() == 0


def test_learns_toxic_term_from_three_examples(spark):
    texts = (
        [make_prose(0, 300)] * 30
        + [f"{make_prose(0, 300)} you idiot"] * 3
        + [f"{make_prose(0, 300)} moron"]
    )
    model = toxicity.fit_toxicity_model(
        make_documents_df(spark, texts), labels(spark, "toxic", [0] * 30 + [1] * 4)
    )
    rows = toxicity.score_toxicity(
        make_documents_df(spark, ["you 1d10t", make_prose(0, 300)]), model
    ).collect()
    assert [row.score >= jobs.MIN_TOXICITY for row in rows] == [True, False]


def test_scores_zero_without_training_data(spark):
    docs_df = make_documents_df(spark, ["you idiot", None])
    model = toxicity.fit_toxicity_model(
        docs_df.limit(0), labels(spark, "toxic", [None])
    )
    assert [row.score for row in toxicity.score_toxicity(docs_df, model).collect()] == [
        0,
        0,
    ]


def test_held_out_f1(spark, large_sample_dir):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    assert (
        compute_held_out_f1(
            jobs.toxicity_scores(spark, large_sample_dir),
            labels_df,
            "toxic",
            positive=1,
        )
        >= 0.9
    )
