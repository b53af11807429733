"""Tests for CTC loss and beam search decoding with a language model."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import groupby, product

import numpy as np
import pytest

from speechtables.kernels import ctc, lattice
from speechtables.plans import annotation, decoding
from tests.builders import STOCK_VOCABULARY, at, make_logits, make_logit_rows
from tests.support import assert_same_rows, small_arrow_batches, write_archive


def sum_path_probabilities(log_probs: np.ndarray, tokens: list[int]) -> Counter:
    """Compute the probability of each label sequence by enumerating all CTC paths over ``tokens``."""
    sequence_probs = Counter()
    for path in product(tokens, repeat=len(log_probs)):
        labels = tuple(token for token, _ in groupby(path) if token)
        sequence_probs[labels] += math.exp(
            sum(frame[token] for frame, token in zip(log_probs, path))
        )
    return sequence_probs


def compute_reference_ctc_loss(
    frames: list[list[float]], labels: list[int]
) -> float | None:
    """Compute length-normalized CTC loss with the forward algorithm over (labels emitted, last token) states."""
    states = {(0, 0): 0.0}
    for frame in frames:
        log_probs = np.array(frame) - np.logaddexp.reduce(frame)
        next_states = defaultdict(lambda: -math.inf)
        for (n_emitted, last_token), log_prob in states.items():
            successors = {(n_emitted, 0), (n_emitted, last_token)} | {
                (n_emitted + 1, label)
                for label in labels[n_emitted : n_emitted + 1]
                if label != last_token
            }
            for successor in successors:
                next_states[successor] = np.logaddexp(
                    next_states[successor], log_prob + log_probs[successor[1]]
                )
        states = next_states
    final_log_probs = [
        log_prob
        for (n_emitted, _), log_prob in states.items()
        if n_emitted == len(labels)
    ]
    return (
        -float(np.logaddexp.reduce(final_log_probs)) / max(1, len(labels))
        if frames and final_log_probs
        else None
    )


def test_ctc_likelihood_equals_sum_over_all_paths():
    rng = np.random.default_rng(0)
    targets = [
        np.array(labels, int)
        for labels in ([], [1], [1, 1], [1, 2, 1], [2, 2, 2], [1, 2])
    ]
    log_probs = [
        ctc.log_softmax(rng.normal(size=(n_frames, 3)))
        for n_frames in (2, 1, 5, 6, 4, 3)
    ]
    trellises = [ctc.Trellis(labels, 0) for labels in targets]

    ctc.advance(
        trellises, np.concatenate(log_probs), np.cumsum([0, *map(len, log_probs)])
    )

    for labels, frames, trellis in zip(targets, log_probs, trellises):
        assert math.exp(trellis.log_likelihood) == pytest.approx(
            sum_path_probabilities(frames, [0, 1, 2])[tuple(labels)]
        )


UNIGRAMS = {
    "<s>": (-99, -0.3),
    "</s>": (-1, 0),
    "<unk>": (-4, 0),
    "a": (-1.5, -0.2),
    "b": (-2, -0.6),
    "ab": (-1, -0.1),
}
BIGRAMS = {"<s> b": -0.2, "b a": -0.1, "ab ab": -3, "a </s>": -0.4}


def make_arpa_lines() -> list[tuple]:
    entries = [f"{p}\t{word}\t{backoff}" for word, (p, backoff) in UNIGRAMS.items()]
    entries += [f"{p}\t{bigram}" for bigram, p in BIGRAMS.items()]
    return [
        ("lm/main.arpa", line_no, entry)
        for line_no, entry in enumerate(entries, start=1)
    ]


def compute_fused_score(
    hypotheses: tuple[tuple[str, ...], ...], segment_probs: list[Counter]
) -> float:
    """Compute the combined acoustic and language model score, given one hypothesis per segment."""
    score, prev_word = 0.0, "<s>"

    def lm_score(word: str) -> float:
        return (
            0.5
            * math.log(10)
            * BIGRAMS.get(
                f"{prev_word} {word}", UNIGRAMS[prev_word][1] + UNIGRAMS[word][0]
            )
        )

    for words, hypothesis_probs in zip(hypotheses, segment_probs):
        score += math.log(hypothesis_probs[words])
        n_dropped_words = max(
            0, len(max(hypothesis_probs, key=hypothesis_probs.get)) - len(words)
        )
        for word in (word if word in UNIGRAMS else "<unk>" for word in words):
            score += (lm_score(word) + 1.5) * (
                1 + n_dropped_words if word == "<unk>" else 1
            )
            prev_word = word
    return score + lm_score("</s>")


def test_wide_beam_matches_exhaustive_search(spark, tmp_path):
    rng = np.random.default_rng(1)
    tokens = [0, 4, 5, 6]
    logits, expected = [], []
    for rec_id in range(40):
        frames = np.full((7, 32), -40, np.float32)
        frames[:, tokens] = rng.uniform(0, 3, (7, 4))
        frames[3] = make_logits(" ", 40)
        segment_probs = [Counter(), Counter()]
        for hypothesis_probs, segment in zip(segment_probs, (frames[:3], frames[4:])):
            for labels, probability in sum_path_probabilities(
                ctc.log_softmax(segment), tokens
            ).items():
                hypothesis_probs[
                    tuple("".join(STOCK_VOCABULARY[label] for label in labels).split())
                ] += probability
        first, second = max(
            product(*segment_probs),
            key=lambda hypotheses: compute_fused_score(hypotheses, segment_probs),
        )
        expected.append((rec_id, 3940, 4100, " ".join(first + second)))
        logits += [
            (rec_id, 197 + step, values) for step, values in enumerate(frames.tolist())
        ]
    regions = [(rec_id, "_sli", 3940, 4100, "eng") for rec_id in range(42)]
    data_dir = write_archive(
        tmp_path,
        asr_logits=logits + make_logit_rows(40, 200, "__"),
        annotations=regions,
        lm_lines=make_arpa_lines(),
    )

    with small_arrow_batches(spark):
        assert_same_rows(
            decoding.ctc_beam_search_lm(spark, data_dir, beam_width=64),
            [*expected, (40, 3940, 4100, "")],
        )


def test_language_model_outweighs_small_acoustic_margin_in_asr_annotation(
    spark, tmp_path
):
    ambiguous_frame = (np.array(make_logits("c")) + make_logits("b", 11.5)).tolist()
    data_dir = write_archive(
        tmp_path,
        recordings=[(1, "a.wav", None, at(0), None)],
        asr_logits=[*make_logit_rows(1, 0, "a"), (1, 1, ambiguous_frame)],
        annotations=[
            (1, "_sli", 0, 100, "eng"),
            (1, "hand_lang", 0, 100, "eng"),
            (1, "hand_text", 0, 100, "Ab!"),
        ],
        lm_lines=make_arpa_lines(),
    )
    assert (
        annotation.asr_annotate_new(spark, data_dir, model_file="lm/main.arpa")
        .first()
        .annotation
        == "ab"
    )
    assert_same_rows(
        decoding.ctc_decoder_comparison(spark, data_dir),
        [("greedy", 1, 0, 1.0, 0.5), ("beam_lm", 1, 0, 0.0, 0.0)],
    )


def test_oov_words_are_not_merged_across_low_confidence_space(spark, tmp_path):
    ambiguous_frame = (np.array(make_logits(" ")) + make_logits("_", 11.5)).tolist()
    logits = [
        *make_logit_rows(1, 0, "pekin"),
        (1, 5, ambiguous_frame),
        *make_logit_rows(1, 6, "wexil"),
    ]
    data_dir = write_archive(
        tmp_path,
        asr_logits=logits,
        annotations=[(1, "_sli", 0, 300, "eng")],
        lm_lines=make_arpa_lines(),
    )
    assert (
        decoding.ctc_beam_search_lm(spark, data_dir).first().transcription
        == "pekin wexil"
    )


def compute_word_error_rates(spark, data_dir: str) -> dict[str, float]:
    rows = decoding.ctc_decoder_comparison(spark, data_dir).collect()
    assert rows[0].n_pairs == rows[1].n_pairs > 50
    return {row.decoder: row.wer for row in rows}


def test_language_model_with_25_percent_oov_rate_does_not_increase_wer(
    spark, sample_dir
):
    wer_by_decoder = compute_word_error_rates(spark, sample_dir)
    assert wer_by_decoder["beam_lm"] <= wer_by_decoder["greedy"] < 0.3


def test_larger_language_model_reduces_wer_on_manual_transcripts(
    spark, large_sample_dir
):
    wer_by_decoder = compute_word_error_rates(spark, large_sample_dir)
    assert wer_by_decoder["beam_lm"] < wer_by_decoder["greedy"] < 0.3


def test_every_lattice_arc_can_reach_final_state():
    segment_probs = [
        Counter({(): 1.0} | {(f"{letter}{n}",): 0.1 for n in range(15)})
        for letter in "abcde"
    ]
    arcs = list(lattice.build_arcs(segment_probs))
    coaccessible_states = {arcs[-1].target}
    for arc in reversed(arcs):
        if arc.target in coaccessible_states:
            coaccessible_states.add(arc.origin)
    assert all(arc.target in coaccessible_states for arc in arcs)


def test_region_without_frames_decodes_to_empty_string_and_counts_as_missing(
    spark, tmp_path
):
    tiers = {"_sli": "eng", "hand_lang": "eng", "hand_text": "ab"}
    annotations = [
        (1, tier, start, start + 100, text)
        for tier, text in tiers.items()
        for start in (0, 500)
    ]
    data_dir = write_archive(
        tmp_path,
        asr_logits=make_logit_rows(1, 0, "ab"),
        annotations=annotations,
        lm_lines=make_arpa_lines(),
    )
    assert_same_rows(
        decoding.ctc_beam_search_lm(spark, data_dir),
        [(1, 0, 100, "ab"), (1, 500, 600, "")],
    )
    assert_same_rows(
        decoding.ctc_decoder_comparison(spark, data_dir),
        [(decoder, 2, 1, 0.5, 0.5) for decoder in ("greedy", "beam_lm")],
    )
