"""Small test cases with hand-computed results, mostly covering ties and boundary values. All data is synthetic."""

from __future__ import annotations

import math

import pytest

from speechtables.plans import (
    annotation,
    decoding,
    evaluation,
    language_models,
    languages,
    reports,
    speech,
    tiers,
    training,
)
from tests.builders import at, make_logit_rows
from tests.support import assert_same_rows, write_archive

TRAIN = training.TRAIN_SET
TEST = training.TEST_SET
RECORDINGS = [(1, "a.wav", "north", at(0), None), (2, "b.wav", None, at(0), None)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given tables to an archive and runs a job on it."""

    def run_job(job, options=None, **tables):
        return job(
            spark, write_archive(tmp_path / job.__name__, **tables), **(options or {})
        )

    return run_job


def scores(rec_id: int, *frames: tuple) -> list[tuple]:
    return [(rec_id, frame_idx, score, at(0)) for frame_idx, score in frames]


def make_tier_rows(rec_id: int, tier_name: str, *rows: tuple) -> list[tuple]:
    """Build tier rows from (start, end) or (start, end, text) tuples, or an empty-tier marker if none are given."""
    return [(rec_id, tier_name, *(*row, "")[:3]) for row in rows] or [
        (rec_id, tier_name, None, None, None)
    ]


def lines(path: str, *texts: str | None) -> list[tuple]:
    return [(path, line_no, text) for line_no, text in enumerate(texts, 1)]


def make_hypothesis_rows(*rows: tuple) -> list[tuple]:
    """Build hypothesis rows with increasing timestamps from (run, clip, text) or (run, clip, text, nbest) tuples."""
    return [(hyp_id, *(*row, None)[:4], at(hyp_id)) for hyp_id, row in enumerate(rows)]


def test_vad_overwrite_rounds_half_to_even_and_preserves_unrelated_rows(run):
    # Frames 4 and 12 start at 67.5 and 202.5 ms.
    frames = scores(
        1, (3, 0.5), (4, 0.2), (4, 0.6), (11, 0.5), (12, 0.4), (13, 1.5)
    ) + scores(2, (0, 0.5))
    unrelated_rows = make_tier_rows(
        1, "notes", (9, 3, "x"), (9, 3, "x")
    ) + make_tier_rows(3, "_vad", (1, 2))
    existing_rows = (
        make_tier_rows(1, "_vad", (0, 5))
        + make_tier_rows(2, "_vad", (0, 5))
        + unrelated_rows
    )
    result_df = run(
        annotation.vad_annotate_overwrite,
        recordings=RECORDINGS,
        vad_scores=frames,
        annotations=existing_rows,
    )
    assert_same_rows(
        result_df,
        make_tier_rows(1, "_vad", (68, 202))
        + make_tier_rows(2, "_vad")
        + unrelated_rows,
    )


def test_stage_work_plan(run):
    tier_rows = make_tier_rows(1, "_vad", (100, 200), (100, 200), (1000, 1100), (5, 5))
    tier_rows += make_tier_rows(2, "_sli", (0, 10, "qaa+eng"), (10, 30, "ENG"))
    assert_same_rows(
        run(annotation.stage_work_plan, recordings=RECORDINGS, annotations=tier_rows),
        [
            *[
                (1, "_vad", "skip", 0, 0),
                (1, "_sli", "run", 2, 16 * (200 + 350)),
                (1, "_asr", "blocked", 0, 0),
            ],
            *[
                (2, "_vad", "run", 0, 0),
                (2, "_sli", "skip", 0, 0),
                (2, "_asr", "run", 1, 160),
            ],
        ],
    )


def test_smoothing_keeps_100_ms_gap_and_250_ms_region(run):
    tier_rows = make_tier_rows(
        1, "_vad", (0, 100), (0, 100), (20, 30), (199, 250), (350, 599), (699, 1000)
    )
    assert_same_rows(
        run(speech.vad_smooth_tier, annotations=tier_rows),
        [(1, 0, 250, 3), (1, 699, 1000, 1)],
    )


def test_score_equal_to_threshold_is_not_detected(run):
    # Frame 8 starts at 135 ms, just outside the reference interval.
    frames = scores(1, (0, 0.5), (1, 0.1), (1, 0.9), (8, 0.6), (9, 0.0)) + scores(
        2, (0, 1.0)
    )
    sweep_df = run(
        speech.vad_threshold_sweep,
        vad_scores=frames,
        annotations=make_tier_rows(1, "hand_lang", (0, 135), (0, 20)),
    )
    expected = [(45, 2, 1, 0, 1, 0.8), (50, 1, 1, 1, 1, 0.5), (90, 0, 0, 2, 2, 0.0)]
    assert_same_rows(sweep_df.filter("threshold_pct IN (45, 50, 90)"), expected)


def test_score_statistics_and_audit(run):
    frames = scores(
        1, (7, 0.5), (8, 0.2), (8, 0.7), (8, 0.7), (9, None), (12, 0.0), (14, 1.0)
    ) + scores(2, (0, 2.0))
    tier_rows = make_tier_rows(
        1, "x", (134, 136), (135, 136), (160, 170)
    ) + make_tier_rows(3, "x", (0, 1))
    assert_same_rows(
        run(speech.region_score_stats, vad_scores=frames, annotations=tier_rows),
        [
            (1, "x", 134, 136, 2, 1, 0.6, 0.7),
            (1, "x", 135, 136, 1, 1, 0.7, 0.7),
            (1, "x", 160, 170, 0, 0, None, None),
        ],
    )
    assert_same_rows(
        run(speech.score_series_audit, vad_scores=frames),
        [(1, 7, 1, 4, 1, 4, 3), (2, 1, 1, 0, 0, 0, 0)],
    )


def test_tier_inventory_and_overlap_audit(run):
    tier_rows = make_tier_rows(
        1, "x", (0, 10, "a"), (0, 10, "b"), (2, 4), (9, 12), (12, 13), (7, 7)
    ) + make_tier_rows(1, "y")
    assert_same_rows(
        run(tiers.tier_inventory, annotations=tier_rows),
        [(1, "x", 6, 1, 4, 13), (1, "y", 0, 0, 0, 0)],
    )
    overlaps_df = run(tiers.tier_overlap_audit, annotations=tier_rows)
    assert_same_rows(overlaps_df, [(1, "x", 0, 10, 2, 4, 2), (1, "x", 0, 10, 9, 12, 1)])


def test_machine_tier_views(run):
    tier_rows = make_tier_rows(1, "_vad", (0, 10), (8, 20)) + make_tier_rows(
        1, "_asr", (0, 10, "")
    )
    tier_rows += make_tier_rows(
        1, "_sli", (0, 10, "eng"), (0, 10, "ENG"), (30, 50, None)
    )
    archive = {"recordings": RECORDINGS, "annotations": tier_rows}
    assert_same_rows(
        run(tiers.stale_tier_audit, **archive),
        [(1, "_sli", 1, 1, 1, True), (1, "_asr", 1, 0, 0, False)],
    )
    assert_same_rows(
        run(tiers.region_transcript_view, **archive).drop("rec_id", "wav_path"),
        [
            (1, 0, 10, "eng", "", None),
            (2, 8, 20, None, None, -2),
            (3, 30, 50, None, None, 10),
        ],
    )
    assert_same_rows(
        run(tiers.language_time_by_collection, **archive),
        [
            ("north", "eng", 1, 1, 10, 0.25),
            ("north", "ENG", 1, 1, 10, 0.25),
            ("north", "(none)", 1, 1, 20, 0.5),
        ],
    )


def test_detection_error_counts_overlapping_time_once(run):
    tier_rows = make_tier_rows(1, "hand_lang", (0, 60), (40, 100)) + make_tier_rows(
        1, "_vad", (20, 110), (105, 130)
    )
    tier_rows += (
        make_tier_rows(2, "hand_lang")
        + make_tier_rows(2, "_vad", (0, 5))
        + make_tier_rows(3, "_vad", (0, 5))
    )
    assert_same_rows(
        run(tiers.vad_detection_error, annotations=tier_rows),
        [(1, 100, 20, 30, 0.5), (2, 0, 0, 5, None)],
    )


def test_overlap_ties_resolve_to_smallest_label(run):
    tier_rows = make_tier_rows(1, "hand_lang", (0, 10, "b"), (10, 30, "a"))
    tier_rows += make_tier_rows(
        1, "_sli", (5, 15, "b"), (20, 24, "a"), (0, 3, "b"), (30, 40, "a")
    )
    assert_same_rows(
        run(tiers.sli_tier_confusion, annotations=tier_rows),
        [("a", "b", 1, 10, 0.5), ("a", "a", 1, 4, 0.5), ("b", "b", 1, 3, 1.0)],
    )
    assert_same_rows(
        run(
            tiers.sli_classification_report,
            recordings=RECORDINGS,
            annotations=tier_rows,
        ),
        [
            ("north", "a", 2, 1, 1.0, 0.5, 2 / 3, 2 / 3),
            ("north", "b", 1, 2, 0.5, 1.0, 2 / 3, 2 / 3),
        ],
    )


def test_asr_segments_are_matched_to_references_by_midpoint(run):
    tier_rows = make_tier_rows(
        1, "hand_text", (10, 20, "One two three"), (30, 40, "other")
    ) + make_tier_rows(1, "hand_lang", (10, 20, "eng"))
    tier_rows += make_tier_rows(
        1, "_asr", (9, 10, "early"), (9, 11, "one"), (19, 20, "too"), (19, 21, "late")
    )
    assert_same_rows(
        run(tiers.asr_tier_error_rates, annotations=tier_rows), [(1, 1, 3, 2, 2 / 3)]
    )


def test_clip_labels_and_class_weights(run):
    paths = [
        "clips/a/1.wav",
        "clips/a/2.wav",
        "clips/A/1.wav",
        "clips//1.wav",
        "clips/a/.1.mp3",
        "clips/a/1.WAV",
    ]
    clips = [(n, path, 8000 * n, 4000, [0.0] * 256) for n, path in enumerate(paths)]
    clips.append((6, "clips/b/1.wav", 8000, 1, [math.nan] * 256))
    rejected_rows = [
        (3, None, "misplaced"),
        (4, None, "hidden"),
        (5, None, "not_wav"),
        (6, "b", "bad_embedding"),
    ]
    valid_rows = [(0, "a", "ok"), (1, "a", "ok"), (2, "A", "ok")]
    assert_same_rows(
        run(languages.clip_label_scan, clips=clips), valid_rows + rejected_rows
    )
    assert_same_rows(
        run(languages.class_weights, clips=clips),
        [("a", 2, 0.5, 0.75), ("A", 1, 0.25, 1.5)],
    )


def test_region_embeddings_exclude_windows_adjacent_to_padded_region(run):
    value_by_start = {0: 1.0, 1000: 2.0, 2000: 8.0, 999_500: 5.0, 1_000_500: 7.0}
    windows = [
        (1, start, start + 1000, [value] * 256)
        for start, value in value_by_start.items()
    ]
    tier_rows = make_tier_rows(
        1, "_vad", (1249, 2000), (1250, 2000), (3250, 3300), (999_900, 1_000_600)
    ) + make_tier_rows(2, "_vad", (0, 9))
    result_df = run(
        languages.region_embeddings,
        annotations=tier_rows,
        sli_windows=[*windows * 2, (1, 3000, 4000, [1.0])],
    )
    expected = [
        (1249, 2, [1.5] * 256),
        (1250, 1, [2.0] * 256),
        (3250, 0, None),
        (999_900, 2, [6.0] * 256),
    ]
    assert_same_rows(result_df.select("start_ms", "n_windows", "embedding"), expected)


def test_word_is_split_at_gap_of_eleven_frames_but_not_ten(run):
    logits = (
        make_logit_rows(1, 0, "aa_a b")
        + make_logit_rows(1, 15, "c")
        + make_logit_rows(1, 26, "d")
        + make_logit_rows(1, 90, "d")
    )
    confidence = 1 / (1 + 31 * math.exp(-12))
    expected = [
        (1, 0, 80, "aa", confidence),
        (1, 100, 320, "bc", confidence),
        (1, 520, 1820, "d", confidence),
    ]
    assert_same_rows(run(decoding.ctc_word_timings, asr_logits=logits), expected)


def test_char_inventory_label_round_trip_and_vocabulary_collisions(run):
    transcripts = [
        (1, TRAIN, None, "Aa|a, "),
        (2, TRAIN, None, ","),
        (3, TRAIN, None, None),
    ]
    known_chars = [("a", 2, 1, "known"), ("|", 1, 1, "known"), (" ", 1, 1, "known")]
    assert_same_rows(
        run(training.char_inventory, transcripts=transcripts).drop(
            "tsv_path", "code_point"
        ),
        [("A", 1, 1, "unknown"), (",", 2, 2, "deleted"), *known_chars],
    )
    round_trip_df = run(training.label_round_trip, transcripts=transcripts)
    assert_same_rows(
        round_trip_df, [(1, [3, 5, 4, 5, 4], "<unk>a a", 1), (2, [], "", 0)]
    )
    special_tokens = [
        (token, n, [n + 1], False)
        for n, token in enumerate(["<s>", "</s>", "<unk>", "<pad>"], 2)
    ]
    labels_df = run(training.decoder_vocabulary, transcripts=transcripts)
    assert_same_rows(
        labels_df, [("|", 0, [0], False), ("a", 1, [1, 2], True), *special_tokens]
    )


def test_batching_breaks_length_ties_by_line_id_and_pads_per_batch(run):
    utterances = [
        ("short", "a"),
        ("long", "?"),
        ("same", "abc"),
        ("unmeasured", "a"),
        ("long", None),
    ]
    archive = {
        "clips": [
            (1, "long", 8000, 5, None),
            (2, "short", 48000, 10, None),
            (3, "same", 16000, 4, None),
        ],
        "transcripts": [
            (n, TRAIN, *utterance) for n, utterance in enumerate(utterances, 1)
        ],
        "eval_runs": [(run_id, "m", False, TRAIN, TEST, None) for run_id in (1, 2)],
    }
    plan_df = run(training.length_batch_plan, {"batch_size": 2}, **archive)
    assert_same_rows(plan_df, [(TRAIN, 0, 2, 4, 10, 6), (TRAIN, 1, 1, 4, 4, 0)])
    batches_df = run(training.padded_label_batches, {"batch_size": 2}, **archive)
    assert_same_rows(
        batches_df, [(2, 0, 0, [-100], 0), (1, 0, 1, [5], 6), (3, 1, 0, [5, 6, 7], 0)]
    )


def test_arpa_model_validation(run):
    header = ["ngram 1=1", "ngram 1=9", "ngram 2=3", "ngram 4=0"]
    model = lines("m.arpa", *header, "-1\ta", "-1\ta b", "-2\ta b", "-1\tA b")
    expected = [(1, 1, 1, 1, 0, True), (2, 3, 3, 2, 1, False), (4, 0, 0, 0, 0, True)]
    assert_same_rows(
        run(language_models.arpa_validate, lm_lines=model).drop("file_path"), expected
    )


def test_ngram_counts_and_perplexity_for_single_word_corpus(run):
    corpus = lines("one.txt", "a", None, "<s> </s>") + lines("two.txt", " a\t<unk>")
    ngrams = [(1, "<s>"), (1, "a"), (1, "</s>"), (2, "<s> a"), (2, "a </s>")]
    assert_same_rows(
        run(language_models.ngram_counts, lm_lines=corpus),
        [(*ngram, 2, 2) for ngram in ngrams],
    )
    # With discounts of 1/2: p(a) = p(</s>) = 5/12 and p(<unk>) = 1/6, and a seen context has backoff weight 1/4.
    seen_bigram_prob = 3 / 4 + 1 / 4 * 5 / 12
    transcripts = [(1, TEST, None, "a"), (2, TEST, None, "b")]
    perplexity = (seen_bigram_prob * seen_bigram_prob * (1 / 4 * 1 / 6) * 5 / 12) ** (
        -1 / 4
    )
    result_df = run(
        language_models.lm_perplexity, lm_lines=corpus, transcripts=transcripts
    )
    assert_same_rows(result_df, [(TEST, 2, 2, 1, perplexity)])


def test_error_metrics_per_utterance_per_run_and_between_runs(run):
    archive = {
        "eval_runs": [
            (1, "models/plain", False, TRAIN, TEST, None),
            (2, "models/lm", True, TRAIN, TEST, None),
        ],
        "transcripts": [
            (1, TEST, "x", " A  b😀"),
            (2, TEST, "y", "c"),
            (3, TRAIN, "x", None),
            (4, TRAIN, "x", ""),
        ],
        "hypotheses": make_hypothesis_rows(
            (1, "x", "a b😀"), (1, "x", "a b"), (1, "y", "C"), (2, "x", "a b😀")
        ),
        "clips": [(1, "x", 100, 1500, None)],
    }
    assert_same_rows(
        run(evaluation.utterance_error_counts, **archive),
        [
            *[(1, 1, "a b😀", "a b", 2, 1, 4, 1), (1, 2, "c", "c", 1, 0, 1, 0)],
            *[(2, 1, "a b😀", "a b😀", 2, 0, 4, 0), (2, 2, "c", "", 1, 1, 1, 1)],
        ],
    )
    assert_same_rows(
        run(evaluation.lm_effect_by_fold, **archive), [(1, 2, 1, 1, 0, 1 / 3, 1 / 3)]
    )
    report_df = run(reports.report_training_size, **archive)
    assert_same_rows(
        report_df,
        [(1, "plain", False, 0.5, 1 / 3, 0.2), (2, "lm", True, 0.5, 1 / 3, 0.2)],
    )


def test_early_stopping_after_three_consecutive_non_improvements_including_ties(run):
    texts_by_model = {
        "stops": ["", "a", "a", "", "a", "a b"],
        "goes on": ["a", "a", "", "a b", "a b"],
    }
    steps = [
        (model, step, text)
        for model, texts in texts_by_model.items()
        for step, text in enumerate(texts, 1)
    ]
    result_df = run(
        evaluation.best_checkpoint,
        eval_runs=[
            (-n, model, False, TRAIN, TEST, step)
            for n, (model, step, _) in enumerate(steps)
        ],
        transcripts=[(1, TEST, "x", "a b")],
        hypotheses=make_hypothesis_rows(
            *((-n, "x", text) for n, (*_, text) in enumerate(steps))
        ),
    )
    assert_same_rows(
        result_df,
        [("stops", TEST, 2, 0.5, 5, True), ("goes on", TEST, 4, 0.0, 5, False)],
    )


def test_nbest_rescoring_selects_first_tied_candidate_above_crossover_weight(run):
    # 'b' has a 1.5 higher acoustic score; 'a' has 100x the LM probability. Crossover weight: 1.5 / ln(100) = 0.33.
    nbest = [(None, 0.0), ("b", -1.0), ("A", -2.5), ("a", -2.5), ("a", math.inf)]
    archive = {
        "lm_lines": lines("lm/main.arpa", "-1\ta", "-3\tb", "-1\t</s>"),
        "eval_runs": [(1, "m", False, None, TEST, None)],
        "transcripts": [(1, TEST, "x", "a"), (2, TEST, "y", "a")],
        "hypotheses": make_hypothesis_rows(
            (1, "x", "", [("old", 0.0)]), (1, "x", "", nbest), (1, "y", "", [])
        ),
    }
    assert_same_rows(
        run(evaluation.nbest_rescore, **archive),
        [(1, "x", "A", 3, -2.5 - math.log(10) + 1.5)],
    )
    sweep_df = run(evaluation.nbest_weight_sweep, **archive)
    assert_same_rows(
        sweep_df, [(1, pct, 1, float(pct < 33), 0.0) for pct in (0, 25, 50, 75, 100)]
    )
