"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy-channel model.

Each character has several candidate decodings, each with a channel cost that reflects how rare that spelling is. The
candidates form a lattice, and Viterbi decoding finds the path that minimizes channel cost plus surprisal under a
character language model. The model is fitted on the corpus itself and resets its context at every word boundary.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechtables.llm.batches import (
    append_columns,
    run_start_mask,
    split_ranges_by_size,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    text_or_empty,
)
from speechtables.llm.characters import SPACE, TextBlock, iter_text_blocks

# Maps each leetspeak character to the letters it may stand for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Channel costs in nats.
LOOKALIKE_COST = 2.0
SYMBOL_IN_WORD_COST = 4.0
SPELLED_OUT_COST = 0.5
STRETCHED_COST = 0.5
DOUBLED_COST = 7.0
INSERTED_MARK_COST = 4.0
INSERTED_LOOKALIKE_COST = 7.0
INSERTED_SPACE_COST = 11.0
# Maximum number of letters and lookalikes in a word, excluding any separators between them.
MAX_WORD_LENGTH = 64

# The model's vocabulary is the word separator (0), a to z, and five buckets shared by all other letters.
SYMBOL_BITS = 5
N_SYMBOLS = 1 << SYMBOL_BITS
ORDER = 4
N_GRAMS = N_SYMBOLS**ORDER

# Indices of a character's candidates. A lookalike has one or two candidate letters, starting at FIRST_LETTER.
AS_WRITTEN, FIRST_LETTER, LEFT_OUT = 0, 1, 3

# Long lattices are decoded in windows, with a margin on each side wide enough to cover any obfuscated word.
WINDOW_PLACES = 256
WINDOW_MARGIN = 64
POSITIONS_PER_PASS = 1 << 17


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on ``text`` and return a fixed-size table of surprisals in nats.

    Positions that look obfuscated are not counted. Orders are interpolated with Witten-Bell smoothing.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_GRAMS, np.int64)
        for batch in slice_batches(batches):
            for obs in map(
                _build_observation,
                iter_text_blocks(
                    [text.lower() for text in batch.column(0).to_pylist()]
                ),
            ):
                obfuscated = obs.lookalike | obs.spelled_out | obs.stretched
                excluded = np.logical_or.reduce(
                    [np.roll(obfuscated, shift) for shift in range(ORDER - 1)]
                )
                np.add.at(counts, _grams(obs.as_written)[~excluded], 1)
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngrams, "n": counts[ngrams]})

    partial_counts = docs.select(text_or_empty("text")).mapInArrow(
        count_ngrams, "gram bigint, n bigint"
    )
    totals = (
        partial_counts.filter(F.col("gram") > 0)
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.bincount(totals["gram"].to_numpy(), totals["n"].to_numpy(), N_GRAMS)
    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for order in range(1, ORDER + 1):
        order_counts = counts.reshape(-1, *[N_SYMBOLS] * order).sum(axis=0)
        n_continuations = np.count_nonzero(order_counts, axis=-1, keepdims=True).clip(
            min=1
        )
        probs = (order_counts + n_continuations * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_continuations
        )
    surprisal = -np.log(probs).ravel().astype(np.float32)
    # Consecutive separators count as one, so the extra ones have no cost.
    surprisal[0] = 0
    return surprisal


def restore_text(docs: DataFrame, surprisal: np.ndarray) -> DataFrame:
    """Add or replace ``restored``: the most likely decoding of ``text``, as lowercase words joined by single spaces.

    The value is empty if the text is null or contains no words.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(surprisal)
    return append_columns(
        docs,
        [text_or_empty("text")],
        "restored string",
        lambda texts: [deobfuscate_texts(texts.to_pylist(), model_broadcast.value)],
    )


def deobfuscate_texts(texts: list[str], surprisal: np.ndarray) -> list[str]:
    """Return the most likely decoding of each text."""
    chunks_by_row = [[] for _ in texts]
    for block in iter_text_blocks([text.lower() for text in texts]):
        decoded = _decode_block(_build_observation(block), surprisal)
        content = decoded.points.tobytes().decode("utf-32-le")
        for row, start, end in zip(
            decoded.rows, decoded.bounds[:-1], decoded.bounds[1:], strict=True
        ):
            chunks_by_row[row].append(content[start:end])
    return ["".join(chunks).strip() for chunks in chunks_by_row]


def viterbi_decode(
    symbols: np.ndarray, costs: np.ndarray, lengths: np.ndarray, surprisal: np.ndarray
) -> np.ndarray:
    """Run Viterbi on a batch of lattices and return the lowest-cost path's candidate index at each position.

    The lattices are concatenated. Each position has a symbol and a cost per candidate, infinite if it is unavailable.
    Lattices longer than ``WINDOW_PLACES``, such as a hex dump, are decoded in overlapping windows to bound memory use.
    """
    n_windows = -(-lengths // WINDOW_PLACES)
    lattice = np.repeat(np.arange(len(lengths)), n_windows)
    offset = concat_ranges(np.zeros_like(lengths), n_windows) * WINDOW_PLACES
    left_margin = np.minimum(offset, WINDOW_MARGIN)
    starts = lengths_to_offsets(lengths)[lattice] + offset - left_margin
    sizes = left_margin + np.minimum(
        WINDOW_PLACES + WINDOW_MARGIN, lengths[lattice] - offset
    )
    best_path = np.zeros(len(costs), np.int64)
    for batch in starmap(slice, split_ranges_by_size(sizes, POSITIONS_PER_PASS)):
        positions = concat_ranges(starts[batch], sizes[batch])
        step = concat_ranges(-left_margin[batch], sizes[batch])
        in_window = (step >= 0) & (step < WINDOW_PLACES)
        best_path[positions[in_window]] = _viterbi(
            symbols[positions], costs[positions], sizes[batch], surprisal
        )[in_window]
    return best_path


def _viterbi(
    symbols: np.ndarray, costs: np.ndarray, lengths: np.ndarray, surprisal: np.ndarray
) -> np.ndarray:
    starts = lengths_to_offsets(lengths)
    lattice = np.arange(len(lengths))
    context = np.zeros(len(lengths), np.int64)
    path_cost = np.zeros(len(lengths))
    backpointers = []
    for step in range(lengths.max(initial=0)):
        parent, candidate = np.nonzero(
            np.isfinite(costs.take(starts[lattice] + step, axis=0))
        )
        lattice = lattice[parent]
        context = context[parent]
        position = starts[lattice] + step
        skipped = candidate == LEFT_OUT
        symbol = symbols[position, candidate]
        ngram = context << SYMBOL_BITS | symbol
        path_cost = (
            path_cost[parent]
            + costs[position, candidate]
            + np.where(skipped, 0, surprisal[ngram])
        )
        context = np.where(
            skipped, context, ngram % N_SYMBOLS ** (ORDER - 1) * (symbol > 0)
        )

        is_active = step + 1 < lengths[lattice]
        state = lattice * N_GRAMS + context * is_active
        order = np.argsort(state, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(state[order]))
        min_cost = np.repeat(
            np.minimum.reduceat(path_cost[order], group_starts),
            np.diff(group_starts, append=len(order)),
        )
        best = order[path_cost[order] == min_cost]
        best = best[run_start_mask(state[best])]
        active = best[is_active[best]]
        selected = np.concatenate([active, best[~is_active[best]]])
        backpointers.append(
            (
                np.array(
                    [parent[selected], position[selected], candidate[selected]],
                    np.int32,
                ),
                len(active),
            )
        )
        lattice = lattice[active]
        context = context[active]
        path_cost = path_cost[active]

    best_path = np.zeros(len(costs), np.int64)
    path_indices = np.empty(0, np.int64)
    for survivors, n_active in reversed(backpointers):
        path_indices, position, candidate = survivors[
            :, np.append(path_indices, np.arange(n_active, survivors.shape[1]))
        ]
        best_path[position] = candidate
    return best_path


class _Observation(NamedTuple):
    """A block normalized to letters, lookalikes and single separators, with per-character obfuscation features."""

    block: TextBlock
    as_written: np.ndarray
    lookalike: np.ndarray
    spelled_out: np.ndarray
    stretched: np.ndarray
    omission_cost: np.ndarray


def _build_observation(block: TextBlock) -> _Observation:
    alphabet = block.alphabet()
    is_letter = np.strings.isalpha(alphabet)
    is_lookalike = np.isin(alphabet, list(LOOKALIKES))
    whitespace = np.strings.isspace(alphabet).take(block.points)
    points = np.where(is_letter | is_lookalike, alphabet.view(np.uint32), SPACE).take(
        block.points
    )

    # Collapse runs of separators to one character, and runs of the same letter or lookalike to at most two.
    repeated = ~run_start_mask(points)
    repeated[block.bounds[:-1]] = False
    redundant = repeated & ((points == SPACE) | np.roll(repeated, 1))
    retained = np.flatnonzero(~redundant)
    collapsed = np.roll(redundant, -1).take(retained)
    block = block._replace(points=points).subset(retained)
    repeated = repeated.take(retained)
    whitespace = whitespace.take(retained)

    separator = block.points == SPACE
    isolated = ~separator & np.roll(separator, 1) & np.roll(separator, -1)
    spelled_out = (
        np.roll(isolated, 1)
        & np.roll(isolated, -1)
        & (np.roll(isolated, 3) | np.roll(isolated, -3))
    )
    stretched = repeated & collapsed
    lookalike = is_lookalike.take(block.points)
    omission_cost = np.where(
        separator, np.float32(INSERTED_SPACE_COST), np.float32(np.inf)
    )
    omission_cost[repeated] = DOUBLED_COST
    omission_cost[separator & ~whitespace & ~collapsed] = INSERTED_MARK_COST
    omission_cost[lookalike] = INSERTED_LOOKALIKE_COST
    omission_cost[stretched] = STRETCHED_COST
    omission_cost[spelled_out] = SPELLED_OUT_COST
    omission_cost[block.bounds[:-1]] = omission_cost[block.bounds[1:] - 1] = np.inf
    as_written = np.where(is_letter, _encode_symbols(alphabet.view(np.uint32)), 0).take(
        block.points
    )
    return _Observation(
        block, as_written, lookalike, spelled_out, stretched, omission_cost
    )


def _encode_symbols(points: np.ndarray) -> np.ndarray:
    n_ascii_letters = len(string.ascii_lowercase)
    is_ascii_letter = (points >= ord("a")) & (points <= ord("z"))
    buckets = 1 + n_ascii_letters + points % (N_SYMBOLS - 1 - n_ascii_letters)
    return np.where(is_ascii_letter, points - (ord("a") - 1), buckets).astype(
        np.int32
    ) * (points > SPACE)


def _grams(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and up to three preceding symbols of the same word into an n-gram id."""
    ngrams, in_word = symbols, symbols > 0
    for _ in range(ORDER - 1):
        ngrams = np.roll(ngrams * in_word, 1) << SYMBOL_BITS | symbols
    return ngrams


def _far_from_letters(obs: _Observation, positions: np.ndarray) -> np.ndarray:
    """Return the positions too far from any letter in their text to share a word with it, not counting separators."""
    bounds = obs.block.bounds
    n_lookalikes = lengths_to_offsets(obs.lookalike)
    chunk = np.searchsorted(bounds, positions, side="right")
    letter_positions = np.concatenate(
        [[-1], np.flatnonzero(obs.as_written), bounds[-1:]]
    )
    next_index = np.searchsorted(letter_positions, positions)
    left = letter_positions[next_index - 1]
    right = letter_positions[next_index]
    joins_left = (left >= bounds[chunk - 1]) & (
        n_lookalikes[positions + 1] - n_lookalikes[left + 1] < MAX_WORD_LENGTH
    )
    joins_right = (right < bounds[chunk]) & (
        n_lookalikes[right] - n_lookalikes[positions] < MAX_WORD_LENGTH
    )
    return positions[~(joins_left | joins_right)]


def _in_long_runs(obs: _Observation, positions: np.ndarray) -> np.ndarray:
    """Return whether each lookalike is in a run longer than ``MAX_WORD_LENGTH``, such as a number or ASCII art."""
    run_starts = np.flatnonzero(run_start_mask(obs.lookalike))
    next_run = np.searchsorted(run_starts, positions, side="right")
    return run_starts[next_run] - run_starts[next_run - 1] > MAX_WORD_LENGTH


def _decode_block(obs: _Observation, surprisal: np.ndarray) -> TextBlock:
    """Return the most likely decoding of the block, with one space after every word."""
    block = obs.block
    # Consider omitting a character only if its surprisal plus that of the next two exceeds the omission cost.
    literal_cost = surprisal.take(_grams(obs.as_written))
    omissible = (
        literal_cost + np.roll(literal_cost, -1) + np.roll(literal_cost, -2)
        > obs.omission_cost
    )
    omissible |= obs.lookalike | obs.spelled_out | obs.stretched
    points = block.points.copy()
    non_word_positions = _far_from_letters(obs, np.flatnonzero(omissible))
    points[non_word_positions], omissible[non_word_positions] = SPACE, False

    # All paths converge at a separator that cannot be omitted, so each ambiguous word is an independent lattice.
    word_boundaries = np.flatnonzero((points == SPACE) & ~omissible)
    ambiguous_words = np.unique(
        np.searchsorted(word_boundaries, np.flatnonzero(omissible))
    )
    lengths = word_boundaries[ambiguous_words] - word_boundaries[ambiguous_words - 1]
    positions = concat_ranges(word_boundaries[ambiguous_words - 1] + 1, lengths)

    observed = block.points[positions]
    lookalikes = np.flatnonzero(obs.lookalike[positions])
    candidates = np.zeros((len(positions), 4), np.uint32)
    costs = np.full((len(positions), 4), np.inf, np.float32)
    candidates[:, AS_WRITTEN], costs[:, AS_WRITTEN] = observed, 0
    costs[:, LEFT_OUT] = np.where(
        omissible[positions], obs.omission_cost[positions], np.inf
    )
    candidates[lookalikes, AS_WRITTEN] = SPACE

    # Substitute lookalikes only in words with a real letter. Normal words have no digits, and punctuation only at the end.
    last_letters = np.maximum.reduceat(
        positions * (obs.as_written[positions] > 0), lengths_to_offsets(lengths)[:-1]
    )
    last_letter = np.repeat(last_letters, lengths)
    lookalikes = lookalikes[last_letter[lookalikes] > 0]
    unusual = (positions[lookalikes] < last_letter[lookalikes]) | np.strings.isdigit(
        observed[lookalikes].view("U1")
    )
    costs[lookalikes, AS_WRITTEN] = SYMBOL_IN_WORD_COST * (
        unusual & ~_in_long_runs(obs, positions[lookalikes])
    )
    for char, letters in LOOKALIKES.items():
        matches = lookalikes[observed[lookalikes] == ord(char)]
        for candidate, letter in enumerate(letters, FIRST_LETTER):
            candidates[matches, candidate], costs[matches, candidate] = (
                ord(letter),
                LOOKALIKE_COST,
            )

    points[positions] = candidates[
        np.arange(len(positions)),
        viterbi_decode(_encode_symbols(candidates), costs, lengths, surprisal),
    ]
    decoded = block._replace(points=points).subset(np.flatnonzero(points))
    letter = decoded.points != SPACE
    return decoded.subset(np.flatnonzero(letter | np.roll(letter, 1)))
