"""Build a word lattice from a region's frames and find its best path."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from speechtables.functions.text import SENTENCE_END, SENTENCE_START
from speechtables.functions.vocabulary import Vocabulary


class Arc(NamedTuple):
    """A lattice arc. ``word`` is None for an epsilon arc.

    ``n_lost`` is how many fewer words the arc's hypothesis has than the most likely hypothesis.
    """

    origin: int
    target: int
    previous: str
    word: str | None
    am_score: float = 0.0
    n_lost: int = 0


@dataclass(frozen=True)
class BeamConfig:
    """Beam search settings: beam width, token pruning threshold, and the space probability that ends a segment."""

    width: int = 16
    min_token_probability: float = 0.005
    certain_space: float = 0.9


def search_segment_hypotheses(
    chunks: Iterable[np.ndarray], vocabulary: Vocabulary, beam: BeamConfig
) -> Iterator[Counter]:
    """Run beam search and yield each segment's most likely word sequences with their relative probabilities.

    ``chunks`` holds token probabilities for consecutive frames. Segments are split at high-confidence spaces.
    Probabilities are summed over paths that decode to the same text.
    """
    spellings = [spelling.lower() for spelling in vocabulary.spellings]
    space_id = vocabulary.space_id

    def merge_prefixes(prefixes: Iterable[tuple[tuple[str, int], float]]) -> Counter:
        merged = Counter()
        for (text, _), probability in prefixes:
            merged[tuple(text.split())] += probability
        return merged

    initial_prefixes = prefixes = [(("", space_id), 1.0)]
    for frames in chunks:
        token_masks = frames >= np.minimum(
            beam.min_token_probability, frames.max(axis=1, keepdims=True)
        )
        # Skip frames that repeat the previous frame's only candidate token: they change no hypothesis or ranking.
        keep = token_masks.sum(axis=1) > 1
        keep[0] = True
        keep[1:] |= (token_masks[1:] != token_masks[:-1]).any(axis=1) | np.diff(
            frames[:, space_id] >= beam.certain_space
        )
        for frame, token_mask in zip(frames[keep].tolist(), token_masks[keep]):
            if frame[space_id] >= beam.certain_space:
                yield merge_prefixes(prefixes)
                prefixes = initial_prefixes
                continue
            extended = Counter()
            for token in token_mask.nonzero()[0].tolist():
                weight = frame[token] / prefixes[0][1]
                for (text, last_token), probability in prefixes:
                    extended[
                        text if token == last_token else text + spellings[token], token
                    ] += (probability * weight)
            prefixes = extended.most_common(beam.width)
    yield merge_prefixes(prefixes)


def build_arcs(segments: Iterable[Counter]) -> Iterator[Arc]:
    """Yield lattice arcs for the output of :func:`search_segment_hypotheses`, in topological order from node 0.

    Paths merge only when they end in the same word, so each arc has an unambiguous bigram context.
    No pruning is applied: every hypothesis in the beam is on a path to the final node.
    """
    node_ids = count(1)
    frontier = {SENTENCE_START: 0}
    for hypotheses in segments:
        if list(hypotheses) == [()]:
            continue
        next_frontier: dict[str, int] = {}
        ranked = hypotheses.most_common()
        for words, probability in ranked:
            n_lost = max(0, len(ranked[0][0]) - len(words))
            for context, node in frontier.items():
                score = math.log(probability)
                for word in words[:-1]:
                    inner_node = next(node_ids)
                    yield Arc(node, inner_node, context, word, score, n_lost)
                    node, context, score = inner_node, word, 0.0
                last = words[-1] if words else None
                yield Arc(
                    node,
                    next_frontier.setdefault(last or context, next(node_ids)),
                    context,
                    last,
                    score,
                    n_lost,
                )
        frontier = next_frontier
    final_node = next(node_ids)
    for context, node in frontier.items():
        yield Arc(node, final_node, context, SENTENCE_END)


def best_path(scored_arcs: Iterable[tuple[int, int, str | None, float]]) -> str:
    """Return the text of the highest-scoring path, given (origin, target, word, score) arcs in topological order."""
    best_by_node: dict[int, tuple[float, int, str | None]] = {0: (0.0, 0, None)}
    node = 0
    for origin, node, word, score in scored_arcs:
        path_score = best_by_node[origin][0] + score
        if node not in best_by_node or path_score > best_by_node[node][0]:
            best_by_node[node] = path_score, origin, word
    words = []
    node = best_by_node[node][1]
    while node:
        _, node, word = best_by_node[node]
        words.append(word)
    return " ".join(filter(None, reversed(words)))
