"""Subword segmentation lattice with Viterbi decoding and n-best search.

A forward Viterbi pass computes the score of the best path to each node. A backward A* search uses those scores as
an exact heuristic, so it completes paths in score order
(Nagata, "A Stochastic Japanese Morphological Analyzer Using a Forward-DP Backward-A* N-Best Search", 1994).

A BPE model is defined by merges rather than scores. Its canonical segmentation is the only one in which BPE leaves
every pair of adjacent pieces unchanged (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This
identifies one incoming arc per node. All other arcs are penalised, so the best path yields the canonical ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd

from speechtables.llm.batches import run_start_mask, concat_ranges
from speechtables.llm.piece_model import PieceModel

# Word terminator. This byte never occurs in UTF-8, so no piece can span it.
WORD_END = 0xFF
# In nats. Roughly the cost of eight of the rarest pieces, far more than any deviation from the BPE merges can gain.
DEVIATION_PENALTY = 100.0
# A vectorised step costs about as much as visiting this many nodes individually. Does not affect the result.
MIN_WORDS_PER_STEP = 16


class PieceTrie:
    """Byte-level vocabulary trie that is traversed from many start positions at once."""

    def __init__(self, model: PieceModel) -> None:
        prefixes = sorted(
            {piece[:end] for piece in model.vocabulary for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.no_piece = len(model.surfaces)
        self.steps = pd.Index(
            [
                nodes[prefix[:-1]] << 8 | prefix[-1] if prefix else -1
                for prefix in prefixes
            ]
        )
        ids = [model.vocabulary.get(prefix, self.no_piece) for prefix in prefixes]
        self.pieces = np.array(ids, np.min_scalar_type(self.no_piece))
        # Lookup table of the byte pairs that can occur inside a character or a piece.
        self.joined = np.arange(1 << 16) >> 6 & 0b11 == 0b10
        self.joined[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix length from 1, yield the matching start positions and their piece ids (or ``no_piece``)."""
        nodes = np.zeros(len(starts), np.int64)
        for length in count():
            nodes = self.steps.get_indexer(nodes << 8 | data[length:].take(starts))
            active = np.flatnonzero(nodes >= 0)
            if not len(active):
                return
            starts = starts.take(active)
            nodes = nodes.take(active)
            yield starts, self.pieces.take(nodes)


class PairValidityCache(dict):
    """Caches :meth:`PieceModel.follows`, keyed by ``previous << 32 | piece``."""

    MAX_SIZE = 1 << 20

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    def __missing__(self, pair: int) -> bool:
        if len(self) >= self.MAX_SIZE:
            self.clear()
        return self.setdefault(pair, self.model.follows(pair >> 32, pair & 0xFFFFFFFF))

    def of(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        codes, pairs = pd.factorize(previous << 32 | pieces)
        return np.fromiter(map(self.__getitem__, pairs.tolist()), bool, len(pairs))[
            codes
        ]


class Lattice:
    """Lattices for a batch of words. Word i spans nodes ``starts[i]`` to ``ends[i]``, with one node per byte.

    ``arriving[node, n - 1]`` is the n-byte piece that ends at a node, and ``forward[node]`` is its Viterbi score.
    ``merged[node]`` is the last piece of the canonical BPE segmentation up to that node.
    The best path of word i is ``ids[id_offsets[i]:id_offsets[i + 1]]``; the second best scores ``margins[i]`` lower.
    """

    def __init__(
        self,
        model: PieceModel,
        trie: PieceTrie,
        cache: PairValidityCache,
        content: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        data = np.insert(content, offsets[1:], WORD_END)
        self.starts = offsets[:-1] + np.arange(len(offsets) - 1)
        self.ends = self.starts + np.diff(offsets)
        self.no_piece = trie.no_piece
        self.scores = np.append(model.scores, -np.inf)
        self.arriving = _build_arcs(model, trie, data)
        self.penalty = DEVIATION_PENALTY if model.priorities else 0.0
        self.merged = np.full(len(data), self.no_piece)
        self._backtrack(*self._viterbi(cache))

    def _viterbi(self, cache: PairValidityCache) -> tuple[np.ndarray, np.ndarray]:
        """Populate ``forward``. Return each node's best arc length and that arc's margin over the second best."""
        n_nodes, max_length = self.arriving.shape
        self.forward, best_length, margins = (
            np.zeros(n_nodes),
            np.zeros(n_nodes, np.int64),
            np.zeros(n_nodes),
        )
        nodes, ends = self.starts, self.ends
        while np.count_nonzero(active := nodes < ends) >= MIN_WORDS_PER_STEP:
            nodes, ends = nodes[active] + 1, ends[active]
            incoming = self.arriving.take(nodes, axis=0)
            arcs = np.flatnonzero(incoming != self.no_piece)
            rows = arcs // max_length
            targets = nodes[rows]
            lengths = arcs - rows * max_length + 1
            pieces = incoming.take(arcs).astype(np.int64)
            path_scores = self.forward[targets - lengths] + self.scores[pieces]
            if self.penalty:
                is_canonical = cache.of(self.merged[targets - lengths], pieces)
                self.merged[targets[is_canonical]] = pieces[is_canonical]
                path_scores -= self.penalty * ~is_canonical

            is_group_start = run_start_mask(rows)
            group_starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1
            reached = targets[group_starts]
            best_scores = _group_maxima(path_scores, group_ids, len(group_starts))
            tied = np.flatnonzero(path_scores == best_scores[group_ids])[::-1]
            best_arcs = tied[run_start_mask(group_ids[tied])][::-1]
            path_scores[best_arcs] = -np.inf
            self.forward[reached], best_length[reached] = (
                best_scores,
                lengths[best_arcs],
            )
            margins[reached] = best_scores - _group_maxima(
                path_scores, group_ids, len(group_starts)
            )
        for node in map(int, concat_ranges(nodes + 1, ends - nodes)):
            self.forward[node], best_length[node], margins[node] = self._visit(
                node, cache
            )
        return best_length, margins

    def _visit(self, node: int, cache: PairValidityCache) -> tuple[float, int, float]:
        """Compute one node's Viterbi score, best arc length and margin. Scalar fallback for the few longest words."""
        best_score = -np.inf
        best_length = 0
        second_score = -np.inf
        for length, piece in enumerate(self.arriving[node].tolist(), 1):
            if piece == self.no_piece:
                continue
            path_score = self.forward.item(node - length) + self.scores.item(piece)
            if self.penalty and cache[self.merged.item(node - length) << 32 | piece]:
                self.merged[node] = piece
            else:
                path_score -= self.penalty
            second_score = max(second_score, min(best_score, path_score))
            if path_score >= best_score:
                best_score, best_length = path_score, length
        return (
            (best_score, best_length, best_score - second_score)
            if best_length
            else (0.0, 0, 0.0)
        )

    def _backtrack(self, best_length: np.ndarray, node_margins: np.ndarray) -> None:
        on_path = np.zeros(len(node_margins), bool)
        nodes, starts = self.ends, self.starts
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - best_length[nodes]
            nodes, starts = nodes[nodes > starts], starts[nodes > starts]
        path = np.flatnonzero(on_path)
        self.ids = self.arriving[path, best_length[path] - 1].astype(np.int32)
        self.id_offsets = np.append(np.searchsorted(path, self.starts), len(path))
        self.margins = np.minimum.reduceat(node_margins[path], self.id_offsets[:-1])

    def best_ids(self, word: int) -> list[int]:
        return self.ids[self.id_offsets[word] : self.id_offsets[word + 1]].tolist()

    def paths(
        self, words: list[int], n: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the ``n`` best segmentations of a word sequence as (loss relative to the best, ids per word).

        A partial path's priority is the loss it would have if completed with the Viterbi prefix. Ties go to the path
        closest to completion, so they cannot make the search fan out. Because priorities are exact, only the first
        ``n`` queued paths matter, and pruning the rest keeps the queue small even for very long words.
        """
        starts = self.starts[words].tolist()
        ends = self.ends[words].tolist()
        forward = self.forward.item
        score = self.scores.item
        counter = count()
        queue = [(0.0, len(words) - 1, ends[-1], next(counter), None)]
        while queue and n:
            if len(queue) > 16 * n:
                queue = sorted(queue)[:n]
            loss, word, node, _, tail = heapq.heappop(queue)
            if node == starts[word]:
                if word == 0:
                    yield loss, _backtrack_ids(tail, len(words))
                    n -= 1
                    continue
                word, node = word - 1, ends[word - 1]
            node_score = forward(node)
            bpe_piece = self.merged.item(node)
            for length, piece in enumerate(self.arriving[node].tolist(), 1):
                if piece != self.no_piece:
                    arc_loss = (
                        node_score
                        - forward(node - length)
                        - score(piece)
                        + self.penalty * (piece != bpe_piece)
                    )
                    heapq.heappush(
                        queue,
                        (
                            loss + arc_loss,
                            word,
                            node - length,
                            next(counter),
                            (word, piece, tail),
                        ),
                    )


def _build_arcs(model: PieceModel, trie: PieceTrie, data: np.ndarray) -> np.ndarray:
    """Build each node's incoming arcs. Out-of-vocabulary characters use byte fallback, or else the unknown id."""
    char_starts = np.flatnonzero(data >> 6 != 0b10)
    char_lengths = np.diff(char_starts, append=len(data))
    in_word = data[char_starts] != WORD_END
    char_starts = char_starts[in_word]
    char_lengths = char_lengths[in_word]
    matches = list(trie.matches(data, char_starts))
    incoming = np.full(
        (len(data), max(4, len(matches))), trie.no_piece, trie.pieces.dtype
    )
    for length, (starts, pieces) in enumerate(matches, 1):
        incoming[starts + length, length - 1] = pieces

    is_oov = incoming[char_starts + char_lengths, char_lengths - 1] == trie.no_piece
    char_starts = char_starts[is_oov]
    char_lengths = char_lengths[is_oov]
    if len(model.byte_ids):
        positions = concat_ranges(char_starts, char_lengths)
        incoming[positions + 1, 0] = model.byte_ids[data[positions]]
    else:
        incoming[char_starts + char_lengths, char_lengths - 1] = model.unknown_id
    return incoming


def _group_maxima(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    maxima = np.full(n_groups, -np.inf)
    np.maximum.at(maxima, group_ids, values)
    return maxima


def _backtrack_ids(tail: tuple | None, n_words: int) -> list[list[int]]:
    ids = [[] for _ in range(n_words)]
    while tail:
        word, piece, tail = tail
        ids[word].append(piece)
    return ids
