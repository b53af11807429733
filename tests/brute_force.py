"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

from __future__ import annotations

import io
import os
import re
import wave
from collections import Counter
from dataclasses import dataclass
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from tests.support import read_archive_rows


def is_valid_vector(values: list | None, dim: int) -> bool:
    return (
        values is not None
        and len(values) == dim
        and np.isfinite(np.array(values, float)).all()
    )


def is_valid_interval(start: int | None, end: int | None) -> bool:
    return start is not None and end is not None and 0 <= start < end


def load_valid_clips(data_dir: str) -> dict[int, tuple[str, list[float]]]:
    """Return (language, embedding) for each valid clip, keyed by clip ID."""
    return {
        clip_id: (match[1], embedding)
        for clip_id, path, embedding in read_archive_rows(
            data_dir, "clips", "clip_id", "wav_path", "embedding"
        )
        if (match := re.fullmatch(r"clips/([^/]+)/[^./][^/]*\.wav", path))
        and is_valid_vector(embedding, 256)
    }


@dataclass
class NewtonLogisticRegression:
    """Logistic regression fitted with Newton's method. The last coefficient column holds the intercepts."""

    languages: list[str]
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, clips: list[tuple[str, list[float]]], balanced: bool = False
    ) -> NewtonLogisticRegression:
        counts = Counter(lang for lang, _ in clips)
        features = np.array([[*embedding, 1] for _, embedding in clips], float)
        targets = np.array(
            [[lang == label for label in sorted(counts)] for lang, _ in clips], float
        )
        weights = np.array(
            [
                len(clips) / (len(counts) * counts[lang]) if balanced else 1
                for lang, _ in clips
            ]
        )
        model = cls(sorted(counts), np.zeros((len(counts), features.shape[1])))
        penalty = np.tile([*np.ones(features.shape[1] - 1), 0], len(counts))
        for _ in range(100):
            probs = model.probabilities(features[:, :-1])
            gradient = (
                (probs - targets).T * weights @ features
            ).ravel() + penalty * model.coefficients.ravel()
            if np.abs(gradient).max() < 1e-7:
                return model
            classes = range(len(counts))
            hessian_blocks = [
                [
                    features.T
                    * (weights * probs[:, a] * ((a == b) - probs[:, b]))
                    @ features
                    for b in classes
                ]
                for a in classes
            ]
            step = np.linalg.solve(
                np.block(hessian_blocks) + np.diag(penalty + 1e-8), gradient
            )
            model.coefficients -= step.reshape(len(counts), -1)
        raise AssertionError("no convergence")

    def probabilities(self, embeddings: np.ndarray | list) -> np.ndarray:
        logits = (
            np.asarray(embeddings) @ self.coefficients[:, :-1].T
            + self.coefficients[:, -1]
        )
        return np.exp(logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True))

    def predict(self, embedding: np.ndarray | list) -> tuple[str, float]:
        probs = self.probabilities(embedding)
        return self.languages[probs.argmax()], float(probs.max())


@dataclass
class Audio:
    rate: int
    n_channels: int
    width: int
    data: bytes

    @classmethod
    def read(cls, content: bytes) -> Audio | None:
        """Parse WAV bytes, returning None unless they form a complete 16- or 24-bit PCM file."""
        try:
            with wave.open(io.BytesIO(content)) as file:
                n_frames = file.getnframes()
                audio = cls(
                    file.getframerate(),
                    file.getnchannels(),
                    file.getsampwidth(),
                    file.readframes(n_frames),
                )
        except (wave.Error, EOFError):
            return None
        return (
            audio
            if audio.width in (2, 3) and len(audio.data) == n_frames * audio.block
            else None
        )

    @property
    def block(self) -> int:
        return self.width * self.n_channels

    def mono(self) -> np.ndarray:
        offsets = range(0, len(self.data), self.width)
        values = [
            int.from_bytes(
                self.data[offset : offset + self.width], "little", signed=True
            )
            for offset in offsets
        ]
        return np.reshape(values, (-1, self.n_channels)).mean(axis=1) / 2 ** (
            8 * self.width - 1
        )

    def ideal_at_16k(self, positions: np.ndarray) -> np.ndarray:
        """Resample at the given 16 kHz positions using band-limited sinc interpolation over the whole file."""
        samples = self.mono()
        cutoff = min(1, 16000 / self.rate)
        indices = np.arange(len(samples))
        return np.array(
            [
                cutoff * np.sinc(cutoff * (pos * self.rate / 16000 - indices)) @ samples
                for pos in positions
            ]
        )


def load_readable_audio(data_dir: str) -> dict[int, Audio]:
    files = read_archive_rows(data_dir, "recordings", "rec_id", "audio")
    return {
        rec_id: audio
        for rec_id, content in files
        if content is not None and (audio := Audio.read(content))
    }


def parse_eaf(text: str | bytes | None) -> tuple[str, dict[str, list[tuple]] | None]:
    """Return the parse status and the (start, end, text) annotations of each independent tier."""
    if not text:
        return "empty", None
    try:
        root = minidom.parseString(text).documentElement
    except ExpatError:
        return "malformed", None
    if root.tagName != "ANNOTATION_DOCUMENT":
        return "foreign", None
    slot_times = {}
    for slot in reversed(root.getElementsByTagName("TIME_SLOT")):
        value = slot.getAttribute("TIME_VALUE")
        slot_times[slot.getAttribute("TIME_SLOT_ID") or None] = (
            int(value) if value.lstrip("-").isdigit() else None
        )
    return "ok", {
        tier.getAttribute("TIER_ID"): [
            (
                slot_times.get(item.getAttribute("TIME_SLOT_REF1")),
                slot_times.get(item.getAttribute("TIME_SLOT_REF2")),
                "".join(
                    node.data
                    for value in item.getElementsByTagName("ANNOTATION_VALUE")
                    for node in value.childNodes
                ),
            )
            for item in tier.getElementsByTagName("ALIGNABLE_ANNOTATION")
        ]
        for tier in root.getElementsByTagName("TIER")
        if tier.hasAttribute("TIER_ID") and not tier.hasAttribute("PARENT_REF")
    }


def flatten_tiers(tiers: dict[str, list[tuple]]) -> list[tuple]:
    """Return (tier, start, end, text) per valid annotation, with a placeholder row for each tier that has none."""
    return [
        (tier, *item)
        for tier, items in tiers.items()
        for item in [item for item in items if is_valid_interval(*item[:2])]
        or [(None, None, None)]
    ]


def load_latest_documents(data_dir: str) -> dict[str, tuple[int, dict]]:
    """Return the ID and tiers of the latest valid save for each sidecar path."""
    saves = read_archive_rows(
        data_dir, "eaf_files", "saved_at", "save_id", "eaf_path", "xml_text"
    )
    parsed = [
        (path, save_id, parse_eaf(text)[1])
        for _, save_id, path, text in sorted(saves, key=lambda row: row[:2])
    ]
    return {
        path: (save_id, tiers) for path, save_id, tiers in parsed if tiers is not None
    }


def get_sidecar_path(wav_path: str) -> str:
    return os.path.splitext(wav_path)[0] + ".eaf"


def build_edit_distance_table(
    ref: list, hyp: list
) -> dict[tuple[int, int], tuple[int, int]]:
    """Return (edit distance, negated hit count) for each pair of prefixes, breaking ties by the most hits."""
    table = {(0, 0): (0, 0)}
    for i in range(len(ref) + 1):
        for j in range(0 if i else 1, len(hyp) + 1):
            is_hit = i > 0 and j > 0 and ref[i - 1] == hyp[j - 1]
            steps = [
                ((i - 1, j), 1, 0),
                ((i, j - 1), 1, 0),
                ((i - 1, j - 1), not is_hit, -is_hit),
            ]
            table[i, j] = min(
                (table[prev][0] + edits, table[prev][1] + hits)
                for prev, edits, hits in steps
                if prev in table
            )
    return table


def count_edit_operations(ref: list, hyp: list) -> tuple[int, int, int, int]:
    """Return the number of hits, substitutions, deletions and insertions."""
    edits, negated_hits = build_edit_distance_table(ref, hyp)[len(ref), len(hyp)]
    hits = -negated_hits
    insertions = edits - (len(ref) - hits)
    deletions = edits - (len(hyp) - hits)
    return hits, edits - insertions - deletions, deletions, insertions


def get_alignment_errors(ref: list, hyp: list) -> list[tuple]:
    """Backtrace the alignment and return mismatched (reference, hypothesis) word pairs, using '' for a gap."""
    cost = {
        cell: edits for cell, (edits, _) in build_edit_distance_table(ref, hyp).items()
    }
    i, j, alignment = len(ref), len(hyp), []
    while i or j:
        if i and j and cost[i, j] == cost[i - 1, j - 1] + (ref[i - 1] != hyp[j - 1]):
            i, j = i - 1, j - 1
            alignment.append((ref[i], hyp[j]))
        elif i and cost[i, j] == cost[i - 1, j] + 1:
            i -= 1
            alignment.append((ref[i], ""))
        else:
            j -= 1
            alignment.append(("", hyp[j]))
    return [
        (ref_word, hyp_word) for ref_word, hyp_word in alignment if ref_word != hyp_word
    ]
