"""Test data builders for frames, audio files, sidecar documents and embeddings."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import numpy as np

STOCK_VOCABULARY = "_^$? abcdefghijklmnopqrstuvwxyz'"
LANGUAGES = ("eng", "eng-x", "qaa")
PITCHES = {"eng": 500, "qaa": 3000}


def at(minutes: float) -> datetime:
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_logits(target_token: str, margin: float = 12.0) -> list[float]:
    """Build logits over the stock vocabulary that peak at ``target_token``. '_' is the blank token."""
    return [margin if token == target_token else 0.0 for token in STOCK_VOCABULARY]


def make_logit_rows(rec_id: int, first_frame: int, tokens: str) -> list[tuple]:
    """Build ``asr_logits`` rows with one frame per token."""
    return [
        (rec_id, first_frame + offset, make_logits(token))
        for offset, token in enumerate(tokens)
    ]


def make_embedding(
    lang: str, rng: np.random.Generator, noise_std: float = 0.3
) -> list[float]:
    values = rng.normal(0, noise_std, 256)
    values[LANGUAGES.index(lang) :: 32] += 0.5
    return values.tolist()


def make_riff_chunk(chunk_id: bytes, content: bytes) -> bytes:
    return (
        chunk_id + struct.pack("<I", len(content)) + content + bytes(len(content) % 2)
    )


def make_wav_bytes(
    samples: np.ndarray,
    rate: int = 16000,
    bits: int = 16,
    tag: int = 1,
    extra: bytes = b"",
) -> bytes:
    """Encode ``samples`` in [-1, 1), 1-D or one column per channel, as WAV. ``extra`` precedes the data chunk."""
    n_channels = 1 if samples.ndim == 1 else samples.shape[1]
    quantized = np.floor(samples.ravel() * 2 ** (bits - 1)).astype("<i4")
    data = quantized.view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes()
    block_align = n_channels * bits // 8
    fmt = struct.pack(
        "<HHIIHH", tag, n_channels, rate, rate * block_align, block_align, bits
    )
    return make_riff_chunk(
        b"RIFF",
        b"WAVE"
        + make_riff_chunk(b"fmt ", fmt)
        + extra
        + make_riff_chunk(b"data", data),
    )


def make_tone_bursts(
    seconds: float, rate: int, intervals: Sequence[tuple[float, float]]
) -> np.ndarray:
    """Generate a tone during ``intervals`` (in seconds) and silence elsewhere."""
    time = np.arange(round(seconds * rate)) / rate
    return (
        0.3
        * np.sin(2 * np.pi * 440 * time)
        * sum((start <= time) & (time < end) for start, end in intervals)
    )


def make_eaf_xml(
    tiers: dict[str, list[tuple]], more_slots: str = "", more_tiers: str = ""
) -> str:
    """Build an EAF document from (start, end, text) tuples per tier. A time of None omits the slot's TIME_VALUE."""
    slots, body = [], []
    for tier, annotations in tiers.items():
        body.append(f"<TIER TIER_ID={quoteattr(tier)}>")
        for start, end, text in annotations:
            for time in (start, end):
                time_attr = "" if time is None else f' TIME_VALUE="{time}"'
                slots.append(f'<TIME_SLOT TIME_SLOT_ID="s{len(slots)}"{time_attr}/>')
            body.append(
                f'<ANNOTATION><ALIGNABLE_ANNOTATION ANNOTATION_ID="a{len(slots)}" TIME_SLOT_REF1="s{len(slots) - 2}"'
                f' TIME_SLOT_REF2="s{len(slots) - 1}"><ANNOTATION_VALUE>{escape(text)}</ANNOTATION_VALUE>'
                "</ALIGNABLE_ANNOTATION></ANNOTATION>"
            )
        body.append("</TIER>")
    time_order = f"<TIME_ORDER>{''.join(slots)}{more_slots}</TIME_ORDER>"
    return f"<ANNOTATION_DOCUMENT>{time_order}{''.join(body)}{more_tiers}</ANNOTATION_DOCUMENT>"


def make_utterance(lang: str, seconds: float, rate: int = 16000) -> np.ndarray:
    """Generate a synthetic utterance: a sine wave whose frequency identifies the language."""
    return 0.4 * np.sin(
        2 * np.pi * PITCHES[lang] * np.arange(round(seconds * rate)) / rate
    )


def make_stub_recognizer_loader() -> Callable:
    """Return a loader for a stub recognizer that transcribes every input as 'hi'."""
    h_logits = make_logits("h")
    i_logits = make_logits("i")
    return lambda: lambda samples: [h_logits, *[i_logits] * (len(samples) // 320 - 1)]


def write_files(base_dir: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return str(base_dir)
