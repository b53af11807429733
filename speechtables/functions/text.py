"""Text normalization, tokenization and edit distances.

Training and evaluation intentionally normalize text differently: training drops punctuation and preserves case,
while evaluation keeps punctuation and ignores case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from training transcripts. Apostrophes are preserved.
CHARS_TO_REMOVE = ',?.!-;:"“%‘”�'

# Special tokens reserved by language models and vocabularies.
SENTENCE_START = "<s>"
SENTENCE_END = "</s>"
UNKNOWN = "<unk>"

_ASCII_WHITE_SPACE = r"[ \t-\r]+"
_FIRST_ASTRAL_CODE_POINT = 0x10000


def clean_transcript(transcript: Column) -> Column:
    """Remove the punctuation that the ASR model is not trained on."""
    return F.translate(transcript, CHARS_TO_REMOVE, "")


def split_characters(text: Column) -> Column:
    """Split text into an array of code points. An empty string gives an empty array."""
    return F.array_remove(F.split(text, ""), "")


def scoring_words(text: Column) -> Column:
    """Lowercase text and split it on spaces, dropping empty tokens. Null gives an empty array."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), " "), "")


def split_corpus_words(text: Column) -> Column:
    """Split text on ASCII whitespace, preserving case and dropping empty and reserved tokens."""
    words = F.split(text, _ASCII_WHITE_SPACE)
    for excluded_token in ("", SENTENCE_START, SENTENCE_END, UNKNOWN):
        words = F.array_remove(words, excluded_token)
    return words


def encode_words(words: Column, ref: Column) -> Column:
    """Encode each word as the one-based position of its first occurrence in ``ref``, or 0 if absent.

    Alignment only compares words against ``ref``, so the codes can be used in place of the words.
    """
    return F.transform(words, lambda word: F.array_position(ref, word).cast("int"))


def word_edit_distance(ref: Column, hyp: Column) -> Column:
    """Compute the Levenshtein distance between two word arrays.

    Each word is encoded as a single character so that the built-in ``levenshtein`` can be used.
    """

    def code_to_char(code: Column) -> Column:
        astral_char = F.decode(
            F.unhex(F.lpad(F.hex(code + _FIRST_ASTRAL_CODE_POINT), 8, "0")), "UTF-32"
        )
        return F.when(code < 128, F.char(code)).otherwise(astral_char)

    def encode_as_string(words: Column) -> Column:
        return F.array_join(F.transform(encode_words(words, ref), code_to_char), "")

    return F.when(ref == hyp, 0).otherwise(
        F.levenshtein(encode_as_string(ref), encode_as_string(hyp))
    )


def char_edit_distance(ref: Column, hyp: Column) -> Column:
    """Compute the Levenshtein distance between two strings, by code point."""
    return F.when(ref == hyp, 0).otherwise(F.levenshtein(ref, hyp))
