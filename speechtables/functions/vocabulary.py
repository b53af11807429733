"""Character vocabularies and conversion between text and label ids."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from speechtables.functions.text import (
    SENTENCE_END,
    SENTENCE_START,
    UNKNOWN,
    split_characters,
)

# The token for a space, and the special tokens appended after the characters. PAD is also the CTC blank.
WORD_DELIMITER = "|"
PAD = "<pad>"
SPECIAL_TOKENS = (SENTENCE_START, SENTENCE_END, UNKNOWN, PAD)

# Label id ignored by the training loss.
IGNORED_LABEL = -100


def to_vocab_symbols(text: Column) -> Column:
    """Split text into characters, treating a literal word delimiter as a space."""
    return split_characters(F.replace(text, F.lit(WORD_DELIMITER), F.lit(" ")))


@dataclass(frozen=True)
class Vocabulary:
    """The tokens of an ASR model, ordered by id."""

    tokens: tuple[str, ...]

    @classmethod
    def of_symbols(cls, symbols: Iterable[str]) -> Vocabulary:
        """Build a vocabulary of the space and ``symbols`` in code point order, followed by the special tokens."""
        sorted_symbols = sorted({" ", *symbols})
        return cls(
            (
                *(
                    WORD_DELIMITER if symbol == " " else symbol
                    for symbol in sorted_symbols
                ),
                *SPECIAL_TOKENS,
            )
        )

    @classmethod
    def from_json(cls, text: str) -> Vocabulary:
        token_to_id = json.loads(text)
        if sorted(token_to_id.values()) != list(range(len(token_to_id))):
            raise ValueError("Token ids must run from 0 without gaps or repeats.")
        return cls(tuple(sorted(token_to_id, key=token_to_id.get)))

    def to_json(self) -> str:
        return json.dumps(
            {token: token_id for token_id, token in enumerate(self.tokens)},
            ensure_ascii=False,
        )

    def __len__(self) -> int:
        return len(self.tokens)

    @property
    def blank_id(self) -> int:
        return self.tokens.index(PAD)

    @property
    def space_id(self) -> int:
        return self.tokens.index(WORD_DELIMITER)

    @property
    def unknown_id(self) -> int:
        return self.tokens.index(UNKNOWN)

    @property
    def spellings(self) -> list[str]:
        """The decoded text of each token, indexed by id."""
        return [
            {WORD_DELIMITER: " ", PAD: ""}.get(token, token) for token in self.tokens
        ]

    def encode(self, text: Column) -> Column:
        """Encode ``text`` as one token id per character."""
        # The word delimiter never appears in the input symbols, so it is a safe placeholder for special tokens.
        alphabet = F.lit(
            "".join(
                spelling if len(spelling) == 1 else WORD_DELIMITER
                for spelling in self.spellings
            )
        )
        positions = F.transform(
            to_vocab_symbols(text), lambda symbol: F.instr(alphabet, symbol)
        )
        return F.transform(
            positions,
            lambda position: F.when(position > 0, position - 1).otherwise(
                self.unknown_id
            ),
        )

    def spell(self, token_id: Column) -> Column:
        """Decode a single token id. Returns null if the id is not in the vocabulary."""
        return F.get(
            F.from_json(F.lit(json.dumps(self.spellings)), "array<string>"), token_id
        )

    def decode(self, ids: Column) -> Column:
        """Decode an id array to text, keeping repeats, dropping padding and trimming surrounding spaces."""
        return F.trim(F.array_join(F.transform(ids, self.spell), ""))

    def count_unknown(self, ids: Column) -> Column:
        return F.size(ids) - F.size(F.array_remove(ids, self.unknown_id))


# Vocabulary of the pre-trained ASR model.
STOCK_VOCABULARY = Vocabulary(
    (
        PAD,
        SENTENCE_START,
        SENTENCE_END,
        UNKNOWN,
        WORD_DELIMITER,
        *string.ascii_lowercase,
        "'",
    )
)
