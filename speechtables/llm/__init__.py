"""Operators that clean, deduplicate, search and tokenize text for training language models.

All operators process texts of any length without truncation and return an empty result for empty input. Added
columns replace existing columns of the same name; unrelated columns have no effect. Each operator documents how
it handles nulls, ties and duplicate rows.
"""
