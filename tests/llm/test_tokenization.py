"""Tests for n-best segmentation using brute-force enumeration, SentencePiece parity and round trips."""

from __future__ import annotations

import os
import random
from functools import cache
from itertools import accumulate
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F

from speechtables.llm import jobs, tokenization
from speechtables.llm.corpus import read_corpus_table
from speechtables.llm.piece_lattice import DEVIATION_PENALTY
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    make_prose,
)

# Protobuf overrides to append to a model file: use a unigram model, collapse whitespace, or omit the leading space.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_PROTO = b"\x1a\x02\x20\x01"
NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


@pytest.fixture(scope="module")
def model():
    return tokenization.load_model()


@pytest.fixture(scope="module")
def model_bytes():
    return (
        Path(os.environ["TOKENIZER_DIR"]) / tokenization.DEFAULT_MODEL_FILE
    ).read_bytes()


def encode_texts(spark, texts, model, n_best):
    encoded_df = tokenization.encode(
        make_documents_df(spark, texts).coalesce(1), model, n_best
    )
    return encoded_df.withColumn("all", tokenization.segmentations()).collect()


def enumerate_segmentations(text: bytes, model) -> list[list[int]]:
    splits = [
        (model.vocabulary.get(text[:end]), text[end:])
        for end in range(1, len(text) + 1)
    ]
    segmentations = [
        [piece_id, *suffix_ids]
        for piece_id, suffix in splits
        if piece_id is not None
        for suffix_ids in enumerate_segmentations(suffix, model)
    ]
    return segmentations if text else [[]]


@pytest.mark.parametrize("n_best", [1, 3, 40])
def test_returns_n_best_segmentations_in_score_order(spark, model, model_bytes, n_best):
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=model_bytes + NO_DUMMY_PREFIX_PROTO
    )

    def score_segmentation(ids: list[int]) -> float:
        prefixes = accumulate(model.surfaces[piece_id].decode() for piece_id in ids)
        n_deviations = sum(
            get_last_piece_id(prefix) != piece_id
            for prefix, piece_id in zip(prefixes, ids, strict=True)
        )
        return model.scores[ids].sum() - DEVIATION_PENALTY * n_deviations

    get_last_piece_id = cache(lambda prefix: processor.encode(prefix)[-1])
    for row in encode_texts(
        spark,
        ["a", "tokenizer", "to be or no", "ab ab ab ab", "   x  y", "été ça"],
        model,
        n_best,
    ):
        segmentations = enumerate_segmentations(f" {row.text}".encode(), model)
        best_scores = sorted(map(score_segmentation, segmentations), reverse=True)[
            :n_best
        ]
        assert (
            [row.log_prob, *(alternative.log_prob for alternative in row.runners_up)]
            == list(map(score_segmentation, row.all))
            == best_scores
        )
        assert all(ids in segmentations for ids in row.all) and len(
            set(map(tuple, row.all))
        ) == len(row.all)


@pytest.mark.parametrize(
    "override",
    [UNIGRAM_MODEL_PROTO, UNIGRAM_MODEL_PROTO + REMOVE_EXTRA_WHITESPACE_PROTO],
)
def test_unigram_n_best_matches_sentencepiece(spark, model_bytes, tmp_path, override):
    (tmp_path / "unigram.model").write_bytes(model_bytes + override)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes + override)
    model = tokenization.load_model(str(tmp_path / "unigram.model"))
    for row in encode_texts(
        spark,
        ["The quick brown fox jumps.", "Größe ändern\nbitte", make_prose(1, 40)],
        model,
        5,
    ):
        expected = processor.nbest_encode(row.text, nbest_size=5)
        assert row.ids == processor.encode(row.text) and row.lossless
        assert [model.scores[ids].sum() for ids in row.all] == [
            model.scores[ids].sum() for ids in expected
        ]


def test_round_trip_handles_edge_cases_long_texts_and_column_collisions(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "  a ▁ <s> <0x41> \r\n",
        "\U0010ffff",
        "a" * 20_000,
        " " * 5000,
        make_prose(1, 200_000),
        "x",
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"ids": F.lit("mine"), "decoded": F.lit(1)}
    )
    decoded_df = tokenization.decode(tokenization.encode(docs_df, model), model)
    rows = decoded_df.select(
        "decoded", "lossless", F.size("ids").alias("n"), "log_prob", "runners_up"
    ).collect()
    assert [(row.decoded, row.lossless) for row in rows] == [
        (text or "", True) for text in texts
    ]
    assert rows[0][2:] == rows[1][2:] == (0, 0, [])
    assert (
        "Exchange" not in get_physical_plan(decoded_df)
        and tokenization.encode(docs_df.limit(0), model).count() == 0
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    piece_id = model.vocabulary[b" the"]
    id_lists = [
        None,
        [],
        [1, piece_id, piece_id, 2],
        [None],
        [-1],
        [10**6],
        [int(model.byte_ids[0xC3])],
    ]
    rows = tokenization.decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>"), model
    ).collect()
    assert [row.decoded for row in rows] == [
        "",
        "",
        "the the",
        "⁇ ",
        "⁇ ",
        "⁇ ",
        "\ufffd",
    ]


def test_bpe_ids_match_sentencepiece_for_repeated_and_rare_characters(
    spark, model, model_bytes
):
    rng = random.Random(0)
    fragments = [*"  aab=-.\n\réß語😀\u0378", "the", "ing", "    ", "====", "1"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + [
        c * n for c in " a=" for n in range(70)
    ]
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    assert [
        row.ids for row in encode_texts(spark, texts, model, 2)
    ] == processor.encode(texts)


def test_encoding_is_unaffected_by_longer_words_in_batch(spark, model, model_bytes):
    rng = random.Random(0)
    text = f"{make_prose(1, 3)} 語😀\u0378 {'a' * 70} {'=' * 33}"
    long_words = [
        "".join(rng.choices("acgt", k=length)) for length in [*range(100, 140), 100_000]
    ]
    unbatched = encode_texts(spark, [text], model, 8)
    batched = encode_texts(spark, [text, *long_words], model, 8)
    assert unbatched[0] == batched[0]
    assert batched[-1].ids == sentencepiece.SentencePieceProcessor(
        model_proto=model_bytes
    ).encode(long_words[-1])


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, model_bytes):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    expected = {row.doc_id: processor.encode(row.text) for row in docs}
    rows = jobs.document_pieces(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == expected and all(
        row.lossless for row in rows
    )
