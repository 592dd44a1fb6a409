"""Encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import os
import random

import pytest

from mobilake.llm import pieces

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts() -> list[str | None]:
    """Made-up texts of letters, signs and spaces that merge in many ways."""
    r = random.Random(1)
    parts = [" ", "  ", "   ", "a", "e", "in", "the", "th", "==", "0", "1", "\n", "\t", "\0", "▁", "é", "ß", "漢", "字", "ي", "ॐ", "😀", "<s>", "<0x41>"]
    long = ["a" * 40_000, "ab" * 20_000, " " * 9_000, "漢" * 3_000, "word " * 20_000]
    return ["".join(r.choices(parts, k=r.randint(0, 30))) for _ in range(4000)] + long + [None, "", " "]


def test_ids_equal_the_library(spark, model):
    library, made = sentencepiece.SentencePieceProcessor(model_file=model), texts()
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(made)], "doc_id bigint, text string, ids string")
    found = {r["doc_id"]: r for r in pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()}
    for n, text in enumerate(made):
        ids = library.encode(text or "")
        assert list(found[n]["ids"]) == ids, repr(text)
        assert found[n]["text"] == (library.decode(ids) if ids else "")
    assert pieces.encode_texts(docs.where("false"), model).count() == 0


def test_a_failed_position_is_left():
    """Pieces that fit nowhere make the walk step back."""
    scores = {"ab": 3.0, "bc": 5.0, "abc": 1.0, "cd": 4.0, "bcd": 0.5} | {c: -9.0 for c in "abcd"}
    encoder = pieces.PieceEncoder(scores, {p: n for n, p in enumerate(scores)}, list(range(100, 356)))
    r = random.Random(2)
    for _ in range(500):
        word = "".join(r.choices("abcd", k=r.randint(1, 12)))
        assert encoder.walk(word) == encoder.merge(word), word
