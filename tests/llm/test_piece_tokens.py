"""Piece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from arthrolink.llm import piece_tokens
from arthrolink.llm.text import characters, slices

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random strings of characters that meet in pieces, and texts that are easy to get wrong."""
    draw = random.Random(5)
    letters = "abcdefgh  \n\t▁éß中文ا😀<>/s0x4"
    odd = [None, "", " ", "   ", "\n\n", "▁", "▁▁ a▁b", "<s> </s> <unk> <0x41>", "é 👨‍👩‍👧 \x00 ﬁ ½", "x\r\ny", "a" * 5000, "ab" * 4000, " " * 3000, "=" * 65]
    return odd + ["".join(draw.choices(letters, k=draw.randint(1, 150))) for _ in range(1500)]


def test_ids_and_texts_equal_the_library(library, texts):
    pieces = piece_tokens.pieces_of(MODEL)
    found = []
    for _, part in slices(pa.array(texts, pa.string()), 20_000):
        points = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ids, bounds = pieces.encode(points, characters(part.data)[part.bounds])
        found += [ids[bounds[i] : bounds[i + 1]] for i in range(len(part))]
    assert [ids.tolist() for ids in found] == [library.encode(text or "") for text in texts]
    assert [pieces.decode(ids) for ids in found] == [library.decode(ids.tolist()) for ids in found]


def test_any_ids_decode_as_in_the_library(library):
    draw = random.Random(6)
    pieces = piece_tokens.pieces_of(MODEL)
    for _ in range(3000):
        ids = [draw.randrange(300 if draw.random() < 0.5 else 32_000) for _ in range(draw.randint(0, 12))]
        assert pieces.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_documents_round_trip(spark, library):
    rows = [(1, "One  two\n", "x"), (2, None, None), (None, "", "y"), (1, "One  two\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = piece_tokens.decoded_texts(piece_tokens.encoded_texts(docs, MODEL), MODEL).collect()
    want = [(i, library.encode(text or ""), text or "") for i, text, _ in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert piece_tokens.encoded_texts(docs.limit(0), MODEL).isEmpty()
