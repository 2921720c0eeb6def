"""Byte-pair encoding of odd, long and random texts against the tiktoken library, and back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from monthend.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DRAW = random.Random(5)
LETTERS = ["".join(DRAW.choices("aeinst", k=k)) for k in (3, 30, 300, 3000)] + ["".join(DRAW.choices("abcdefghijklmnopqrstuvwxyz", k=2000))]
TEXTS = [
    "", " ", "a", "don't  stop\n\n  I'll\t ", "<|endoftext|> is text", "é漢字 \U0001f600‍\U0001f525 \x85　x", "a" * 5000, "ab" * 700 + "b",
    " " * 3000 + "x", "12345678" * 50, "!?" * 400, "漢" * 500, *LETTERS, " ".join(LETTERS[:2] * 40),
]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.vocabulary(PATH).ranks, special_tokens={})


def test_ids_equal_the_library_and_decode(spark, library):
    rows = [(i, text, b"old") for i, text in enumerate([*TEXTS, None])]
    encoded = byte_pairs.encode(spark.createDataFrame(rows, "doc_id long, text string, ids binary").repartition(3), PATH)
    found = {x.doc_id: x for x in byte_pairs.decode(encoded, PATH).collect()}
    for i, text, _ in rows:
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded).decode() == (text or "")


@pytest.mark.parametrize("long_piece", [1, 1 << 30])
def test_rows_of_matrices_and_long_pieces_merge_alike(library, long_piece, monkeypatch):
    monkeypatch.setattr(byte_pairs, "LONG_PIECE", long_piece)
    words = ["".join(DRAW.choices("aeinsté", k=DRAW.randint(1, 40))) for _ in range(3000)]
    assert byte_pairs.Vocabulary(PATH).encode(words) == [np.array(library.encode_ordinary(x), "<u4").tobytes() for x in words]


def test_long_texts_in_sections_and_forgotten_pieces(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SECTION", 50)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 20)
    texts = [" \n ".join(DRAW.choices(TEXTS[:6] + LETTERS[:2], k=60)) for _ in range(5)]
    known = byte_pairs.Vocabulary(PATH)
    ids = known.encode(texts)
    assert ids == [np.array(library.encode_ordinary(x), "<u4").tobytes() for x in texts]
    assert [known.decode(x).decode() for x in ids] == texts


def test_unknown_ids_null_and_empty_table(spark):
    ids = np.array([50256, 64, 2**32 - 1], "<u4").tobytes()
    rows = spark.createDataFrame([(ids,), (None,)], "ids binary")
    assert [x.decoded for x in byte_pairs.decode(rows, PATH).collect()] == [b"a", None]
    assert byte_pairs.encode(rows.limit(0).selectExpr("string(ids) AS text"), PATH).count() == 0
