"""Piece encoding against the sentencepiece library."""

import random

import pytest

from ampere.llm.queries import language_vocabulary
from ampere.llm.sentence_pieces import SPACE, PieceEncoder, encoded_documents, parts_apart
from ampere.llm.worker_memory import Remembered


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(language_vocabulary())


def texts(encoder):
    rng, pieces = random.Random(7), list(encoder.codes)
    yield from ["", " ", "a", "  a  b\n c ", "<s>x</s>", "<0x0A>", "a\0b", "é ß 日本 \U0001F600", "x" * 5_000, " " * 5_000, "▁a ▁"]
    for _ in range(4_000):
        yield "".join(rng.choice(pieces) for _ in range(rng.randint(1, 7))).replace(SPACE, rng.choice(["", " "]))
        yield "".join(rng.choice("aab  e.1\n") for _ in range(rng.randint(1, 60)))
        yield "".join(chr(rng.choice([rng.randint(1, 127), rng.randint(1, 0x2FFF), rng.randint(0x10000, 0x1FFFF)])) for _ in range(9))


def test_ids_equal_those_of_the_library(encoder):
    wrong = [t for t in texts(encoder) if encoder.encode(t).tolist() != encoder.model.encode(t)]
    assert not wrong


def test_backtracking_equals_merging(encoder):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeinrst▁") for _ in range(rng.randint(1, 14))) for _ in range(3_000)]
    assert [encoder.pieces(w) for w in words] == [encoder.merged(w) for w in words]


def test_caches_are_bounded(encoder, monkeypatch):
    monkeypatch.setattr("ampere.llm.sentence_pieces.CACHE_BYTES", 50_000)
    some = PieceEncoder(language_vocabulary())
    assert all(some.encode(t).tolist() == encoder.encode(t).tolist() for t in texts(encoder))
    assert len(some.known) < 300 and len(some.pairs) < 300


def test_documents_with_odd_rows(spark):
    rows = spark.createDataFrame([(2**60 + 1, None, 5), (None, "", 5), (3, "Hi  there", 5), (3, "Hi  there", 5)], "id2 long, text string, ids int")
    found = sorted(map(tuple, encoded_documents(rows, "id2", "text", language_vocabulary()).collect()), key=str)
    assert found[3] == (None, [], "") and found[0] == (2**60 + 1, [], "")
    assert found[1] == found[2] and found[1][2] == "Hi  there"
    assert encoded_documents(rows.where("id2 < 0"), "id2", "text", language_vocabulary()).count() == 0


def test_texts_are_cut_where_no_piece_reaches_across():
    text = "▁one.▁two²,3"
    assert parts_apart(["▁one", "t", "."]).findall(text) == ["▁one", ".", "▁two²", ",3"]
    assert parts_apart(["▁one", "².", "."]).findall(text) == ["▁one", ".", "▁two", "²,3"]
    assert parts_apart(["▁one", "one▁two"]).findall(text) == [text]


def test_frequent_keys_stay_remembered():
    found = []
    known = Remembered(lambda key: found.append(key) or key.upper(), 100)
    for k in range(1_000):
        assert known[f"rare {k}"] == f"RARE {k}" and known["often"] == "OFTEN"
        assert len(known) + len(known.older) <= 100
    assert found.count("often") == 1
