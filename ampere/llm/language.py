"""Language identification with unigram pieces, summed over all segmentations of each word."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampere.llm.worker_memory import held

LONGEST_PIECE = 6
LONGEST_WORD = 32  # a longer run of letters is scored in parts of this length
CACHE_WORDS = 100_000  # words whose scores a Python worker remembers
SCORED_WORDS = 2_000  # words scored at once, so that a worker needs little memory beside the cache
SAMPLE_DOCS = 300  # expected number of training documents per language
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(1_000_003)


def letter_words(text: str | None) -> list[str]:
    return LETTERS.findall((text or "").lower())


def vocabulary(path: str) -> list[str]:
    """Pieces of a public SentencePiece model, lower-cased; ``_`` marks the start of a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(k).replace("▁", "_").lower() for k in range(model.get_piece_size())}
    return sorted(p for p in pieces if 0 < len(p) <= LONGEST_PIECE and re.fullmatch(r"_?[^\W\d_]*", p))


def _hash(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(codes), np.uint64)
    for k in range(codes.shape[1]):
        out = out * _BASE + codes[:, k]
    return out


class Pieces:
    """Finds the vocabulary piece of every substring of many equally long words at once."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces) + 1  # the last one stands for single characters outside the vocabulary
        hashes = np.array([_hash(np.array([[ord(c) for c in p]], np.uint64))[0] for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.order = hashes[order], order

    def lattice(self, words: list[str]) -> list[list[tuple[int, np.ndarray]]]:
        """Per end position: (piece length, piece of each word or -1)."""
        text = "".join("_" + w for w in words)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)
        out = []
        for end in range(1, codes.shape[1] + 1):
            row = []
            for n in range(1, min(LONGEST_PIECE, end) + 1):
                wanted = _hash(codes[:, end - n : end])
                at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
                row.append((n, np.where(self.hashes[at] == wanted, self.order[at], self.size - 1 if n == 1 else -1)))
            out.append(row)
        return out


def forward(lattice, probs: np.ndarray) -> list[np.ndarray]:
    """Summed probability of all segmentations up to each position: one (words, languages) array each."""
    sums = [np.ones((len(lattice[0][0][1]), probs.shape[1]))]
    for end, row in enumerate(lattice, 1):
        sums.append(sum(sums[end - n] * np.where(piece[:, None] >= 0, probs[piece], 0) for n, piece in row))
    return sums


def by_length(words, most: int = 20_000) -> list[list[str]]:
    """Groups of equally long words, at most ``most`` in each: the memory of a lattice grows with its words."""
    groups: dict[int, list[str]] = {}
    for w in words:
        groups.setdefault(len(w), []).append(w)
    return [g[k : k + most] for g in groups.values() for k in range(0, len(g), most)]


def fit(counts: pd.DataFrame, languages: list[str], pieces: list[str], rounds: int = 4) -> np.ndarray:
    """Piece probabilities (pieces, languages) by expectation maximisation over all segmentations.

    ``counts`` has lang, word (at most ``LONGEST_WORD`` letters) and n.
    """
    finder = Pieces(pieces)
    table = counts.pivot_table(index="word", columns="lang", values="n", aggfunc="sum", fill_value=0).reindex(columns=languages, fill_value=0)
    weight = dict(zip(table.index, table.to_numpy(float)))
    groups = [(finder.lattice(g), np.array([weight[w] for w in g])) for g in by_length(table.index)]
    probs = np.full((finder.size, len(languages)), 1 / finder.size)
    for _ in range(rounds):
        expected = np.full(probs.shape, 0.01)
        for lattice, n in groups:
            ahead = forward(lattice, probs)
            behind = [np.zeros_like(ahead[0]) for _ in ahead]
            behind[-1][:] = 1
            for end in range(len(lattice), 0, -1):
                for size, piece in lattice[end - 1]:
                    p = np.where(piece[:, None] >= 0, probs[piece], 0)
                    behind[end - size] += p * behind[end]
                    share = n * ahead[end - size] * p * behind[end] / ahead[-1]
                    seen = piece >= 0
                    for k in range(len(languages)):
                        expected[:, k] += np.bincount(piece[seen], share[seen, k], finder.size)
        probs = expected / expected.sum(axis=0)
    return probs


def learn(docs: DataFrame, id_col: str, text_col: str, lang_col: str, vocabulary_path: str, sample_docs: int = SAMPLE_DOCS) -> dict:
    """Fit the model on labelled documents; rows without label or text are ignored.

    About ``sample_docs`` documents of each language are read, chosen by a hash of their id; their whole
    texts are used. The result is a small dictionary that tasks can carry.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, pieces = sorted(sizes), vocabulary(vocabulary_path)
    if not languages:
        return {"name": "", "languages": [], "pieces": pieces, "logs": None}
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_docs / sizes[k]))])
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def words(batches):
        for batch in batches:
            rows = [(lang, w[k : k + LONGEST_WORD]) for lang, text in zip(batch["lang"], batch["text"])
                    for w in letter_words(text) for k in range(0, len(w), LONGEST_WORD)]
            yield pd.DataFrame(rows, columns=["lang", "word"], dtype=object).value_counts().reset_index(name="n")

    counts = sample.select("lang", "text").mapInPandas(words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    probs = fit(counts, languages, pieces) if len(counts) else np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    return {"name": os.urandom(8).hex(), "languages": languages, "pieces": pieces, "probs": probs}


def predict(model: dict, text_col):
    """Column (lang_pred, score): the likeliest language of the whole text and its share of the evidence.

    ``und`` with score 0 for null texts, texts without a letter, and a model without languages. The score
    is the language's mean per-letter likelihood among all languages, so long texts don't all reach 1.
    """
    languages = model["languages"]

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        state = held(("language", model["name"]), lambda: {
            "finder": Pieces(model["pieces"]), "rows": {}, "logs": np.empty((0, len(languages)))})
        out = []
        for k in range(0, len(texts), 500):
            words = [[w[a : a + LONGEST_WORD] for w in letter_words(t) for a in range(0, len(w), LONGEST_WORD)]
                     if t and languages else [] for t in texts[k : k + 500].to_pylist()]
            if len(state["rows"]) > CACHE_WORDS:
                state["rows"], state["logs"] = {}, state["logs"][:0]
            groups = by_length(set().union(*words) - state["rows"].keys(), SCORED_WORDS)
            logs = [state["logs"]]
            for g in groups:
                state["rows"].update(zip(g, range(len(state["rows"]), len(state["rows"]) + len(g))))
                logs.append(np.log(forward(state["finder"].lattice(g), model["probs"])[-1]))
            state["logs"] = np.concatenate(logs)
            for ws in words:
                if not ws:
                    out.append((UNKNOWN, 0.0))
                    continue
                total = state["logs"][np.fromiter(map(state["rows"].__getitem__, ws), np.int64, len(ws))].sum(axis=0)
                best = int(total.argmax())
                even = np.exp((total - total[best]) / sum(map(len, ws)))
                out.append((languages[best], float(1 / even.sum())))
        found, scores = zip(*out) if out else ((), ())
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return identify(text_col)
