"""Encode texts with a byte-pair vocabulary of the sentencepiece library, and decode them again.

Merging picks the best-scored neighbouring pair again and again. Its result can be told without doing so: it is the
one sequence of pieces in which every two neighbours, merged by themselves, stay as they are. ``PieceEncoder`` looks
for that sequence from left to right. It takes the longest piece at each place (found by one Aho-Corasick pass), falls
back to shorter ones where neighbours don't hold, and marks places from which no way leads on.
"""

from __future__ import annotations

import re
import sys

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampere.llm.worker_memory import Remembered, held

SPACE = "▁"  # stands for a space inside the vocabulary
CACHE_BYTES = 64 << 20  # most memory that remembered words, and remembered pairs, may take in a Python worker
ENTRY_BYTES = 300  # of a dictionary entry with its short key and value
BATCH_DOCS = 128  # documents handed back at once
NEVER = float("-inf")  # score of two neighbours that don't form a piece


def parts_apart(pieces) -> re.Pattern:
    """Finds the parts of a text that can be encoded one by one, as no piece reaches from one into the next.

    They are words with the spaces before them, with letters apart from other characters. Letters that share a piece with
    others count as such. If that is not enough, whole words are tried, then the text as a whole.
    """
    def apart(others=""):
        return re.compile(f"{SPACE}*[^\\W\\d_{others}]+|{SPACE}*(?:[^{SPACE}\\w]|[\\d_{others}])+|{SPACE}+")

    others = {c for p in pieces if not apart().fullmatch(p) for c in p if c.isalnum()}
    choices = [apart("".join(sorted(others))), re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")]
    return next((c for c in choices if all(map(c.fullmatch, pieces))), re.compile(".+", re.DOTALL))


class PieceEncoder:
    """Ids of texts as the sentencepiece library gives them, without begin and end ids.

    Characters outside the vocabulary become their UTF-8 bytes. Vocabularies with user-defined pieces are not covered.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        ids = {model.id_to_piece(k): k for k in range(model.get_piece_size()) if not any(f(k) for f in special)}
        self.scores = {piece: model.get_score(k) for piece, k in ids.items()}
        self.codes = {piece: k.to_bytes(4, sys.byteorder) for piece, k in ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>").to_bytes(4, sys.byteorder) for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        # Length of the next shorter piece that a piece begins with; 0 if there is none.
        self.shorter = {p: next((n for n in range(len(p) - 1, 0, -1) if p[:n] in ids), 0) for p in ids}
        self.words = parts_apart(ids)
        self.known = Remembered(self._ids, CACHE_BYTES // ENTRY_BYTES)
        self.pairs = Remembered(self._fit, CACHE_BYTES // ENTRY_BYTES)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best score first, the leftmost among equals."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != NEVER:
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = score(parts[k - 1] + parts[k], NEVER)
            if k < len(scores):
                scores[k] = score(parts[k] + parts[k + 1], NEVER)
        return parts

    def _fit(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces stay as they are when merged side by side; the left one may be empty."""
        return self.merged("".join(pair)) == [p for p in pair if p]

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text in which spaces are already written as the vocabulary writes them."""
        length = len(text)
        longest = [1] * length
        for end, size in self.automaton.iter(text):  # ends ascend, so the longest piece of a place comes last
            longest[end - size + 1] = size
        dead, fits, shorter = bytearray(length + 1), self.pairs, self.shorter.get
        found, left, at, size = [], "", 0, longest[0] if text else 0
        while at < length:
            piece = text[at : at + size]
            while size and (dead[at + size] or not fits[left, piece]):
                size = shorter(piece, 0)
                piece = piece[:size]
            if size:
                found.append(piece)
                at += size
                left, size = piece, longest[at] if at < length else 0
            else:
                dead[at] = 1
                last = found.pop()
                at -= len(last)
                left, size = found[-1] if found else "", shorter(last, 0)
        return found

    def _ids(self, word: str) -> bytes:
        """Ids of a word, four bytes each."""
        codes = self.codes
        if word in codes and self.pairs["", word]:
            return codes[word]
        return b"".join([codes[p] if p in codes else self._unknown(p) for p in self.pieces(word)])

    def _unknown(self, character: str) -> bytes:
        return b"".join(self.bytes[b] for b in character.encode("utf-8", "replace"))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; a null text has none."""
        words = self.words.findall(self.model.normalize(text)) if text else []
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


def piece_encoder(path: str) -> PieceEncoder:
    """The Python worker's encoder for a vocabulary file."""
    return held(("pieces", path), lambda: PieceEncoder(path))


def encoded_documents(docs: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    """One row per document: ``id``, ``ids`` (array of int) and ``decoded``, the text that the ids stand for.

    ``path`` names the vocabulary file on every worker. Null and empty texts give no ids and an empty text.
    """

    def encoded(batches):
        encoder = piece_encoder(path)
        for batch in batches:
            for k in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(k, BATCH_DOCS)
                ids = [encoder.encode(t) for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.record_batch({"id": part.column(0), "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                                       "decoded": pa.array([encoder.decode(x) for x in ids], pa.string())})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encoded, f"id {kind}, ids array<int>, decoded string")
