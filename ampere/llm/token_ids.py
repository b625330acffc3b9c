"""Fast token ids for whole texts with a byte-level vocabulary of the tokenizers library."""

from __future__ import annotations

import os
import re
import string

import numpy as np

from ampere.llm.worker_memory import Remembered, held

CACHE_PIECES = 240_000  # pieces that a Python worker remembers
END_ID = 0
STOPS = string.punctuation  # never merged with the letters before them
# Byte-level vocabularies write a visible Latin-1 byte as itself and the others, in order, from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SYMBOLS = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
SPACE = chr(SYMBOLS[32])
_INSIDE = re.compile(r"(?<=\S)(?: (?=\S)|(?=\n\S))")


def encoder(path: str) -> "PieceEncoder":
    """The worker's encoder for a tokenizer file, with its cache."""
    return held(("tokenizer", path), lambda: PieceEncoder(path))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces.

    A byte-level vocabulary never merges across a single space between two other characters, nor across a
    single line end there. So a text's ids are those of its pieces ``" word"`` and ``"\\nword"`` one after the
    other. Most pieces come back often, and only new ones reach the tokenizer. A text in which white space touches
    other white space is cut only where that rule holds. Strings of special tokens are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merged = self.tokenizer.model.tokenize
        self.codes = [k.to_bytes(4, "little") for k in range(self.tokenizer.get_vocab_size())]
        self.line = self._whole("\n")
        self.pieces = Remembered(self._piece, CACHE_PIECES)  # by the piece without its space
        self.starts = Remembered(self._start, CACHE_PIECES // 8)  # at the start of a text or line

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _whole(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _letters(self, word: str, before: str) -> bytes:
        """Ids of letters alone, or with a space before them: the merges apply to them as a whole."""
        codes, symbols = self.codes, word if word.isascii() else word.encode().decode("latin-1").translate(SYMBOLS)
        return b"".join([codes[t.id] for t in self.merged(before + symbols)])

    def _start(self, piece: str) -> bytes:
        return self._letters(piece, "") if piece.isalpha() else self._whole(piece)

    def _piece(self, piece: str) -> bytes | None:
        """Ids of a piece behind a space, or behind the line end that it begins with; None if they depend on what follows."""
        if piece.isalpha():
            return self._letters(piece, SPACE)
        word = piece.rstrip(STOPS)
        if word.isalpha():
            return self.pieces[word] + self.starts[piece[len(word) :]]
        if piece[:1] == "\n" and not piece[1:2].isspace() and not piece[-1].isspace():
            word = piece[1:].rstrip(STOPS)
            return self.line + (self.starts[word] + self.starts[piece[len(word) + 1 :]] if word.isalpha() else self.starts[piece[1:]])
        return None if not piece or piece[0].isspace() or piece[-1].isspace() else self._whole(" " + piece)

    def encode(self, texts) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit numbers; a null text has none."""
        known, starts, out = self.pieces.__getitem__, self.starts, []
        for text in texts:
            first, *pieces = (text or "").replace("\n", " \n").split(" ")
            try:
                out.append(starts[first] + b"".join(map(known, pieces)))
            except TypeError:  # a piece without ids of its own
                out.append(self._mixed(text))
        return out

    def _mixed(self, text: str) -> bytes:
        first, *pieces = _INSIDE.split(text)
        ids = [self._whole(first)]
        for piece in pieces:
            known = self.pieces[piece]
            ids.append(self._whole(piece if piece[0] == "\n" else " " + piece) if known is None else known)
        return b"".join(ids)
