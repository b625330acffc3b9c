"""Words and word shingles of texts as hash arrays."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words as UTF-8: runs without ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(w) for w in words], dtype=np.uint64)


def shingle_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` consecutive words; empty when there are fewer words."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = (out ^ hashes[k : k + size]) * MIX
        out ^= out >> np.uint64(29)
    return out


_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words as UTF-8 without ASCII punctuation, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()
