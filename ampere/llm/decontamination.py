"""Find training documents that hold copies, also edited ones, of benchmark items."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampere.llm.words import plain_words, shingle_hashes, word_hashes

SEED_WORDS = 3
BLOCK_WORDS = 2_000_000  # benchmark words that one pass over the documents carries
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST = 0.5  # alignment score of a leak, as a share of the full score


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score of two word sequences as a share of the item's full score, and where it ends.

    One row of the table at a time; gaps along the row are resolved by a running maximum.
    """
    steps = np.arange(1, len(text) + 1) * -GAP
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        own = np.maximum(row[:-1] + np.where(text == word, MATCH, MISMATCH), np.maximum(row[1:] + GAP, 0))
        row[1:] = np.maximum.accumulate(own + steps) - steps
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best / (MATCH * max(len(item), 1)), end


class Seeds:
    """The word runs of a block of benchmark items, sorted by hash."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        runs = [shingle_hashes(i, SEED_WORDS) for i in items]
        hashes = np.concatenate([np.empty(0, np.uint64), *runs])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items)), [len(r) for r in runs])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *[np.arange(len(r)) for r in runs]]).astype(np.int64)[order]

    def found(self, runs: np.ndarray) -> np.ndarray:
        """Places in a text whose run is a seed."""
        if not len(self.hashes):
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, runs), len(self.hashes) - 1)
        return np.nonzero(self.hashes[at] == runs)[0]

    def possible(self, items: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Those of ``items`` that could reach the score of a leak, whatever the order of the text's words.

        No alignment scores more than a stretch of the item does when each word that the text has
        anywhere counts as a match and each other word as a mismatch or gap.
        """
        own, have = [self.items[i] for i in items], np.unique(words)
        sizes, flat = np.array([len(i) for i in own]), np.concatenate(own)
        gains = np.where(have[np.minimum(np.searchsorted(have, flat), len(have) - 1)] == flat, MATCH, max(MISMATCH, GAP))
        after, apart = np.cumsum(gains), np.repeat(np.arange(len(own)), sizes) * (2 * MATCH * (len(flat) + 1))
        lowest = apart - np.maximum.accumulate(apart - (after - gains))  # of the sums before a word, within its item
        top = np.maximum.reduceat(after - lowest, np.cumsum(sizes) - sizes)
        return items[top >= LEAST * MATCH * sizes]

    def leaks(self, words: np.ndarray) -> list[tuple[int, float, int]]:
        """(item, score, last word) of every item that the text holds."""
        runs = shingle_hashes(words, SEED_WORDS)
        at = self.found(runs)
        if not len(at):
            return []
        low, high = (np.searchsorted(self.hashes, runs[at], side) for side in ("left", "right"))
        n = high - low
        seeds = np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())
        items, begins = self.item[seeds], np.repeat(at, n) - self.place[seeds]
        order, out = np.lexsort((begins, items)), []
        items, begins = items[order], begins[order]
        for item in self.possible(np.unique(items), words).tolist():
            own, best = self.items[item], (0.0, 0)
            mine = begins[np.searchsorted(items, item) : np.searchsorted(items, item, side="right")]
            # A leak has no more gaps than the item has words, so it lies within one item length around its seeds.
            cuts = np.nonzero(np.diff(mine) > 3 * len(own))[0] + 1
            for near in np.split(mine, cuts):
                low = max(0, int(near[0]) - len(own))
                score, end = align(own, words[low : int(near[-1]) + 2 * len(own)])
                best = max(best, (score, low + end - 1))
            if best[0] >= LEAST:
                out.append((item, *best))
        return out


def benchmark_leaks(docs: DataFrame, id_col: str, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str) -> DataFrame:
    """Documents that hold benchmark items: (id, item_id, score, last_word), a row per pair.

    Words are compared without case and ASCII punctuation. Around each run of three words that
    a document shares with an item, however frequent the run is, the two are aligned; a pair counts from half
    of the item's full alignment score on, so edited and partly quoted items are found. Items that cannot
    reach this score with the document's words are passed over. What is found in a document doesn't depend on the others.

    The benchmark goes to the tasks in blocks of about ``BLOCK_WORDS`` words, with one pass over the
    documents for each block, and no document is ever shuffled. Null and short texts, and items of fewer
    than three words, have no runs and never match. Repeated rows are reported each.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (benchmark, item_col)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tests = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    total = tests.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks, out = max(1, math.ceil(total / BLOCK_WORDS)), None
    for block in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        seeds, names = Seeds([word_hashes(plain_words(t)) for t in part["text"]]), part["item"].tolist()

        def search(batches, seeds=seeds, names=names):
            for batch in batches:
                found = [(doc, names[item], score, last) for doc, text in zip(batch["id"], batch["text"])
                         for item, score, last in seeds.leaks(word_hashes(plain_words(text)))]
                if found:
                    yield pd.DataFrame(found, columns=["id", "item_id", "score", "last_word"])

        leaks = rows.mapInPandas(search, f"id {kind}, item_id {item_kind}, score double, last_word long")
        out = leaks if out is None else out.union(leaks)
    return out
