"""Score texts with a bigram model held in a log-frequency Bloom filter that is spread over the cluster."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampere.llm.tables import stored
from ampere.llm.words import MIX, word_hashes, words_of

END = np.uint64(0x1D8AF066)  # the token after the last word
BUCKET_CHARS = 16_000_000  # text per bucket of counted n-grams
PORTION_CHARS = 4_000_000  # text per portion, which asks for each of its n-grams once
BITS_PER_ENTRY, PROBES = 12, 4


def tokens(text: str | None) -> np.ndarray:
    return np.append(word_hashes(words_of(text)), END)


def pair_hashes(ids: np.ndarray) -> np.ndarray:
    """One hash per token and the token before it; a text's first token follows ``END``."""
    before = np.concatenate([[END], ids[:-1]]).astype(np.uint64)
    out = (before * MIX ^ ids) * np.uint64(0xC2B2AE3D27D4EB4F)
    return out ^ out >> np.uint64(31)


def levels(counts: np.ndarray) -> np.ndarray:
    """Quantised counts: 1 for 1, 2 for 2-3, 3 for 4-7 and so on."""
    return np.log2(np.maximum(counts, 1)).astype(np.int64) + 1


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, so sorted hashes are sorted by bucket too."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _bits(hashes: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    x = hashes + np.uint64(level * 0x632BE59BD9B4E019 + probe * 0x94D049BB133111EB & (1 << 64) - 1)
    x = (x ^ x >> np.uint64(30)) * MIX
    x = (x ^ x >> np.uint64(27)) * MIX
    return (x >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)


def build_part(hashes: np.ndarray, counts: np.ndarray, size_bytes: int) -> np.ndarray:
    """A Bloom filter that holds (n-gram, 1), ..., (n-gram, level of its count)."""
    bits, height = np.zeros(size_bytes * 8, bool), levels(counts)
    for level in range(1, int(height.max(initial=0)) + 1):
        for probe in range(PROBES):
            bits[_bits(hashes[height >= level], level, probe, len(bits))] = True
    return np.packbits(bits)


def heights(parts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Levels of n-grams, 0 for unknown ones: the level is raised as long as the filter holds the next one."""
    buckets, width = parts.shape
    height = np.zeros(len(hashes), np.int64)
    alive = np.arange(len(hashes))
    level, flat = 1, parts.reshape(-1)
    base = bucket_of(hashes, buckets) * width
    while len(alive):
        for probe in range(PROBES):
            at = _bits(hashes[alive], level, probe, width * 8).astype(np.int64)
            alive = alive[flat[base[alive] + (at >> 3)] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1]
        height[alive] = level
        level += 1
    return height


def estimates(height: np.ndarray) -> np.ndarray:
    """The count that a level stands for."""
    return np.where(height > 0, 1.5 * 2.0 ** (height - 1), 0) - (height == 1) * 0.5


def look_up(parts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return estimates(heights(parts, hashes))


def in_portions(rows: DataFrame) -> DataFrame:
    """Rows (id, text, learn) gathered in portions of bounded text: (portion, ids, texts, learn), the last three as arrays."""

    def gather(batches):
        portion = TaskContext.get().partitionId() << 33
        for batch in batches:
            place = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)) // PORTION_CHARS
            cuts = [0, *(np.nonzero(np.diff(place))[0] + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    lists = [pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), column.slice(a, b - a)) for column in batch.columns]
                    yield pa.record_batch([pa.array([portion], pa.int64()), *lists], ["portion", "ids", "texts", "learn"])
                    portion += 1

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text", "learn").mapInArrow(
        gather, f"portion long, ids array<{kind}>, texts array<string>, learn array<boolean>")


def asked(texts: list) -> tuple[np.ndarray, list]:
    """Tokens per text, and for tokens (kind 1) and token pairs (kind 2): the sorted different hashes and each place's index."""
    texts = [tokens(t) for t in texts]
    pairs = [pair_hashes(t) for t in texts]
    return np.array([len(t) for t in texts]), [np.unique(np.concatenate(x), return_inverse=True) for x in (texts, pairs)]


def count_ngrams(portions: DataFrame, buckets: int) -> DataFrame:
    """What the model knows of the n-grams of each portion: (portion, kind, bucket, found, total, different).

    Each portion sends its different n-grams, with their counts in the texts to learn from, to the buckets of their
    hashes. There they are summed, and the answers go back in the order of the hashes: exact counts of tokens as
    64-bit numbers, levels of pairs from the bucket's part of the filter as single bytes. All pairs are in the filter.
    ``total`` and ``different`` have a bucket's learned n-grams in one of its rows and 0 in the others.
    """

    def ask(batches):
        for batch in batches:
            for portion, texts, learn in zip(*(batch.column(c) for c in ("portion", "texts", "learn"))):
                sizes, kinds = asked(texts.as_py())
                use = np.repeat(np.array(learn.as_py(), float), sizes)
                for kind, (hashes, at) in enumerate(kinds, 1):
                    trained = np.bincount(at, use, len(hashes)).astype("<u4")
                    cuts = np.searchsorted(bucket_of(hashes, buckets), np.arange(buckets + 1)).tolist()
                    rows = [(portion.as_py(), kind, b, hashes[i:j].tobytes(), trained[i:j].tobytes())
                            for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds_of)],
                                          ["portion", "kind", "bucket", "hashes", "trained"])

    def answer(group: pa.Table) -> pa.Table:
        kind = group["kind"][0].as_py()
        asking = [np.frombuffer(h, "<u8") for h in group["hashes"].to_pylist()]
        hashes, at = np.unique(np.concatenate(asking), return_inverse=True)
        trained = np.bincount(at, np.frombuffer(b"".join(group["trained"].to_pylist()), "<u4"), len(hashes)).astype("<i8")
        learned, found = trained > 0, trained
        if kind == 2:
            size = int(levels(trained[learned]).sum()) * BITS_PER_ENTRY // 8
            found = heights(build_part(hashes[learned], trained[learned], max(64, size))[None, :], hashes).astype("i1")
        ends = np.cumsum([len(h) for h in asking]).tolist()
        first = np.arange(len(asking)) == 0
        return pa.table({
            "portion": group["portion"], "kind": group["kind"], "bucket": group["bucket"],
            "found": pa.array([found[at[i:j]].tobytes() for i, j in zip([0, *ends], ends)], pa.binary()),
            "total": first * int(trained.sum()), "different": first * int(learned.sum())})

    kinds_of = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    sent = portions.mapInArrow(ask, "portion long, kind int, bucket int, hashes binary, trained binary")
    return sent.groupBy("kind", "bucket").applyInArrow(
        answer, "portion long, kind int, bucket int, found binary, total long, different long")


def score_documents(docs: DataFrame, id_col: str, text_col: str, learn) -> DataFrame:
    """Score every text with a model learned from the rows where the boolean column ``learn`` holds.

    Returns id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (add-one unigram log10 probability with exact counts) and score (the bigram model's log10
    probability). Null and empty texts consist of the end alone.

    The model is spread over hash buckets and never gathered: texts ask for their n-grams in portions, and each
    bucket answers from exact token counts and its own part of the filter. So neither rare tokens nor
    rare pairs are left out, however large the corpus is.

    A pair's relative frequency is mixed with the unigram probability; its weight is the share of training
    tokens whose pair had been seen before.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = stored(in_portions(rows), "ngram_portions")
    answers = stored(count_ngrams(portions, max(8, math.ceil(chars / BUCKET_CHARS))), "ngram_answers")
    sums = {r["kind"]: r for r in answers.groupBy("kind").agg(F.sum("total").alias("total"), F.sum("different").alias("different")).collect()}
    total, distinct = (sums[1]["total"], sums[1]["different"]) if sums else (0, 0)
    trust = min(0.99, (total - sums[2]["different"]) / max(total, 1)) if sums else 0.0

    def score(portion: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by([("kind", "ascending"), ("bucket", "ascending")])
        counts, known = (np.frombuffer(b"".join(answers.filter(pc.field("kind") == kind)["found"].to_pylist()), form)
                         for kind, form in ((1, "<i8"), (2, "i1")))
        sizes, ((_, at), (_, pair_at)) = asked(portion["texts"][0].as_py())
        starts = np.cumsum(sizes) - sizes
        n, both = counts[at], estimates(known.astype(np.int64))[pair_at]
        before = np.concatenate([[0], n[:-1]])
        before[starts] = n[-1]  # every text ends with the token that stands before the first ones
        single = (n + 1) / (total + distinct + 1)
        chance = trust * np.minimum(both, before) / np.maximum(before, 1) + (1 - trust) * single
        return pa.table({
            "id": portion["ids"].combine_chunks().flatten(), "n_tokens": sizes, "n_known": np.add.reduceat((n > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(sizes), total), "base_score": np.add.reduceat(np.log10(single), starts),
            "score": np.add.reduceat(np.log10(chance), starts)})

    kind = docs.schema[id_col].dataType.simpleString()
    scored = portions.select("portion", "ids", "texts").groupBy("portion").cogroup(
        answers.select("portion", "kind", "bucket", "found").groupBy("portion")).applyInArrow(
        score, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
