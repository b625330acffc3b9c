"""SimHash fingerprints and exact linking of fingerprints within a small bit distance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ampere.llm.tables import components, stored
from ampere.llm.words import words_of

GROUP_ROWS = 1_000  # aimed-at fingerprints per compared group
TILE_ROWS = 20_000  # a group above this is split into pairs of parts
STRIP = 2_048  # rows of one numpy comparison


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash: a bit is 1 if it is set in over half of the shingles' XXH64 hashes (seed 42)."""
    words = words_of(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text_col: str, shingle_words: int = 3):
    """The fingerprint column (a signed long) for ``docs[text_col]``; no words give 0."""

    @F.pandas_udf(T.LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(docs[text_col])


def spanning_links(a: np.ndarray, b: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Merge the links a-b into ``roots`` (the smallest index reached so far from each index)."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return roots
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        hung = np.arange(len(roots))
        np.minimum.at(hung, np.maximum(ra, rb), np.minimum(ra, rb))
        while (hung[hung] != hung).any():
            hung = hung[hung]
        roots = hung[roots]


def tile_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all given fingerprints within ``radius`` bits of one another, as few as possible.

    Every strip is compared with every other by exclusive-or and bit count. Strips are sorted by
    population count, and a pair of strips whose counts differ by more than ``radius`` is skipped:
    such fingerprints differ in more bits than that.
    """
    prints = np.unique(prints.astype(np.uint64, copy=False))
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(np.int64)
    roots = np.arange(len(prints))
    for i in range(0, len(prints), STRIP):
        for j in range(i, len(prints), STRIP):
            if ones[j] - ones[min(i + STRIP, len(prints)) - 1] > radius:
                break
            near = np.bitwise_count(prints[i : i + STRIP, None] ^ prints[None, j : j + STRIP]) <= radius
            a, b = np.nonzero(near)
            roots = spanning_links(a + i, b + j, roots)
    linked = roots != np.arange(len(prints))
    return prints[linked], prints[roots[linked]]


def near_links(prints: DataFrame, col: str, radius: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all pairs within ``radius`` differing bits.

    The 64 bits are cut into ``radius + 1`` blocks. Two fingerprints within the radius agree on one
    block at least, so only those that share a block's leading bits are compared; how many leading bits
    follows from the number of fingerprints, which keeps groups at about ``GROUP_ROWS``. A group above
    ``TILE_ROWS`` is split into parts and every pair of parts becomes a tile of its own.
    """
    total = prints.count()
    blocks = radius + 1
    width = 64 // blocks
    bits = min(width, max(0, math.ceil(math.log2(max(total, 1) / GROUP_ROWS)))) if total > GROUP_ROWS else 0
    mask = (1 << bits) - 1
    keyed = prints.select(
        F.col(col).alias("print"),
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("block"),
                     F.shiftrightunsigned(F.col(col), k * width + width - bits).bitwiseAND(F.lit(mask)).alias("key"))
            for k in range(blocks if bits else 1)])).alias("at"),
    ).select("print", "at.block", "at.key")
    large = (keyed.groupBy("block", "key").count().where(F.col("count") > TILE_ROWS)
             .select("block", "key", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts")))
    tiles = (
        keyed.join(large, ["block", "key"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("print", "block", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = tile_links(group["print"].to_numpy().view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tiles.groupBy("block", "key", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: id, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is the
    smallest id that can be reached over links, the document's own included. Copies share a fingerprint
    and are never compared with one another. Null and empty texts have fingerprint 0 and are linked like
    any other. Repeated rows stay repeated; a null id gets the component of its fingerprint.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprints(docs, text_col, shingle_words).alias("print")),
                    "simhash")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("low")), "simhash_distinct")
    roots = components(near_links(distinct, "print", radius), "a", "b")
    classes = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
    classes = classes.withColumn("root", F.coalesce("root", "print")).select("print", "low", "root")
    lowest = classes.groupBy("root").agg(F.min("low").alias("component_id"))
    classes = classes.join(lowest, "root").select("print", "component_id")
    return prints.join(classes, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"),
                                                "component_id")
