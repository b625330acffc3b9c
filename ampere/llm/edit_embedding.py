"""Document fingerprints whose Hamming distance follows the edit distance of the texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampere.llm.tables import components, stored

BITS = 512
SHORTEST = 512  # a shorter text is repeated up to this many characters, so that every bit has votes
BATCH_CHARS = 16_000_000


def _symbols(text: str) -> np.ndarray:
    """One symbol from 1 to 255 per code point; 0 marks the end."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.append((codes * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(255) + 1, 0).astype(np.uint8)


def embed(texts: list[str]) -> np.ndarray:
    """Fingerprints of the texts, one row of ``BITS`` / 8 bytes each; an empty text gives zeros.

    All texts take the same random walk: at step j the symbol under the reader is emitted, and a random
    function of (j, symbol) tells whether the reader moves on. After an edit, two readers fall into step
    again, so the share of steps at which they emit the same symbol follows the edit distance. Each
    emitted symbol gives a random vote, +1 or -1 by (j, symbol), to bit j modulo ``BITS``.
    """
    parts = []
    for t in texts:
        s = _symbols(t)
        parts.append(s if len(s) > SHORTEST or len(s) == 1 else np.append(np.tile(s[:-1], -(-SHORTEST // (len(s) - 1))), 0))
    flat = np.concatenate(parts).astype(np.uint8) if parts else np.zeros(1, np.uint8)
    sizes = np.array([len(p) for p in parts], np.int64)
    place, votes = np.cumsum(sizes) - sizes, np.zeros((len(texts), BITS), np.int32)
    active = np.nonzero(sizes > 1)[0]
    place, lap = place[active], 0
    while len(active):
        random = np.random.default_rng(lap).integers(0, 4, (BITS, 256), np.uint8)
        moves, signs = (random & 1).astype(np.int64), (random & 2).astype(np.int8) - 1
        moves[:, 0] = signs[:, 0] = 0
        emitted = np.empty((BITS, len(active)), np.int8)
        for j in range(BITS):
            symbol = flat[place]
            signs[j].take(symbol, out=emitted[j], mode="clip")
            place += moves[j].take(symbol)
        votes[active] += emitted.T
        going = flat[place] != 0
        active, place, lap = active[going], place[going], lap + 1
    return np.packbits(votes > 0, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of equal steps, 0 to 1, from the share of equal bits of two fingerprint arrays."""
    differ = np.bitwise_count(a ^ b).sum(axis=1) / BITS
    return np.round(np.clip(np.cos(np.pi * differ), 0, 1), 6)


def _bounds(docs: DataFrame, id_col: str, parts: int) -> list:
    """Ids that cut the table into about ``parts`` ranges; the first is the smallest id."""
    row = docs.agg(F.min(id_col), F.percentile_approx(id_col, [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()
    return sorted({row[0], *(row[1] or [])}) if row[0] is not None else []


def compare_with_edits(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Fingerprint each text and an edited copy, and compare it with the copy and the next document.

    The copy's last half (rounded down) is replaced by as many first characters of the next document by
    ascending id; after the last document comes the first. Returns id, n_chars, edited (the text),
    fingerprint, edited_fingerprint (hexadecimal), near_edited and near_next.

    The ids are cut into ranges, each range is read in order by one task, and the document that starts a
    range is also sent to the range before it. Null texts count as empty; rows with a null id come first.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _bounds(docs, id_col, parts)
    kind = docs.schema[id_col].dataType.simpleString()
    cuts = np.array(bounds[1:])

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        at = np.zeros(len(ids), np.int64)
        at[known] = np.searchsorted(cuts, ids[known].to_numpy(), side="right") if len(cuts) else 0
        starts = known & ids.isin(bounds).to_numpy()
        return pd.Series([[k, (k or len(bounds)) - 1 + len(bounds)] if s else [k] for k, s in zip(at.tolist(), starts)])

    def compare(batches):
        waiting, size = [], 0

        def flush(after):
            texts = [t for _, t in waiting]
            following = [*texts[1:], after]
            edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
            prints = embed([*texts, after, *edited])
            own, copies = prints[: len(texts)], prints[len(texts) + 1 :]
            return pd.DataFrame({
                "id": pd.array([i for i, _ in waiting]), "n_chars": [len(t) for t in texts], "edited": edited,
                "fingerprint": [p.tobytes().hex() for p in own], "edited_fingerprint": [p.tobytes().hex() for p in copies],
                "near_edited": likeness(own, copies), "near_next": likeness(own, prints[1 : len(texts) + 1])})

        part, done = None, False
        for batch in batches:
            for at, peek, doc, text in zip(batch["at"], batch["peek"], batch["id"], batch["text"]):
                text = text or ""
                if at != part:
                    part, done = at, False
                if done:
                    continue  # another row with the id that starts the next range
                if waiting and (peek or size > BATCH_CHARS):
                    yield flush(text)
                    waiting, size = [], 0
                done = peek
                if not peek:
                    waiting.append((None if pd.isna(doc) else doc, text))
                    size += len(text)
        if waiting:
            yield flush("")

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("to", F.explode(ranges("id"))).select(
        "id", "text", (F.col("to") % max(len(bounds), 1)).alias("at"), (F.col("to") >= max(len(bounds), 1)).alias("peek"))
    return rows.repartitionById(max(len(bounds), 1), "at").sortWithinPartitions("at", "peek", "id").mapInPandas(
        compare, f"id {kind}, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance; one column of the table is held as the bits of two integers."""
    if not a or not b:
        return max(len(a), len(b))
    masks: dict[str, int] = {}
    for k, c in enumerate(a):
        masks[c] = masks.get(c, 0) | 1 << k
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, score = full, 0, len(a)
    for c in b:
        same = masks.get(c, 0)
        zero = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(zero | up) & full, up & zero
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(zero | more)) & full, more & zero & full
    return score


def edited_copies(docs: DataFrame, id_col: str, text_col: str, most: float = 0.1, bands: int = 24, band_bits: int = 24) -> DataFrame:
    """Documents that are edited copies of others: (id, class_id), the class's smallest id.

    Each band is a fixed random choice of fingerprint bits. Distinct texts that agree on a band are
    candidates: each is verified against the band's first text, those that fail against the first of the
    rest, and so on until none is left. A pair is linked if its edit distance is at most ``most`` times
    the longer length. Null and empty texts and null ids have no copies; ids are longs.
    """
    picks = np.random.default_rng(7).integers(0, BITS, (bands, band_bits))

    @F.pandas_udf("array<long>")
    def keys(texts: pd.Series) -> pd.Series:
        bits = np.unpackbits(embed(list(texts)), axis=1)
        weights = 1 << np.arange(band_bits, dtype=np.int64)
        return pd.Series([row for row in ((bits[:, picks] * weights).sum(axis=2) + (np.arange(bands) << band_bits)).tolist()])

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([abs(len(x) - len(y)) <= most * max(len(x), len(y)) and
                          edit_distance(x, y) <= most * max(len(x), len(y)) for x, y in zip(a, b)], dtype=bool)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text <> ''")
    owned = stored(texts.select("id", F.sha2("text", 256).alias("sha"), "text"), "edit_texts")
    distinct = owned.groupBy("sha").agg(F.min("id").alias("id"), F.first("text").alias("text"))
    distinct = stored(distinct.withColumn("keys", keys("text")), "edit_keys")
    left = distinct.select("id", F.explode("keys").alias("key"))
    found = None
    while True:
        first = left.groupBy("key").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
        pairs = left.join(first, "key").where("id <> low")
        checked = (pairs.select("id", "low").distinct()
                   .join(distinct.select("id", "text"), "id")
                   .join(distinct.select(F.col("id").alias("low"), F.col("text").alias("other")), "low")
                   .select("id", "low", close("text", "other").alias("near")))
        checked = stored(checked, "edit_links")
        good = checked.where("near").select("id", "low")
        found = good if found is None else found.union(good)
        left = stored(pairs.join(checked.where("not near"), ["id", "low"]).select("id", "key"), "edit_left")
        if left.isEmpty():
            break
    classes = components(found, "id", "low")
    named = owned.join(distinct.select("sha", F.col("id").alias("node")), "sha").join(classes, "node", "left")
    named = named.select("id", F.coalesce("root", "node").alias("class_id"))
    return named.join(named.groupBy("class_id").count().where("count > 1").drop("count"), "class_id").select(
        F.col("id").alias(id_col), "class_id")
