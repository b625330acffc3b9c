"""Token ids of a corpus as compact binary shards: 64-bit words that each pack a varying number of ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ampere.llm.token_ids import END_ID, encoder

SHARD_IDS = 1 << 20  # a shard is closed at the first document end from here on
BLOCK = 4096  # ids per block; every block can be decoded by itself
ESCAPE = (1 << 20) - 1  # stands for an id that is too large; the id itself follows in the escape list
MAGIC = 0x53384231
# Selector k (from 0): so many ids of so many bits in the lower 60 bits of a word.
PACKS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20)]


def pack_ids(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids.

    Layout, little-endian: five 32-bit numbers (magic, ids, blocks, words, escapes), the first word and the
    first escape of each block (32 bits each), the words (64 bits: selector in the upper 4 bits, the first
    id lowest), the escaped ids (32 bits each).
    """
    ids = np.asarray(ids, dtype=np.uint32)
    blocks = -(-len(ids) // BLOCK)
    grid = np.zeros((blocks, BLOCK + PACKS[0][0]), np.uint64)  # zeros after each block fill its last word
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[: len(ids)] = ids
    padded = padded.reshape(blocks, BLOCK)
    large = padded >= ESCAPE
    grid[:, :BLOCK] = np.where(large, ESCAPE, padded)
    flat = grid.reshape(-1)
    width = (np.maximum(flat.astype(np.float32).view(np.uint32) >> 23, 126) - 126).astype(np.uint8)  # bits of each id, from its exponent
    widest, size = {1: width}, 1  # most bits among so many ids from each place on
    while 2 * size <= min(PACKS[0][0], len(flat)):
        widest[2 * size] = np.maximum(widest[size][:-size], widest[size][size:])
        size *= 2
    best = np.full(len(flat), len(PACKS) - 1, np.int8)
    for k in range(len(PACKS) - 2, -1, -1):  # fewer, wider ids first; a denser pack replaces them where it fits
        n, bits = PACKS[k]
        if len(flat):
            half = widest[1 << (n.bit_length() - 1)]
            over = n - (1 << (n.bit_length() - 1))
            best[: len(flat) - n + 1][np.maximum(half[: len(half) - over], half[over:]) <= bits] = k
    counts = [n for n, _ in PACKS]
    steps = np.array(counts)[best]
    heads = np.arange(blocks) * grid.shape[1]
    at, ends, starts = heads, heads + BLOCK, [np.empty(0, np.int64)]
    ends[-1:] += len(ids) - blocks * BLOCK
    while len(at):  # one word of every unfinished block at a time
        starts.append(at)
        at = at + steps[at]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.sort(np.concatenate(starts))
    first, chosen = np.searchsorted(starts, heads), best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k, (n, bits) in enumerate(PACKS):
        rows = np.nonzero(chosen == k)[0]
        at, packed = starts[rows], words[rows]
        for j in range(n if len(rows) else 0):
            packed |= flat[at + j] << np.uint64(j * bits)
        words[rows] = packed
    escapes = np.concatenate([[0], np.cumsum(large.sum(axis=1))])
    head = np.array([MAGIC, len(ids), blocks, len(words), escapes[-1], *first, *escapes[:-1]], "<u4")
    return head.tobytes() + words.astype("<u8").tobytes() + padded[large].astype("<u4").tobytes()


def unpack_ids(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Decode a shard, or only its blocks from ``first_block`` up to and without ``last_block``."""
    magic, total, blocks, n_words, n_escapes = np.frombuffer(data, "<u4", 5).tolist()
    if magic != MAGIC:
        raise ValueError("not a token shard")
    first_block, last = min(first_block, blocks), blocks if last_block is None else min(last_block, blocks)
    offsets = np.frombuffer(data, "<u4", 2 * blocks, 20).astype(np.int64)
    word_at, escape_at = np.append(offsets[:blocks], n_words), np.append(offsets[blocks:], n_escapes)
    base = 20 + 8 * blocks
    words = np.frombuffer(data, "<u8", n_words, base)[word_at[first_block] : word_at[last]]
    escapes = np.frombuffer(data, "<u4", n_escapes, base + 8 * n_words)[escape_at[first_block] : escape_at[last]]
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([n for n, _ in PACKS])[chosen]
    row = np.repeat(np.arange(last - first_block), np.diff(word_at[first_block : last + 1]))
    ends = np.cumsum(counts) - counts
    heads = word_at[first_block:last] - word_at[first_block]
    starts = ends - (ends[heads][row] if len(row) else 0) + row * (BLOCK + PACKS[0][0])
    grid = np.zeros((last - first_block) * (BLOCK + PACKS[0][0]), np.uint32)
    for k, (n, bits) in enumerate(PACKS):
        rows = np.nonzero(chosen == k)[0]
        at, packed = starts[rows], words[rows]
        for j in range(n if len(rows) else 0):
            grid[at + j] = packed >> np.uint64(j * bits) & np.uint64((1 << bits) - 1)
    ids = grid.reshape(-1, BLOCK + PACKS[0][0])[:, :BLOCK].reshape(-1)[: total - first_block * BLOCK]
    ids[ids == ESCAPE] = escapes
    return ids


def write_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, path: str) -> None:
    """Write the token ids of all documents to ``path``, in ascending id order.

    Spark range-partitions the documents by id, and each task writes its shards as rows of a Parquet
    table: (part, shard, first id's place in the part, document ids, their lengths, payload). Each
    document ends with id 0; null and empty texts hold only that. Null ids come first; documents with
    equal ids stand side by side. A document never spans two shards.
    """
    kind, kind_of_id = docs.schema[id_col].dataType.simpleString(), to_arrow_type(docs.schema[id_col].dataType)

    def shards(batches):
        end = np.array([END_ID], "<u4").tobytes()
        encode = encoder(tokenizer_path).encode
        part, shard, place, names, data, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def close():
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "place": pa.array([place], pa.int64()),
                "docs": pa.array([names], pa.list_(kind_of_id)), "lengths": pa.array([[len(d) // 4 for d in data]], pa.list_(pa.int64())),
                "payload": pa.array([pack_ids(np.frombuffer(b"".join(data), "<u4"))], pa.binary())})

        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                rows = batch.slice(k, 256)
                for doc, one in zip(rows.column(0).to_pylist(), encode(rows.column(1).to_pylist())):
                    names.append(doc)
                    data.append(one + end)
                    size += len(data[-1]) // 4
                    if size >= SHARD_IDS:
                        yield close()
                        shard, place, names, data, size = shard + 1, place + size, [], [], 0
        if names:
            yield close()

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id")
    ordered.sortWithinPartitions("id").mapInArrow(
        shards, f"part int, shard int, place long, docs array<{kind}>, lengths array<long>, payload binary",
    ).write.option("compression", "zstd").parquet(path)


def read_tokens(spark, path: str) -> DataFrame:
    """Documents of a token folder: (id, start, n_tokens, ids), ids as little-endian 32-bit numbers.

    ``start`` is the number of ids of all documents before this one.
    """
    files = spark.read.parquet(path)
    kind = files.schema["docs"].dataType.elementType.simpleString()
    parts = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = parts.select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def documents(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                part, place, names, lengths, payload = (column[k] for column in batch.columns)
                ids, lengths = unpack_ids(payload.as_py()).astype("<u4").tobytes(), np.array(lengths.as_py())
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.record_batch({
                    "part": pa.array([part.as_py()] * len(ends), pa.int32()), "id": names.values, "start": starts + place.as_py(),
                    "n_tokens": lengths, "ids": [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]})

    decoded = files.select("part", "place", "docs", "lengths", "payload").mapInArrow(
        documents, f"part int, id {kind}, start long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(before), "part").select(
        "id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
