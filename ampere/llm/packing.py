"""Pack token runs of many documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampere.llm.tables import stored
from ampere.llm.token_ids import END_ID, encoder
from ampere.llm.worker_memory import release


def cut_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Token pieces of every document: (id, piece, start, length, ids).

    ``ids`` holds little-endian unsigned 32-bit token ids; every document ends with id 0, so null and
    empty texts give one piece of length 1. Only documents above ``capacity`` are cut: the first piece
    takes the remainder, all others are full.
    """

    def pieces(batches):
        end = np.array([END_ID], "<u4").tobytes()
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part, rows = batch.slice(k, 256), []
                for doc, data in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    data += end
                    total = len(data) // 4
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    rows += [(doc, n, a, b - a, data[4 * a : 4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                kinds = [part.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pieces, f"id {kind}, piece int, start long, length long, ids binary")


def fullest(left: np.ndarray, room: int) -> dict[int, int]:
    """The combination of available lengths that fills ``room`` best: length -> copies.

    Bit t of an integer says that a total of t can be reached. Each step shifts it by some copies of one
    length; longer ones come first, so short pieces stay for later gaps.
    """
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in np.nonzero(left[: room + 1])[0][::-1].tolist():
        copies, some = min(int(left[length]), room // length), 1
        while copies:
            some = min(some, copies)
            steps.append((length, some, reach))
            reach |= reach << (length * some) & full
            copies, some = copies - some, some * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, some, before in reversed(steps):
        if not before >> total & 1:
            total -= length * some
            used[length] = used.get(length, 0) + some
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Minimum-bin-slack plan: (number of sequences, length -> copies in each).

    Each sequence takes the longest piece left and the fullest combination beside it. The same
    combination is used as often as the pieces last, so the plan's size depends on the number of
    different lengths, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        longest = int(np.nonzero(left)[0][-1])
        left[longest] -= 1
        used = fullest(left, capacity - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= times * n
        plan.append((times, used))
    return plan


def _places(plan, capacity: int) -> dict[int, np.ndarray]:
    """Per length, the plan's entries: first rank served, first sequence, copies per sequence, offset."""
    served, sequence, places = np.zeros(capacity + 1, np.int64), 0, {}
    for times, used in plan:
        offset = 0
        for length, n in used.items():
            places.setdefault(length, []).append((served[length], sequence, n, offset))
            served[length] += times * n
            offset += length * n
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; pieces fill a sequence without gaps from 0.

    Only the number of pieces of each length (at most ``capacity`` numbers) reaches Spark's driver. A
    piece's place follows from its rank among the pieces of its length; ranks are counted per stored
    partition and added up, so a length that most pieces share is still ranked by many tasks. Only row
    numbers and lengths are ranked; the other columns, such as token ids, are joined to the places. Lengths
    must be between 1 and ``capacity``. An empty table stays empty.
    """
    row = F.struct(F.monotonically_increasing_id().alias("row"), F.col(length_col).cast("long").alias("length"))
    whole = stored(pieces.select(row.alias("key"), F.struct(*pieces.columns).alias("piece")), "packing")
    rows = whole.select("key.row", "key.length", F.shiftright("key.row", 33).alias("part"))
    sizes = rows.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    places = _places(plan_sequences(counts, capacity), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        release()  # the tokenizer that cut the pieces is not needed here
        out = np.zeros((len(lengths), 2), np.int64)
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        for one in np.unique(length):
            at, table = np.nonzero(length == one)[0], places[int(one)]
            row = table[np.searchsorted(table[:, 0], rank[at], side="right") - 1]
            copy, nth = np.divmod(rank[at] - row[:, 0], row[:, 2])
            out[at, 0], out[at, 1] = row[:, 1] + copy, row[:, 3] + nth * one
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = rows.withColumn("nth", nth).join(before, ["length", "part"])
    placed = ranked.select("row", place("length", F.col("nth") + F.col("before")).alias("at"))
    return whole.join(placed, whole["key.row"] == placed["row"]).select(
        *[F.col(f"piece.`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")], "at.sequence_id", "at.offset")
