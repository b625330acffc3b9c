"""Exact grouped percentiles (linear interpolation) that never gather a large group in one task.

``percentile`` buffers every value of a group, which is fine for an hourly
series (bounded by its time span) but not for raw readings, where one area
may hold a third of all rows. ``grouped_percentiles`` ranks small groups
directly (one sort per group, all requested percentiles at once). Large
groups are first narrowed to a thin band of candidate values around each
requested percentile with ``percentile_approx``; inside a band, rows are
first counted per distinct value (a partial aggregation), and the distinct
values are ranked by their cumulative counts, offset by the count of values
below the band. A value repeated across a third of all rows is then one row
of the band, not a third of the table in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _interpolate(picked: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Rows hold value ``_x`` at ranks ``_r`` to ``_r_end`` (0-based); pick the two ranks around each percentile."""
    def covers(pos):
        return (F.col("_r") <= F.col(pos)) & (F.col("_r_end") >= F.col(pos))

    per_p = picked.groupBy(*keys, "_i").agg(
        F.max(F.when(covers("_lo_pos"), F.col("_x"))).alias("_a"),
        F.max(F.when(covers("_hi_pos"), F.col("_x"))).alias("_b"),
        F.first("_frac").alias("_frac"),
    )
    per_p = per_p.withColumn("_v", F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_frac"))
    return per_p.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_v"))).alias(name) for i, name in enumerate(names)]
    )


def _positions(probs: list[float]) -> F.Column:
    return F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(p).alias("_p")) for i, p in enumerate(probs)])


def grouped_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    accuracy: int = 10000,
    small_group: int = 200000,
) -> DataFrame:
    """One row per group with one column per name in ``probs``: the exact percentile of ``value``.

    Nulls are ignored; a group without values is absent.
    """
    names = list(probs)
    plist = [probs[n] for n in names]
    eps = 2.0 / accuracy
    base = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    joined = base.join(counts, keys)

    def pos_cols(frame):
        pos = F.col("_p") * (F.col("_n") - 1)
        return frame.withColumns({"_lo_pos": F.floor(pos), "_hi_pos": F.ceil(pos), "_frac": pos - F.floor(pos)})

    # Small groups: rank every value once.
    small = joined.where(F.col("_n") < small_group)
    ranked = small.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy("_x")) - 1)
    ranked = pos_cols(ranked.withColumn("_r_end", F.col("_r")).withColumn("_q", F.explode(_positions(plist)))
                      .select("*", "_q.*"))
    small_out = _interpolate(
        ranked.where((F.col("_r") == F.col("_lo_pos")) | (F.col("_r") == F.col("_hi_pos"))), keys, names)

    # Large groups: exact ranks inside thin bands around one sketch per group.
    large = joined.where(F.col("_n") >= small_group)
    edges = [x for p in plist for x in (max(0.0, p - eps), min(1.0, p + eps))]
    sketch = large.groupBy(*keys).agg(F.percentile_approx("_x", edges, accuracy).alias("_edges"))
    bands = F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(p).alias("_p"), F.col("_edges")[2 * i].alias("_blo"),
                 F.col("_edges")[2 * i + 1].alias("_bhi"))
        for i, p in enumerate(plist)
    ])
    banded = large.join(sketch, keys).withColumn("_b", F.explode(bands)).select(*keys, "_x", "_n", "_b.*")
    in_band = (F.col("_x") >= F.col("_blo")) & (F.col("_x") <= F.col("_bhi"))
    # Per band: rows below it and in it, and the nearest values just outside it, which the
    # interpolation may need when ties or a small group make the band as narrow as one value.
    edge = banded.groupBy(*keys, "_i").agg(
        F.first("_n").alias("_n"), F.first("_p").alias("_p"),
        F.count_if(F.col("_x") < F.col("_blo")).alias("_below"), F.count_if(in_band).alias("_inband"),
        F.max(F.when(F.col("_x") < F.col("_blo"), F.col("_x"))).alias("_under"),
        F.min(F.when(F.col("_x") > F.col("_bhi"), F.col("_x"))).alias("_over"),
    )
    counted = banded.where(in_band).groupBy(*keys, "_i", "_x").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys, "_i").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = counted.withColumn("_cum", F.sum("_c").over(w)).join(edge, [*keys, "_i"])
    cols = [*keys, "_i", "_x", "_n", "_p", "_r", "_r_end"]
    inside = counted.withColumns({
        "_r": F.col("_below") + F.col("_cum") - F.col("_c"),
        "_r_end": F.col("_below") + F.col("_cum") - 1,
    }).select(*cols)
    under = edge.where(F.col("_under").isNotNull()).withColumns(
        {"_x": F.col("_under"), "_r": F.col("_below") - 1, "_r_end": F.col("_below") - 1}).select(*cols)
    over = edge.where(F.col("_over").isNotNull()).withColumns(
        {"_x": F.col("_over"), "_r": F.col("_below") + F.col("_inband"),
         "_r_end": F.col("_below") + F.col("_inband")}).select(*cols)
    cand = pos_cols(inside.unionByName(under).unionByName(over))
    covers_lo = (F.col("_r") <= F.col("_lo_pos")) & (F.col("_r_end") >= F.col("_lo_pos"))
    covers_hi = (F.col("_r") <= F.col("_hi_pos")) & (F.col("_r_end") >= F.col("_hi_pos"))
    large_out = _interpolate(cand.where(covers_lo | covers_hi), keys, names)
    return small_out.unionByName(large_out)


CHUNK_ROWS = 20_000  # rows of a group that are sorted at once
POINTS = 1_000  # values kept of each sorted column


def group_matrices(frames, keys: list[str], cols: list[str], fill: dict | None = None):
    """Rows of each group as float matrices of bounded height: (key, matrix). Gaps take the group's ``fill`` value of the column."""
    waiting: dict[tuple, list] = {}

    def whole(key):
        x = np.concatenate(waiting.pop(key))
        return key, x if fill is None else np.where(np.isnan(x), fill[key], x)

    for frame in frames:
        for key, part in frame.groupby(keys, sort=False):
            waiting.setdefault(key, []).append(part[cols].to_numpy("float64", na_value=np.nan))
            if sum(map(len, waiting[key])) >= CHUNK_ROWS:
                yield whole(key)
    for key in list(waiting):
        yield whole(key)


def column_percentiles(df: DataFrame, keys: list[str], cols: list[str], probs: list[float], fill: dict | None = None) -> dict[tuple, np.ndarray]:
    """Exact percentiles (linear interpolation) of many columns per group: key -> array (columns, probs), NaN for columns without values.

    The columns must be doubles and the keys strings. Two passes, for a wide table that would be too long as one row per value: the
    first keeps evenly spaced values of sorted chunks, which bound each percentile to a narrow band; the second counts the
    values below the band and gathers those inside it. No step holds a whole group.
    """
    def narrowed(frames):
        for key, x in group_matrices(frames, keys, cols, fill):
            x, sizes = np.sort(x, axis=0), (~np.isnan(x)).sum(axis=0)
            yield pd.DataFrame([(*key, c, n, x[np.linspace(0, n - 1, min(n, POINTS)).astype(int), c].tobytes())
                                for c, n in enumerate(sizes.tolist()) if n], columns=[*keys, "c", "n", "points"])

    def bands(group: pa.Table) -> pa.Table:
        points, sizes = [np.frombuffer(p) for p in group["points"].to_pylist()], group["n"].to_pylist()
        values, weights = np.concatenate(points), np.concatenate([np.full(len(p), n / len(p)) for p, n in zip(points, sizes)])
        order = np.argsort(values)
        values, below, n = values[order], np.cumsum(weights[order]), sum(sizes)
        off = 2 * sum(n / len(p) + 1 for p, n in zip(points, sizes))  # more than the ranks can be wrong by
        at = np.array(probs) * (n - 1)
        low = np.searchsorted(below, at - off, side="right") - 1
        high = np.searchsorted(below, at + off + 1)
        return group.select([*keys, "c"]).slice(0, 1).append_column("n", pa.array([n])).append_column(
            "low", [[np.where(low < 0, -np.inf, values[np.maximum(low, 0)]).tolist()]]).append_column(
            "high", [[np.where(high < len(values), values[np.minimum(high, len(values) - 1)], np.inf).tolist()]])

    named = ", ".join(f"`{k}` string" for k in keys)
    rows = df.select(*keys, *cols)
    found = rows.mapInPandas(narrowed, f"{named}, c int, n long, points binary").groupBy(*keys, "c").applyInArrow(
        bands, f"{named}, c int, n long, low array<double>, high array<double>").collect()
    wanted: dict[tuple, dict] = {}
    for *key, c, n, low, high in found:
        wanted.setdefault(tuple(key), {})[c] = (n, low, high)

    def inside(frames):
        for key, x in group_matrices(frames, keys, cols, fill):
            out = []
            for c, (_, low, high) in wanted.get(key, {}).items():
                values, counts = np.unique(x[~np.isnan(x[:, c]), c], return_counts=True)
                before = np.append(0, np.cumsum(counts))
                for i, (a, b) in enumerate(zip(np.searchsorted(values, low), np.searchsorted(values, high, side="right"))):
                    out.append((*key, c, i, before[a], values[a:b].tobytes(), counts[a:b].tobytes()))
            yield pd.DataFrame(out, columns=[*keys, "c", "i", "below", "vals", "counts"])

    def ranked(group: pa.Table) -> pa.Table:
        key, c = tuple(group[k][0].as_py() for k in keys), group["c"][0].as_py()
        rows, out = list(zip(*(group[x].to_pylist() for x in ("i", "below", "vals", "counts")))), []
        for i, p in enumerate(probs):
            mine = [r for r in rows if r[0] == i]
            values, counts = np.frombuffer(b"".join([r[2] for r in mine])), np.frombuffer(b"".join([r[3] for r in mine]), np.int64)
            order = np.argsort(values)
            ends, at = sum(r[1] for r in mine) + np.cumsum(counts[order]), p * (wanted[key][c][0] - 1)
            a, b = (values[order[np.searchsorted(ends, rank, side="right")]] for rank in (math.floor(at), math.ceil(at)))
            out.append(float(a if a == b else a + (b - a) * (at - math.floor(at))))
        return group.select([*keys, "c"]).slice(0, 1).append_column("found", [[out]])

    exact = rows.mapInPandas(inside, f"{named}, c int, i int, below long, vals binary, counts binary").groupBy(*keys, "c").applyInArrow(
        ranked, f"{named}, c int, found array<double>").collect()
    out = {key: np.full((len(cols), len(probs)), np.nan) for key in wanted}
    for *key, c, values in exact:
        out[tuple(key)][c] = values
    return out
