"""Find passages that repeat across documents, also inside lines, and remove all but one copy."""

from __future__ import annotations

import re
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ampere.llm.tables import components, stored
from ampere.llm.worker_memory import release
from ampere.llm.words import MIX, shingle_hashes, word_hashes, words_of

SHINGLE = 5
LENGTH = 16  # words of a paragraph
REACH = 35  # one paragraph is picked from each run of so many starts
TURN = 3  # words of the shortest repeat that lets a paragraph's shingles stand in another order
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def picked(shingles: np.ndarray) -> np.ndarray:
    """Starts of a text's paragraphs: the smallest shingle hash in each run of ``REACH`` starts.

    The choice depends only on the words of the run, so two texts that share ``LENGTH + REACH - 1`` = 50
    consecutive words share a paragraph, wherever those words stand.
    """
    keys = shingles[: max(0, len(shingles) - (LENGTH - SHINGLE))]
    if len(keys) <= REACH:
        return np.array([int(keys.argmin())]) if len(keys) else np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(keys, REACH)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All paragraphs: (key, id, start, node, runs, sketch).

    ``key`` stands for the id and the text, ``node`` is a hash of the paragraph's words, so equal
    paragraphs share it everywhere. ``runs`` has the hashes of all words but the last and of all but the
    first, ``sketch`` the twelve shingle hashes if a run of ``TURN`` words is repeated in the paragraph. Only the first of equal paragraphs in a
    batch carries these two: a passage that a third of all documents share is compared once per batch.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches):
        release()
        for batch in batches:
            at, starts, sketches, turns = [], [], [], []
            for row, text in enumerate(batch["text"]):
                words = word_hashes(words_of(text))
                shingles = shingle_hashes(words, SHINGLE)
                found = picked(shingles)
                if len(found):
                    at.append(np.full(len(found), row))
                    starts.append(found)
                    sketches.append((shingles[found[:, None] + np.arange(LENGTH - SHINGLE + 1)] >> np.uint64(32)).astype("<u4"))
                    turns.append(shingle_hashes(words, TURN)[found[:, None] + np.arange(LENGTH - TURN + 1)])
            if not at:
                continue
            at, starts, sketches, turns = map(np.concatenate, (at, starts, sketches, turns))
            nodes = shingle_hashes(sketches.astype(np.uint64).reshape(-1), sketches.shape[1])[:: sketches.shape[1]].view(np.int64)
            first, runs, data = np.unique(nodes, return_index=True)[1], np.full(len(at), None, object), np.full(len(at), None, object)
            own = sketches[first]
            ends = shingle_hashes(own.astype(np.uint64).reshape(-1), own.shape[1] - 1).view(np.int64)
            runs[first] = [*map(list, zip(ends[:: own.shape[1]].tolist(), ends[1 :: own.shape[1]].tolist()))]
            again = (np.diff(np.sort(turns[first], axis=1), axis=1) == 0).any(axis=1)
            data[first[again]] = [s.tobytes() for s in own[again]]
            yield pd.DataFrame({"key": batch["key"].to_numpy()[at], "id": batch["id"].array[at], "start": starts,
                                "node": nodes, "runs": runs, "sketch": data})

    rows = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.where("id is not null").mapInPandas(
        cut, f"key long, id {kind}, start int, node long, runs array<long>, sketch binary")


def run_links(nodes: DataFrame) -> DataFrame:
    """Links (node, low) that join all paragraphs which are equal but for a word at an end.

    Two sets of twelve different shingles are similar if eleven are common. These stand in a row, as an inner word is
    in more than one shingle, unless words repeat; ``similar_links`` has those paragraphs. So all paragraphs with the
    same run are similar, and each is linked to the first.
    """
    keyed = nodes.select("node", F.explode("runs").alias("run"))
    first = keyed.groupBy("run").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").drop("high")
    return keyed.join(first, "run").where("node > low").select("node", "low").distinct()


def common_parts(frames):
    """Every part of a paragraph's shingle set that a similar set can have in common with it: (node, part, size, extra).

    ``part`` is a hash of the set without ``extra`` of its shingles, ``size`` the number left.
    """
    for frame in frames:
        sets = np.sort(np.frombuffer(b"".join(frame["sketch"]), "<u4").reshape(len(frame), -1).astype(np.uint64), axis=1)
        mixed = (sets + np.uint64(1)) * MIX
        mixed = (mixed ^ mixed >> np.uint64(29)) * MIX
        new = np.concatenate([np.ones((len(sets), 1), bool), sets[:, 1:] != sets[:, :-1]], axis=1)
        whole, size, nodes = np.where(new, mixed, np.uint64(0)).sum(axis=1), new.sum(axis=1), frame["node"].to_numpy()
        for extra in range(3):
            for left_out in map(list, combinations(range(sets.shape[1]), extra)):
                use = new[:, left_out].all(axis=1) & (size - extra >= 4 * extra)
                part = whole[use] - mixed[use][:, left_out].sum(axis=1, dtype=np.uint64)
                yield pd.DataFrame({"node": nodes[use], "part": part.view(np.int64), "size": size[use] - extra, "extra": extra})


def similar_links(nodes: DataFrame) -> DataFrame:
    """Links (node, low) that join all paragraphs with a Jaccard similarity of 0.8 or more between their shingle sets.

    Sets that have ``size`` shingles in common, and ``a`` and ``b`` more of their own, are similar if a + b is at most
    size / 4. With twelve shingles at most, that leaves 0 + 0, 0 + 1, 1 + 1 and 0 + 2. So sets with the same part are
    similar if each has at most one more (from 8 common ones on), or if one of them is the part itself. Each is linked
    to the first such set: no similar pair is left out, and the links grow with the number of paragraphs.
    """
    parts = stored(nodes.dropDuplicates(["node"]).mapInPandas(common_parts, "node long, part long, size int, extra int"), "passage_parts")
    near = (F.col("extra") == 0) | ((F.col("extra") == 1) & (F.col("size") >= 8))
    first = parts.groupBy("part").agg(
        F.min("node").alias("least"), F.max("node").alias("most"), F.min(F.when(near, F.col("node"))).alias("near"),
        F.min(F.when(F.col("extra") == 0, F.col("node"))).alias("same")).where("least < most").drop("least", "most")
    linked = parts.join(first, "part").select("node", F.when(near, F.col("near")).otherwise(F.col("same")).alias("low"))
    return linked.where("node <> low").distinct()


def words_beyond(docs: DataFrame, id_col: str, text_col: str, ends: DataFrame) -> DataFrame:
    """Hashes of the words next to passage ends: (key, at, side, beyond).

    ``ends`` has (key, at, side): side -1 asks for the words before ``at``, nearest first, side 1 for those from
    ``at`` on. ``REACH - 1`` words are enough: a longer common stretch would hold another common paragraph.
    """
    def read(batches):
        for batch in batches:
            rows = []
            for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]):
                words = words_of(text)
                for end in wanted:
                    at, side = end["at"], end["side"]
                    near = words[at : at + REACH - 1] if side > 0 else words[max(0, at - REACH + 1) : at][::-1]
                    rows.append((key, at, side, word_hashes(near).astype("<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["key", "at", "side", "beyond"])

    wanted = ends.groupBy("key").agg(F.collect_set(F.struct("at", "side")).alias("wanted"))
    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    return texts.join(wanted, "key").mapInPandas(read, "key long, at int, side int, beyond binary")


@F.pandas_udf(T.IntegerType())
def common_words(a: pd.Series, b: pd.Series) -> pd.Series:
    """Number of leading word hashes that two rows share."""
    return pd.Series([len(commonprefix(pair)) // 4 for pair in zip(a, b)], dtype="int32")


def repeated_passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Passages that also stand in another document: (key, id, first_word, n_words, kept_id, kept_word).

    Words are runs without ASCII white space, counted from 0, compared with A-Z lower-cased. Each passage
    is a run of similar paragraphs that stand in the same order in the document ``kept_id``, the smallest
    id that holds them, and reaches as far to both sides as the words of both documents are equal. The copy
    there is listed too (``id = kept_id``), from its first to its last paragraph. Every passage of 50 or more
    words that two documents share is found, nearly every one from 16 words on that was cut in the same places.
    Texts of fewer than 16 words, null texts and rows with a null id have no passages. Repetition within
    one document, or within rows of the same id, does not count.
    """
    rows = stored(paragraphs(docs, id_col, text_col), "passages")
    links = run_links(rows).union(similar_links(rows.where("sketch is not null").select("node", "sketch")))
    classes = stored(components(links, "node", "low"), "passage_classes")
    firsts = rows.groupBy("node").agg(F.min(F.struct("id", "start", "key")).alias("kept"), F.max("id").alias("last"))
    groups = stored(classes.join(firsts, "node").groupBy("root").agg(F.min("kept").alias("kept"), F.max("last").alias("last")), "passage_groups")
    grouped = classes.join(groups, "root").select("node", "kept", "last")
    alone = firsts.join(classes, "node", "left_anti")
    shared = stored(grouped.union(alone).where("kept.id < last").select("node", "kept"), "passage_kept")
    found = rows.join(shared, "node").select(
        "key", "id", "start", F.col("kept.id").alias("kept_id"), F.col("kept.key").alias("kept_key"),
        (F.col("start") - F.col("kept.start")).alias("shift"))
    place = ["key", "id", "kept_id", "kept_key", "shift"]
    order = Window.partitionBy(place).orderBy("start")
    found = found.withColumn("gap", F.col("start") - F.lag("start").over(order) > REACH)
    found = found.withColumn("run", F.coalesce(F.sum(F.col("gap").cast("int")).over(order), F.lit(0)))
    runs = stored(found.groupBy(*place, "run").agg(F.min("start").alias("first"), (F.max("start") + LENGTH).alias("end")), "passage_runs")

    ends = runs.where("id <> kept_id").withColumn("side", F.explode(F.array(F.lit(-1), F.lit(1))))
    ends = ends.withColumn("at", F.when(F.col("side") < 0, F.col("first")).otherwise(F.col("end"))).withColumn("kept_at", F.col("at") - F.col("shift"))
    kept_ends = ends.select(F.col("kept_key").alias("key"), F.col("kept_at").alias("at"), "side")
    beyond = stored(words_beyond(docs, id_col, text_col, ends.select("key", "at", "side").union(kept_ends).distinct()), "passage_ends")
    other = beyond.select(F.col("key").alias("kept_key"), F.col("at").alias("kept_at"), "side", F.col("beyond").alias("kept_beyond"))
    more = ends.join(beyond, ["key", "at", "side"]).join(other, ["kept_key", "kept_at", "side"]).withColumn("more", common_words("beyond", "kept_beyond"))
    whole = more.groupBy(*place, "first", "end").agg(
        F.max(F.when(F.col("side") < 0, F.col("more"))).alias("before"), F.max(F.when(F.col("side") > 0, F.col("more"))).alias("after"))
    whole = whole.select(*place, (F.col("first") - F.col("before")).alias("first"), (F.col("end") + F.col("after")).alias("end"))
    return whole.union(runs.where("id = kept_id").select(*place, "first", "end")).select(
        "key", "id", F.col("first").alias("first_word"), (F.col("end") - F.col("first")).alias("n_words"), "kept_id",
        (F.col("first") - F.col("shift")).alias("kept_word"))


def without_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with every repeated passage cut out of all documents but the one that keeps it.

    The columns stay as they are. Documents of which nothing is left are dropped; those that were empty or
    null before stay.
    """
    cuts = (repeated_passages(docs, id_col, text_col).where("id <> kept_id")
            .groupBy("key").agg(F.collect_set(F.struct("first_word", "n_words")).alias("_cuts")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, cuts):
            if spans is not None and len(spans):
                words, kept, at = [m.span() for m in _WORD.finditer(text)], [], 0
                for first, n in sorted((s["first_word"], s["n_words"]) for s in spans):
                    if (begin := words[first][0]) > at:
                        kept.append(text[at:begin])
                    at = max(at, words[first + n - 1][1])
                text = "".join([*kept, text[at:]]).strip()
            out.append(text)
        return pd.Series(out, dtype=object)

    keyed = docs.withColumn("_key", F.xxhash64(id_col, text_col)).join(cuts.withColumnRenamed("key", "_key"), "_key", "left")
    cleaned = keyed.withColumn(text_col, F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(cut(text_col, "_cuts")))
    return cleaned.where(F.col("_cuts").isNull() | (F.col(text_col) != "")).select(docs.columns)
