"""Prefix trie of conversations: which openings they share, and how much text that saves.

The trie is peeled from below. The conversations that end at a level join the nodes that are left from the level under
it. Then every node is cut back to the next place where conversations end or part, and nodes that are now alike become
one. Their sums go up with them, so each level is grouped once. Turns between two such places have the same
conversations, so they are told apart only when the nodes are written out, and a long conversation costs no more passes
than a short one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampere.llm.tables import stored
from ampere.session import run_dir

DIGEST = 32  # hexadecimal digits that name a sequence of turns
RUN_BITS = 13  # ids are first gathered in runs of 8,192, so that a very frequent conversation is no single group
LEVEL = ("node string, parent string, parent_depth int, depth int, conv_id long, n_convs long, n_children long, "
         "n_leaves long, below long, bytes array<long>")


def _openings(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    """Per conversation a digest of each opening, from none to all turns, and the bytes of the texts so far."""
    paths, sizes = [], []
    for own_roles, own_texts in zip(roles, texts):
        running, path, size = hashlib.sha256(), [""], [0]
        for role, text in zip(own_roles, own_texts):
            role, text = role.encode("utf-8", "replace"), text.encode("utf-8", "replace")
            running.update(b"%d %d:" % (len(role), len(text)) + role + text)
            path.append(running.hexdigest()[:DIGEST])
            size.append(len(text))
        paths.append(path)
        sizes.append(np.cumsum(size))
    return pd.DataFrame({"path": paths, "bytes": sizes})


def _distinct(conversations: DataFrame) -> DataFrame:
    """Distinct conversations (node, path, bytes), with the sorted ids of all that are equal to them."""
    field = lambda name: F.transform("turns", lambda t: F.coalesce(t[name], F.lit("")))
    digests = F.pandas_udf(_openings, "path array<string>, bytes array<long>")(field("role"), field("text"))
    found = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), digests.alias("found"))
    near = found.groupBy(F.element_at("found.path", -1).alias("node"), F.shiftright("conv_id", RUN_BITS).alias("run")).agg(
        F.first("found").alias("found"), F.array_sort(F.collect_list("conv_id")).alias("ids"))
    return near.groupBy("node").agg(
        F.first("found").alias("found"), F.flatten(F.sort_array(F.collect_list(F.struct("run", "ids")))["ids"]).alias("ends")
    ).select("node", "found.path", "found.bytes", "ends")


def _stops(ends: DataFrame) -> DataFrame:
    """Per distinct conversation the depths at which some conversation ends or two part, ascending, 0 included."""
    places = ends.select("node", F.posexplode("path").alias("depth", "opening"), "path").select(
        "node", "depth", "opening", F.get("path", F.col("depth") + 1).alias("next")).where("depth > 0")
    shared = places.groupBy("opening").agg(F.min("next").alias("a"), F.max("next").alias("b"), F.bool_or(F.isnull("next")).alias("end"))
    stops = places.join(shared.where("end or a <> b").select("opening"), "opening", "left_semi")
    return stops.groupBy("node").agg(F.sort_array(F.collect_list("depth")).alias("stops"))


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    Takes conversations as ``gathered`` gives them, each whole-number id once; null roles and texts count as empty, and
    rows without an id are left out. ``conv_id`` is the smallest id among a node's members (conversations that begin so),
    ``depth`` the number of turns, ``parent_conv_id`` the parent's ``conv_id``. ``n_convs`` counts members, ``n_children``
    children and ``n_leaves`` the childless nodes of the subtree, the node itself included. ``saved_tokens`` sums, over the
    subtree, the bytes of each node's last text times the members beyond the first. ``ends`` lists the ids of the
    conversations that end here, ascending. No conversations give an empty table.

    There is one pass for each place where a conversation ends or parts from others, counted along one conversation.
    """
    spark = conversations.sparkSession
    ends = stored(_distinct(conversations), "trie_ends")
    ended = ends.join(_stops(ends), "node", "left").select(
        "node", F.concat(F.array(F.lit(0)), F.coalesce("stops", F.array().cast("array<int>"))).alias("stops"), "path", "bytes",
        F.get("ends", F.lit(0)).alias("conv_id"), F.size("ends").cast("long").alias("n_convs"), _long(0).alias("n_children"),
        _long(0).alias("n_leaves"), _long(0).alias("below"))
    ended = stored(ended.withColumn("level", F.size("stops") - 1), "trie_stops")
    path, survivors = run_dir(spark, "trie_levels"), None
    for level in range(ended.agg(F.max("level")).first()[0] or 0, -1, -1):
        alive = ended.where(F.col("level") == level).drop("level")
        if survivors is not None:
            alive = alive.unionByName(survivors)
        nodes = alive.groupBy("node").agg(
            *[F.first(c).alias(c) for c in ("stops", "path", "bytes")], F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "below")])
        # get() is null beyond an array's first element: the root has no parent.
        above = F.get("stops", F.lit(level - 1))
        nodes = nodes.withColumns({"depth": F.get("stops", F.lit(level)), "parent_depth": above, "parent": F.get("path", above),
                                   "n_leaves": F.greatest("n_leaves", _long(1))})
        nodes.write.option("compression", "zstd").parquet(f"{path}/level={level}")
        nodes = spark.read.schema(nodes.schema).parquet(f"{path}/level={level}")
        rise = F.get("bytes", "depth") - F.get("bytes", "parent_depth")
        survivors = nodes.select(
            F.col("parent").alias("node"), F.slice("stops", 1, max(level, 1)).alias("stops"),
            *[F.slice(c, F.lit(1), F.coalesce("parent_depth", F.lit(0)) + 1).alias(c) for c in ("path", "bytes")], "conv_id", "n_convs",
            _long(1).alias("n_children"), "n_leaves", (F.col("below") + (F.col("n_convs") - 1) * rise).alias("below"))
    nodes = spark.read.schema(LEVEL).parquet(path)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    found = nodes.join(parents, "parent", "left").join(ends.select("node", "ends"), "node", "left")
    # All turns since the parent have the same members; only the last of them has the node's own children and ends.
    found = found.withColumn("at", F.explode(F.sequence(F.coalesce(F.col("parent_depth") + 1, F.lit(0)), "depth")))
    last, first = F.col("at") == F.col("depth"), F.col("at") == F.col("parent_depth") + 1
    since = F.get("bytes", "depth") - F.coalesce(F.get("bytes", F.col("at") - 1), _long(0))
    return found.select(
        "conv_id", F.col("at").cast("long").alias("depth"), F.when(first, F.col("above")).when(F.col("at") > 0, F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("below") + (F.col("n_convs") - 1) * since).alias("saved_tokens"),
        F.when(last & F.col("ends").isNotNull(), F.col("ends")).otherwise(F.array().cast("array<bigint>")).alias("ends"))
