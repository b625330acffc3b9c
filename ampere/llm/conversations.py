"""Rows of chat turns gathered into one row per conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def said(turn: str, role: str, text: str) -> Column:
    """One turn as a struct (turn, role, text)."""
    return F.struct(F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))


def gathered(rows: DataFrame, conv_id: str, said: str) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, its structs in order, null turn numbers first.

    Turns of one number stand by role, then text. A row whose struct is null adds no turn, so a conversation can
    have none. A null id is an id like any other. A conversation is one value: Spark holds up to 2 GB in it.
    """
    return rows.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
