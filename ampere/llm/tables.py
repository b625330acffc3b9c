"""Intermediate tables in the cluster's shared folder, and connected components over stored links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampere.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation, and Python work is
    done once however often the result is used.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _progress(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum((F.xxhash64("a", "b") % 1_000_003).cast("long"))).first()
    return tuple(row)


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of the graph with the given links: one row (node, root) per linked node.

    ``root`` is the smallest node of the component. Nodes are longs. Each pass first hangs the larger
    neighbours of a node on its smallest neighbour, then the smaller ones; the number of passes grows
    with the logarithm of the longest chain. Groups are only aggregated and joined, never collected, so
    a node with very many links is spread over tasks by the skew handling of adaptive execution.
    Null ends and links of a node with itself are ignored; no links give an empty table.
    """
    edges = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a <> b").distinct().checkpoint()
    )
    seen = _progress(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (
            edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low).where("a <> b").distinct().checkpoint()
        )
        now = _progress(edges)
        if now == seen:
            break
        seen = now
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
