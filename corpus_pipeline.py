"""Turn the documents table into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes it as Parquet to the
shared checkpoint folder and hands the stored table to the next one. All stages but the last return the
columns of documents. Tables may be empty, and texts null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampere.llm import decontamination, language, packing, passages, simhash
from ampere.llm.queries import language_vocabulary
from ampere.llm.tables import read_documents, stored
from ampere.llm.token_ids import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter."""
    model = language.learn(docs, "doc_id", "text", "lang", language_vocabulary())
    if not model["languages"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.predict(model, docs["text"]))
    return found.where(F.col("_found.lang_pred") != language.UNKNOWN).select(docs.columns)


def with_row_keys(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a key of its own for each row (``_row``), stored so that the keys hold: ids may be null or repeat."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-copy group: the one with the smallest id; null ids come last."""
    keyed = with_row_keys(docs, "near_duplicate_rows")
    ranked = keyed.select(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row").alias("_rank"), "text")
    kept = simhash.near_duplicates(ranked, "_rank", "text").select("component_id._row").distinct()
    return keyed.join(kept, "_row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already; drop documents of which nothing is left."""
    return passages.without_repeats(docs, "doc_id", "text").withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    keyed = with_row_keys(docs, "benchmark_leak_rows")
    found = decontamination.benchmark_leaks(keyed, "_row", "text", benchmark, "item_id", "text")
    return keyed.join(found.select(F.col("id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the remaining documents, each with its place in a sequence of 2,048 tokens."""
    pieces = packing.cut_documents(docs, "doc_id", "text", tokenizer_file())
    return packing.pack(pieces.withColumnRenamed("id", "doc_id"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's table."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
