"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampere.llm import (conversation_repair, conversation_trie, decontamination, edit_embedding, language, licences,
                        main_text, ngram_filter, packing, passages, sentence_pieces, simhash, token_files)
from ampere.llm.tables import read_documents
from ampere.llm.token_ids import tokenizer_file
from ampere.session import run_dir


def _remainder(column: str, divisor: int):
    """CRC-32 of an id's text, modulo ``divisor``: fixes which documents are held out."""
    return F.crc32(F.col(column).cast("string")) % divisor


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens: one row per piece with its place and checksum."""
    pieces = packing.cut_documents(read_documents(spark, data_dir), "doc_id", "text", tokenizer_file())
    pieces = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces)


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that stand in several documents, with the document that keeps them."""
    found = passages.repeated_passages(read_documents(spark, data_dir), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "first_word", "n_words", F.col("kept_id").alias("kept_doc_id"), "kept_word")


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices, tags and expressions in every document."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", licences.licence_columns(docs["text"]).alias("found")).select("doc_id", "found.*")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return pages.select("page_id", "url", main_text.main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also edited ones."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.benchmark_leaks(read_documents(spark, data_dir), "doc_id", "text", benchmark, "item_id", "text")
    return found.withColumnRenamed("id", "doc_id")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    found = simhash.near_duplicates(read_documents(spark, data_dir), "doc_id", "text")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, data_dir)
    model = language.learn(docs.where(_remainder("doc_id", 5) != 0), "doc_id", "text", "lang", language_vocabulary())
    return docs.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"),
                       language.predict(model, docs["text"]).alias("found")).select("doc_id", "held_out", "found.*")


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram log10 probability of every document, learned from six sevenths of them."""
    scored = ngram_filter.score_documents(read_documents(spark, data_dir), "doc_id", "text", _remainder("doc_id", 7) != 2)
    return scored.select("doc_id", (_remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read the files back and give each document's place and checksum."""
    path = run_dir(spark, "token_files")
    token_files.write_tokens(read_documents(spark, data_dir), "doc_id", "text", tokenizer_file(), path)
    found = token_files.read_tokens(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-distance fingerprint of every document and of an edited copy, and how alike they are."""
    found = edit_embedding.compare_with_edits(read_documents(spark, data_dir), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the piece vocabulary and decode them again: counts and checksums."""
    found = sentence_pieces.encoded_documents(read_documents(spark, data_dir), "doc_id", "text", language_vocabulary())
    decimals = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(decimals, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of conversations (conv_id, turns), with a checksum of the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    found = conversation_repair.repaired(conversations)
    return found.withColumn("repaired_sha256", F.sha2(F.concat_ws("\n", lines), 256)).drop("repaired")


def share_openings(conversations: DataFrame) -> DataFrame:
    """Prefix trie of conversations (conv_id, turns), with a checksum of the ids that end at each node."""
    found = conversation_trie.prefix_trie(conversations)
    return found.withColumn("ends_sha256", F.sha2(F.concat_ws(",", F.col("ends").cast("array<string>")), 256)).drop("ends")
