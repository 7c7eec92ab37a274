"""Jobs over the text tables; each takes (spark, data_dir) and returns one row per document, piece or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import (
    chat_trees, decontaminate, language, near_dedup, packing, passage_dedup, phrases, quality, quality_model,
    suffix_dedup, token_codes, toxicity, word_runs)
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

BYTE_BPE, BYTE_BPE_END = "byte_bpe_50k.json", 2
WORD_BPE, WORD_BPE_END = "word_bpe_49k.json", 1


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read back where each starts, its length and a checksum of its ids."""
    path = fresh_dir(spark, "token-files")
    token_codes.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  _tokenizer(tokenizer_dir, BYTE_BPE), BYTE_BPE_END)
    return with_checksum(token_codes.read_documents(spark, path))


def with_checksum(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice or more."""
    left = suffix_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("other.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items; from a twentieth of its words on it is contaminated."""
    hits = decontaminate.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality.judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of each document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.grade(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; the others are ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their shingles, and which document of each stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that occur twice or more."""
    left = passage_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("other.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document, cut if longer, in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, WORD_BPE), WORD_BPE_END)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations whose ``rows`` follow each other by ``turn``, and digest what a trainer reads back.

    Each row answers the one before it; rows of one turn stand by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("bigint")
    messages = rows.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"), "role", "text",
        F.lit(0.0).alias("score"))
    read = chat_trees.read_conversations(chat_trees.format_conversations(messages))
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")


def word_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of words of each document, the one that repeats most often, and digests of all and of what is left."""
    run = word_runs.strongest("runs")
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return word_runs.collapse_runs(docs).withColumn("run", run).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "run.start", "run.length", "run.period",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most beyond chance."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, learned from four fifths of the labels; the other documents are ``held_out``."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = quality_model.score(docs, quality_model.train(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
