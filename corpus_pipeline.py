"""Turns a raw table of documents into packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept. ``run`` writes every
result as Parquet below the shared work folder and reads it again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, near_dedup, packing, quality, suffix_dedup
from tessera.llm.queries import WORD_BPE, WORD_BPE_END
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

#: Documents that share this much of their shingles are near copies.
NEAR_COPY_PERCENT = 80


def _with_text(judged: DataFrame, row: str, text: str, names: list[str]) -> DataFrame:
    """Columns ``names`` of the struct ``row`` with a new text, and its length where documents carry ``n_chars``."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return judged.select(*[new[name].alias(name) if name in new else F.col(f"{row}.{name}") for name in names])


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failed lines, and documents that fail the quality rules."""
    return _with_text(quality.judge_documents(docs).where("kept"), "doc", "cleaned", docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one of rows that were delivered twice."""
    copies = near_dedup.near_duplicates(docs, NEAR_COPY_PERCENT).where("not kept")
    row = F.xxhash64("doc_id", "text")
    again = docs.groupBy(row.alias("row")).count().where("count > 1").select("row")
    kept = docs.join(copies.select("doc_id"), "doc_id", "left_anti").withColumn("row", row)
    # only rows that repeat are dealt anew to be told apart
    once = kept.join(again, "row", "left_anti").unionByName(kept.join(again, "row", "left_semi").dropDuplicates(["row"]))
    return once.select(*docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove strings of 200 bytes that occur twice or more, from every document that has them."""
    return _with_text(suffix_dedup.remove_repeated_bytes(docs), "other", "kept", docs.columns)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which a twentieth or more repeats benchmark items."""
    hits = decontaminate.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(hits.where(decontaminate.contaminated()).select("doc_id"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE), WORD_BPE_END)


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated text removal", remove_repeats),
    ("benchmark decontamination", remove_benchmark_copies),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, root = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{root}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
