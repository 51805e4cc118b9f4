"""From raw documents to token ids: filter, remove repeated lines and near-duplicates, decontaminate, encode.

Each stage takes (spark, documents, folder of the tables beside them) and returns the documents it keeps, with all
their columns; the last returns their token ids. ``run`` writes each stage's result before the next begins.

A null or empty text has no words, so the first stage drops it. Every row is judged by its own text, also if it has no
doc_id or repeats one; only shared lines are counted by document. Empty tables pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from shopledger.llm.texts import free_name, stored, with_row_ids, without_rows


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject; cutoffs come from the labelled documents."""
    return quality_rules.keep_good(docs, quality_rules.learn_cutoffs(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share; ``n_chars`` follows the text. Documents left without words go."""
    own = {c: free_name(docs, f"{c}_of_documents") for c in docs.columns if c.lower() in ("n_lines", "n_dropped")}
    cleaned = line_dedup.drop_repeated_lines(docs.withColumnsRenamed(own), line_dedup.index_lines(docs))
    changed = F.col("n_dropped") > 0
    return cleaned.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    ).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id; one without an id only if none has one."""
    rows, row = with_row_ids(docs)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle=4, distance=4).select(
        F.col("doc_id").alias(row), "component_id")
    members = stored(groups.join(rows.select(row, "doc_id"), row), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first"))
    later = members.join(first.select(F.col(f"first.{row}").alias(row)).hint("merge"), row, "left_anti")
    return without_rows(rows, stored(later.select(row), "later-documents"), row).select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens and token ids of each document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return docs.select("doc_id", byte_bpe.encode("text", ranks).alias("ids")).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
