"""Ready-to-run jobs over a folder of corpus tables; each takes (spark, folder) and returns one table."""

from __future__ import annotations

import os
import uuid
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import (
    byte_bpe, decontamination, importance, line_dedup, manifest, packing, ppm, quality_model, quality_rules, sharding,
    simhash, token_files, url_rules,
)
from shopledger.session import output_dir

#: Hand rules for URLs: host and path, and what they say.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold by the checksum of its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by a model that learns from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = quality_model.train(docs, _table(spark, folder, "labels").where(_fold(3) != 1))
    return quality_model.score_quality(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, and where."""
    return decontamination.find_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge_quality(docs, quality_rules.learn_cutoffs(docs, _table(spark, folder, "labels")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, judged by its URL."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A checksum of each document without the lines that five documents or more share."""
    docs = _table(spark, folder, "documents")
    return line_dedup.drop_repeated_lines(docs.select("doc_id", "text"), line_dedup.index_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's token ids and of the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trips(_table(spark, folder, "documents"), ranks)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is, by a model that learns from nine tenths of the documents."""
    docs = _table(spark, folder, "documents")
    scored = ppm.score_texts(docs, _fold(10) != 0)
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each document lies."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = output_dir(spark, "token-files", uuid.uuid4().hex)
    token_files.write_tokens(_table(spark, folder, "documents"), tokenizer, path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", byte_bpe.digest_ids("ids", zlib.crc32, "long").alias("ids_crc32"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of each document."""
    return sharding.assign_shards(_table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, by chance but so that their words resemble the benchmark's."""
    return importance.draw_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest, a fifth of them with upper-case letters of their text changed.

    A changed document must not lead to the root, unless its text had no such letters.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = ("doc_id", "source", "lang", "n_chars")
    chosen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _table(spark, folder, "documents").withColumn("changed", F.when(chosen, F.translate("text", upper, upper.lower())))
    rows = docs.select("doc_id", "source", manifest.row_hash(*rest, "text").alias("leaf"),
                       F.when(chosen, manifest.row_hash(*rest, "changed")).alias("claimed"))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    return manifest.prove_rows(manifest.build_manifest(rows)).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        manifest.fold_proof(F.coalesce("claimed", "leaf"), "proof").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer, with_ids=False)
    return packing.pack_pieces(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
