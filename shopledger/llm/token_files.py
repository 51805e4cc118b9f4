"""Token ids in Parquet files made for selective reading.

Each document is a row with its ids as a list column. Rows lie in the order of doc_id, in row groups of a set size
and small pages. Ids are dictionary-encoded, positions and counts delta-encoded where that is shorter; page indexes
let a reader fetch a range of documents, or only the counts, without the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.byte_bpe import STEP, PieceCache, packed_lists
from shopledger.llm.texts import ship_library


class LibraryTokenizer:
    """A byte-level tokenizer of the ``tokenizers`` library, asked once for each piece of text."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the threads
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.pieces = PieceCache(self._encode)
        vocabulary = self.tokenizer.get_vocab()
        self.length = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.length[i] = len(token)  # each character of a token stands for one byte

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Pieces that begin with white space are encoded joined, then told apart by the length of their tokens."""
        spaced = [p for p in pieces if p[0].isspace() and not p[-1].isspace()]
        joined = ["".join(spaced[i:i + 200]) for i in range(0, len(spaced), 200)]
        ids = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        found: dict[str, bytes] = {}
        if ids:
            all_ids = np.concatenate(ids)
            reached = np.cumsum(self.length[all_ids])
            sizes = np.fromiter(map(len, map(str.encode, spaced)), np.int64, len(spaced))
            ends = (4 * (np.searchsorted(reached, np.cumsum(sizes)) + 1)).tolist()
            packed = all_ids.tobytes()
            found = dict(zip(spaced, [packed[a:b] for a, b in zip([0, *ends], ends)]))
        rest = [p for p in pieces if p not in found]
        for piece, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            found[piece] = np.array(e.ids, "<u4").tobytes()
        return list(map(found.__getitem__, pieces))


@cache
def _tokenizer(definition: str) -> LibraryTokenizer:
    return LibraryTokenizer(definition)


def write_tokens(docs: DataFrame, tokenizer_file: str | os.PathLike, path: str, end_id: int = 2,
                 row_group_bytes: int = 32 << 20, page_rows: int = 1000) -> None:
    """Write doc_id, n_tokens and ids of every document to new Parquet files under ``path``, by ascending doc_id.

    Each document ends with ``end_id``; a null text has only that. Rows that repeat an id stay next to each other.
    ``part`` numbers the parts, each a range of ids written by one task, and ``part_start`` counts the ids before a
    document in its part. An empty table gives files without rows.
    """
    ship_library()
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(sent.value)
        written = 0
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                part = batch.slice(start, STEP)
                packed = [p + end for p in tokenizer.pieces.ids(part.column(1))]
                sizes = np.array([len(p) // 4 for p in packed], np.int64)
                ends = written + np.cumsum(sizes)
                written = int(ends[-1])
                yield pa.record_batch([part.column(0), pa.array(ends - sizes), pa.array(sizes), packed_lists(packed)],
                                      ["doc_id", "part_start", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        tokens, f"doc_id {kind}, part_start long, n_tokens long, ids array<int>").select(
        F.spark_partition_id().alias("part"), "*").write.option("parquet.writer.version", "v2").option("parquet.block.size", row_group_bytes).option(
        "parquet.page.row.count.limit", page_rows).option("parquet.enable.dictionary#part_start", "false").option(
        "compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of the written documents; ``start`` counts the ids of all documents before.

    What the parts before hold is summed from the counts alone, without reading ids.
    """
    rows = spark.read.parquet(path)
    before = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    # One row for each writing task: small enough to send, however many documents there are.
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")
