"""Documents drawn at random so that their words come to resemble those of a target collection.

Runs of words are counted in hashed buckets, over all documents and over the target. A bucket's gain is the logarithm of
how much commoner it is in the target; a document weighs the sum of its gains. Random noise added to the weight turns
the highest scores into a sample, without replacement, in proportion to the importance.

Scores are ranked by a distributed radix sort, least significant digits first. Each pass numbers the rows of a digit in
the order of the pass before: by their count within a task, and by what other tasks and smaller digits have.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.texts import as_bytes, free_name, map_rows, ship_library, stored

#: Words are runs of digits, letters and all characters beyond ASCII; A-Z become lower case.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: A sorting pass orders by so many bits at most.
DIGIT_BITS = 12


def _buckets(text: bytes, buckets: int, run: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of 1 to ``run`` words."""
    words = text.translate(_WORDS).split()
    features = list(words)
    for n in range(2, run + 1):
        features += map(b" ".join, zip(*(words[k:] for k in range(n))))
    return len(words), np.fromiter(map(zlib.crc32, features), np.int64, len(features)) % buckets


def count_buckets(texts: DataFrame, buckets: int = 10_000, run: int = 1) -> list[int]:
    """How many runs of words of all texts fall into each bucket. One number a bucket reaches the driver."""
    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        found = np.zeros(buckets, np.int64)
        for text, in rows:
            found += np.bincount(_buckets(text or b"", buckets, run)[1], minlength=buckets)
        yield from ((int(b), int(found[b])) for b in np.flatnonzero(found))

    counts = dict(map_rows(texts, ["text"], "bucket int, n long", count).groupBy("bucket").agg(F.sum("n")).collect())
    return [counts.get(b, 0) for b in range(buckets)]


def bucket_gains(target: list[int], corpus: list[int]) -> list[int]:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus, one added to each."""
    n, of_target, of_corpus = len(target), sum(target), sum(corpus)
    return [math.floor(1000 * math.log((t + 1) * (of_corpus + n) / ((s + 1) * (of_target + n))))
            for t, s in zip(target, corpus)]


def weigh(docs: DataFrame, gains: list[int], run: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document: the sum of gains over its runs of words."""
    ship_library()
    table = np.array(gains, np.int64)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in as_bytes(batch.column(1)):
                n_words, found = _buckets(text, len(table), run)
                rows.append((n_words, len(found), int(table[found].sum())))
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*rows))] if rows else [
                batch.column(0), *[pa.array([], pa.int64())] * 3], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(
        sums, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """A thousand times a Gumbel variate for each doc_id, always the same for the same seed."""
    u = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((u.cast("double") + 0.5) / 4294967296.0))).cast("long")


def _numbered(rows: DataFrame, bits: int) -> DataFrame:
    """``rows`` in their order, with the task (``part``) and the number among equal digits there (``within``)."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, within long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << bits, np.int64)
        for batch in batches:
            digits = batch.column("digit").to_numpy(zero_copy_only=False).astype(np.uint16)
            here = np.bincount(digits, minlength=1 << bits)
            order = np.argsort(digits, kind="stable")  # numpy counts 16-bit numbers instead of comparing them
            within = np.empty(len(digits), np.int64)
            within[order] = np.arange(len(digits)) - np.repeat(np.cumsum(here) - here, here) + np.repeat(seen, here)
            seen += here
            yield pa.record_batch([*batch.columns, pa.array(within)], [*batch.schema.names, "within"])

    return rows.mapInArrow(count, schema).withColumn("part", F.spark_partition_id())


def _places(rows: DataFrame, place: str) -> DataFrame:
    """The place of each counted row: behind all smaller digits, and behind equal ones of the tasks before."""
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("digit", "part").agg(F.count("*").alias("n"))
    # One row for each digit there is, at most 2 ** DIGIT_BITS.
    smaller = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(
        F.sum("n").over(earlier.orderBy("digit")), F.lit(0)).alias("smaller"))
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier.partitionBy("digit").orderBy("part")), F.lit(0)))
    offsets = before.join(smaller, "digit").select("digit", "part", (F.col("smaller") + F.col("before")).alias("offset"))
    return rows.join(offsets, ["digit", "part"]).withColumn(place, F.col("offset") + F.col("within") + 1)


def radix_rank(rows: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """``rows`` with their place (from 1) in the ascending order of ``keys``, columns of whole numbers.

    Nulls come last. Rows with equal keys get places next to each other; an empty table stays empty. A key's values lie
    less than 2 ** 62 apart. Columns called digit, part, within, offset or ``name`` give way.
    """
    ship_library()
    place = free_name(rows, "place")
    rows = stored(rows.drop("digit", "part", "within", "offset", name), "rank-0")
    columns = rows.columns
    ends = rows.agg(*[f(k).alias(f"{f.__name__}_{i}") for i, k in enumerate(keys) for f in (F.min, F.max)]).first()
    passes = 0
    for i, key in reversed(list(enumerate(keys))):
        low, high = ends[f"min_{i}"] or 0, ends[f"max_{i}"] or 0
        value = F.coalesce(F.col(key) - low, F.lit(high - low + 1))
        width = (high - low + 1).bit_length()
        bits = -(-width // -(-width // DIGIT_BITS))
        for shift in range(0, width, bits):
            if passes:
                rows = rows.repartitionByRange(place).sortWithinPartitions(place)
            digit = F.shiftright(value, shift).bitwiseAND((1 << bits) - 1).cast("int")
            passes += 1
            rows = stored(_numbered(rows.select(*columns, digit.alias("digit")), bits), f"rank-{passes}")
            rows = _places(rows, place)
    return rows.select(*columns, F.col(place).alias(name))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000,
                   run: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, so that they resemble the texts of ``target``.

    One row for each document: doc_id, n_features, weight, score and rank (1 for the highest score; equal scores by
    doc_id), null for what was not drawn. Null and empty texts have no words and weight 0. Repeated rows are drawn each;
    an empty table gives no rows, an empty target leaves the draw to chance and length; other columns are ignored.
    """
    gains = bucket_gains(count_buckets(target, buckets, run), count_buckets(docs, buckets, run))
    scored = stored(weigh(docs, gains, run).withColumn("score", F.col("weight") + noise(seed)), "weighed-documents")
    enough = F.col("n_words") >= min_words
    ranked = radix_rank(scored.where(enough).withColumn("falling", -F.col("score")), ["falling", "doc_id"])
    drawn = scored.where(enough).count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("falling").unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))).select(
        "doc_id", "n_features", "weight", "score", "rank")
