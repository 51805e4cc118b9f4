"""Repeated lines removed across documents, with an index that can take documents in and out again.

The index has an exact table of references (which document holds which line) and of counts, and cuckoo filters, one
for each shard of the line keys, of the lines that many documents hold. The filters let almost all lines of a
document pass without a look at the tables; the tables decide about the rest. Cuckoo filters can forget a key, so
deleting documents restores the state from before they came.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.texts import as_bytes, free_name, map_rows, ship_library, stored

#: Filters sent to the tasks at once hold this many bytes at most; more shards go in further blocks.
BLOCK_BYTES = 64 << 20
#: Lines in one filter, about, before there are more shards.
SHARD_LINES = 500_000
_KEY = struct.Struct(">qq")


class CuckooFilter:
    """A set of 64-bit hashes in 16-bit fingerprints, four to a bucket. False hits are rare, false misses don't occur.

    When a table is full, a larger one is added behind it.
    """

    def __init__(self, tables: Iterable[bytes] = ()) -> None:
        self.tables = [array("H", t) for t in tables]

    def _places(self, table: array, key: int) -> tuple[int, int, int]:
        mask, mark = len(table) // 4 - 1, (key >> 40) % 65535 + 1
        first = key & mask
        return mark, first, (first ^ (mark * 0x5BD1)) & mask

    def add(self, key: int) -> None:
        if not self.tables or not self._put(self.tables[-1], key):
            self.tables.append(array("H", bytes(2 * len(self.tables[-1] if self.tables else bytes(512)) * 2)))
            self._put(self.tables[-1], key)

    def _put(self, table: array, key: int) -> bool:
        mark, bucket, other = self._places(table, key)
        mask, trail = len(table) // 4 - 1, []
        for turn in range(200):
            for b in (bucket, other):
                for slot in range(4 * b, 4 * b + 4):
                    if not table[slot]:
                        table[slot] = mark
                        return True
            slot = 4 * other + turn % 4
            trail.append((slot, table[slot]))
            mark, table[slot] = table[slot], mark
            bucket = other
            other = (other ^ (mark * 0x5BD1)) & mask
        for slot, old in reversed(trail):  # no room: leave the table as it was
            table[slot] = old
        return False

    def remove(self, key: int) -> None:
        for table in reversed(self.tables):
            mark, *buckets = self._places(table, key)
            for b in buckets:
                for slot in range(4 * b, 4 * b + 4):
                    if table[slot] == mark:
                        table[slot] = 0
                        return

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Which of the hashes (uint64) may be in the set."""
        found = np.zeros(len(keys), bool)
        marks = ((keys >> np.uint64(40)) % np.uint64(65535) + np.uint64(1)).astype(np.int64)
        for table in self.tables:
            buckets = np.frombuffer(table, np.uint16).reshape(-1, 4)
            first = (keys & np.uint64(len(buckets) - 1)).astype(np.int64)
            other = (first ^ (marks * 0x5BD1)) & (len(buckets) - 1)
            found |= ((buckets[first] == marks[:, None]) | (buckets[other] == marks[:, None])).any(1)
        return found


@dataclass(frozen=True)
class LineIndex:
    """``references``: k1, k2, doc_id. ``counts``: k1, k2, n_docs, last_doc. ``filters``: shard, tables."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int
    shards: int


def _line_key(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """The 128-bit hash of a line in lower case without outer white space; None if it is too short to count."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return _KEY.unpack(xxhash.xxh3_128_digest(key))


def _references(docs: DataFrame, min_chars: int) -> DataFrame:
    def lines(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            for key in {_line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}:
                yield *key, doc_id

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, ["doc_id", "text"], f"k1 long, k2 long, doc_id {kind}", lines).distinct()


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("k1", "k2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _shard(shards: int) -> Column:
    return F.pmod(F.col("k2"), F.lit(shards)).cast("int").alias("shard")


def _change_filters(filters: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """Filters after ``changes`` (k1, k2, added); each shard's changes meet its filter in one task."""
    ship_library()
    schema = "shard int, tables array<binary>"

    def change(now: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        if now.empty and keys.empty:
            return pd.DataFrame({"shard": [], "tables": []})
        cuckoo = CuckooFilter(now["tables"].iloc[0] if len(now) else ())
        for key in keys.loc[~keys["added"], "k1"]:
            cuckoo.remove(key & (2**64 - 1))
        for key in keys.loc[keys["added"], "k1"]:
            cuckoo.add(key & (2**64 - 1))
        shard = (now if len(now) else keys)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "tables": [[t.tobytes() for t in cuckoo.tables]]})

    if filters is None:
        filters = changes.sparkSession.createDataFrame([], schema)
    return filters.groupBy("shard").cogroup(changes.select("k1", "added", _shard(shards)).groupBy("shard")).applyInPandas(
        change, schema)


def index_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, shards: int | None = None) -> LineIndex:
    """The index of all lines with ``min_chars`` code points or more; filters hold those in ``min_docs`` documents.

    Each task fills the filter of one shard. There are 64 ``shards``, or more if that would give one over SHARD_LINES.
    """
    references = stored(_references(docs, min_chars), "line-references")
    counts = stored(_count(references), "line-counts")
    often = counts.where(F.col("n_docs") >= min_docs).withColumn("added", F.lit(True))
    shards = shards or max(64, often.count() // SHARD_LINES + 1)
    return LineIndex(references, counts, stored(_change_filters(None, often, shards), "line-filters"), min_docs,
                     min_chars, shards)


def _updated(index: LineIndex, references: DataFrame, touched: DataFrame, name: str) -> LineIndex:
    """The index with new references: only lines in ``touched`` are counted again, only those that pass
    ``min_docs`` up or down change in a filter."""
    key = ["k1", "k2"]
    references = stored(references, f"line-references-{name}")
    again = stored(_count(references.join(touched, key, "left_semi")), f"line-counts-{name}-new")
    counts = stored(index.counts.join(touched, key, "left_anti").unionByName(again), f"line-counts-{name}")
    often = F.coalesce("n_docs", F.lit(0)) >= index.min_docs
    changes = touched.join(index.counts.select(*key, often.alias("before")), key, "left").join(
        again.select(*key, often.alias("added")), key, "left").select(
        *key, F.coalesce("before", F.lit(False)).alias("before"), F.coalesce("added", F.lit(False)).alias("added"))
    filters = _change_filters(index.filters, changes.where("before <> added"), index.shards)
    return LineIndex(references, counts, stored(filters, f"line-filters-{name}"), index.min_docs, index.min_chars,
                     index.shards)


def insert_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with further documents; an id that it already has gains the lines of the new text."""
    new = stored(_references(docs, index.min_chars), "line-references-batch")
    return _updated(index, index.references.unionByName(new).distinct(), new.select("k1", "k2").distinct(), "insert")


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``doc_ids`` (column doc_id) had never come."""
    gone = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return _updated(index, index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti"),
                    gone.select("k1", "k2").distinct(), "delete")


def _known(sent: Broadcast) -> Callable[..., Column]:
    """A function of (k1, shard): whether the sent filters know a key."""
    @F.arrow_udf("boolean")
    def known(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        filters = {shard: CuckooFilter(tables) for shard, tables in sent.value.items()}
        for keys, shards in parts:
            keys, shards = keys.to_numpy(zero_copy_only=False).view(np.uint64), shards.to_numpy(zero_copy_only=False)
            found = np.zeros(len(keys), bool)
            for shard in np.unique(shards):
                if shard in filters:
                    here = shards == shard
                    found[here] = filters[shard].has(keys[here])
            yield pa.array(found)

    return known


def _candidates(index: LineIndex, references: DataFrame) -> Iterator[DataFrame]:
    """References to lines that the filters know, in blocks of filters small enough to send to every task."""
    sizes = index.filters.select("shard", F.aggregate("tables", F.lit(0).cast("long"), lambda n, t: n + F.length(t)).alias(
        "bytes")).orderBy("shard").collect()
    blocks: list[list[int]] = []
    room = 0
    for shard, size in sizes:
        if size > room:
            blocks.append([])
            room = BLOCK_BYTES
        blocks[-1].append(shard)
        room -= size
    for block in blocks:
        tables = {r["shard"]: [bytes(t) for t in r["tables"]]
                  for r in index.filters.where(F.col("shard").isin(block)).collect()}
        yield references.where(_known(references.sparkSession.sparkContext.broadcast(tables))(
            "k1", _shard(index.shards)))


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that ``index.min_docs`` documents or more hold, except in the largest doc_id.

    Adds n_lines (before dropping) and n_dropped; ``text`` has the other lines as they were. All other columns stay,
    but for any of these two names. A null or empty text is one empty line and stays as it is. Rows that repeat an
    id count as one document and lose the same lines. An empty table stays empty.
    """
    ship_library()
    known = None
    for part in _candidates(index, index.references):
        known = part if known is None else known.unionByName(part)
    often = index.counts.where(F.col("n_docs") >= index.min_docs)
    dropped, own = free_name(docs, "dropped_keys"), free_name(docs, "dropped_from")
    min_chars = index.min_chars

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def without(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in parts:
            rows = []
            for text, flat in zip(as_bytes(texts), keys):
                lines, gone = text.split(b"\n"), set()
                if flat.is_valid:
                    flat = flat.as_py()
                    gone = set(zip(flat[::2], flat[1::2]))
                kept = [line for line in lines if _line_key(line, min_chars) not in gone] if gone else lines
                changed = b"\n".join(kept).decode() if len(kept) < len(lines) else None
                rows.append((changed, len(lines), len(lines) - len(kept)))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
                ["text", "n_lines", "n_dropped"])

    rest = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    if known is None:
        marked = docs.select(*rest, F.lit(None).cast("array<bigint>").alias(dropped))
    else:
        lost = known.join(often, ["k1", "k2"]).where(~F.col("doc_id").eqNullSafe(F.col("last_doc"))).groupBy(
            F.col("doc_id").alias(own)).agg(F.flatten(F.collect_list(F.array("k1", "k2"))).alias(dropped))
        marked = docs.select(*rest).join(lost, docs["doc_id"].eqNullSafe(lost[own]), "left").drop(own)
    out = free_name(docs, "cleaned")
    return marked.withColumn(out, without.asNondeterministic()("text", dropped)).select(
        *[F.coalesce(F.col(out)["text"], "text").alias("text") if c == "text" else c for c in rest],
        F.col(out)["n_lines"].alias("n_lines"), F.col(out)["n_dropped"].alias("n_dropped"))
