"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other, joined through a binary trie.

Two fingerprints that differ in at most four bits agree wholly in two of six blocks of bits. For each choice of two
blocks, fingerprints that share them meet in one group. There a binary trie of the group is joined with itself: pairs
of nodes go down together, differing bits add up, and a pair over the error budget is dropped with all below it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.components import connected_components
from shopledger.llm.texts import map_rows, ship_library, stored

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PLANES = np.arange(8) * 256
#: Fingerprints that are joined at once; a larger group is joined part by part.
GROUP_ROWS = 1 << 18
#: A pair of trie nodes with this many pairs of fingerprints or fewer below it is compared at once.
FEW_PAIRS = 32


def simhash(text: bytes, shingle: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles (A-Z in lower case); 0 without words. A text shorter than a shingle is one."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], seed) for a, b in zip(starts, ends[size - 1:].tolist())])
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    seen = np.bincount((table + _PLANES).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((seen @ _BITS).ravel() * 2 > len(table)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every row."""
    def prints(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, simhash(text or b"", shingle)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, ["doc_id", "text"], f"doc_id {kind}, fingerprint long", prints)


class _Forest:
    """Components found so far among positions 0 to n-1; a root is the lowest position of its component."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)
        self.run_end: np.ndarray | None = None

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up
            self.run_end = None

    def joined(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
        """Whether all positions of both ranges are in one component already."""
        if self.run_end is None:
            cuts = np.flatnonzero(np.diff(self.root)) + 1
            edges = np.concatenate((cuts, [len(self.root)]))
            self.run_end = np.repeat(edges, np.diff(np.concatenate(([0], edges))))
        return (self.run_end[a] >= a_end) & (self.run_end[b] >= b_end) & (self.root[a] == self.root[b])


def trie_join(groups: np.ndarray, values: np.ndarray, budget: int, width: int = 1 << 15) -> np.ndarray:
    """For each value, the position of the lowest one linked to it, by itself or through others of its group.

    ``groups`` and ``values`` (uint64) are sorted together, without repeats. A trie node at some depth is a range
    of positions. At most ``width`` node pairs of a depth are followed at once; the others wait, those within one
    subtree going first, so that pairs of subtrees that are linked already need no visit. Most groups are small, and
    going down the trie bit by bit would cost far more than comparing their few fingerprints.
    """
    n = len(values)
    forest = _Forest(n)
    first = np.flatnonzero(np.concatenate(([True], np.diff(groups) != 0)))
    last = np.concatenate((first[1:], [n]))
    many = last - first > 1
    ones: dict[int, np.ndarray] = {}
    waiting = [(0, np.stack((first, last, first, last, np.zeros(len(first), np.int64)))[:, many])]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > width:
            waiting.append((depth, pairs[:, width:]))
            pairs = pairs[:, :width]
        a, a_end, b, b_end, errors = pairs
        below = (a_end - a) * (b_end - b)
        few = below <= FEW_PAIRS
        if few.any():
            count = below[few]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            across_b = np.repeat((b_end - b)[few], count)
            x, y = np.repeat(a[few], count) + nth // across_b, np.repeat(b[few], count) + nth % across_b
            near = np.bitwise_count(values[x] ^ values[y]) <= budget
            forest.link(x[near], y[near])
        open_ = ~few & ~((a != b) & forest.joined(a, a_end, b, b_end))
        a, a_end, b, b_end, errors = pairs[:, open_]
        if not len(a) or depth == 64:
            continue
        if depth not in ones:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate(([0], np.cumsum(bit.astype(np.int32))))
        count = ones[depth]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        same = a == b
        across = np.concatenate([np.stack((a, a_mid, b_mid, b_end, errors + 1)),
                                 np.stack((a_mid, a_end, b, b_mid, errors + 1))[:, ~same]], axis=1)
        along = np.concatenate([np.stack((a, a_mid, b, b_mid, errors)), np.stack((a_mid, a_end, b_mid, b_end, errors))],
                               axis=1)
        for pairs in (across, along):
            a, a_end, b, b_end, errors = pairs
            alive = (a_end > a) & (b_end > b) & (errors <= budget) & ~((a == b) & (a_end - a == 1))
            if alive.any():
                waiting.append((depth + 1, pairs[:, alive]))
    return forest.root


def near_groups(prints: DataFrame, distance: int) -> DataFrame:
    """choice, shared, fingerprint: groups in which all fingerprints within ``distance`` bits meet at least once.

    A group of more than GROUP_ROWS is cut into parts, and every two parts make a group of their own, so that no group
    outgrows a task and each pair still meets.
    """
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
             for chosen in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "shared"))
    large = keyed.groupBy("choice", "shared").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_ROWS).select(
        "choice", "shared", F.ceil(2 * F.col("n") / GROUP_ROWS).alias("parts"))  # few: each stands for many rows
    own, parts = F.pmod(F.xxhash64("fingerprint"), F.col("parts")), F.col("parts")
    others = F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda part: part != own)
    pairs = F.transform(others, lambda part: 1 + F.least(part, own) * parts + F.greatest(part, own))
    return keyed.join(F.broadcast(large), ["choice", "shared"], "left").select(
        "choice", "shared", "fingerprint", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("pair")).select(
        (F.col("choice") + len(masks) * F.col("pair")).alias("choice"), "shared", "fingerprint")


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits, directly or through others.

    A group yields a tree of links, not its pairs, so copies by the thousand give no more links than rows.
    """
    ship_library()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        rows = 0

        def linked(table: np.ndarray) -> pa.RecordBatch:
            new = np.any(table[:2, 1:] != table[:2, :-1], axis=0)
            groups = np.concatenate(([0], np.cumsum(new)))
            values = table[2].view(np.uint64)
            order = np.lexsort((values, groups))  # Spark sorts signed numbers, a trie unsigned ones
            values = values[order]
            root = trie_join(groups[order], values, distance)
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pa.record_batch({"a": values[moved].view(np.int64), "b": values[root[moved]].view(np.int64)})

        for batch in batches:
            held.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)]))
            rows += batch.num_rows
            if rows >= 1 << 17:
                table = np.concatenate(held, axis=1)
                cut = np.flatnonzero(np.any(table[:2, 1:] != table[:2, :-1], axis=0))
                if len(cut):  # all groups but the last are complete
                    yield linked(table[:, :cut[-1] + 1])
                    table = np.ascontiguousarray(table[:, cut[-1] + 1:])
                held, rows = [table], table.shape[1]
        if rows:
            yield linked(np.concatenate(held, axis=1))

    return near_groups(prints, distance).repartition("choice", "shared").sortWithinPartitions(
        "choice", "shared").mapInArrow(join, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links of at most ``distance`` differing bits.
    Null and empty texts have fingerprint zero and are linked like any other; rows that repeat an id appear each;
    an empty table gives no rows; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    parts = connected_components(near_links(distinct, distance))
    grouped = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    names = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
