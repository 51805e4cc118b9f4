"""Texts scored by a language model: prediction by partial matching (PPM) over bytes, trained on the corpus.

A trie of byte contexts counts which byte follows the last few bytes. The longest known context predicts; if it has
not seen the byte, an escape is paid for and the next shorter context predicts among the bytes that the longer one
excludes no longer. The model is static, so the cost of each byte sequence is worked out once. Contexts that share
their last bytes are worked out together, and each chunk of texts gets the costs of its own sequences only; so every
sequence of the corpus counts, however rare, and no task holds them all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.texts import as_bytes, ship_library, stored

#: Bytes of the longest context.
ORDER = 5
#: Contexts are dealt to tasks by their last bytes, so many. Sequences up to this length are few in any corpus of UTF-8
#: and go to every task.
SHARED = 3
#: Bytes of text whose sequences are looked up together.
CHUNK_BYTES = 1 << 25
#: Words that make up at least one in so many are looked up in the tasks, at most so many; the others are joined.
WORD_SHARE = 1 << 20
#: Stands before and after every text; it is no byte of UTF-8.
_EDGE = b"\xff"
_CHUNK = 1 << 19


class HashTable:
    """Look-ups of many 64-bit keys at a time; finds each key's place in the arrays given with the keys."""

    def __init__(self, keys: np.ndarray) -> None:
        self.bits = max(4, int(2 * len(keys)).bit_length())
        home = self._home(keys)
        self.order = np.argsort(home, kind="stable")
        home = home[self.order]
        place = np.arange(len(keys)) + np.maximum.accumulate(home - np.arange(len(keys))) if len(keys) else home
        size = (1 << self.bits) + (int(place[-1]) - (1 << self.bits) + 2 if len(keys) and place[-1] >= (1 << self.bits) else 0) + 1
        self.keys = np.full(size, -1, np.int64)
        self.values = np.full(size, -1, np.int32)
        self.keys[place] = keys[self.order]
        self.values[place] = self.order

    def _home(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key among those given at first, or -1."""
        place = self._home(keys)
        out = np.full(len(keys), -1, np.int32)
        left = np.arange(len(keys))
        while len(left):
            there, value = self.keys[place], self.values[place]
            hit = there == keys
            out[left[hit]] = value[hit]
            on = ~hit & (value >= 0)  # an empty place ends the search
            left, place, keys = left[on], place[on] + 1, keys[on]
        return out


class Model:
    """The trie of contexts with the cost of each step, from the counts of all byte sequences up to ORDER + 1.

    ``grams[d]`` are sequences of d + 1 bytes as numbers, ``counts[d]`` how often they occur.
    """

    def __init__(self, grams: list[np.ndarray], counts: list[np.ndarray]) -> None:
        self.entries, self.first, self.later = [], [], []
        self.nodes, self.escape_first, self.escape_later, self.excluded = [], [], [], []
        before: tuple[np.ndarray, np.ndarray] | None = None
        for d, (gram, count) in enumerate(zip(grams, counts)):
            order = np.argsort(gram)
            gram, count = gram[order], count[order].astype(np.float64)
            context = gram >> 8
            start = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1]))) if len(gram) else np.empty(0, int)
            node = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(gram))))
            known = np.add.reduceat(count, start) if len(start) else np.empty(0)
            kinds = np.diff(np.append(start, len(gram)))
            escape = kinds.astype(np.float64)  # one for each kind of byte seen
            self.entries.append(HashTable(gram))
            self.nodes.append(HashTable(context[start]))
            self.first.append(np.log(count / (known + escape)[node]))
            self.later.append(np.log(count))
            self.escape_first.append(np.log(escape / (known + escape)))
            self.escape_later.append(np.log(escape))
            # The parent predicts, after an escape from here, among the bytes not seen here.
            if d:
                suffix = gram & ((1 << 8 * d) - 1)
                rows = self.entries[d - 1].find(suffix)
                shared = np.add.reduceat(before[0][rows], start) if len(start) else np.empty(0)
                up = self.nodes[d - 1].find(context[start] & ((1 << 8 * (d - 1)) - 1))
                self.excluded.append(np.log(before[1][up] - shared + np.exp(self.escape_later[d - 1][up])))
            else:
                self.excluded.append(np.full(len(start), math.log(max(1, 257 - (len(gram))))))
            before = (count, known)

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """The natural log probability of the last byte of each sequence of ORDER + 1 bytes."""
        out = np.zeros(len(grams))
        left, among = np.arange(len(grams)), np.full(len(grams), np.nan)  # among: log of what is left to choose from
        for d in range(len(self.entries) - 1, -1, -1):
            gram = grams[left] & ((1 << 8 * (d + 1)) - 1)
            entry = self.entries[d].find(gram)
            hit = entry >= 0
            new = np.isnan(among)
            out[left[hit]] += np.where(new[hit], self.first[d][entry[hit]], self.later[d][entry[hit]] - among[hit])
            left, among, gram, new = left[~hit], among[~hit], gram[~hit], new[~hit]
            if not len(left):
                return out
            node = self.nodes[d].find(gram >> 8)
            here = node >= 0
            at = node[here]
            out[left[here]] += np.where(new[here], self.escape_first[d][at], self.escape_later[d][at] - among[here])
            among = among.copy()
            among[here] = self.excluded[d][at]
        out[left] -= np.where(np.isnan(among), math.log(257), among)
        return out


def _grams(stream: np.ndarray) -> np.ndarray:
    """For each byte from ORDER on, the number that it makes with the ORDER bytes before."""
    n = len(stream) - ORDER
    wide = stream.astype(np.int64)
    out = wide[:n].copy()
    for k in range(1, ORDER + 1):
        out <<= 8
        out |= wide[k:n + k]
    return out


def _streams(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sequences of texts laid end to end with edges between, and for each byte which text (from 0) it belongs to.

    A long text comes in several parts. Bytes whose context is cut off by an edge see edges only.
    """
    held: list[bytes] = []
    owner: list[int] = []
    size = 0

    def flush() -> tuple[np.ndarray, np.ndarray]:
        grams = [_grams(np.frombuffer(part, np.uint8)) for part in held]
        return np.concatenate(grams), np.repeat(owner, [len(g) for g in grams])

    for i, text in enumerate(texts):
        whole = _EDGE * ORDER + text + _EDGE
        for start in range(0, len(whole) - ORDER, _CHUNK):
            held.append(whole[start:start + _CHUNK + ORDER])
            owner.append(i)
            size += len(held[-1])
            if size >= _CHUNK:
                yield flush()
                held, owner, size = [], [], 0
    if held:
        yield flush()


def _word_hash(word: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(word), "big", signed=True)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key once, in order, with the sum of its numbers."""
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, int)
    return keys[start], np.add.reduceat(n, start) if len(start) else n


def _last(keys: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the last ``length`` bytes of sequences, from those of the sequences."""
    return _summed(keys & ((1 << 8 * length) - 1), n)


def count_chunks(texts: DataFrame) -> DataFrame:
    """chunk, key, n: the sequences of ORDER + 1 bytes in each chunk, and how often they occur in texts to learn from.

    ``texts`` has chunk (from 0), learns and text. Under chunk -1 stands each word to learn from (by hash). A-Z count
    in lower case. Every text ends with one end, which counts as a word of key 0.
    """
    ship_library()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        ends = 0

        def rows(chunk: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"chunk": np.full(len(keys), chunk, np.int64), "key": keys, "n": n.astype(np.int64)})

        def word_rows() -> pa.RecordBatch:
            keys = np.fromiter(map(_word_hash, words), np.int64, len(words))
            return rows(-1, np.append(keys, 0), np.append(np.fromiter(words.values(), np.int64, len(words)), ends))

        def source() -> Iterator[tuple[int, bool, bytes]]:
            for batch in batches:
                yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2)))

        def lowered(part: Iterable[tuple[int, bool, bytes]], learns: list[bool]) -> Iterator[bytes]:
            nonlocal ends
            for _, learn, text in part:
                text = text.lower()
                learns.append(learn)
                if learn:
                    words.update(text.split())
                    ends += 1
                yield text

        def counted(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            marked, n = np.unique(np.concatenate(held), return_counts=True)
            return marked >> 1, n * (marked & 1)

        for chunk, part in groupby(source(), itemgetter(0)):
            learns: list[bool] = []
            held, found = [], []
            for grams, owner in _streams(lowered(part, learns)):
                held.append(grams << 1 | np.array(learns)[owner])  # the lowest bit: whether to learn from it
                if len(held) == 8:
                    found.append(counted(held))
                    held = []
                if len(words) > 300_000:
                    yield word_rows()
                    words.clear()
                    ends = 0
            if held:
                found.append(counted(held))
            yield rows(chunk, *_summed(*map(np.concatenate, zip(*found))))
        yield word_rows()

    return texts.select("chunk", "learns", "text").repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        count, "chunk long, key long, n long")


def sequence_costs(counts: DataFrame) -> DataFrame:
    """key, cost: the natural log probability of the last byte of each sequence in ``counts`` (key, n).

    The model learns from all sequences with n > 0; those with n = 0 are only to be predicted.
    """
    ship_library()
    short = F.col("key").bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    few = counts.where("n > 0").groupBy(short.alias("key")).agg(F.sum("n").alias("n"))
    sent = counts.sparkSession.sparkContext.broadcast(_columns(few))

    def priced(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        known = keys[n > 0], n[n > 0]
        lengths = [_last(*(sent.value if d <= SHARED else known), d) for d in range(1, ORDER + 2)]
        return pa.record_batch({"key": keys, "cost": Model([k for k, _ in lengths], [c for _, c in lengths]).costs(keys)})

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        rows = 0
        for batch in batches:
            held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
            rows += batch.num_rows
            if rows >= 1 << 20:
                table = np.concatenate(held, axis=1)
                ending = table[0] >> 8 & ((1 << 8 * SHARED) - 1)
                cut = np.flatnonzero(ending[1:] != ending[:-1])
                if len(cut):  # all contexts but the last are complete
                    yield priced(*table[:, :cut[-1] + 1])
                    table = table[:, cut[-1] + 1:].copy()
                held, rows = [table], table.shape[1]
        if rows:
            yield priced(*np.concatenate(held, axis=1))

    ending = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    return counts.select("key", "n", ending.alias("ending")).repartition("ending").sortWithinPartitions("ending").select(
        "key", "n").mapInArrow(price, "key long, cost double")


def _columns(df: DataFrame) -> list[np.ndarray]:
    table = df.toArrow()
    return [c.to_numpy() for c in table.columns]


@cache
def _frequent(sent: Broadcast) -> tuple[HashTable, np.ndarray]:
    words, logs = sent.value
    return HashTable(words), logs


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where ``learn`` holds. ``score`` is the log10 probability of the whole text, its
    end included, A-Z in lower case. ``base_score`` is that of its words one by one, by their smoothed frequency.
    Null and empty texts have only an end; rows that repeat an id are scored each for itself; without any text to
    learn from, all bytes are equally likely; an empty table gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A row is in the same chunk whenever the documents are read.
    texts = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learns"), F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(size // CHUNK_BYTES + 1)).alias("chunk"))
    found = stored(count_chunks(texts), "chunk-sequences")
    sequences = found.where("chunk >= 0")
    costs = sequence_costs(stored(sequences.groupBy("key").agg(F.sum("n").alias("n")), "corpus-sequences"))
    counts = stored(found.where("chunk < 0").groupBy("key").agg(F.sum("n").alias("n")).where("n > 0"), "corpus-words")
    n_all, n_kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = F.col("n") * WORD_SHARE >= n_all
    words, word_n = _columns(counts.where(frequent))
    scale = math.log10(n_all + 0.1 * (n_kinds + 1))
    sent = docs.sparkSession.sparkContext.broadcast((words, np.log10(word_n + 0.1) - scale))
    unseen = -1.0 - scale

    def score(chunk: pa.Table, priced: pa.Table) -> pa.Table:
        return pa.Table.from_batches(scores(chunk.to_batches(), *[c.to_numpy() for c in priced.select(["key", "cost"]).columns]))

    def scores(batches: list[pa.RecordBatch], keys: np.ndarray, costs: np.ndarray) -> Iterator[pa.RecordBatch]:
        sequences = HashTable(keys)
        table, logs = _frequent(sent)
        known: dict[bytes, float | int] = {}  # a word's log probability, or the hash of a rarer word
        end_at = table.find(np.zeros(1, np.int64))[0]
        end = float(logs[end_at]) if end_at >= 0 else unseen
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [t.lower() for t in as_bytes(part.column(1))]
                found = np.zeros(len(texts))
                for grams, owner in _streams(texts):
                    found += np.bincount(owner, costs[sequences.find(grams)], len(texts))
                counted = [Counter(t.split()) for t in texts]
                if len(known) > 500_000:
                    known.clear()
                new = list({w for c in counted for w in c if w not in known})
                hashes = np.fromiter(map(_word_hash, new), np.int64, len(new))
                at = table.find(hashes)
                known.update(zip(new, [float(logs[a]) if a >= 0 else h for a, h in zip(at.tolist(), hashes.tolist())]))
                n_tokens, n_known, base, rare = [], [], [], []
                for c in counted:
                    total, sure, log, others = 1, int(end_at >= 0), end, []
                    for word, times in c.items():
                        value = known[word]
                        total += times
                        if type(value) is float:
                            sure += times
                            log += times * value
                        else:
                            log += times * unseen
                            others.append((value, times))
                    n_tokens.append(total)
                    n_known.append(sure)
                    base.append(log)
                    rare.append(others)
                flat = [pair for others in rare for pair in others]
                ends = pa.array(np.concatenate(([0], np.cumsum([len(o) for o in rare]))).astype(np.int32))
                pairs = np.array(flat, np.int64).reshape(-1, 2)
                yield pa.record_batch([
                    part.column(0), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base),
                    pa.array(found / math.log(10)), pa.ListArray.from_arrays(ends, pa.array(pairs[:, 0])),
                    pa.ListArray.from_arrays(ends, pa.array(pairs[:, 1]))],
                    ["doc_id", "n_tokens", "n_known", "base", "score", "rare", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(texts.select("doc_id", "text", "chunk").groupBy("chunk").cogroup(
        sequences.join(costs, "key").select("chunk", "key", "cost").groupBy("chunk")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base double, score double, rare array<long>, times array<long>"
    ).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rarer = counts.where(~frequent).select(F.col("key").alias("rare"), "n")
    more = scored.select("row", F.inline(F.arrays_zip("rare", "times"))).join(rarer, "rare").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * (F.log10(F.col("n") + 0.1) + 1)).alias("more"))
    return scored.select("row", "doc_id", "n_tokens", "n_known", "base", "score").join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score")
