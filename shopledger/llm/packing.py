"""Token ids of documents packed into training sequences of a fixed length, with few tokens of padding.

Documents are placed by sums of squares: each goes where the squared counts of open sequences, taken for every gap
that they still have, become smallest. So no gap becomes common, and for each length there is one that fits. Tasks pack
groups of documents on their own; what they leave in badly filled sequences is packed again in fewer groups.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.byte_bpe import packed_lists
from shopledger.llm.texts import free_name, ship_library, stored

#: Texts encoded together, and different words that a worker remembers.
STEP, REMEMBERED = 2048, 500_000
#: Pieces packed together by one task.
GROUP_PIECES = 16_384
#: Sequences filled less than this are taken apart and packed again with those of other groups.
WELL_FILLED = 0.98
#: Letters that stay one word of letters when they are lower-cased.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library that never joins text across white space, asked once for each word."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the threads
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; none for null, empty and blank texts."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.values.dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn(set(names).difference(self.known))
        packed = pa.array(map(self.known.__getitem__, names), pa.binary()).take(coded.indices)
        reached = np.concatenate(([0], np.cumsum(pc.binary_length(packed))))[words.offsets.to_numpy()].tolist()
        data = packed.buffers()[2]
        return [data[a:b].to_pybytes() if b > a else b"" for a, b in zip(reached, reached[1:])]

    def _learn(self, new: set[str]) -> None:
        """Words of letters are encoded many at a time and told apart by their last tokens, also before , and ."""
        known, marks = self.known, {m: self._encode([m])[0] for m in ".,"} if new else {}
        cut = {w: w[:-1] for w in new if w[-1:] in marks and _LETTERS.fullmatch(w, 0, len(w) - 1)}
        asked = new.difference(cut).union(cut.values()).difference(known)
        plain = [w for w in asked if _LETTERS.fullmatch(w)]
        if plain:
            joined = [" ".join(plain[i:i + 500]) for i in range(0, len(plain), 500)]
            ids = np.concatenate([np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(
                joined, add_special_tokens=False)])
            stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            packed = ids.tobytes()
            known.update(zip(plain, [packed[a:b] for a, b in zip([0, *stops], stops)], strict=True))
        others = list(asked.difference(plain))
        known.update(zip(others, self._encode(others)))
        known.update((word, known[short] + marks[word[-1]]) for word, short in cut.items())

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@cache
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str | os.PathLike, capacity: int = 4096, end_id: int = 1,
                 with_ids: bool = True) -> DataFrame:
    """The token ids of each document in pieces of ``capacity`` ids, the last one shorter.

    Columns: doc_id, piece (from 0), start (the document's ids before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers) and, unless ``with_ids`` is false, ids. Each document ends with ``end_id``; a
    null or empty text has only that. Repeated rows appear each, an empty table gives no rows, and other columns are
    ignored.
    """
    ship_library()
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(sent.value)
        for batch in batches:
            for first in range(0, batch.num_rows, STEP):
                part = batch.slice(first, STEP)
                documents, starts, found = [], [], []
                for i, ids in enumerate(tokenizer.ids(part.column(1))):
                    ids += end
                    for start in range(0, len(ids), 4 * capacity):
                        documents.append(i)
                        starts.append(start // 4)
                        found.append(ids[start:start + 4 * capacity])
                starts = np.array(starts, np.int64)
                columns = {"doc_id": part.column(0).take(pa.array(documents, pa.int64())),
                           "piece": pa.array((starts // capacity).astype(np.int32)), "start": pa.array(starts),
                           "length": pa.array([len(p) // 4 for p in found], pa.int64()),
                           "ids_crc32": pa.array(map(zlib.crc32, found), pa.int64())}
                yield pa.record_batch(columns | ({"ids": packed_lists(found)} if with_ids else {}))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long{', ids array<int>' * with_ids}")


def place_by_squares(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence (numbered from 0) and the offset of each length, placed one after another.

    ``open_`` counts the sequences for each gap. Taking one with gap g for a length s means one fewer with gap g and one
    more with gap g - s, so the sum of squares changes by 2 * (open_[g - s] - open_[g] + 1); a full sequence no longer
    counts, which saves one. A new sequence adds 2 * open_[capacity - s] + 1.
    """
    open_ = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled: list[int] = []
    sequences, offsets = [], []
    none = np.iinfo(np.int64).max
    for size in lengths:
        change = np.where(open_[size:] > 0, open_[:capacity + 1 - size] - open_[size:], none)
        gap = int(change.argmin())  # of what would be left; the first of equals, so a full sequence wins
        if change[gap] < none and (gap == 0 or change[gap] < open_[capacity - size]):
            sequence = waiting[gap + size].pop()
            open_[gap + size] -= 1
        else:
            gap, sequence = capacity - size, len(filled)
            filled.append(0)
        sequences.append(sequence)
        offsets.append(filled[sequence])
        filled[sequence] += size
        if gap:
            waiting[gap].append(sequence)
            open_[gap] += 1
    return sequences, offsets


def _pack_group(capacity: int, group: pa.Table) -> pa.Table:
    """Pack one group, its longest pieces first; a sequence is named by the row of its first piece."""
    group = group.sort_by([("length", "descending"), ("row", "ascending")])
    lengths = group["length"].to_numpy()
    sequences, offsets = place_by_squares(lengths.tolist(), capacity)
    rows, offsets = group["row"].to_numpy(), np.array(offsets, np.int64)
    names = np.zeros(max(sequences) + 1, np.int64)
    names[np.array(sequences)[offsets == 0]] = rows[offsets == 0]
    filled = np.bincount(sequences, lengths).astype(np.int64)
    return pa.table({"row": rows, "length": lengths, "sequence": names[sequences], "offset": offsets,
                     "filled": filled[sequences]})


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with sequence_id and offset: the sequence that holds each one, and its place there, without gaps.

    No sequence is longer than ``capacity``. ``pieces`` needs a column ``length``; its other columns stay, but for any of
    the two names. A piece of ``capacity`` tokens or more, or of none, or of unknown length, is a sequence of its own.
    Repeated rows are packed each; an empty table stays empty. Only lengths and row numbers are dealt to groups, each
    about GROUP_PIECES long however large the table is.
    """
    ship_library()
    row = free_name(pieces, "row_id")
    rows = stored(pieces.drop("sequence_id", "offset").withColumn(row, F.monotonically_increasing_id()), "token-pieces")
    short = (F.col("length") > 0) & (F.col("length") < capacity)
    left = rows.where(short).select(F.col(row).alias("row"), F.col("length").cast("long").alias("length"))
    placed = [rows.where(~F.coalesce(short, F.lit(False))).select(
        F.col(row).alias("row"), F.col(row).alias("sequence"), F.lit(0).cast("long").alias("offset"))]
    turn, groups = 0, 2
    while groups > 1 or turn < 2:  # the last turn packs what is left together
        groups = -(-left.count() // GROUP_PIECES)
        packed = stored(left.groupBy(F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(max(1, groups))).alias("group")).applyInArrow(
            lambda table: _pack_group(capacity, table.select(["row", "length"])),
            "row long, length long, sequence long, offset long, filled long"), "packed-pieces")
        turn += 1
        good = F.lit(groups <= 1 and turn >= 2) | (F.col("filled") >= WELL_FILLED * capacity)
        placed.append(packed.where(good).select("row", "sequence", "offset"))
        left = packed.where(~good).select("row", "length")
    places = reduce(DataFrame.unionByName, placed).select(
        F.col("row").alias(row), F.col("sequence").alias("sequence_id"), "offset")
    return rows.join(places, row).drop(row)
