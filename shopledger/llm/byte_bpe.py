"""Byte-level BPE: texts to token ids by a rank file, and back to bytes.

The merges of a word are found with a segment tree over its byte positions. A leaf holds the rank of the pair that
starts there, a node the least rank below it, leftmost first; so the root names the next merge, and a merge updates
the few leaves next to it. Many words are merged at a time, one row of an array each.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.texts import ship_library

#: How a text is split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space with the run of text after it. The pattern always splits where such a piece ends, so equal pieces have
#: equal tokens wherever they stand. Only the separators \x1c to \x1f count as white space here and not in the pattern.
_PIECE = re.compile(r"\s*\S+|\s+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: What a text of words between single blanks or line breaks doesn't have: other white space, the mark of a piece
#: without a blank before it, white space at an end, or two together.
_UNUSUAL = (r"[\x00\t\r\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
            r"|^[ \n]|[ \n][ \n]|[ \n]$|^$")
#: A worker forgets the pieces it has encoded beyond this number.
_REMEMBERED = 400_000
#: Texts encoded together.
STEP = 2048
#: Fewer words of a length are merged one by one.
_FEW = 8
_NONE = np.iinfo(np.int64).max


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The pieces of all texts, where each text's pieces end, and the place of each text in that order.

    A piece is ``x`` for a blank and x, a line break with what follows it, or ``\\0x`` for x alone.
    """
    unusual = pc.match_substring_regex(texts, _UNUSUAL)
    plain = pc.replace_substring(texts.filter(pc.invert(unusual)), "\n", " \n")
    split = pc.split_pattern(pc.binary_join_element_wise("\0", plain, ""), " ")
    others = [["\0" + p for p in ([t] if _SEPARATORS.search(t) else _PIECE.findall(t))]
              for t in texts.filter(unusual).to_pylist()]
    sizes = np.concatenate((np.diff(split.offsets), np.fromiter(map(len, others), np.int64, len(others))))
    order = np.argsort(unusual.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([split.values, pa.array(chain.from_iterable(others), pa.string())]), np.cumsum(sizes), order


class PieceCache:
    """Token ids of texts, packed as 32-bit numbers; ``encode`` is asked for each new piece of text."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self.encode, self.known = encode, {}

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; none for a null. Each different piece is looked up once for all texts."""
        pieces, ends, order = _pieces(texts.fill_null(""))
        coded = pieces.dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _REMEMBERED:
            self.known = {}
        if new := set(names).difference(self.known):
            self._learn(new)
        packed = pa.array(map(self.known.__getitem__, names), pa.binary()).take(coded.indices)
        reached = np.concatenate(([0], np.cumsum(pc.binary_length(packed))))[np.concatenate(([0], ends))].tolist()
        data, ids = packed.buffers()[2], [b""] * len(texts)
        for place, a, b in zip(order.tolist(), reached, reached[1:]):
            if b > a:
                ids[place] = data[a:b].to_pybytes()
        return ids

    def _learn(self, new: set[str]) -> None:
        """A word is always split from the full stop or comma behind it, so it is encoded once for all of them."""
        known = self.known
        words = {p: p[:-1] for p in new if p[-1] in ".," and p[-2:-1].isalpha() and p[-2] < "\u0250"}
        asked = list(new.difference(words).union(words.values(), ("\0.", "\0,")).difference(known))
        known.update(zip(asked, self.encode([p[1:] if p[0] == "\0" else p if p[0] == "\n" else " " + p for p in asked])))
        for piece, word in words.items():
            known[piece] = known[word] + known["\0" + piece[-1]]


class ByteBPE:
    """The merges of a rank file: lines of a token in base64 and its rank, which is also its id."""

    def __init__(self, ranks: bytes) -> None:
        self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.token = [b""] * (max(self.rank.values()) + 1)
        pairs = {}
        for token, rank in self.rank.items():
            self.token[rank] = token
            for cut in range(1, len(token)):
                left, right = self.rank.get(token[:cut]), self.rank.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs) + [_NONE], np.int64)
        self.merged = np.array([pairs[p] for p in sorted(pairs)] + [0], np.int64)
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        self.pair_rank: dict[int, int] | None = None  # the same pairs, for words merged one by one
        self.pieces = PieceCache(self._encode_pieces)

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours; -1 stands for no neighbour, and then there is no rank."""
        pair = left << 32 | right
        place = np.searchsorted(self.pairs, np.where(right < 0, 0, pair))
        return np.where((self.pairs[place] == pair) & (right >= 0) & (left >= 0), self.merged[place], _NONE)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The token ids of each word, by all merges that its bytes allow, the lowest rank and the leftmost first."""
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_width.setdefault(max(2, 1 << (len(word) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, (1 << 18) // width)
            for start in range(0, len(members), step):
                chosen = members[start:start + step]
                if len(chosen) < _FEW:
                    for i in chosen:
                        out[i] = self._merge_one(words[i], width)
                    continue
                for i, ids in zip(chosen, self._merge_rows([words[i] for i in chosen], width)):
                    out[i] = ids
        return out

    def _merge_one(self, word: bytes, width: int) -> np.ndarray:
        """One word by itself: the same tree in plain lists, without the cost of an array operation for each merge."""
        if self.pair_rank is None:
            self.pair_rank = dict(zip(self.pairs[:-1].tolist(), self.merged[:-1].tolist()))
        size, shift, rank = len(word), width.bit_length(), self.pair_rank
        token = [*self.byte[np.frombuffer(word, np.uint8)].tolist(), -1]  # what stands at place -1 and behind the end: no neighbour
        after, before = list(range(1, size + 1)), list(range(-1, size))
        tree = [_NONE] * (2 * width)
        for place in range(size - 1):
            if (found := rank.get(token[place] << 32 | token[place + 1])) is not None:
                tree[width + place] = found << shift | place
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (best := tree[1]) != _NONE:
            at = best & (1 << shift) - 1
            gone, left = after[at], before[at]
            right = after[gone]
            token[at], token[gone], after[at] = best >> shift, -1, right
            before[right] = at
            for place, other in ((gone, size), (at, right), (left, at)):
                if place < 0:
                    continue
                found = rank.get(token[place] << 32 | token[other]) if token[place] >= 0 and token[other] >= 0 else None
                node = width + place
                tree[node] = _NONE if found is None else found << shift | place
                while node > 1:
                    node >>= 1
                    low = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == low:
                        break
                    tree[node] = low
        return np.array([t for t in token[:size] if t >= 0], np.int64)

    def _merge_rows(self, words: list[bytes], width: int) -> Iterator[np.ndarray]:
        n, shift = len(words), width.bit_length()
        size = np.fromiter(map(len, words), np.int64, n)
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        # Column ``width`` stands for "no neighbour"; its token is -1.
        token = np.full((n, width + 1), -1, np.int64)
        token[:, :width] = np.where(np.arange(width) < size[:, None], self.byte[text], -1)
        after = np.minimum(np.arange(1, width + 2), width)[None, :].repeat(n, 0)
        before = np.concatenate(([width], np.arange(width)))[None, :].repeat(n, 0)
        tree = np.full((n, 2 * width), _NONE, np.int64)
        ranks = self._pair_rank(token[:, :width], token[:, 1:])
        tree[:, width:] = np.where(ranks < _NONE, ranks << shift | np.arange(width), _NONE)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            best = tree[rows, 1]
            at = best & ((1 << shift) - 1)
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            token[rows, at] = best >> shift
            token[rows, gone] = -1
            after[rows, at] = right
            before[rows, right] = at
            after[rows, width] = width
            here, there = token[rows, at], token[rows, left]
            for place, rank in ((gone, None), (at, self._pair_rank(here, token[rows, right])),
                                (left, self._pair_rank(there, here))):
                value = _NONE if rank is None else np.where(rank < _NONE, rank << shift | place, _NONE)
                # A missing left neighbour has no leaf: its update goes to the unused node 0.
                node = np.where(place < width, place + width, 0)
                tree[rows, node] = value
                for _ in range(shift - 1):
                    node >>= 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] < _NONE]
        live = token[:, :width] >= 0
        return iter(np.split(token[:, :width][live], np.cumsum(live.sum(1))[:-1]))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = [[w.encode() for w in _pattern().findall(p)] for p in pieces]
        words = list({w for piece in split for w in piece if w not in self.rank})
        ids = {w: i.astype("<u4").tobytes() for w, i in zip(words, self.merge(words))}
        return [b"".join([ids[w] if w in ids else self.rank[w].to_bytes(4, "little") for w in piece]) for piece in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


@cache
def _pattern() -> regex.Pattern:
    return regex.compile(PATTERN)


@cache
def _tokenizer(ranks: bytes) -> ByteBPE:
    return ByteBPE(ranks)


@cache
def _sent(application: str, path: str) -> Broadcast:
    with open(path, "rb") as file:
        return SparkSession.active().sparkContext.broadcast(file.read())


def _rank_file(path: str | os.PathLike) -> Broadcast:
    """The file's content on every executor; only the driver needs to see the path."""
    ship_library()
    return _sent(SparkSession.active().sparkContext.applicationId, os.fspath(path))


def packed_lists(packed: list[bytes]) -> pa.Array:
    """Lists of 32-bit numbers from their little-endian bytes."""
    ends = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode(text: str | Column, ranks: str | os.PathLike) -> Column:
    """The token ids (array<int>) of each text under a rank file, without special tokens; none for null or empty."""
    file = _rank_file(ranks)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _tokenizer(file.value)
        for texts in batches:
            packed: list[bytes] = []
            for start in range(0, len(texts), STEP):
                packed += bpe.pieces.ids(texts.slice(start, STEP))
            yield packed_lists(packed)

    return ids.asNondeterministic()(text)


def decode(ids: str | Column, ranks: str | os.PathLike) -> Column:
    """The bytes (binary) that token ids stand for; empty for null. Ids outside the rank file are an error."""
    file = _rank_file(ranks)

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _tokenizer(file.value)
        for lists in batches:
            yield pa.array([bpe.decode(i or ()) for start in range(0, len(lists), 128)
                            for i in lists.slice(start, 128).to_pylist()], pa.binary())

    return text.asNondeterministic()(ids)


def round_trips(docs: DataFrame, ranks: str | os.PathLike) -> DataFrame:
    """Encode and decode each text: doc_id, n_tokens, and the SHA-256 of the ids (32-bit, little-endian) and of the
    decoded bytes.

    Both ways run in one pass over the texts, so no ids travel between processes. A null text counts as empty;
    repeated rows appear each; an empty table gives no rows.
    """
    file = _rank_file(ranks)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(file.value)
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                part = batch.slice(start, STEP)
                packed = bpe.pieces.ids(part.column(1))
                yield pa.record_batch([
                    part.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()),
                    pa.array([sha256(p).hexdigest() for p in packed]),
                    pa.array([sha256(bpe.decode(np.frombuffer(p, "<u4").tolist())).hexdigest() for p in packed])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        audit, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def digest_ids(ids: str | Column, digest: Callable[[memoryview], object], kind: str) -> Column:
    """``digest`` of each list of ids as little-endian unsigned 32-bit numbers."""
    ship_library()

    @F.arrow_udf(kind)
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            values = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<i4").tobytes())
            ends = lists.offsets.to_numpy().tolist()
            yield pa.array([digest(values[4 * a:4 * b]) for a, b in zip(ends, ends[1:])])

    return digests(ids)
