"""The ready-to-run corpus jobs against plain one-machine versions, on a small folder of tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopledger.llm import importance, jobs, manifest, packing
from tests.llm.test_corpus import SCHEMA, odd_texts, words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """doc_id, text, lang, source and n_chars of 700 documents: a large source, many small ones and a null one."""
    texts = odd_texts() + ["Upper AND lower, É", "x" * 50 + " " + words(3, 9000)]
    texts += [words(1000 + i, 15 + i % 90).capitalize() for i in range(700 - len(texts))]
    return [(3 * i, t, None if i % 50 == 7 else "en", None if i % 40 == 3 else "big" if i % 2 else f"s{i % 37}é", len(t or ""))
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("jobs"))
    spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, words(i, 40)) for i in range(5)] + [(None, None)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def test_documents_like_the_benchmark(spark, rows, folder):
    find = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall

    def buckets(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in find((text or "").translate(LOWER))]

    corpus, target = Counter(), Counter()
    for _, text, *_ in rows:
        corpus.update(buckets(text))
    for i in range(5):
        target.update(buckets(words(i, 40)))
    n, m = corpus.total() + 10_000, target.total() + 10_000
    scored = {}
    for doc_id, text, *_ in rows:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * n / ((corpus[b] + 1) * m))) for b in found)
        u = (int(sha(f"2024:{doc_id}")[:8], 16) + 0.5) / 4294967296
        scored[doc_id] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u))))
    enough = sorted((i for i, s in scored.items() if s[0] >= 20), key=lambda i: (-scored[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(enough[:len(enough) // 10])}
    got = {r.doc_id: tuple(r)[1:] for r in jobs.documents_like_benchmark(spark, folder).collect()}
    assert got == {i: (*s, ranks.get(i)) for i, s in scored.items()}


def test_radix_rank_orders_by_all_digits(spark):
    rng = np.random.default_rng(11)
    keys = [(int(a), None if b % 9 == 0 else int(b)) for a, b in zip(rng.integers(-5, 5, 3000) * 10**12, rng.integers(-2**40, 2**40, 3000))]
    keys += keys[:20]  # repeated rows
    table = spark.createDataFrame(keys, "a long, b long").repartition(5)
    got = importance.radix_rank(table, ["a", "b"]).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(keys) + 1))
    assert [(r.a, r.b) for r in got] == sorted(keys, key=lambda k: (k[0], k[1] is None, k[1]))
    assert importance.radix_rank(table.where("false"), ["a", "b"]).count() == 0


def test_runs_of_words_count_as_features():
    n_words, found = importance._buckets("A b, c".encode(), 1000, 2)
    assert n_words == 3
    assert sorted(found) == sorted(zlib.crc32(f) % 1000 for f in (b"a", b"b", b"c", b"a b", b"b c"))


def _tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def test_manifest_proves_rows_and_shows_changes(spark, rows, folder):
    def leaf(doc_id, text, lang, source, n_chars):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    changed = {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    leaves = {r[0]: leaf(*r) for r in rows}
    claimed = {i: leaf(i, t and t.translate(LOWER) if i in changed else t, *rest) for i, t, *rest in rows}
    groups = defaultdict(list)
    for doc_id, _, _, source, _ in rows:
        groups[source].append(doc_id)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaves[i] for i in sorted(groups[s])]) for s in names}
    top = _tree([trees[s][-1][0] for s in names])
    root, expected = top[-1][0], {}
    for k, name in enumerate(names):
        for p, doc_id in enumerate(sorted(groups[name])):
            node, proof = claimed[doc_id], ""
            for levels, place in ((trees[name], p), (top, k)):
                for level in levels[:-1]:
                    first = place - place % 16
                    left, right = "".join(level[first:place]), "".join(level[place + 1:first + 16])
                    node, proof, place = sha(left + node + right), proof + left + right, place // 16
            expected[doc_id] = (leaves[doc_id], trees[name][-1][0], root, sha(proof), node, node == root)
    got = {r.doc_id: tuple(r)[1:] for r in jobs.manifest_audit(spark, folder).collect()}
    assert got == expected
    assert 0 < sum(not e[-1] for e in expected.values()) <= len(changed)


def test_manifest_of_one_row_and_of_none(spark):
    rows = spark.createDataFrame([(None, None, sha("x"), "clash")], "doc_id long, source string, leaf string, root string")
    row = manifest.prove_rows(manifest.build_manifest(rows)).first()
    assert (row.subroot, row.root, row.proof) == (sha("x"), sha("x"), [])
    empty = manifest.build_manifest(rows.where("false"))
    assert empty.root is None
    assert manifest.prove_rows(empty).count() == 0


def test_documents_packed_into_sequences(spark, rows, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in rows}
    got = jobs.packed_sequences(spark, folder).collect()
    expected = {(i, k // 4096): (k, min(4096, len(x) - k), zlib.crc32(np.array(x[k:k + 4096], "<u4").tobytes()))
                for i, x in ids.items() for k in range(0, len(x), 4096)}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == expected
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(held) <= sum(map(len, ids.values())) / 4096 * 1.01 + 2


def test_tokens_of_words_equal_those_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        own = packing.WordTokenizer(file.read())
    rng = np.random.default_rng(4)
    parts = ["a", "B.", ",", "é,", "É", "́", " ", "  ", "\n", "it's", "'", "12", "½.", "\x1c", "\x85", "日.", "\0", "İ.", "ΟΔΟΣ",
             "<|endoftext|>", "Straße,", "ŉ.", "ǅ.", "ª."]
    texts = ["".join(parts[i] for i in rng.integers(0, len(parts), 12)) for _ in range(3000)]
    found = own.ids(packing.pa.array(texts))
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [own.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_each_length_goes_where_the_sum_of_squares_becomes_smallest():
    lengths = np.random.default_rng(9).integers(1, 31, 400).tolist()
    sequences, offsets = packing.place_by_squares(lengths, 30)
    filled = defaultdict(int)

    def squares(levels):
        return sum(n * n for level, n in Counter(levels).items() if level < 30)

    for size, sequence, offset in zip(lengths, sequences, offsets):
        assert filled[sequence] == offset
        choices = [squares([v + size * (k == s) for k, v in filled.items()]) for s, v in filled.items() if v + size <= 30]
        best = min([*choices, squares([*filled.values(), size])])
        if sequence not in filled:
            filled[sequence] = 0
        filled[sequence] += size
        assert squares(filled.values()) == best


def test_pieces_of_odd_lengths_are_packed(spark):
    rows = [(i, n, "clash", "clash") for i, n in enumerate([None, 0, 10, 11, 3, 7, 7, 3, 1, 9])]
    got = packing.pack_pieces(spark.createDataFrame(rows, "doc_id long, length long, offset string, row_id string"), 10).collect()
    assert sorted(r.doc_id for r in got) == list(range(10))
    filled = Counter()
    for r in got:
        filled[r.sequence_id] += r.length or 0
    assert sorted(filled.values()) == [0, 0, 10, 10, 10, 10, 11]
    assert packing.pack_pieces(spark.createDataFrame([], "length long")).count() == 0
