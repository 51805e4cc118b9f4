"""The corpus operators against plain one-machine versions, on small tables with odd rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from shopledger.llm import (
    byte_bpe, components, decontamination, line_dedup, ppm, quality_model, quality_rules, sharding, simhash, token_files,
    url_rules,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_lines string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "Té", "so") for b in ("r", "n", "st", "la", "ck")]


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), n))


def odd_texts() -> list[str | None]:
    shared = "a line that many documents have in common, Word for Word"
    return ([None, "", " ", "\n\n", "one", "éß漢 \x1c x\x85y z", "z" * 30_000, words(1, 6000)]
            + [f"{words(10 + i, 30)}\n  {shared.upper() if i % 2 else shared}\t\n{words(50 + i, 5)}" for i in range(7)]
            + [words(5, 80)] * 3 + [words(5, 80) + " more"])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", len(t or ""), "clash", "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(3)  # the last row comes twice


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_counts_and_verdicts(docs, empty):
    got = quality_rules.judge_quality(docs, {(0, "capitals"): 0.1}).collect()
    assert len(got) == docs.count()
    texts = odd_texts()
    for row in got:
        text = (texts[row.doc_id] or "").encode().split()
        windows = Counter(tuple(text[i:i + 5]) for i in range(len(text) - 4))
        repeated = {i + k for i in range(len(text) - 4) if windows[tuple(text[i:i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(text), len(repeated))
        assert row.word_chars == sum(len(w.decode()) for w in text)
        assert row.base_failed == (len(text) < 10 or 5 * len(repeated) > len(text))
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge_quality(empty, {}).count() == 0
    assert set(quality_rules.keep_good(docs, {}).columns) == set(docs.columns)


def test_binomial_proof():
    for good, rejected in itertools.product((1, 50, 400), (0, 1, 5, 30)):
        if rejected <= good:
            tail = sum(math.comb(good, k) * 0.05**k * 0.95**(good - k) for k in range(rejected + 1))
            assert quality_rules.proved(rejected, good, 0.05, 0.01) == (tail <= 0.01)


def test_repeated_lines(docs, empty):
    index = line_dedup.index_lines(docs, min_docs=5)
    holders = defaultdict(set)
    texts = odd_texts()
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            key = line.encode().strip().lower()
            if len(key.decode()) >= 40:
                holders[key].add(i)
    for row in line_dedup.drop_repeated_lines(docs, index).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        held = [holders.get(x.encode().strip().lower(), ()) for x in lines]
        kept = [x for x, h in zip(lines, held) if len(h) < 5 or max(h) == row.doc_id]
        assert (row.text or "", row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert row.score == "clash"
    assert line_dedup.drop_repeated_lines(empty, line_dedup.index_lines(empty)).count() == 0


def test_documents_leave_the_line_index_as_if_never_there(docs):
    few, more = docs.where("doc_id < 11"), docs.where("doc_id >= 11")
    index = line_dedup.index_lines(few)
    grown = line_dedup.insert_documents(index, more)
    again = line_dedup.delete_documents(grown, more.select("doc_id"))

    def dropped(index):
        return sorted(r.n_dropped for r in line_dedup.drop_repeated_lines(docs, index).collect())

    assert sum(dropped(index)) == 0
    assert dropped(grown) == dropped(line_dedup.index_lines(docs))
    assert sum(dropped(grown)) > 0
    assert sorted(again.counts.collect()) == sorted(index.counts.collect())
    assert not any(any(t) for r in again.filters.collect() for t in r.tables)


def test_cuckoo_filter_forgets():
    keys = np.random.default_rng(3).integers(0, 2**63, 20_000).astype(np.uint64)
    cuckoo = line_dedup.CuckooFilter()
    for key in keys.tolist():
        cuckoo.add(key)
    assert cuckoo.has(keys).all()
    for key in keys[:15_000].tolist():
        cuckoo.remove(key)
    assert cuckoo.has(keys[15_000:]).all()
    assert cuckoo.has(keys[:15_000]).mean() < 0.01


def test_near_duplicates(docs, empty):
    texts, prints = odd_texts(), {}
    for i, text in enumerate(texts):
        w = lower(text).split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in got} == {(i, prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_trie_join_links_what_brute_force_links():
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 2**63, 3).astype(np.uint64)
    values = np.unique([c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)))
                        for c in centre for _ in range(150)])
    root = list(range(len(values)))
    for a in range(len(values)):
        for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 4):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    for width in (16, 1 << 15):
        assert simhash.trie_join(np.zeros(len(values), int), values, 4, width).tolist() == root


def test_large_groups_of_fingerprints_are_joined_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 100, raising=False)
    values = [1 << a | 1 << b for a in range(32) for b in range(a)]  # all agree in their upper half
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.near_links(prints, 4)
    assert {r.component for r in components.connected_components(links).collect()} == {min(values)}
    groups = simhash.near_groups(prints, 4)
    assert groups.groupBy("choice", "shared").count().agg(F.max("count")).first()[0] < 200
    pairs = groups.alias("a").join(groups.alias("b"), ["choice", "shared"]).select("a.fingerprint", F.col("b.fingerprint").alias("other"))
    assert pairs.distinct().count() == len(values) ** 2


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_masks_find_every_passage_with_a_fifth_replaced():
    for n in range(8, 21):
        seeds = [sum(1 << at + o for o in m) for m in decontamination.MASKS for at in range(n - m[-1])]
        for gone in itertools.combinations(range(n), n // 5):
            assert any(not s & sum(1 << g for g in gone) for s in seeds)


def test_overlaps_despite_replaced_words(spark, docs, empty, monkeypatch):
    item = words(900, 25).split()
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    half = item[:7] + words(901, 40).split()
    rows = [(1, f"{words(902, 50)} {' '.join(changed)}, {words(903, 9)}"), (2, " ".join(half)), (3, " ".join(item[4:])),
            (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item).upper()), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (3, 7)}
    assert {r.doc_id: r.start for r in found} == {1: 50, 3: -4}
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 8)  # so that one item is searched for in several blocks
    again = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted(again.collect()) == sorted(found)
    assert decontamination.find_overlaps(docs, benchmark.where("false")).count() == 0
    assert decontamination.find_overlaps(empty, benchmark).count() == 0


def test_short_items_with_replaced_words_are_found(spark):
    item = words(904, 10).split()
    rows = [(i, " ".join("other" if k in gone else w for k, w in enumerate(item)))
            for i, gone in enumerate(itertools.combinations(range(10), 2))]
    found = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"),
                                          spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {i for i, _ in rows}


def test_very_short_items_are_found_word_for_word(spark):
    item = words(905, 5).split()
    rows = [(1, f"{words(906, 30)} {' '.join(item)} {words(907, 30)}"), (2, " ".join([*item[:3], "other", item[4]])),
            (3, " ".join(item[:4])), (4, " ".join(item))]
    found = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"),
                                          spark.createDataFrame([(1, " ".join(item)), (2, "two words")], "item_id long, text string"))
    assert {(r.doc_id, r.start, r.n_words, r.n_equal) for r in found.collect()} == {(1, 30, 5, 5), (4, 0, 5, 5)}


def test_overlaps_equal_a_comparison_at_every_place(spark):
    rng = np.random.default_rng(12)
    items = {i: [WORDS[k] for k in rng.integers(0, len(WORDS), n)] for i, n in enumerate((6, 9, 20, 33, 90))}
    texts = {}
    for d in range(60):
        item = items[d % 5]
        a, b = sorted(rng.integers(0, len(item) + 1, 2))
        part = [w if rng.random() > 0.15 else "other" for w in item[a if d % 3 else 0:b if d % 3 else None]]
        texts[d] = [WORDS[k] for k in rng.integers(0, len(WORDS), 25)] + part + [WORDS[k] for k in rng.integers(0, len(WORDS), 25)]
    expected = {}
    for d, text in texts.items():
        for i, item in items.items():
            n = min(len(item), 20)
            for start in range(-len(item), len(text)):
                equal = [0 <= start + k < len(text) and text[start + k] == w for k, w in enumerate(item)]
                best = max(sum(equal[k:k + n]) for k in range(len(item) - n + 1))
                if best >= (n if n < 8 else 0.8 * n):
                    expected[d, i] = max(expected.get((d, i), (0, 0)), (best, start))
    found = decontamination.find_overlaps(
        spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.n_equal, r.start) for r in found} == expected


def test_bpe_equals_the_tiktoken_library(spark, docs, empty, ranks):
    with open(ranks, "rb") as file:
        bpe = byte_bpe.ByteBPE(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.rank, special_tokens={})
    texts = odd_texts()
    out = docs.select("doc_id", byte_bpe.encode("text", ranks).alias("ids")).withColumn("back", byte_bpe.decode("ids", ranks))
    for row in out.collect():
        assert row.ids == library.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.back) == (texts[row.doc_id] or "").encode()
    rng = np.random.default_rng(4)
    parts = ["a", "b.", ",", "é,", " ", "  ", "\n", "\n\n", "it's", "'", "1", "½.", "\x1c", " ", "日.", "\0"]
    mixed = ["".join(parts[i] for i in rng.integers(0, len(parts), 12)) for _ in range(2000)]
    assert [np.frombuffer(i, "<u4").tolist() for i in bpe.pieces.ids(pa.array(mixed))] == [library.encode_ordinary(t) for t in mixed]
    assert byte_bpe.round_trips(empty, ranks).count() == 0


def test_single_words_merge_like_many(ranks):
    with open(ranks, "rb") as file:
        bpe = byte_bpe.ByteBPE(file.read())
    rng = np.random.default_rng(6)
    many = ["".join(WORDS[i] for i in rng.integers(0, len(WORDS), n)).encode() for n in rng.integers(1, 60, 300)]
    assert [bpe._merge_one(w, max(2, 1 << (len(w) - 1).bit_length())).tolist() for w in many] == [
        ids.tolist() for ids in bpe.merge(many)]
    start = time.process_time()
    assert b"".join(bpe.token[i] for i in bpe.merge([b"word" * 20_000])[0]) == b"word" * 20_000
    assert time.process_time() - start < 30


def test_token_files(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, path, f"{tmp_path}/tokens")
    with open(path, encoding="utf-8") as file:
        library = token_files.LibraryTokenizer(file.read()).tokenizer
    start, texts = 0, odd_texts()
    for row in sorted(token_files.read_tokens(spark, f"{tmp_path}/tokens").collect()):
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)


def test_language_model(docs, empty):
    texts = odd_texts()
    learn = F.col("doc_id") % 4 != 0
    rows = ppm.score_texts(docs, learn).collect()
    counts = Counter()
    for i in [r.doc_id for r in docs.where(learn).collect()]:
        counts.update(lower(texts[i]).split() + [None])
    total = sum(counts.values())
    assert len(rows) == docs.count()
    for row in rows:
        tokens = lower(texts[row.doc_id]).split() + [None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row.score < 0
    assert ppm.score_texts(empty, learn).count() == 0
    untrained = ppm.score_texts(docs, F.lit(False)).collect()
    assert len(untrained) == docs.count()
    assert {r.base_score for r in untrained} == {0.0}  # no token is likelier than another


def test_rare_contexts_count_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(ppm, "CHUNK_BYTES", 1 << 20, raising=False)  # so that texts are scored in several chunks
    texts = [words(i, 50_000) for i in range(12)] + ["Quixotic zephyrs vex", "quixotic zebras"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    grams = [ppm._grams(np.frombuffer(b"\xff" * ppm.ORDER + lower(t) + b"\xff", np.uint8)) for t in texts]
    seen = np.concatenate(grams[:-1])
    counts = [np.unique(seen & (1 << 8 * d) - 1, return_counts=True) for d in range(1, ppm.ORDER + 2)]
    model = ppm.Model([g for g, _ in counts], [n for _, n in counts])
    scores = {r.doc_id: r.score for r in ppm.score_texts(docs, F.col("doc_id") != len(texts) - 1).collect()}
    assert scores == {i: pytest.approx(model.costs(g).sum() / math.log(10)) for i, g in enumerate(grams)}


def test_costs_are_those_of_a_distribution():
    text = np.frombuffer(b"\xff" * ppm.ORDER + b"abracadabra abrakadabra bracket" * 3 + b"\xff", np.uint8)
    grams = [np.unique(ppm._grams(text) & (1 << 8 * d) - 1, return_counts=True) for d in range(1, ppm.ORDER + 2)]
    model = ppm.Model([g for g, _ in grams], [n for _, n in grams])
    for context in (b"\xff" * ppm.ORDER, b"a abr", b"zzzzz", b"xyabr"):
        ahead = int.from_bytes(context[-ppm.ORDER:], "big") << 8
        assert 0.9 < np.exp(model.costs(np.arange(256) + ahead)).sum() <= 1 + 1e-9


def test_quality_model_learns_pairs():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2, (4000, 6)).astype(np.float32)
    y = (x[:, 0] == x[:, 1]).astype(np.float32)  # no single feature tells
    model = quality_model.fit(x[:3000], y[:3000], epochs=60)
    assert ((model.scores(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95


def test_quality_scores(spark, docs, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_model.train(documents, labels.where(~held))
    right = quality_model.score_quality(documents, model).join(labels.where(held), "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9
    assert quality_model.score_quality(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()


def test_shards_are_even_and_move_little(spark, docs, empty):
    rows = sharding.assign_shards(docs, shards=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        text = (odd_texts()[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(empty).count() == 0
    before, after = sharding.ring_owners(40), sharding.ring_owners(41)
    assert all(b == a or a == 40 for b, a in zip(before, after))


def test_url_verdicts(spark):
    hand = {"com/": "allow", "www.bad.com/en/": "block", "net/": "block"}
    pages = ([(i, f"http://a{i % 3}.shop.com/pills/{i}") for i in range(40)]
             + [(100 + i, f"https://b.net/casino/{i}?x") for i in range(40)]
             + [(200, "HTTP://WWW.BAD.COM/en/x#y"), (201, "http://c.org/casino/9"), (202, None), (203, "no address"),
                (204, "http://c.org/pills/9"), (204, "http://c.org/pills/9")])
    got = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), hand).collect()
    assert len(got) == len(pages)
    by_id = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert by_id[200] == ("www.bad.com", "/en/x", "www.bad.com/en/", "block")
    assert by_id[201] == ("c.org", "/casino/9", None, "block")
    assert by_id[204] == ("c.org", "/pills/9", None, "allow")
    assert by_id[202] == by_id[203] == ("", "", None, "allow")
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), hand).count() == 0
