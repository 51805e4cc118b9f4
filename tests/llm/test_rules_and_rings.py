"""Mined URL rules, proved cutoffs and full shards against plain versions, on rows made up for the tests."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from shopledger.llm import quality_rules, sharding, url_rules
from tests.llm.test_corpus import words


def test_mined_rules_equal_a_search_of_all_token_sets(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(300):
        tokens = ["any"] + [t for t, share in zip("abcde", (0.6, 0.5, 0.4, 0.2, 0.02)) if rng.random() < share]
        block = ("a" in tokens and "b" in tokens) or ("c" in tokens and rng.random() < 0.9)
        rows.append((tokens, "block" if block else "allow"))
    least, sure = 0.05, 0.8

    rules = {}
    for size in range(1, 7):
        for chosen in combinations(["a", "any", "b", "c", "d", "e"], size):
            held = [v for tokens, v in rows if set(chosen) <= set(tokens)]
            for verdict in ("allow", "block"):
                both, share = held.count(verdict), sum(v == verdict for _, v in rows) / len(rows)
                if both >= least * len(rows) and both / len(held) >= sure and both / len(held) >= share:
                    rules[chosen, verdict] = both / len(held)
    kept = {(tokens, verdict, round(c, 9)) for (tokens, verdict), c in rules.items() if not any(
        v == verdict and set(fewer) < set(tokens) and as_sure >= c for (fewer, v), as_sure in rules.items())}

    mined = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), least, sure)
    assert {(tuple(r.tokens), r.verdict, round(r.confidence, 9)) for r in mined.collect()} == kept
    assert (("a", "b"), "block", 1.0) in kept

    matched = dict((tuple(r.tokens), r.mined) for r in url_rules.match_rules(
        spark.createDataFrame([(["a", "any", "b"],), (["unseen"],)], "tokens array<string>"), mined).collect())
    assert matched == {("a", "any", "b"): "block"}


def test_cutoffs_are_the_strictest_that_good_texts_prove(spark):
    # 600 different texts of 30 words; 12 have a symbol before 14 of their words.
    texts = [(i, words(i, 30).replace(" ", " #", 14 if i % 50 == 0 else 0)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    cutoffs = quality_rules.learn_cutoffs(docs, labels)
    assert cutoffs[0, "symbols_per_word"] == 0.5  # 0.2 would reject 2% of the good texts, more than the rate's part
    assert cutoffs[0, "capitals"] == 0.2 and cutoffs[0, "repeated_lines"] == 0.2
    assert {band for band, _ in cutoffs} == {0}
    # Too few texts prove nothing.
    assert quality_rules.learn_cutoffs(docs.where("doc_id < 100"), labels) == {}
    judged = spark.createDataFrame([(1, words(1, 30)), (2, words(2, 30).replace(" ", " #"))], "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.keep_good(judged, cutoffs).collect()] == [1]


def test_rows_of_full_shards_go_on_clockwise():
    rng = np.random.default_rng(8)
    shards = 7
    owners = sharding.ring_owners(shards)
    rows = rng.poisson(2, len(owners)).tolist()
    rows[100] = 4000  # one cell with about a third of all rows
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    expected, waiting = {}, []
    for cell, n in enumerate(rows):
        for rank in range(n):
            if room[owners[cell]]:
                room[owners[cell]] -= 1
                expected[cell, rank] = owners[cell]
            else:
                waiting.append((cell, rank))
    for cell, rank in waiting:
        at = cell
        while not room[owners[at]]:
            at = (at + 1) % len(owners)
        room[owners[at]] -= 1
        expected[cell, rank] = owners[at]

    placed, slots = {}, [[] for _ in range(shards)]
    for cell, first, last, shard, slot in sharding.fill_ring(owners, rows, shards):
        for rank in range(first, last + 1):
            placed[cell, rank] = shard
            slots[shard].append(slot + rank - first)
    assert placed == expected
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert all(old == new or new == shards for old, new in zip(owners, sharding.ring_owners(shards + 1)))
