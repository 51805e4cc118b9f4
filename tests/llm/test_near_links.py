"""Small groups of fingerprints are compared at once instead of bit by bit."""

import numpy as np

from shopledger.llm import simhash


def test_small_groups_need_one_pass(monkeypatch):
    passes, joined = [], simhash._Forest.joined
    monkeypatch.setattr(simhash._Forest, "joined", lambda self, *ranges: passes.append(1) or joined(self, *ranges))
    random = np.random.default_rng(7)
    first = random.integers(0, 1 << 60, 500, np.uint64) << np.uint64(4)
    # In each group the second differs from the first in two bits, the third in most.
    values = np.sort(np.stack([first, first ^ np.uint64(3), ~first], axis=1), axis=1)
    groups = np.repeat(np.arange(500), 3)
    found = simhash.trie_join(groups, values.ravel(), 4)
    expected = []
    for g, group in enumerate(values):
        for i, value in enumerate(group):
            expected.append(3 * g + next(j for j, other in enumerate(group) if int(value ^ other).bit_count() <= 4))
    assert found.tolist() == expected
    assert len(passes) <= 1
