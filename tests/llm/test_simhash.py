from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from equiscreen.llm import simhash
from equiscreen.llm.graph import connected


def components(prints: list[int], distance: int) -> list[int]:
    """Smallest index reachable, over all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def test_fingerprint_is_the_majority_of_shingle_hashes(prose):
    text = prose(4, 60).upper() + "ÉTÉ"
    words = text.translate({c: c + 32 for c in range(65, 91)}).split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two\twords") == xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("cell_rows", [1000, 7])
def test_links_connect_the_same_groups_as_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    rng = random.Random(11)
    prints = {0}
    for _ in range(12):
        center = rng.getrandbits(64)
        for _ in range(25):
            flipped = center
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                flipped ^= 1 << bit
            prints.add(flipped)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = connected(simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")))
    roots = {r.node: r.root for r in found.collect()}
    groups = Counter(roots.get(p, p) for p in signed)
    expected = Counter(components(prints, 3))
    assert sorted(groups.values()) == sorted(expected.values())
    same = {}
    for p, e in zip(signed, components(prints, 3)):
        assert same.setdefault(e, roots.get(p, p)) == roots.get(p, p)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert {(r.node, r.root) for r in connected(links).collect()} == {(i, 0) for i in range(1, 201)}


def test_odd_rows(odd_documents, no_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    groups = sorted(((r.doc_id, r.component_id) for r in rows), key=str)
    assert groups == sorted([(0, 0), (1, 0), (2, 0), (3, 3), (3, 3), (4, 3), (5, 5), (6, 6), (7, 7), (None, 3), (None, 0)], key=str)
    assert {r.fingerprint for r in rows if r.component_id == 0} == {"0" * 16}
    assert simhash.near_duplicates(no_documents).count() == 0
