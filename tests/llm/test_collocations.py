from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from equiscreen.llm.collocations import collocations, phrase_counts

ROW = "doc_id long, text string, lang string, phrase string, n int"


def counted(rows):
    """Counts of all phrases and all words per language, from every piece."""
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]", piece) if w]
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                found[lang or "und"].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return found, total


def by_hand(rows, min_count, top):
    result = []
    for lang, f in counted(rows)[0].items():
        n, scored = counted(rows)[1][lang], []
        common = {p: a for p, a in f.items() if a >= min_count and " " in p}
        for phrase, a in common.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {q} " and len(q) > len(phrase) and 100 * b >= 100 * a for q, b in common.items()):
                continue
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top])]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["The", "of", "sea", "É", "日本", "zu", "x1", "ship", "wind", "a"]
    rows = [(i, " ".join(rng.choices(words, range(10, 0, -1), k=rng.randint(0, 60))) + rng.choice([".", "\n", " , ", "\t"])
             + "Out of the blue sea ship", rng.choice(["en", "de", None]), "x", 1) for i in range(300)]
    return rows + [(None, None, None, None, None), (1, "", "en", None, None), (2, " \t .. ", "fr", None, None)] + rows[:3]


@pytest.mark.parametrize("group_leaves", [40, 200_000])
def test_counts_equal_brute_force(spark, rows, group_leaves):
    """With a small budget, heavy prefixes are extended to several words and spread over many groups."""
    counts, totals = phrase_counts(spark.createDataFrame(rows, ROW), min_count=5, group_leaves=group_leaves)
    found, total = counted(rows)
    assert sorted(map(tuple, counts.collect())) == sorted((lang, p, c) for lang, f in found.items() for p, c in f.items() if c >= 5)
    assert {r.lang: r.n for r in totals.collect()} == {k: v for k, v in total.items() if v}


@pytest.mark.parametrize("min_count,top", [(5, 2000), (8, 20)])
def test_collocations_equal_brute_force(spark, rows, min_count, top):
    found = collocations(spark.createDataFrame(rows, ROW), min_count=min_count, top=top)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, min_count, top)


def test_scores_past_64_bits(spark, monkeypatch):
    """Counts as a very large corpus would give them."""
    from equiscreen.llm import collocations as module

    big = 3 * 10**12
    counts = spark.createDataFrame([("en", "a", big), ("en", "b", big + 7), ("en", "a b", big - 1)], "lang string, phrase string, f long")
    totals = spark.createDataFrame([("en", 10**13 + 1)], "lang string, n long")
    monkeypatch.setattr(module, "phrase_counts", lambda *_: (counts, totals))
    row = collocations(counts).first()
    assert row.score == 1000 * (big - 1) * (10**13 + 1) // (big * (big + 7))


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], ROW)).count() == 0
