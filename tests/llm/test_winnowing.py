from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from equiscreen.llm.winnowing import as_text, fingerprint, fingerprints, likeness


def selected_by_hand(hashes: list[int], window: int) -> list[int]:
    """Position of the rightmost smallest hash of each window, each position once."""
    found = []
    for start in range(max(1, len(hashes) - window + 1) if hashes else 0):
        part = hashes[start:start + window]
        best = start + max(i for i, h in enumerate(part) if h == min(part))
        if best not in found:
            found.append(best)
    return found


@pytest.mark.parametrize("gram,window", [(1, 1), (3, 4), (5, 7), (8, 16)])
def test_equals_brute_force(spark, prose, odd_rows, gram, window):
    rng = random.Random(5)
    texts = [t for _, t, *_ in odd_rows if t and len(t) < 10_000] + ["a" * 40, "ab" * 30, "\U0001f600" * 9 + "x", "\n\r\n a"]
    texts += [prose(i, rng.randint(1, 60))[:rng.randint(1, 90)] for i in range(30)]
    for text, found in spark.createDataFrame([(t,) for t in texts], "text string").select(
            "text", fingerprint(F.col("text"), gram, window)).collect():
        grams = [text[i:i + gram] for i in range(len(text) - gram + 1)] or [text]
        hashes = [r[0] & 0x7FFFFFFF for r in spark.createDataFrame([(g,) for g in grams], "g string").select(F.hash("g")).collect()]
        assert [tuple(s) for s in found] == [(i, hashes[i]) for i in selected_by_hand(hashes, window)], text


def test_long_common_passages_are_found(spark, prose):
    """A shared passage of gram + window - 1 characters gives a common hash at the right places."""
    shared = prose(7, 30)[:23]
    one, other = prose(8, 50) + shared + prose(9, 50), prose(10, 80) + shared + prose(11, 5)
    a, b = (row[0] for row in spark.createDataFrame([(one,), (other,)], "t string").select(fingerprint(F.col("t"), 8, 16)).collect())
    shift = other.index(shared) - one.index(shared)
    assert {(p + shift, h) for p, h in a} & {(p, h) for p, h in b}


def test_likeness(spark, prose):
    text = prose(1, 400)
    pairs = [(text, text), (text, text[:len(text) * 3 // 4] + prose(2, 400)[:len(text) // 4]), (text, prose(3, 400)),
             ("", None), ("", text)]
    same, edited, different, empty, none = (r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect())
    assert same == empty == 1 and none == 0 and 0.65 < edited < 0.85 and different < 0.1


def test_odd_rows(spark, odd_rows, odd_documents, no_documents):
    found = fingerprints(odd_documents).withColumn("text", as_text(F.col("fingerprint"))).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in odd_rows)
    by_id = {r.doc_id: r.text for r in found if r.doc_id is not None}
    assert by_id[0] == by_id[1] == "" and by_id[3] == by_id[4] and len(by_id[7]) == 8
    assert fingerprints(no_documents).count() == 0
