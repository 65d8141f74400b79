"""The two classifiers: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import os
import random
import zlib

import pytest

from equiscreen.llm import quality, toxicity


def area(rows, label) -> float:
    """Share of pairs of one good and one bad row that the score puts in order."""
    good = [r.score for r in rows if label[r.doc_id] == 1]
    bad = [r.score for r in rows if label[r.doc_id] == 0]
    return sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize("query,label,least", [(quality.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.93)])
def test_held_out_documents(spark, data_root, query, label, least):
    data = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{data}/labels.parquet").collect()}
    rows = query(spark, data).collect()
    assert len(rows) == spark.read.parquet(f"{data}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert area(held, labels) > least
    assert sum(r.predicted == labels[r.doc_id] for r in held) > 0.97 * len(held)


@pytest.mark.parametrize("score,label", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_odd_rows_and_missing_labels(spark, odd_documents, no_documents, score, label):
    labels = spark.createDataFrame([(i, v, "x") for i, v in ((3, 0), (5, 1), (6, 1), (7, None), (8, 2), (3, 0))],
                                   f"doc_id long, {label} int, text string")
    for given in (labels, labels.where(f"{label} = 1"), labels.limit(0)):
        rows = score(odd_documents, given).collect()
        assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)
        assert len({r.score for r in rows if r.doc_id in (0, 1)}) == 1
    assert score(no_documents, labels).count() == 0


def one_edit(word: str, term: str) -> bool:
    """Whether one inserted, missing or wrong letter, or a swap of neighbours, turns ``term`` into ``word``."""
    letters = "abcdef"
    shorter = {term[:i] + term[i + 1:] for i in range(len(term))}
    wrong = {term[:i] + x + term[i + 1:] for i in range(len(term)) for x in letters}
    longer = {term[:i] + x + term[i:] for i in range(len(term) + 1) for x in letters}
    swapped = {term[:i] + term[i + 1] + term[i] + term[i + 2:] for i in range(len(term) - 1)}
    return word in shorter | wrong | longer | swapped


def test_lexicon_equals_edit_distance():
    rng, terms = random.Random(1), ("abcde", "abc", "bcdefa", "ccabdd")
    lexicon = toxicity.Lexicon(terms)
    for _ in range(20_000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 2)):
            i = rng.randint(0, len(word))
            if rng.random() < 0.3:
                word[i:i + 2] = word[i:i + 2][::-1]
            else:
                word[i:i + rng.randint(0, 1)] = rng.choices("abcdef", k=rng.randint(0, 1))
        word = "".join(word)
        near = any(len(t) >= toxicity.FUZZY_LETTERS and one_edit(word, t) for t in terms)
        assert lexicon.match(word) == (toxicity.EXACT if word in terms else toxicity.MISSPELLED if near else 0), word


def test_beginnings_and_ordinary_words():
    lexicon = toxicity.Lexicon(("stemx*", "clown"), known=frozenset(["crown"]))
    assert [lexicon.match(w) for w in ("stemxed", "stemyed", "stem", "clowns", "crown", "frown")] == [1, 2, 2, 2, 0, 0]


def test_disguised_terms():
    # Misspellings made up for the test.
    lexicon = toxicity.Lexicon(("idiot", "moron", "stupid", "scum"))
    for word in ("id1ot", "mor0n", "st*pid", "idoit", "$tupid", "sc*m", "0idiot"):
        assert any(toxicity.evidence(f"you {word}!", lexicon)), word
    assert not any(toxicity.evidence("a scam, 5 drums and b2b", lexicon))
    assert toxicity.evidence("idiot!you", lexicon)[0] > 0


def test_quotation_counts_apart_from_abuse():
    lexicon = toxicity.Lexicon(("clown",))
    own = toxicity.evidence("You clown, you utter clown", lexicon)
    quote = toxicity.evidence('He wrote "you clown" and then “clown” again', lexicon)
    assert own[0] > 0 and own[2] == 0 and own[3] > 0
    assert quote[0] == 0 and quote[2] > 0 and quote[3] == 0


def test_quotations_of_any_length():
    lexicon, long = toxicity.Lexicon(("clown",)), "word " * 60
    inside = (f'"{long} clown {long}"', f"\u201c{long} clown \u201d", f'\u201e{long} "x clown" {long}\u201c', f"\u00bb clown {long}\u00ab")
    outside = (f'"{long}" you clown, she said "no"', f'"{long}\nyou clown, she said "no', "\u201cno\u201d clown \u201cno\u201d", '" clown')
    assert all(toxicity.evidence(t, lexicon)[2] and not toxicity.evidence(t, lexicon)[0] for t in inside)
    assert all(toxicity.evidence(t, lexicon)[0] and not toxicity.evidence(t, lexicon)[2] for t in outside)


def test_every_rare_term_is_learned(spark):
    """Thousands of toxic terms, each far rarer than the ordinary words around it."""
    rng = random.Random(8)
    rare = ["".join(rng.choices("bcdfgklmnprst", k=9)) for _ in range(6000)]
    plain = ["".join(rng.choices("aeiouhw", k=7)) for _ in range(300)]
    rows = [(" ".join(w for term in rare[i % 200::200] for w in (rng.choice(plain), term)), 1.0) for i in range(2000)]
    rows += [(" ".join(rng.choices(plain, k=60)), 0.0) for _ in range(4000)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label double"))
    assert set(rare) <= set(lexicon.terms) and not set(plain) & set(lexicon.terms)
