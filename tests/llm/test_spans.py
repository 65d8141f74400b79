from __future__ import annotations

import random
import re

import numpy as np
import pytest

from equiscreen.llm import personal_data, secrets

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_addresses_equal_the_plain_patterns():
    rng = random.Random(2)
    parts = [*"a.@-1+ 9(%é", "@", ".", "25", "300", "007"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 18)))
        spans = personal_data.base_spans(text)
        assert [s[1:] for s in spans if s[0] == 0] == [m.span() for m in EMAIL.finditer(text)], text
        assert [s[1:] for s in spans if s[0] == 1] == [
            m.span() for m in IP.finditer(text) if max(map(int, m.group().split("."))) <= 255], text


def test_cards_and_phones():
    # Made-up numbers; the first card's checksum holds, the second's doesn't.
    text = "x 4539 1488 0343 6467 y 4539148803436468 +1 (202) 555-0143, +12"
    assert [(k, text[a:b]) for k, a, b in personal_data.base_spans(text)] == [
        (2, "4539 1488 0343 6467"), (3, "+1 (202) 555-0143")]


def test_a_number_written_in_another_way_is_found(spark):
    # Made-up phone numbers.
    rows = [(i, f"call +1 ({200 + i}) 555-{1000 + 7 * i} or write, version 2.{i} of {i}") for i in range(60)]
    rows.append((99, "call +1 (202) 555-0143 today; later again 202-555-0143, version 2.0"))
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    text = rows[-1][1]
    assert [text[s.start:s.end] for s in found[99].base] == ["+1 (202) 555-0143"]
    assert [text[s.start:s.end] for s in found[99].spans] == ["+1 (202) 555-0143", "202-555-0143"]
    assert all(found[i].spans == found[i].base for i in range(60))


def matches(text: str) -> list[tuple]:
    """Base spans by the plain rules."""
    found = []
    for order, (rule, pattern) in enumerate((r, re.compile(r.pattern)) for r in secrets.BASE_RULES):
        found += [(m.start(), order, m.end(), rule.kind) for m in pattern.finditer(text)
                  if len(m.group(rule.group)) >= rule.min_length]
    return [(s, e, k) for s, _, e, k in sorted(found)]


def test_secrets_equal_the_plain_patterns(spark):
    rng = random.Random(8)
    # Made-up credentials in random surroundings.
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", '"', "'", "abcd1234", "short", "AKIA", "AKIAZZ99XX88YY77",
             "0f" * 16, "0f" * 15, "\U0001f600", "é", "\n", "tok", "en", "akia"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14)))) for i in range(3000)]
    rows += [(None, 'token = "abcdefgh1"'), (5000, None)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), secrets.BASE_RULES).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for row in found:
        assert [tuple(s[n] for n in ("start", "end", "kind")) for s in row.spans] == matches(texts[row.doc_id] or ""), texts[row.doc_id]
    assert sum(len(r.spans) for r in found) > 300


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]+") == []
    assert secrets.trigram_query("AKIA[A-Z]+") == [[{"aki", "kia"}]]
    assert secrets.trigram_query("(?:abcd|xyz)[0-9]+end") == [[{"abc", "bcd"}, {"xyz"}], [{"end"}]]
    assert secrets.trigram_query("(ab|xyz)[0-9]+") == []


@pytest.mark.parametrize("find", [personal_data.find_personal_data, secrets.find_secrets])
def test_odd_rows(find, odd_documents, no_documents):
    rows = find(odd_documents).collect()
    assert len(rows) == odd_documents.count() and not any(r.spans for r in rows)
    assert find(no_documents).count() == 0


def test_counted_observations_train_the_same_field():
    """Many copies of a text give the same kinds of observations, and their counts the weight of the copies."""
    texts = ["card 4111 1111 1111 1111, again 4111-1111-1111-1111", "mail a@b.de or 10.0.0.1, 10.0.0.1", "call +49 30 1234567 no 5"]
    once = [(t, personal_data.base_spans(t)) for t in texts]
    whole = personal_data.observations(personal_data.build_graph(once * 50))
    x, labels, counts = personal_data.observations(personal_data.build_graph(once))
    assert (whole[0] == x).all() and (whole[1] == labels).all() and (whole[2] == 50 * counts).all()
    one, other = personal_data.train(x, labels, counts), personal_data.train(*whole)
    assert np.allclose(one.unary, other.unary) and np.allclose(one.skip, other.skip) and np.diag(one.skip).min() > 0
    spread = [np.repeat(a, counts, axis=0) for a in (x, labels)]
    assert np.allclose(personal_data.train(*spread, np.ones(counts.sum(), int)).chain, one.chain)
