from __future__ import annotations

import random
from itertools import combinations

from equiscreen.llm import line_dedup


def lines(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("aeglnrst", k=6)) for _ in range(rng.randint(5, 12))) + "\n" for _ in range(n)]


def test_units_are_the_text(prose):
    for text in (prose(1, 300), "", "\n\n", "a. b", "One two three four. x\ny z! Last", " \n.", "é " * 50):
        assert "".join(unit for unit, *_ in line_dedup.units(text)) == text


def test_longest_run_in_order():
    rng = random.Random(4)
    for _ in range(300):
        places = rng.sample(range(20), rng.randint(0, 8))
        run = [places[i] for i in line_dedup.in_order(places)]
        best = max(n for n in range(len(places) + 1)
                   if any(list(c) == sorted(c) for c in combinations(places, n)))
        assert run == sorted(run) and len(run) == best


def test_later_documents_lose_shared_passages(spark):
    passage, other = lines(1, 8), lines(2, 6)
    own = {i: lines(100 + i, 6) for i in range(40)}
    docs = {0: own[0] + passage + own[1], 1: own[2] + other}
    docs |= {i: own[i][:3] + passage + own[i][3:] for i in range(3, 30)}            # one passage in many documents
    docs |= {30: own[30] + passage[:4] + own[31] + other, 31: docs[0], 32: own[32], 33: ["short text here\n", *own[33]],
             34: ["short text here\n", *own[34]]}
    expected = {i: "".join(own[i]) for i in range(3, 30)} | {30: "".join(own[30] + own[31]), 31: ""}
    rows = [(i, "".join(d), "kept") for i, d in docs.items()]
    random.Random(1).shuffle(rows)
    got = line_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5))
    assert got.columns == ["doc_id", "text", "digest", "removed_words"]
    for r in got.collect():
        text = "".join(docs[r.doc_id])
        assert r.text == expected.get(r.doc_id, text) and r.digest == "kept"
        assert r.removed_words == len(text.split()) - len(r.text.split())


def test_lines_in_another_order_are_no_aligned_block(spark):
    a = lines(7, 6)
    rows = [(0, "".join(a)), (1, "".join(reversed(a)))]
    got = {r.doc_id: r.text for r in line_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"),
                                                            block_words=30).collect()}
    assert got[1] == rows[1][1]


def cut(spark, *texts: str) -> list[str]:
    rows = line_dedup.cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_short_lines_are_units_of_their_own(spark):
    long_line, poem = " ".join(lines(20, 8)).replace("\n", "") + "\n", "".join(f"{w} falls\n" for w in "rain snow hail dusk night dew".split())
    own = ["".join(lines(21 + i, 2)) for i in range(4)]
    got = cut(spark, f"Title A\n{long_line}", f"Title B\n{long_line}", own[0] + poem + own[1], own[2] + poem + own[3])
    assert got[1] == "Title B\n" and got[3] == own[2] + own[3]


def test_texts_without_spaces(spark):
    # Made-up sentences: random letters of each script.
    rng = random.Random(5)
    for first, end in (("\u4e00", "\u3002"), ("\u0e01", " ")):
        a, b, c = ("".join(chr(ord(first) + rng.randrange(40)) for _ in range(30)) + end for _ in range(3))
        assert cut(spark, a + b, c + b) == [a + b, c]


def test_passages_in_another_order_than_in_their_first_document(spark):
    one, two = "".join(lines(30, 5)), "".join(lines(31, 5))
    assert cut(spark, two + one, one + two, one + two) == [two + one, "", ""]
    short = [" ".join(line.split()[:5]) + "\n" for line in lines(32, 12)]
    mixed = short[::-1]
    assert cut(spark, "".join(mixed), "".join(short), "".join(short))[1:] == ["".join(short), ""]


def test_equals_brute_force(spark):
    """Documents of long lines in any order, some shared: a line goes if any earlier document has it."""
    rng, pool = random.Random(7), [" ".join(lines(200 + i, 3)).replace("\n", " ") + "\n" for i in range(60)]
    docs = [[rng.choice(pool) if rng.random() < 0.5 else " ".join(lines(1000 + 20 * i + k, 3)).replace("\n", " ") + "\n"
             for k in range(rng.randint(0, 12))] for i in range(80)]
    seen, expected = set(), []
    for doc in docs:
        expected.append("".join(line for line in doc if line not in seen))
        seen.update(doc)
    assert cut(spark, *map("".join, docs)) == expected


def test_odd_rows(odd_documents, odd_rows, no_documents):
    rows = line_dedup.cut_repeats(odd_documents).collect()
    assert len(rows) == len(odd_rows)
    texts = sorted(((r.doc_id, r.text) for r in rows), key=str)
    assert texts == sorted(((i, "" if i == 4 else t) for i, t, *_ in odd_rows), key=str)
    assert line_dedup.cut_repeats(no_documents).count() == 0
