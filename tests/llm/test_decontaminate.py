from __future__ import annotations

import random

from equiscreen.llm.decontaminate import leaks


def replaced(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_leaks_with_replaced_words(spark, prose):
    items = [(i, prose(100 + i, 12 + i)) for i in range(20)] + [(90, None), (91, "one two three"), (None, prose(7, 9)), (92, prose(105, 17))]
    docs = []
    for i, item in items[:20]:
        around = prose(500 + i, 30), prose(600 + i, 30)
        docs += [(10 * i, f"{around[0]} {item}\n{around[1]}"), (10 * i + 1, f"{around[0]} {replaced(item, 6).upper()} {around[1]}"),
                 (10 * i + 2, f"{around[0]} {replaced(item, 3)}"), (10 * i + 3, f"{around[0]} {' '.join(item.split()[:6])} {around[1]}")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    expected = {(10 * i + k, i) for i in range(20) for k in (0, 1)} | {(50 + k, 92) for k in (0, 1)}
    assert {(r.doc_id, r.item_id) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.similarity == 1 and r.start_word == 30 for r in rows if r.doc_id % 10 == 0)


def test_any_fifth_word_may_differ(spark, prose):
    rng, item = random.Random(1), prose(3, 30).split()
    docs = []
    for i in range(80):
        words = list(item)
        for place in rng.sample(range(30), 6):
            words[place] = f"other{i}"
        docs.append((i, " ".join(words)))
    found = leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                  spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert found.count() == 80


def test_added_and_dropped_words_and_long_parts(spark, prose):
    item, around = prose(4, 60).split(), prose(5, 20).split()
    docs = [item[:30] + ["added"] + item[30:], item[:30] + item[31:], item[:20] + ["two", "more"] + item[20:40] + item[41:],
            item[10:55], item[:8], around]
    rows = leaks(spark.createDataFrame([(i, " ".join(around + d + around)) for i, d in enumerate(docs)], "doc_id long, text string"),
                 spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.same_words for r in rows} == {0: 60, 1: 59, 2: 59, 3: 45}
    assert all(r.start_word == 20 and r.similarity > 0.95 for r in rows)


def test_short_items_are_whole_lines(spark):
    docs = [(1, "Some words first.\n- Forty two!\nmore"), (2, "They are forty two"), (3, "forty two"), (4, None), (None, "forty two")]
    rows = leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                 spark.createDataFrame([(7, "Forty-two."), (8, "..."), (9, "")], "item_id long, text string")).collect()
    assert sorted(map(tuple, rows)) == [(1, 7, 3, 2, 2, 1.0), (3, 7, 0, 2, 2, 1.0)]


def test_equals_brute_force(spark):
    """Whole items with replaced words, against every item at every place of every document."""
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [(i, rng.choices(vocabulary, k=rng.randint(5, 12))) for i in range(12)]
    docs = []
    for i in range(150):
        words = rng.choices(vocabulary, k=rng.randint(0, 25))
        part = [rng.choice(vocabulary) if rng.random() < 0.15 else w for w in rng.choice(items)[1]]
        docs.append((i, words[:9] + part + words[9:]))
    expected = {(d, i) for d, words in docs for i, item in items for at in range(len(words) - len(item) + 1)
                if sum(a == b for a, b in zip(item, words[at:])) >= 0.8 * len(item) - 1e-9}
    found = leaks(spark.createDataFrame([(d, " ".join(w)) for d, w in docs], "doc_id long, text string"),
                  spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")).collect()
    # Added and dropped words may make further overlaps, which have as many equal words.
    assert expected <= {(r.doc_id, r.item_id) for r in found}
    assert all(r.same_words >= 0.8 * r.item_words - 1e-9 and r.similarity >= 0.8 for r in found)


def test_odd_rows(spark, odd_documents, no_documents):
    benchmark = odd_documents.selectExpr("doc_id as item_id", "text", "score")
    rows = leaks(odd_documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(3, 3), (3, 4), (4, 3), (4, 4), (5, 5), (7, 7)}
    assert leaks(no_documents, benchmark).count() == leaks(odd_documents, benchmark.limit(0)).count() == 0
