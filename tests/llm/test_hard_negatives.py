from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from equiscreen.llm.hard_negatives import hard_negatives, hilbert_keys

ROW = "vec_id long, embedding array<float>, label int, score string"


def by_hand(rows, positives, negatives):
    """All results from all pairs of rows; an id counts once."""
    known = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v):
            terms = [float(np.floor(256 * float(np.float32(x)))) for x in v]
            known[i] = min(known.get(i, (label, terms)), (label, terms))
    width = max(len(t) for _, t in known.values())
    known = {i: (label, np.pad(t, (0, width - len(t)))) for i, (label, t) in known.items()}
    found = set()
    for a, (label, q) in known.items():
        if a % 5:
            continue
        scored = sorted((-int(q @ v), i, other) for i, (other, v) in known.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            window = [(n, j) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            found |= {(a, i, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(window[:negatives])}
    return found


@pytest.mark.parametrize("block_rows,ask_batch", [(7, 40), (1024, 8192)])
def test_equals_brute_force(spark, block_rows, ask_batch):
    rng = random.Random(4)
    centres = [[rng.gauss(0.1, 0.3) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.15) for c in centres[i % 4]], (i + (i % 11 == 0)) % 4, "x") for i in range(260)]
    rows += [(300 + i, rows[7][1], i % 3, None) for i in range(60)]     # copies under two labels and more
    rows += [(5, [0.5] * 6, 1, None), (5, [0.5] * 6, 1, None), (1000, None, 1, None), (1005, [float("nan")] * 6, 1, None),
             (1010, [None] * 6, 1, None), (None, [0.5] * 6, 1, None), (1015, [1.0] * 6, None, None), (1020, [], 2, None),
             (1025, [2.0], 2, None), (1030, [0.1] * 6, 77, None), (1035, [float("-inf")] * 6, 0, None)]
    found = hard_negatives(spark.createDataFrame(rows, ROW), F.col("vec_id") % 5 == 0, block_rows=block_rows, ask_batch=ask_batch)
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) and set(result) == by_hand(rows, 5, 3)


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0], 1, None)], ROW)
    assert hard_negatives(one, F.lit(True)).count() == 0
    assert hard_negatives(one.limit(0), F.lit(True)).count() == 0
    three = spark.createDataFrame([(0, [1.0], 1, None), (1, [1.0], 1, None), (2, [0.75], 2, None)], ROW)
    assert [tuple(r) for r in hard_negatives(three, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 49152)]


@pytest.mark.parametrize("dimensions,bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
