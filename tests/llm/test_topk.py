from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from equiscreen.llm.topk import nearest


def test_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.3, 1.0, -1.1]) for _ in range(6)]) for i in range(300)]
    rows += [(1000, None), (1001, [float("nan")] * 6), (1002, [None] * 6), (None, [0.5] * 6), (1003, [float("-inf")] * 6),
             (1004, []), (1005, [2.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 5 == 0, k=4, query_block=20)
    whole = [(i, np.pad(np.floor(256 * np.array(v, np.float32).astype(float)), (0, 6 - len(v))))
             for i, v in rows if i is not None and i not in (1000, 1001, 1002, 1003)]
    expected = set()
    for i, q in whole:
        if i % 5 == 0:
            best = sorted((-int(q @ v), j) for j, v in whole if j != i)[:4]
            expected |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(one, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 32768)]
    assert nearest(one.where("vec_id > 5"), F.lit(True)).count() == 0
