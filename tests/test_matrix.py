"""Narrow rows of the model matrix: one value, or all of them, at their ordinals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from equiscreen.operators import matrix


def test_each_value_is_read_at_its_ordinal(spark):
    own = [float(i) for i in range(12)]
    rows = spark.createDataFrame([(own, [100.0, None, 102.0])], "own array<double>, cells array<double>")
    got = rows.select(matrix.all_values().alias("all"),
                      F.transform(F.sequence(F.lit(1), F.lit(15)), matrix.value_at).alias("single")).first()
    assert got["all"] == got["single"] == [*own[:5], 100.0, None, 102.0, *own[5:]]


def test_days_are_dealt_by_split_and_ticker_before_they_are_expanded(spark):
    numbers = ", ".join(f"{c} double" for c in matrix.ROW_FEATURES)
    rows = spark.createDataFrame(
        [(t, dt.date(2024, 1, d), None if d == 4 else d % 2, None if d == 4 else 0.1, *[float(d)] * 12)
         for t in "ABCDEF" for d in (1, 2, 3, 4)], f"ticker string, date date, target int, future_return double, {numbers}")
    macro = spark.createDataFrame([("m", dt.date(2024, 1, d), 10.0 * d) for d in (2, 4)], "feature string, date date, value double")
    long = matrix.model_matrix(rows, macro, 5).withColumn("task", F.spark_partition_id()).collect()
    assert len(long) == 6 * 4 * 13
    homes = {}
    for r in long:
        homes.setdefault((r.split, r.ticker), set()).add(r.task)
    assert len(homes) == 12 and all(len(tasks) == 1 for tasks in homes.values())
    assert [r.value for r in sorted(long, key=lambda r: r.date) if (r.ticker, r.feature) == ("A", "m")] == [None, 20.0, 20.0, 40.0]
    plan = matrix.model_matrix(rows, macro, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("RepartitionByExpression")
