"""Windows need full frames, closes are carried, division by zero gives NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from equiscreen.functions import full_window, ticker_window
from equiscreen.operators import technicals


def _series(spark, values):
    start = dt.date(2024, 1, 1)
    rows = [("A", start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def test_carry_forward_keeps_leading_nulls(spark):
    df = _series(spark, [None, 1.0, None, 3.0])
    got = [r.c for r in df.select(technicals.carry_forward("close").alias("c"), "date").orderBy("date").collect()]
    assert got == [None, 1.0, 1.0, 3.0]


def test_full_window_mean(spark):
    df = _series(spark, [1.0, 2.0, None, 4.0, 5.0, 6.0])
    m = full_window(F.col("close"), F.avg, ticker_window(), 3)
    got = [r.m for r in df.select("date", m.alias("m")).orderBy("date").collect()]
    assert got == [None, None, None, None, None, 5.0]


def test_zero_price_gives_null_returns(spark):
    bars = _series(spark, [0.0, 0.0, 1.0])
    feats = technicals.technical_features(bars, horizon=1)
    got = [(r.future_return, r.target) for r in feats.orderBy("date").collect()]
    assert got == [(None, None), (None, None), (None, None)]


def test_label_threshold_in_doubles(spark):
    bars = _series(spark, [100.0, 115.0]).unionByName(
        _series(spark, [100.0, 116.0]).withColumn("ticker", F.lit("B")))
    feats = technicals.technical_features(bars, horizon=1).filter(F.col("target").isNotNull())
    got = {r.ticker: r.target for r in feats.collect()}
    assert got == {"A": 0, "B": 1}
