"""Macro grid fill modes, ratios, classification and feature expansion."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from equiscreen.operators import macro

MON = dt.date(2025, 1, 6)


def _obs(spark, rows):
    return spark.createDataFrame(rows, "series string, source string, date date, value double")


def _saturday_case(spark):
    rows = [("SPY", "market", MON + dt.timedelta(days=i), 100.0 + i) for i in (0, 1, 2, 3, 4, 7)]
    rows += [("TLT", "market", MON + dt.timedelta(days=i), 50.0) for i in (0, 7)]
    rows += [("B", "market", MON + dt.timedelta(days=5), 7.0)]
    return _obs(spark, rows)


def _values(df):
    return {(r.series, r.date): r.value for r in df.collect()}


def test_saturday_value_reaches_monday_only_when_values_carry(spark):
    obs = _saturday_case(spark)
    next_monday = MON + dt.timedelta(days=7)
    by_value = _values(macro.business_day_grid(obs, "value"))
    by_row = _values(macro.business_day_grid(obs, "row"))
    assert by_value[("B", next_monday)] == 7.0
    assert by_row[("B", next_monday)] is None
    assert by_row[("TLT", MON + dt.timedelta(days=1))] is None
    assert by_value[("TLT", MON + dt.timedelta(days=1))] == 50.0


def test_ratios_skip_absent_legs(spark):
    grid = macro.grid_with_ratios(_saturday_case(spark), "value")
    names = {r.series for r in grid.select("series").distinct().collect()}
    assert names == {"SPY", "TLT", "B", "ratio_risk_on_off"}
    got = _values(grid)
    assert got[("ratio_risk_on_off", MON)] == 100.0 / 50.0


def test_row_grid_matches_pandas(spark, small_dir):
    """Brute force: pandas carries the latest observed row over a Monday-Friday grid."""
    raw = spark.read.parquet(f"{small_dir}/macro_obs.parquet")
    obs = macro.clean_observations(raw)
    got = _values(macro.business_day_grid(obs, "row"))
    pdf = obs.toPandas()
    pdf["date"] = pd.to_datetime(pdf["date"])
    wide = pdf.pivot(index="date", columns="series", values="value").sort_index()
    grid = wide.resample("B").ffill().dropna(how="all")
    want = {}
    for d, row in grid.iterrows():
        for s, v in row.items():
            want[(s, d.date())] = None if pd.isna(v) else float(v)
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def test_classification(spark):
    obs = _obs(spark, [("^VIX", "market", MON, 1.0), ("UNRATE", "economic", MON, 1.0),
                       ("HYG", "market", MON, 1.0), ("LQD", "market", MON, 1.0), ("XLK", "market", MON, 1.0)])
    got = {r.series: (r.kind, r.is_stress, r.has_accel)
           for r in macro.classify(macro.catalog_with_ratios(obs)).collect()}
    assert got == {"^VIX": ("rate", True, False), "UNRATE": ("economic", False, False),
                   "HYG": ("price", False, False), "LQD": ("price", False, False),
                   "XLK": ("price", False, False), "ratio_credit_spread": ("rate", True, False)}


def test_feature_names_by_kind(spark):
    rows = [("SPY", "market", MON + dt.timedelta(days=i), 100.0 + i) for i in range(40)]
    rows += [("^TNX", "market", MON + dt.timedelta(days=i), 4.0) for i in range(40)]
    feats = macro.macro_features(_obs(spark, rows))
    names = {r.feature for r in feats.select("feature").distinct().collect()}
    assert "SPY_21D_ret" in names and "^TNX_Level" in names and "^TNX_21D_diff" in names
    assert "SPY_Level" not in names and "SPY_252D_ret" not in names


def test_series_are_dealt_to_several_tasks(spark):
    grid = spark.createDataFrame([(name, dt.date(2024, 1, 1), 1.0) for name in "abcdefgh"], "series string, date date, value double")
    tasks = macro._window_columns(grid).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 1
