"""Delivery merge, quality counts and the idempotent upsert of the final bar table."""

from __future__ import annotations

import datetime as dt

from equiscreen.operators import bars
from equiscreen.plans import prices
from equiscreen.plans.prices import merge_into_final
from equiscreen.sources.tables import RAW_SCHEMAS

D1, D2 = dt.date(2025, 1, 6), dt.date(2025, 1, 7)
T1, T2, T3 = (dt.datetime(2025, 1, 6, 12), dt.datetime(2025, 1, 6, 20), dt.datetime(2025, 1, 8, 9))
NAN = float("nan")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["daily_bars"])


def _rows():
    return [
        ("A", D1, 10.0, 11.0, 9.0, 10.0, 10.0, 100, T1),     # provisional
        ("A", D1, 10.0, 12.0, 9.0, 11.0, 11.0, 300, T2),     # final
        ("A", D1, 10.0, 12.0, 9.0, 11.0, 11.0, 300, T2),     # exact repeat
        ("A", D2, 11.0, 11.0, 11.0, NAN, NAN, None, T3),
        ("B", D1, 0.0, 0.0, 0.0, 0.0, 0.0, 5, T1),
    ]


def test_latest_delivery_wins_and_nan_is_null(spark):
    got = {(r.ticker, r.date): r for r in bars.final_bars(_raw(spark, _rows())).collect()}
    assert len(got) == 3
    assert got[("A", D1)].close == 11.0 and got[("A", D1)].volume == 300
    assert got[("A", D2)].close is None and got[("A", D2)].adj_close is None
    assert got[("B", D1)].close == 0.0


def test_quality_report_counts(spark):
    r = bars.quality_report(_raw(spark, _rows())).filter("ticker = 'A'").collect()[0]
    assert (r.rows, r.repeated_rows, r.bar_days, r.redelivered_days) == (4, 1, 2, 1)
    assert (r.nan_close, r.null_close, r.zero_price, r.null_volume) == (1, 0, 0, 1)
    b = bars.quality_report(_raw(spark, _rows())).filter("ticker = 'B'").collect()[0]
    assert b.zero_price == 1


def test_upsert_is_idempotent_and_keeps_newest(spark, tmp_path):
    path = str(tmp_path / "final")
    first = {(r.ticker, r.date): r.close for r in merge_into_final(spark, _raw(spark, _rows()), path).collect()}
    again = {(r.ticker, r.date): r.close for r in merge_into_final(spark, _raw(spark, _rows()), path).collect()}
    assert first == again
    older = _raw(spark, [("A", D1, 1.0, 1.0, 1.0, 1.0, 1.0, 1, T1)])
    newer = _raw(spark, [("A", D2, 12.0, 12.0, 12.0, 12.0, 12.0, 7, dt.datetime(2025, 1, 9))])
    merge_into_final(spark, older, path)
    after = {(r.ticker, r.date): r.close for r in merge_into_final(spark, newer, path).collect()}
    assert after == {("A", D1): 11.0, ("A", D2): 12.0, ("B", D1): 0.0}


def test_history_window_drops_open_bar(spark):
    rows = [("A", dt.date(2025, 12, 30), 1.0, 1.0, 1.0, 1.0, 1.0, 1, T1),
            ("A", dt.date(2025, 12, 29), 1.0, 1.0, 1.0, 1.0, 1.0, 1, T1),
            ("A", dt.date(2022, 12, 31), 1.0, 1.0, 1.0, 1.0, 1.0, 1, T1),
            ("A", dt.date(2022, 12, 30), 1.0, 1.0, 1.0, 1.0, 1.0, 1, T1)]
    got = sorted(r.date for r in bars.closed_history(_raw(spark, rows)).collect())
    assert got == [dt.date(2022, 12, 31), dt.date(2025, 12, 29)]


def _many(spark):
    return _raw(spark, [(f"T{i}", D1, 1.0, 1.0, 1.0, 1.0, 1.0, i, T1) for i in range(400)])


def _largest_file(spark, pattern):
    rows = spark.read.parquet(pattern).groupBy("_metadata.file_path").count()
    return rows.agg({"count": "max"}).first()[0]


def test_a_larger_month_is_merged_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(prices, "BARS_PER_TASK", 5)
    merged = merge_into_final(spark, _many(spark), str(tmp_path / "final"))
    assert merged.count() == 400 and _largest_file(spark, str(tmp_path / "final" / "v*")) < 40


def test_more_versions_are_kept_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(prices, "BARS_PER_TASK", 5)
    periods = prices.bar_version_history(spark, "", str(tmp_path / "versions"), _many(spark))
    assert periods.count() == 400 and _largest_file(spark, str(tmp_path / "versions" / "v*")) < 40
    assert periods.rdd.getNumPartitions() == 80
