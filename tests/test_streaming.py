"""Streaming upserts: any batching and a restart give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import subprocess
import sys

from pyspark.sql import functions as F

from equiscreen.operators import bars
from equiscreen.plans import prices
from equiscreen.plans.prices import merge_into_final
from equiscreen.sources import sinks
from equiscreen.sources.tables import RAW_SCHEMAS
from equiscreen.streaming.bars import bar_stream_upsert, latest_price_stream, technical_feature_stream
from equiscreen.streaming.profiles import profile_arrival_stream
from equiscreen.plans.profiles import profile_cache_upsert_job


def _split_copy(spark, src_dir, dst_dir, parts):
    """Copy the sample, with daily_bars split into ``parts`` files in shuffled order."""
    os.makedirs(dst_dir)
    for name in ("instrument_dump", "macro_obs", "fin_statements", "profile_cache", "profile_arrivals"):
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{name}.parquet"))
    raw = spark.read.parquet(os.path.join(src_dir, "daily_bars.parquet"))
    staged = os.path.join(dst_dir, "_staged")
    raw.withColumn("_part", F.pmod(F.xxhash64("ticker", "date", "fetched_at"), F.lit(parts))) \
        .write.partitionBy("_part").parquet(staged)
    files = []
    for p in range(parts):
        folder = os.path.join(staged, f"_part={p}")
        files += [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
    return raw, files


def test_restarted_stream_equals_batch_merge(spark, small_dir, tmp_path):
    data = str(tmp_path / "data")
    raw, files = _split_copy(spark, small_dir, data, 4)
    table_dir = os.path.join(data, "daily_bars.parquet")
    os.makedirs(table_dir)
    out = str(tmp_path / "out")
    for i, f in enumerate(files[: len(files) // 2]):
        shutil.copy(f, os.path.join(table_dir, f"part-{i:03d}.parquet"))
    bar_stream_upsert(spark, data, out, max_files_per_trigger=1)
    for i, f in enumerate(files[len(files) // 2:], start=len(files) // 2):
        shutil.copy(f, os.path.join(table_dir, f"part-{i:03d}.parquet"))
    got = bar_stream_upsert(spark, data, out, max_files_per_trigger=1)
    want = bars.final_bars(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    latest = {r.ticker: (r.price_date, r.latest_close) for r in latest_price_stream(spark, data, out + "_lp").collect()}
    exp = {r.ticker: (r.price_date, r.latest_close)
           for r in bars.latest_close(want).filter("price_date is not null").collect()}
    assert latest == exp


def test_profile_stream_equals_upsert_job(spark, medium_dir, tmp_path):
    streamed = sorted(map(tuple, profile_arrival_stream(spark, medium_dir, str(tmp_path / "s")).collect()))
    batch = sorted(map(tuple, profile_cache_upsert_job(spark, medium_dir, str(tmp_path / "b")).collect()))
    again = sorted(map(tuple, profile_cache_upsert_job(spark, medium_dir, str(tmp_path / "b")).collect()))
    assert streamed == batch
    assert again == batch


def _deliver(data, folder, prices):
    """Run the bar stream in a session of its own; ``prices`` are new deliveries, older files are gone."""
    code = f"""
import datetime as dt, os, shutil, sys
from pyspark.sql import SparkSession
from equiscreen.session import build_session
from equiscreen.sources.tables import RAW_SCHEMAS
from equiscreen.streaming.bars import bar_stream_upsert
spark = build_session("local[2]", 2, extra={{"spark.checkpoint.dir": {folder!r}}})
table = {data!r} + "/daily_bars.parquet"
rows = [(t, dt.date(2025, m, 2), c, c, c, c, c, 1, dt.datetime(2025, m, d)) for t, m, d, c in {prices!r}]
staged = {folder!r} + "/staged-" + str(len(os.listdir({folder!r})))
spark.createDataFrame(rows, RAW_SCHEMAS["daily_bars"]).coalesce(1).write.parquet(staged)
os.makedirs(table, exist_ok=True)
for name in os.listdir(table):
    os.remove(os.path.join(table, name))
for name in os.listdir(staged):
    if name.endswith(".parquet"):
        shutil.copy(os.path.join(staged, name), table)
print("ROWS", sorted((r.ticker, str(r.date), r.close) for r in bar_stream_upsert(spark, {data!r}).collect()))
"""
    run = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, check=True)
    return next(line for line in run.stdout.splitlines() if line.startswith("ROWS"))


def test_a_new_session_keeps_what_earlier_ones_merged(tmp_path):
    data, shared = str(tmp_path / "data"), str(tmp_path / "shared")
    os.makedirs(shared)
    _deliver(data, shared, [("A", 1, 3, 1.0), ("A", 2, 3, 2.0), ("B", 1, 3, 3.0)])
    got = _deliver(data, shared, [("A", 2, 4, 2.5)])
    assert got == "ROWS [('A', '2025-01-02', 1.0), ('A', '2025-02-02', 2.5), ('B', '2025-01-02', 3.0)]"


def test_an_interrupted_write_changes_nothing_and_old_months_stay(spark, tmp_path):
    table = str(tmp_path / "bars")
    row = lambda ticker, month, close: (ticker, dt.date(2025, month, 2), *[close] * 5, 1, dt.datetime(2025, month, 3))
    frame = lambda *rows: spark.createDataFrame(rows, RAW_SCHEMAS["daily_bars"])
    merge_into_final(spark, frame(row("A", 1, 1.0), row("A", 2, 2.0)), table)
    january = sinks.partitions(spark, table)["month=2025-01"]
    broken = sinks.publish(frame(row("A", 1, 9.0)).withColumn("month", F.lit("2025-01")), table, ("month",))
    os.remove(os.path.join(broken, "_SUCCESS"))
    got = merge_into_final(spark, frame(row("B", 2, 3.0)), table)
    assert {(r.ticker, r.date.month, r.close) for r in got.collect()} == {("A", 1, 1.0), ("A", 2, 2.0), ("B", 2, 3.0)}
    assert sinks.partitions(spark, table)["month=2025-01"] == january


def test_feature_stream_follows_deliveries_in_any_order(spark, small_dir, tmp_path):
    """Batches split at random, late corrections among them, and a restart give the batch job's table."""
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    raw, files = _split_copy(spark, small_dir, data, 4)
    table_dir = os.path.join(data, "daily_bars.parquet")
    os.makedirs(table_dir)
    want = prices.technical_feature_job(spark, small_dir, write=False)
    for part in (files[2:], files[:2]):
        for f in part:
            shutil.copy(f, os.path.join(table_dir, f"part-{files.index(f):03d}.parquet"))
        got = technical_feature_stream(spark, data, out, max_files_per_trigger=1)
    assert got.count() == want.count() > 0
    rounded = [F.round(c, 9).alias(c) if t == "double" else c for c, t in want.dtypes]
    assert got.select(rounded).exceptAll(want.select(rounded)).count() == 0


def test_versions_merge_in_any_order(spark, tmp_path):
    """Made-up deliveries of one bar, the earliest of which arrives last, and one of them twice."""
    bars = [(h, close) for h, close in ((9, 1.0), (10, 1.0), (11, 2.0), (12, float("nan")), (13, None), (14, 1.0))]
    rows = [("A", dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, h), 1.0, 1.0, 1.0, close, 5) for h, close in bars]
    schema = "ticker string, date date, fetched_at timestamp, open double, high double, low double, close double, volume long"
    for part in (rows[4:], rows[1:3], rows[2:4], rows[:1]):
        got = prices.bar_version_history(spark, "", str(tmp_path), spark.createDataFrame(part, schema))
    found = [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.close, r.deliveries) for r in got.orderBy("valid_from").collect()]
    assert found == [(9, 11, 1.0, 2), (11, 12, 2.0, 1), (12, 14, None, 2), (14, None, 1.0, 1)]


def test_long_streams_write_the_whole_table_now_and_then(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "PARTS_AT_MOST", 3)
    path, want = str(tmp_path), {}
    for i in range(11):
        month = f"2025-{i % 4 + 1:02d}"
        want[month] = i
        sinks.publish_partitions(spark.createDataFrame([(i, month)], "n int, month string"), path, "month")
        newest = sinks.partitions(spark, path)
        got = {name: spark.read.parquet(folder).first().n for name, folder in newest.items()}
        assert got == {f"month={m}": n for m, n in want.items()}
        assert sinks._recent_partitions(spark, path)[1] <= 3


def _deliver_month(spark, tmp_path, monkeypatch):
    """A month of 400 made-up bars, of which a task is to take about five."""
    monkeypatch.setattr(prices, "BARS_PER_TASK", 5)
    day, seen = dt.date(2025, 1, 6), dt.datetime(2025, 1, 6, 20)
    bars_of_day = [(f"T{i}", day, 1.0, 1.0, 1.0, 1.0, 1.0, i, seen) for i in range(400)]
    spark.createDataFrame(bars_of_day, RAW_SCHEMAS["daily_bars"]).write.parquet(str(tmp_path / "data" / "daily_bars.parquet"))
    return str(tmp_path / "data"), str(tmp_path / "out")


def _largest_file(spark, out):
    return spark.read.parquet(f"{out}/bars/v*").groupBy("_metadata.file_path").count().agg({"count": "max"}).first()[0]


def test_a_larger_batch_is_merged_by_more_tasks(spark, tmp_path, monkeypatch):
    data, out = _deliver_month(spark, tmp_path, monkeypatch)
    assert bar_stream_upsert(spark, data, out).count() == 400 and _largest_file(spark, out) < 40


def test_latest_prices_of_a_larger_batch_come_from_more_tasks(spark, tmp_path, monkeypatch):
    data, out = _deliver_month(spark, tmp_path, monkeypatch)
    assert latest_price_stream(spark, data, out).count() == 400 and _largest_file(spark, out) < 40
