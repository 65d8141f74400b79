"""Streaming upsert of bar deliveries into the final bar table and the latest price.

Deliveries are read with the file stream source and merged micro-batch by
micro-batch with ``foreachBatch``.  The merge keeps, per ``(ticker, date)``, the
delivery with the greatest ``fetched_at``; that rule is associative,
commutative and idempotent, so arrival order and batching do not matter and a
batch replayed after a restart (the sink is at-least-once) changes nothing.
The final table itself is the state: no unbounded streaming state store is
kept, and deliveries may arrive any time after their date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.operators import bars as bar_ops
from equiscreen.operators import technicals
from equiscreen.plans.prices import (BAR_DELIVERY_MERGE_SQL, FEATURE_COLUMNS, FEATURE_SCHEMA, FINAL_BARS_SQL_CTE, merge_into_final,
                                     read_final)
from equiscreen.session import table_dir
from equiscreen.sources import sinks
from equiscreen.sources.tables import stream_table

LATEST_SCHEMA = "ticker string, price_date date, latest_close double"


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def upsert_bar_stream(spark: SparkSession, deliveries: DataFrame, table: str, checkpoint: str,
                      on_batch=None) -> None:
    """Merge a stream of deliveries into the final bar table at ``table``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merged = merge_into_final(spark, batch, table)
        if on_batch is not None:
            touched = batch.select("ticker").distinct()
            on_batch(merged.join(touched, "ticker", "left_semi"), touched)
    _run(deliveries.writeStream.foreachBatch(merge), checkpoint)


def bar_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the final bar table up to date from deliveries arriving as a stream.

    The stream's checkpoint sits next to the table, so a restarted job resumes
    where it stopped; all input available now is processed, then the table is
    returned.
    """
    base = table_dir(spark, data_dir, "final_bars_stream", out_dir)
    table = f"{base}/bars"
    deliveries = stream_table(spark, data_dir, "daily_bars", max_files_per_trigger)
    upsert_bar_stream(spark, deliveries, table, f"{base}/_checkpoint")
    return read_final(spark, table)


def refresh_latest(spark: SparkSession, path: str, bars_of_touched: DataFrame, touched: DataFrame) -> None:
    """Replace the latest close of the touched tickers (one row per ticker table)."""
    fresh = (bar_ops.latest_close(bars_of_touched).filter(F.col("price_date").isNotNull())
             .select("ticker", "price_date", "latest_close"))
    stored = sinks.current(spark, path)
    if stored:
        kept = sinks.read_parquet_table(spark, stored, LATEST_SCHEMA).join(touched, "ticker", "left_anti")
        fresh = kept.unionByName(fresh)
    sinks.publish(fresh, path)


def latest_price_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest final close per ticker current while deliveries stream in."""
    base = table_dir(spark, data_dir, "latest_price_stream", out_dir)
    bars_path, latest_path = f"{base}/bars", f"{base}/latest"
    deliveries = stream_table(spark, data_dir, "daily_bars", max_files_per_trigger)
    upsert_bar_stream(spark, deliveries, bars_path, f"{base}/_checkpoint",
                      lambda bars, touched: refresh_latest(spark, latest_path, bars, touched))
    stored = sinks.current(spark, latest_path)
    return sinks.read_parquet_table(spark, stored, LATEST_SCHEMA) if stored else spark.createDataFrame([], LATEST_SCHEMA)


FEATURE_BUCKETS = 64


def refresh_features(spark: SparkSession, path: str, bars_of_touched: DataFrame, touched: DataFrame,
                     as_of: dt.date = params.AS_OF, years: int = params.HISTORY_YEARS) -> None:
    """Replace the feature rows of the touched tickers.

    A late bar changes rows before and after it, so all rows of its ticker's
    window are computed again from the final bars.  Other tickers stay as stored,
    and buckets without a touched ticker aren't rewritten.
    """
    bucket = F.pmod(F.xxhash64("ticker"), F.lit(FEATURE_BUCKETS)).cast("int").alias("bucket")
    fresh = technicals.technical_features(bars_of_touched.filter(bar_ops.history_filter(as_of, years))).select(*FEATURE_COLUMNS)
    names = [f"bucket={r.bucket}" for r in touched.select(bucket).distinct().collect()]
    newest = sinks.partitions(spark, path)
    stored = [newest[n] for n in names if n in newest]
    if stored:
        kept = spark.read.schema(fresh.schema).parquet(*stored).join(touched, "ticker", "left_anti")
        fresh = fresh.unionByName(kept.select(*FEATURE_COLUMNS))
    if names:
        sinks.publish_partitions(fresh.select("*", bucket).repartition("bucket"), path, "bucket")


def technical_feature_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the technical feature table current while deliveries stream in, in any order.

    A replayed batch computes the same rows again, so a restart neither loses nor
    doubles any.
    """
    base = table_dir(spark, data_dir, "technical_feature_stream", out_dir)
    path = f"{base}/features"
    deliveries = stream_table(spark, data_dir, "daily_bars", max_files_per_trigger)
    upsert_bar_stream(spark, deliveries, f"{base}/bars", f"{base}/_checkpoint",
                      lambda bars, touched: refresh_features(spark, path, bars, touched))
    folders = sinks.partitions(spark, path).values()
    return (spark.read.schema(FEATURE_SCHEMA).parquet(*folders) if folders
            else spark.createDataFrame([], FEATURE_SCHEMA)).select(*FEATURE_COLUMNS)


# DuckDB statements of the tables the streams converge to, over the raw tables:
# the final bar table, and the latest non-null final close of each ticker.
BAR_STREAM_UPSERT_SQL = BAR_DELIVERY_MERGE_SQL

LATEST_PRICE_STREAM_SQL = ("WITH " + FINAL_BARS_SQL_CTE + """
SELECT ticker, max(date) AS price_date, arg_max(close, date) AS latest_close
FROM final_bars WHERE close IS NOT NULL GROUP BY ticker""")
