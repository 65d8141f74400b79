"""Streaming merge of generated company profiles into the profile cache.

The original cache and the qualified tickers are static.  For each qualified
ticker missing from the original cache, the best arrival so far (description
present, greatest ``generated_at``, then smallest description) is kept in a
small table of new entries, one row per ticker; each micro-batch merges into it
with the same rule, so replays and batching do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.operators import profiles
from equiscreen.plans.profiles import PROFILE_CACHE_UPSERT_SQL
from equiscreen.plans.universe import qualified_tickers
from equiscreen.session import table_dir
from equiscreen.sources import sinks
from equiscreen.sources.tables import read_table, stream_table
from equiscreen.streaming.bars import _run

ENTRY_SCHEMA = "ticker string, description string, generated_at timestamp"


def profile_arrival_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arrivals into the cache as they stream in; returns the cache."""
    base = table_dir(spark, data_dir, "profile_arrival_stream", out_dir)
    entries_path, cache_path = f"{base}/new_entries", f"{base}/cache"
    cache = read_table(spark, data_dir, "profile_cache")
    fresh = qualified_tickers(spark, data_dir).join(cache.select("ticker"), "ticker", "left_anti")
    fresh = sinks.materialise(fresh)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cands = batch.join(fresh.select("ticker"), "ticker", "left_semi").select(
            "ticker", "full_name", "description", "generated_at")
        newest = sinks.current(spark, entries_path)
        if newest:
            stored = sinks.read_parquet_table(spark, newest, ENTRY_SCHEMA).withColumn(
                "full_name", F.lit(None).cast("string"))
            cands = cands.unionByName(stored)
        best = profiles.best_arrivals(cands).select("ticker", "description", "generated_at")
        sinks.publish(best, entries_path)

    arrivals = stream_table(spark, data_dir, "profile_arrivals", max_files_per_trigger)
    _run(arrivals.writeStream.foreachBatch(merge), f"{base}/_checkpoint")
    newest = sinks.current(spark, entries_path)
    if newest:
        entries = sinks.read_parquet_table(spark, newest, ENTRY_SCHEMA)
    else:
        entries = spark.createDataFrame([], ENTRY_SCHEMA)
    added = entries.join(fresh, "ticker").select(
        "ticker", F.col("listed_name").alias("full_name"), "description",
        F.col("generated_at").alias("cached_at"))
    result = cache.select(*profiles.CACHE_COLUMNS).unionByName(added)
    return sinks.read_parquet_table(spark, sinks.publish(result, cache_path), "ticker string, full_name string, "
                                    "description string, cached_at timestamp")


# DuckDB statement of the cache the stream converges to: the batch upsert's result.
PROFILE_ARRIVAL_STREAM_SQL = PROFILE_CACHE_UPSERT_SQL
