"""Profile jobs: enrichment of the qualified tickers and the cache upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equiscreen.operators import profiles
from equiscreen.plans.universe import UNIVERSE_SQL_CTE, qualified_tickers
from equiscreen.session import table_dir
from equiscreen.sources import sinks
from equiscreen.sources.tables import RAW_SCHEMAS, read_table

CACHE_SCHEMA = RAW_SCHEMAS["profile_cache"]


def profile_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name and description of every qualified ticker, preferring the cache."""
    return profiles.enrich(qualified_tickers(spark, data_dir), read_table(spark, data_dir, "profile_cache"))


def current_cache(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The input cache and the entries that earlier runs added to the table at ``path``."""
    given = read_table(spark, data_dir, "profile_cache").select(*profiles.CACHE_COLUMNS)
    stored = sinks.current(spark, path)
    if not stored:
        return given
    added = sinks.read_parquet_table(spark, stored, CACHE_SCHEMA).join(given.select("ticker"), "ticker", "left_anti")
    return given.unionByName(added.select(*profiles.CACHE_COLUMNS))


def profile_cache_upsert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge new profiles into the cache for qualified tickers not cached yet.

    The updated cache is written as a new version; re-running with the same
    arrivals changes nothing, and rows added to the input cache appear.
    """
    path = table_dir(spark, data_dir, "profile_cache", out_dir)
    cache = current_cache(spark, data_dir, path)
    updated = profiles.upsert_cache(qualified_tickers(spark, data_dir), cache,
                                    read_table(spark, data_dir, "profile_arrivals"))
    return sinks.read_parquet_table(spark, sinks.publish(updated, path), CACHE_SCHEMA).select(*profiles.CACHE_COLUMNS)


# DuckDB statements of what the profile jobs return, over the raw tables.
PROFILE_ENRICHMENT_SQL = ("WITH " + UNIVERSE_SQL_CTE + """
SELECT t.ticker,
       CASE WHEN c.ticker IS NULL THEN t.listed_name ELSE c.full_name END AS full_name,
       CASE WHEN c.ticker IS NULL THEN 'No description available.' ELSE c.description END AS description,
       c.ticker IS NOT NULL AS from_cache
FROM tickers t LEFT JOIN profile_cache c USING (ticker)""")

PROFILE_CACHE_UPSERT_SQL = ("WITH " + UNIVERSE_SQL_CTE + """,
newest AS (
  SELECT ticker, description, generated_at FROM profile_arrivals WHERE description IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY generated_at DESC, description) = 1)
SELECT ticker, full_name, description, cached_at FROM profile_cache
UNION ALL
SELECT t.ticker, t.listed_name, n.description, n.generated_at
FROM tickers t JOIN newest n USING (ticker)
WHERE t.ticker NOT IN (SELECT ticker FROM profile_cache)""")
