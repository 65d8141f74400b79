"""Readers of the raw input tables.

Every raw table is a Parquet dataset named after the table inside one input
folder.  Readers return lazy DataFrames; filters and projections applied later
are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("instrument_dump", "daily_bars", "macro_obs", "fin_statements",
              "profile_cache", "profile_arrivals")

# Declared schemas of the raw tables (DDL), used by the streaming readers.
RAW_SCHEMAS = {
    "instrument_dump": "line_no bigint, line string",
    "daily_bars": ("ticker string, date date, open double, high double, low double, "
                   "close double, adj_close double, volume bigint, fetched_at timestamp"),
    "macro_obs": "series string, source string, date date, value double",
    "fin_statements": "ticker string, period_end date, statement string, item string, value double",
    "profile_cache": "ticker string, full_name string, description string, cached_at timestamp",
    "profile_arrivals": "ticker string, full_name string, description string, generated_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a raw table inside an input folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw table.

    The table may be a single Parquet file or a folder of files; a glob keeps the
    file source working in both cases.  New files dropped next to it are picked
    up by later micro-batches.
    """
    path = table_path(data_dir, name)
    if os.path.isdir(path):
        pattern = os.path.join(path, "*.parquet")
    else:
        pattern = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)
