"""Stored company profiles: one JSON object per file that maps each ticker to its profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.sources import sinks

PROFILES = "map<string,struct<full_name:string,description:string>>"


def read_profile_map(spark: SparkSession, path: str) -> DataFrame:
    """``ticker, full_name, description`` of a map file; a missing or damaged one is empty.

    A damaged file gives no rows at all, so a cache is never half restored.
    """
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], "ticker string, full_name string, description string")
    text = spark.read.text(path, wholetext=True)
    # Only a complete object has keys.
    whole = text.where(F.json_object_keys("value").isNotNull())
    return (whole.select(F.explode(F.from_json("value", PROFILES)).alias("ticker", "profile"))
            .select("ticker", "profile.full_name", "profile.description"))
