"""Writers of the job outputs.

A published table is a folder of versions.  Every write adds one, complete in
itself, and Spark's ``_SUCCESS`` marker makes it valid: readers take the newest
valid version, so a job that stops half-way changes nothing, no run sees rows of
another one, and nothing is ever deleted.  Old versions can be removed by hand
once no job reads them.

A table that is merged incrementally is partitioned, and each version holds only
the partitions it replaces; reading takes every partition from the newest
version that has it.  After ``PARTS_AT_MOST`` such versions the whole table is written
once, and readers look no further back, however long a stream has run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.session import checkpoint_root

PARTS_AT_MOST = 200
# Marks a version that holds every partition.
WHOLE = "_WHOLE"


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system that Spark reads; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the valid versions of a published table, oldest first."""
    found = [child(path, name) for name in _children(spark, path) if name.startswith("v")]
    return [folder for folder in found if "_SUCCESS" in _children(spark, folder)]


def current(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest valid version, or None if nothing was published."""
    return (versions(spark, path) or [None])[-1]


def next_version(spark: SparkSession, path: str) -> str:
    """An unused folder that sorts after all versions begun so far."""
    begun = [int(name[1:9]) for name in _children(spark, path) if name.startswith("v")]
    return child(path, f"v{max(begun, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}")


def _recent_partitions(spark: SparkSession, path: str) -> tuple[dict[str, str], int]:
    """Folder of each partition in the newest version that has it, and the number of versions looked at."""
    found, looked = {}, 0
    for version in reversed([name for name in _children(spark, path) if name.startswith("v")]):
        folder = child(path, version)
        names = _children(spark, folder)
        if "_SUCCESS" in names:
            looked += 1
            for name in names:
                if "=" in name:
                    found.setdefault(name, child(folder, name))
            if WHOLE in names:
                break
    return found, looked


def partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """Partition name (``column=value``) to its folder in the newest version that has it."""
    return _recent_partitions(spark, path)[0]


def publish_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions of ``column`` that ``df`` holds, and now and then write the whole table anew."""
    spark = df.sparkSession
    publish(df, path, (column,))
    newest, looked = _recent_partitions(spark, path)
    if looked > PARTS_AT_MOST:
        value = F.regexp_extract(F.col("_metadata.file_path"), f"/{column}=([^/]+)/", 1).alias(column)
        folder = publish(spark.read.parquet(*newest.values()).select("*", value), path, (column,))
        # Until the mark exists, the version is one like any other.
        mark = spark._jvm.org.apache.hadoop.fs.Path(child(folder, WHOLE))
        mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()


def read_parquet_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read one written folder, with its declared schema if given."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's shared checkpoint folder (cuts lineage)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def publish(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the new version of a Parquet table; return the version's folder."""
    folder = next_version(df.sparkSession, path)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(folder)
    return folder


def write_csv(df: DataFrame, path: str, header: dict[str, str] | None = None) -> str:
    """Write a new CSV version with a header line; ``header`` renames columns for the file.

    The frame's sort order is kept: part files follow the global order.
    """
    folder = next_version(df.sparkSession, path)
    out = df.select(*[df[c].alias(h) for c, h in header.items()]) if header else df
    # Quotes are doubled, and spaces at the ends of a name belong to it.
    out.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                      ignoreTrailingWhiteSpace=False).csv(folder)
    return folder


def read_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """``ticker, company`` of a stored list; a list without companies names them all ``Unknown Company``."""
    rows = spark.read.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).csv(path)
    company = F.col("Company") if "Company" in rows.columns else F.lit("Unknown Company")
    return rows.select(F.col("Ticker").alias("ticker"), company.alias("company"))


def write_json(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write a new version of JSON lines; with ``partition_by``, one folder per key.

    Creating files takes longer than filling them, so keys are spread over all tasks,
    however few bytes they have.
    """
    folder = next_version(df.sparkSession, path)
    if partition_by:
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism * 4, *partition_by)
    writer = df.write.option("ignoreNullFields", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(folder)
    return folder


def child(path: str, name: str) -> str:
    """Sub-path of an output folder."""
    return os.path.join(path, name)
