"""Helpers shared by the corpus operators: slices of rows for Python steps and staged tables."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen.session import run_dir, ship_package

SLICE_ROWS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """The id and the text of each row, and the columns ``more``; others, whatever their names, stay out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str,
               rows: int = SLICE_ROWS) -> DataFrame:
    """Apply ``function`` to slices of at most ``rows`` rows.

    It gets a record batch and returns columns by name in the order of
    ``schema``.  Small slices keep the Python objects of long texts few.
    """
    ship_package(df.sparkSession)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                columns = function(batch.slice(start, rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Costly steps run once, and a lost executor repeats only what follows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str):
    """pyarrow's file system for a folder and the path inside it, for local and mounted folders and for object stores."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def held_out(doc_id: str) -> Column:
    """True for the third of all ids that no model may learn from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_rows(rows: DataFrame, labels: DataFrame, label: str, at_most: int) -> DataFrame:
    """Join ``label`` (as ``label``, 0.0 or 1.0) to rows that a model may learn from.

    If there are more than ``at_most``, a share of the ids chosen by their hash stays.
    """
    known = (labels.select("doc_id", F.col(label).cast("double").alias("label"))
             .where(F.col("label").isin(0.0, 1.0) & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    share = min(1.0, at_most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    return rows.join(chosen, "doc_id")


def span_digest(base: Column, spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Counts of ``base`` spans per kind, their hash, and all spans as text.

    A span reads ``kind:start:end``; spans are joined by commas in their order.
    """
    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def text(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return [*map(count, kinds), F.sha2(text(base), 256).alias("base_sha256"), text(spans).alias("spans")]
