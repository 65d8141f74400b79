"""Rolling means and deviations whose cost doesn't grow with the window.

Spark reads a whole sliding frame again for every row.  Here the rows of a key are
cut into blocks as long as the window, so a window is the end of one block and the
beginning of the next.  Running moments from both ends of each block give every
window by merging two of them.  Nothing is subtracted, so small deviations next to
large values stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from equiscreen.functions import full_window, rows_window

# Up to this length, reading the frame again costs less than sorting blocks.
SHORT_WINDOW = 64


def _moments(value: Column, frame: WindowSpec) -> Column:
    return F.struct(F.count(value).over(frame).cast("double").alias("n"), F.avg(value).over(frame).alias("mean"),
                    (F.var_pop(value).over(frame) * F.count(value).over(frame)).alias("m2"),
                    F.min(value).over(frame).alias("low"), F.max(value).over(frame).alias("high"))


def _merged(a: Column, b: Column) -> Column:
    n = a["n"] + b["n"]
    apart = b["mean"] - a["mean"]
    both = F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
                    (a["m2"] + b["m2"] + apart * apart * a["n"] * b["n"] / n).alias("m2"),
                    F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high"))
    return F.when(F.coalesce(a["n"], F.lit(0.0)) == 0, b).when(b["n"] == 0, a).otherwise(both)


def with_rolling(rows: DataFrame, value: str, length: int, name: str, key: str = "ticker", order: str = "date",
                 partial: bool = False) -> DataFrame:
    """Add ``{name}_mean`` and ``{name}_std`` of ``value`` over the last ``length`` rows of each key.

    Both are null unless all values are present; with ``partial``, those present
    count.  ``std`` is the sample deviation, null for a single value and exactly 0
    if all are equal.  ``order`` must be unique within a key.
    """
    by_key, block = Window.partitionBy(key).orderBy(order), f"_{name}_block"
    row = f"_{name}_row"
    blocks = Window.partitionBy(key, block)
    start = (Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    parts = (rows.withColumn(row, F.row_number().over(by_key))
             .withColumn(block, F.floor((F.col(row) - 1) / length))
             .withColumn(f"_{name}_end", _moments(v, blocks.orderBy(F.desc(order)).rowsBetween(*start)))
             .withColumn(f"_{name}_begin", _moments(v, blocks.orderBy(order).rowsBetween(*start)))
             .withColumn(f"_{name}_before", F.lag(f"_{name}_end", length - 1).over(by_key)))
    begin = F.col(f"_{name}_begin")
    # The last row of a block sees exactly its own block.
    window = F.when(F.col(row) % length == 0, begin).otherwise(_merged(F.col(f"_{name}_before"), begin))
    enough = F.col(f"_{name}_w.n") >= (1 if partial else length)
    equal = F.col(f"_{name}_w.low") == F.col(f"_{name}_w.high")
    n = F.col(f"_{name}_w.n")
    return (parts.withColumn(f"_{name}_w", window).select(
        *rows.columns,
        F.when(enough, F.when(equal, F.col(f"_{name}_w.low")).otherwise(F.col(f"_{name}_w.mean"))).alias(f"{name}_mean"),
        F.when(enough & (n > 1), F.when(equal, 0.0).otherwise(F.sqrt(F.col(f"_{name}_w.m2") / (n - 1)))).alias(f"{name}_std")))


def with_means(rows: DataFrame, value: str, lengths: tuple[int, ...], key: str = "ticker", order: str = "date",
               partial: bool = False) -> DataFrame:
    """Add ``mean_{length}`` for each of ``lengths``, null unless all values are present or ``partial`` is set."""
    by_key, kept = Window.partitionBy(key).orderBy(order), list(rows.columns)
    for length in lengths:
        name = f"mean_{length}"
        if length > SHORT_WINDOW:
            rows = with_rolling(rows, value, length, f"_{name}", key, order, partial).withColumnRenamed(f"_{name}_mean", name)
        else:
            mean = F.avg(value).over(rows_window(by_key, length)) if partial else full_window(F.col(value), F.avg, by_key, length)
            rows = rows.withColumn(name, mean)
        kept.append(name)
    return rows.select(*kept)
