"""The model matrix: every ticker-day with its bar, technical and macro features.

Long form ``(ticker, date, feature, value, split, target, future_return)``.
Macro features are global (one value per feature and grid date), so they are
joined by date: each ticker row takes the features of the latest macro grid
date among the ticker's own rows up to that day (its previous row's values
when its date is not a grid date).  The macro table is bounded by
features x calendar days and does not grow with the number of tickers, so one
row per date is joined and expanded afterwards.

The model stage keeps the narrow form: one row per ticker and day with its own
values, and one array of all macro features per grid date.  :func:`with_macro`
joins them; no step writes the full vector of a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscreen import params

# Key of ticker rows that precede the first macro grid date: they join a
# catalogue of NULL-valued features so every candidate feature is present.
BEFORE_GRID = dt.date(1900, 1, 1)
# Values of macro features that may be broadcast (about 50 bytes each).
BROADCAST_CELLS = 2_000_000
ROW_FEATURES = params.BAR_FEATURES + params.TECHNICAL_FEATURES


def with_macro_date(rows: DataFrame, macro_features: DataFrame) -> DataFrame:
    """Adds ``macro_date``: the latest grid date among the ticker's rows so far."""
    grid = macro_features.select("date").distinct().withColumn("_grid", F.lit(True))
    marked = rows.join(F.broadcast(grid), "date", "left")
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    last_grid = F.last(F.when(F.col("_grid"), F.col("date")), ignorenulls=True).over(w)
    return marked.withColumn("macro_date", F.coalesce(last_grid, F.lit(BEFORE_GRID))).drop("_grid")


def split_column(target: str = "target"):
    return F.when(F.col(target).isNotNull(), F.lit("train")).otherwise(F.lit("predict"))


def macro_by_date(macro_features: DataFrame) -> DataFrame:
    """``macro_date, cells``: the features of each grid date in one row, and a row of NULLs for pre-grid rows.

    The row count is that of the calendar.  The table is broadcast if it has at
    most ``BROADCAST_CELLS`` values; beyond that the join shuffles.
    """
    table = macro_features.groupBy(F.col("date").alias("macro_date")).agg(
        F.collect_list(F.struct("feature", "value")).alias("cells"))
    nothing = F.lit(None).cast("double").alias("value")
    empty = macro_features.select("feature").distinct().agg(F.collect_list(F.struct("feature", nothing)).alias("cells"))
    both = table.unionByName(empty.withColumn("macro_date", F.lit(BEFORE_GRID)))
    return F.broadcast(both) if macro_features.count() <= BROADCAST_CELLS else both


def model_matrix(rows: DataFrame, macro_features: DataFrame, tasks: int | None = None) -> DataFrame:
    """Long model matrix from technical rows (with carried bar columns) and macro features.

    With ``tasks`` the result is dealt to so many by split and ticker.  That moves one row
    per day, not one per feature.
    """
    days = with_macro_date(rows, macro_features).withColumn("split", split_column())
    if tasks:
        days = days.repartition(tasks, "split", "ticker")
    own = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in ROW_FEATURES])
    long = days.join(macro_by_date(macro_features), "macro_date").select(
        "ticker", "date", "split", "target", "future_return", F.inline(F.concat(own, "cells")))
    return long.select("ticker", "date", "feature", "value", "split", "target", "future_return")


def day_rows(rows: DataFrame, macro_features: DataFrame) -> DataFrame:
    """``ticker, date, target, macro_date, own``: technical rows with their values in the order of ``ROW_FEATURES``."""
    own = F.array(*[F.col(f).cast("double") for f in ROW_FEATURES]).alias("own")
    return with_macro_date(rows, macro_features).select("ticker", "date", "target", "macro_date", own)


def macro_vectors(macro_features: DataFrame, ordinals: DataFrame) -> DataFrame:
    """``macro_date, cells``: all macro features of each grid date in column order, and NULLs for pre-grid rows.

    The feature table has every feature on every grid date.
    """
    named = macro_features.join(F.broadcast(ordinals), "feature")
    by_date = named.groupBy(F.col("date").alias("macro_date")).agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "value")))["value"].alias("cells"))
    names = macro_features.select("feature").distinct()
    before = names.agg(F.array_repeat(F.lit(None).cast("double"), F.count("*").cast("int")).alias("cells"))
    return by_date.unionByName(before.withColumn("macro_date", F.lit(BEFORE_GRID)))


def with_macro(days: DataFrame, vectors: DataFrame, broadcast: bool = True) -> DataFrame:
    """Replace ``macro_date`` by ``cells``, the macro features of that grid date."""
    return days.join(F.broadcast(vectors) if broadcast else vectors, "macro_date").drop("macro_date")


def value_at(ordinal: Column) -> Column:
    """The value of the feature with this ordinal in a row of :func:`with_macro`.

    It reads one array element, so a few features of a row don't cost the vector of all.
    """
    bars, macro = len(params.BAR_FEATURES), F.size("cells")
    return (F.when(ordinal <= bars, F.get("own", ordinal - 1)).when(ordinal <= bars + macro, F.get("cells", ordinal - bars - 1))
            .otherwise(F.get("own", ordinal - macro - 1)))


def all_values() -> Column:
    """Every feature's value at its ordinal, counted from 1, in a row of :func:`with_macro`."""
    bars = len(params.BAR_FEATURES)
    return F.concat(F.slice("own", 1, bars), "cells", F.slice("own", bars + 1, len(params.TECHNICAL_FEATURES)))
