"""Daily bars: delivery merge, look-back window, quality counts, latest price.

A bar may be delivered several times (intraday provisional bars, evening
re-deliveries).  The final bar of a ``(ticker, date)`` is the delivery with the
greatest ``fetched_at``.  The merge is a grouped ``max_by`` keyed by
``(ticker, date)``: it pre-aggregates on the map side, so a ticker fetched many
times over (one ticker may hold a large share of all rows) never lands in one
task -- its rows spread over its dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.functions import nan_to_null

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "fetched_at")


def window_bounds(as_of: dt.date, years: int) -> tuple[Column, Column]:
    """``(start, end)``: keep ``start <= date < end``, with 365-day years."""
    end = F.lit(as_of).cast("date")
    return F.date_sub(end, 365 * years), end


def history_filter(as_of: dt.date = params.AS_OF, years: int = params.HISTORY_YEARS,
                   column: str = "date") -> Column:
    """Predicate of the closed look-back window: the open bar of ``as_of`` is excluded."""
    start, end = window_bounds(as_of, years)
    return (F.col(column) >= start) & (F.col(column) < end)


def clean_prices(bars: DataFrame) -> DataFrame:
    """NaN prices become NULL; zero prices stay."""
    return bars.select(*[nan_to_null(c).alias(c) if c in PRICE_COLUMNS else F.col(c)
                         for c in bars.columns])


def final_bars(raw: DataFrame) -> DataFrame:
    """One row per ``(ticker, date)``: the delivery with the greatest ``fetched_at``.

    Rows equal in ``(ticker, date, fetched_at)`` are copies, so the winner is
    unique and each column's ``max_by`` reads the same delivery.  One
    ``max_by`` per column keeps fixed-width aggregation buffers, so the merge
    runs as a code-generated hash aggregate with a map-side partial step.  The
    result does not depend on row order or partitioning.
    """
    values = [c for c in BAR_COLUMNS if c not in ("ticker", "date", "fetched_at")]
    latest = raw.groupBy("ticker", "date").agg(
        *[F.max_by(c, "fetched_at").alias(c) for c in values],
        F.max("fetched_at").alias("fetched_at"))
    return clean_prices(latest).select(*BAR_COLUMNS)


def closed_history(raw: DataFrame, as_of: dt.date = params.AS_OF,
                   years: int = params.HISTORY_YEARS) -> DataFrame:
    """Final bars inside the look-back window.

    The date filter is applied before the merge (it commutes with it), so it
    reaches the Parquet scan as a pushed filter.
    """
    return final_bars(raw.filter(history_filter(as_of, years)))


def latest_close(bars: DataFrame) -> DataFrame:
    """Per ticker: close of the latest date with a non-null close.

    Carrying closes forward and taking the last value gives the same number.
    Tickers whose closes are all NULL keep a row with NULLs.
    """
    known = F.when(F.col("close").isNotNull(), F.col("date"))
    return bars.groupBy("ticker").agg(F.max_by("close", known).alias("latest_close"),
                                      F.max(known).alias("price_date"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per ticker counts of delivery defects in the raw feed.

    Three aggregation levels, each keyed finer than the next, so every level
    pre-aggregates before its shuffle: distinct rows, then ``(ticker, date)``,
    then ticker.
    """
    nan_close = F.isnan("close")
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_day = distinct_rows.groupBy("ticker", "date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("fetched_at").alias("deliveries"),
        F.sum(F.when(nan_close, F.col("n")).otherwise(0)).alias("nan_close"),
        F.sum(F.when(F.col("close").isNull(), F.col("n")).otherwise(0)).alias("null_close"),
        F.sum(F.when(~nan_close & (F.col("close") == 0), F.col("n")).otherwise(0)).alias("zero_price"),
        F.sum(F.when(F.col("volume").isNull(), F.col("n")).otherwise(0)).alias("null_volume"),
        F.max("fetched_at").alias("last_fetched_at"))
    return per_day.groupBy("ticker").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).cast("bigint").alias("bar_days"),
        F.count_if(F.col("deliveries") > 1).cast("bigint").alias("redelivered_days"),
        F.sum("nan_close").cast("bigint").alias("nan_close"),
        F.sum("null_close").cast("bigint").alias("null_close"),
        F.sum("zero_price").cast("bigint").alias("zero_price"),
        F.sum("null_volume").cast("bigint").alias("null_volume"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("last_fetched_at").alias("last_fetched_at"))


VERSION_VALUES = ("open", "high", "low", "close", "volume")


def bar_versions(deliveries: DataFrame) -> DataFrame:
    """Each bar's versions in the order they were fetched: ``ticker, date, fetched, *VERSION_VALUES``.

    ``fetched`` lists when a version was delivered.  A version begins where a value
    differs from the delivery before; ``adj_close`` is restated by every later
    dividend and doesn't count.  Repeated deliveries count once.
    """
    order = Window.partitionBy("ticker", "date").orderBy("fetched_at")
    values = F.struct(*VERSION_VALUES)
    rows = (clean_prices(deliveries.select("ticker", "date", "fetched_at", *VERSION_VALUES))
            .dropDuplicates(["ticker", "date", "fetched_at"]))
    begins = F.lag(values).over(order).isNull() | ~F.equal_null(F.lag(values).over(order), values)
    numbered = rows.withColumn("begins", begins.cast("int")).withColumn("version", F.sum("begins").over(order))
    return (numbered.groupBy("ticker", "date", "version")
            .agg(F.array_sort(F.collect_list("fetched_at")).alias("fetched"), *(F.first(v).alias(v) for v in VERSION_VALUES))
            .drop("version"))


def version_periods(versions: DataFrame) -> DataFrame:
    """When each version was valid; ``valid_to`` is null for the current one."""
    start = F.col("fetched")[0]
    following = F.lead(start).over(Window.partitionBy("ticker", "date").orderBy(start))
    return versions.select("ticker", "date", start.alias("valid_from"), following.alias("valid_to"), *VERSION_VALUES,
                           F.size("fetched").cast("long").alias("deliveries"))
