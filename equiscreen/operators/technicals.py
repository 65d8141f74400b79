"""Technical features of each ticker and the forward-return label.

All windows are partitioned by ticker: the plan has a single shuffle, then window
operators stacked on its partitions.  Long averages merge blocks of rows (see
``rolling``), so their cost doesn't grow with their length.  After the delivery merge a
ticker has at most one row per trading day of the look-back window, so a
window partition stays small however much raw data arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.functions import full_window, ratio, rows_window, ticker_window
from equiscreen.operators.rolling import with_means


def carry_forward(col: str, w=None) -> Column:
    """Last non-null value up to the current row (leading NULLs stay)."""
    w = w or ticker_window()
    return F.last(F.col(col), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def label(future_return: Column, threshold: float = params.THRESHOLD) -> Column:
    """1 if the forward return reaches the threshold, 0 if lower, NULL if unknown."""
    return F.when(future_return.isNotNull(), (future_return >= F.lit(threshold)).cast("int"))


def technical_features(bars: DataFrame, horizon: int = params.HORIZON_DAYS,
                       threshold: float = params.THRESHOLD,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``close`` (carried forward), the seven technical features,
    ``future_return`` and ``target`` to ``(ticker, date, ...)`` bars.

    Windows need all their values present; division by zero gives NULL.
    ``carry`` names further columns to carry forward (the model matrix carries
    open, high, low and volume).
    """
    w = ticker_window()
    carried = bars.select(
        "ticker", "date",
        *[carry_forward(c, w).alias(c) for c in ("close",) + tuple(carry)])
    c = F.col("close")
    averaged = with_means(carried, "close", params.SMA_LENGTHS)
    step = averaged.withColumn("_r1", ratio(c, F.lag(c, 1).over(w)) - 1)
    feats = [F.col(x) for x in carried.columns]
    for n in params.MOMENTUM_OFFSETS:
        feats.append((ratio(c, F.lag(c, n).over(w)) - 1).alias(f"ret_{n}d"))
    for n in params.SMA_LENGTHS:
        sma = F.col(f"mean_{n}")
        feats.append(ratio(c - sma, sma).alias(f"dist_sma_{n}"))
    feats.append(full_window(F.col("_r1"), F.stddev_samp, w, params.VOL_WINDOW).alias("vol_21d"))
    fut = (ratio(F.lead(c, horizon).over(w), c) - 1).alias("future_return")
    feats.append(fut)
    out = step.select(*feats)
    return out.withColumn("target", label(F.col("future_return"), threshold))


def sql_feature_view(bars: DataFrame, horizon: int = params.HORIZON_DAYS,
                     threshold: float = params.THRESHOLD) -> DataFrame:
    """The documented SQL form of the stock features.

    Partial windows are allowed, NULLs are ignored inside windows, zero divisors
    give NULL and nothing is carried forward.  ``target`` is a double.
    """
    w = ticker_window()
    c = F.col("close")
    averaged = with_means(bars.select("ticker", "date", "close"), "close", params.SMA_LENGTHS, partial=True)
    step = averaged.withColumn("_r1", ratio(c, F.lag(c, 1).over(w)) - 1)
    cols = [F.col("ticker"), F.col("date"), c]
    for n in params.MOMENTUM_OFFSETS:
        cols.append((ratio(c, F.lag(c, n).over(w)) - 1).alias(f"ret_{n}d"))
    for n in params.SMA_LENGTHS:
        cols.append((ratio(c, F.col(f"mean_{n}")) - 1).alias(f"dist_sma_{n}"))
    cols.append(F.stddev_samp("_r1").over(rows_window(w, params.VOL_WINDOW)).alias("vol_21d"))
    cols.append((ratio(F.lead(c, horizon).over(w), c) - 1).alias("future_return"))
    out = step.select(*cols)
    fr = F.col("future_return")
    return out.withColumn("target", F.when(fr.isNotNull(),
                                           F.when(fr >= F.lit(threshold), 1.0).otherwise(0.0)))


def momentum_screen(features: DataFrame) -> DataFrame:
    """Per ticker: latest close, momentum and volatility of the last row and the
    share of labelled days that reached the threshold."""
    last = F.max_by(F.struct("close", "ret_63d", "ret_252d", "vol_21d"), F.col("date"))
    agg = features.groupBy("ticker").agg(
        F.max("date").alias("last_date"), last.alias("last"),
        F.count("target").alias("labelled_days"),
        F.count_if(F.col("target") == 1).alias("hit_days"))
    return agg.select(
        "ticker", "last_date", F.col("last.close").alias("latest_close"),
        F.col("last.ret_63d").alias("ret_63d"), F.col("last.ret_252d").alias("ret_252d"),
        F.col("last.vol_21d").alias("vol_21d"),
        F.col("labelled_days").cast("bigint").alias("labelled_days"),
        F.col("hit_days").cast("bigint").alias("hit_days"),
        F.try_divide(F.col("hit_days"), F.col("labelled_days")).cast("double").alias("hit_rate"))
