"""Price jobs: delivery merge, quality report, look-back window, features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.operators import bars as bar_ops
from equiscreen.operators import technicals
from equiscreen.plans.universe import UNIVERSE_SQL_CTE
from equiscreen.session import table_dir
from equiscreen.sources import sinks
from equiscreen.sources.tables import RAW_SCHEMAS, read_table

FINAL_BARS_SCHEMA = RAW_SCHEMAS["daily_bars"]
# A task sorts its bars in memory.
BARS_PER_TASK = 250_000
VERSIONS_SCHEMA = ("ticker string, date date, fetched array<timestamp>, open double, high double, low double, close double, "
                   "volume bigint")
FEATURE_COLUMNS = ("ticker", "date", "close") + params.TECHNICAL_FEATURES + ("future_return", "target")
FEATURE_SCHEMA = ("ticker string, date date, close double, " + ", ".join(f"{c} double" for c in params.TECHNICAL_FEATURES)
                  + ", future_return double, target int")


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def window_bars(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                years: int = params.HISTORY_YEARS) -> DataFrame:
    """Final bars of the closed look-back window (filter pushed into the scan)."""
    return bar_ops.closed_history(raw_bars(spark, data_dir), as_of, years)


def read_final(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """The final bar table, or only the given months of it (``month=yyyy-MM``)."""
    newest = sinks.partitions(spark, path)
    folders = [newest[m] for m in sorted(newest) if months is None or m in months]
    if not folders:
        return spark.createDataFrame([], FINAL_BARS_SCHEMA)
    return spark.read.schema(FINAL_BARS_SCHEMA).parquet(*folders)


def month_sizes(bars: DataFrame) -> dict[str, int]:
    """Rows of each month, by the name of its partition.  The calendar bounds this list."""
    month = F.date_format("date", "yyyy-MM").alias("month")
    return {f"month={r.month}": r["count"] for r in bars.groupBy(month).count().collect()}


def tasks_for(rows: int) -> int:
    """Tasks that bars are dealt to: the more bars, the more tasks, so none needs more memory."""
    return max(1, -(-rows // BARS_PER_TASK))


def publish_months(bars: DataFrame, sizes: dict[str, int], path: str) -> None:
    """Write bars by month; ``sizes`` tells how many rows each month has at most."""
    month = F.date_format("date", "yyyy-MM").alias("month")
    buckets = tasks_for(max(sizes.values()))
    bucket = F.pmod(F.xxhash64("ticker"), F.lit(buckets))
    sinks.publish_partitions(bars.select("*", month).repartition(len(sizes) * buckets, "month", bucket), path, "month")


def merge_into_final(spark: SparkSession, deliveries: DataFrame, path: str) -> DataFrame:
    """Upsert deliveries into the final bar table at ``path``; return the table.

    Only the months that ``deliveries`` touch are rewritten.  For those the
    stored bars and the new deliveries are merged by latest ``fetched_at``; the
    merge is associative and idempotent, so replays and restarts converge.
    Bars are dealt to more tasks the more there are.
    """
    incoming = deliveries.select(*bar_ops.BAR_COLUMNS)
    touched = month_sizes(incoming)
    if touched:
        stored = read_final(spark, path, list(touched))
        sizes = {m: n + touched[m] for m, n in (dict.fromkeys(touched, 0) | month_sizes(stored)).items()}
        dealt = incoming.unionByName(stored).repartition(tasks_for(sum(sizes.values())), "ticker", "date")
        publish_months(bar_ops.final_bars(dealt), sizes, path)
    return read_final(spark, path)


def bar_delivery_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the clean price table: one final bar per ticker and trading day.

    Re-running over the same or further deliveries leaves the table equal to
    the merge of all deliveries seen so far.
    """
    path = table_dir(spark, data_dir, "final_bars", out_dir)
    return merge_into_final(spark, raw_bars(spark, data_dir), path)


def bar_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        deliveries: DataFrame | None = None) -> DataFrame:
    """Keep every version of each bar with the time it was valid, to reproduce earlier runs.

    The stored versions and the new deliveries (default: the raw feed) are merged
    month by month, also where a delivery was fetched before stored ones.
    """
    path = table_dir(spark, data_dir, "bar_versions", out_dir)
    incoming = (raw_bars(spark, data_dir) if deliveries is None else deliveries).select(
        "ticker", "date", "fetched_at", *bar_ops.VERSION_VALUES)
    sizes = month_sizes(incoming)
    schema = VERSIONS_SCHEMA
    if sizes:
        newest = sinks.partitions(spark, path)
        stored = [newest[m] for m in sizes if m in newest]
        if stored:
            known = spark.read.schema(schema).parquet(*stored).withColumn("fetched_at", F.explode("fetched"))
            sizes = {m: n + sizes[m] for m, n in (dict.fromkeys(sizes, 0) | month_sizes(known)).items()}
            incoming = incoming.unionByName(known.select(*incoming.columns))
        # All steps go by ticker and date, so the rows stay where they are dealt.
        dealt = incoming.repartition(tasks_for(sum(sizes.values())), "ticker", "date")
        publish_months(bar_ops.bar_versions(dealt), sizes, path)
    folders = sinks.partitions(spark, path).values()
    if not folders:
        return bar_ops.version_periods(spark.createDataFrame([], schema))
    versions = spark.read.schema(schema).parquet(*folders)
    return bar_ops.version_periods(versions.repartition(tasks_for(versions.count()), "ticker", "date"))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker defect counts of the raw bar feed."""
    return bar_ops.quality_report(raw_bars(spark, data_dir))


def closed_history_window(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                          years: int = params.HISTORY_YEARS) -> DataFrame:
    """Final bars of the look-back window that ends the day before ``as_of``."""
    return window_bars(spark, data_dir, as_of, years).drop("fetched_at")


def latest_close_per_ticker(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                            years: int = params.HISTORY_YEARS) -> DataFrame:
    """Latest known close per ticker in the look-back window."""
    return bar_ops.latest_close(window_bars(spark, data_dir, as_of, years))


def technical_frame(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                    years: int = params.HISTORY_YEARS, carry: tuple[str, ...] = (),
                    tickers: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Technical features and label of every ticker-day of the window (not written).

    With ``tickers``, only their bars enter the delivery merge and the windows.  With
    ``tasks``, the tickers are dealt to so many; their cost is CPU, which bytes don't show.
    """
    raw = raw_bars(spark, data_dir)
    if tickers is not None:
        raw = raw.join(tickers.select("ticker"), "ticker", "left_semi")
    bars = bar_ops.closed_history(raw, as_of, years)
    return technicals.technical_features(bars.repartition(tasks, "ticker") if tasks else bars, carry=carry)


def technical_feature_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          as_of: dt.date = params.AS_OF, years: int = params.HISTORY_YEARS,
                          write: bool = True) -> DataFrame:
    """Compute and publish the technical feature table, partitioned by ticker."""
    feats = technical_frame(spark, data_dir, as_of, years).select(*FEATURE_COLUMNS)
    if not write:
        return feats
    path = table_dir(spark, data_dir, "technical_features", out_dir)
    folder = sinks.publish(feats.repartition("ticker"), path, ("ticker",))
    return sinks.read_parquet_table(spark, folder, FEATURE_SCHEMA).select(*FEATURE_COLUMNS)


def momentum_screen(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                    years: int = params.HISTORY_YEARS) -> DataFrame:
    """Latest price, momentum, volatility and 15%-hit rate per stock."""
    return technicals.momentum_screen(technical_frame(spark, data_dir, as_of, years))


def sql_feature_view(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                     years: int = params.HISTORY_YEARS) -> DataFrame:
    """The SQL form of the stock features (partial windows, nothing carried)."""
    bars = window_bars(spark, data_dir, as_of, years).select("ticker", "date", "close")
    return technicals.sql_feature_view(bars)


def ticker_eligibility(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                       years: int = params.HISTORY_YEARS) -> DataFrame:
    """Whether the model stage can run for each qualified ticker, and why not."""
    from equiscreen.operators.selection import eligibility
    from equiscreen.plans.universe import qualified_tickers

    return eligibility(qualified_tickers(spark, data_dir).select("ticker"),
                       technical_frame(spark, data_dir, as_of, years))


def low_price_flag(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                   years: int = params.HISTORY_YEARS) -> DataFrame:
    """Qualified tickers whose latest close is 30 EUR or less are flagged unreliable."""
    from equiscreen.operators.report import low_price_flag as flag
    from equiscreen.plans.universe import qualified_tickers

    prices = latest_close_per_ticker(spark, data_dir, as_of, years)
    rows = qualified_tickers(spark, data_dir).select("ticker").join(prices, "ticker", "left")
    return flag(rows).select("ticker", "latest_close", "low_price")


# Reference SQL (DuckDB, raw tables as views) of what the price queries return.
FINAL_BARS_SQL_CTE = """final_bars AS (
  SELECT ticker, date,
         CASE WHEN (NOT isfinite(open) AND NOT isinf(open)) THEN NULL ELSE open END AS open,
         CASE WHEN (NOT isfinite(high) AND NOT isinf(high)) THEN NULL ELSE high END AS high,
         CASE WHEN (NOT isfinite(low) AND NOT isinf(low)) THEN NULL ELSE low END AS low,
         CASE WHEN (NOT isfinite(close) AND NOT isinf(close)) THEN NULL ELSE close END AS close,
         CASE WHEN (NOT isfinite(adj_close) AND NOT isinf(adj_close)) THEN NULL ELSE adj_close END AS adj_close,
         volume, fetched_at
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1)"""

WINDOW_BARS_SQL_CTE = FINAL_BARS_SQL_CTE + """,
window_bars AS (
  SELECT * FROM final_bars WHERE date >= DATE '2025-12-30' - 1095 AND date < DATE '2025-12-30')"""

BAR_DELIVERY_MERGE_SQL = "WITH " + FINAL_BARS_SQL_CTE + " SELECT * FROM final_bars"

CLOSED_HISTORY_WINDOW_SQL = ("WITH " + WINDOW_BARS_SQL_CTE + """
SELECT ticker, date, open, high, low, close, adj_close, volume FROM window_bars""")

LATEST_CLOSE_SQL = ("WITH " + WINDOW_BARS_SQL_CTE + """
SELECT ticker, arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS latest_close,
       max(date) FILTER (WHERE close IS NOT NULL) AS price_date
FROM window_bars GROUP BY ticker""")

BAR_VERSION_HISTORY_SQL = """
WITH seen AS (
  SELECT DISTINCT ticker, date, fetched_at,
         CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open, CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
         CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low, CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
         volume
  FROM daily_bars),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR (open, high, low, close, volume) IS DISTINCT FROM
                      (lag(open) OVER w, lag(high) OVER w, lag(low) OVER w, lag(close) OVER w, lag(volume) OVER w)
                 THEN 1 ELSE 0 END AS begins
  FROM seen WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY ticker, date ORDER BY fetched_at) AS version FROM marked),
versions AS (
  SELECT ticker, date, version, min(fetched_at) AS valid_from, any_value(open) AS open, any_value(high) AS high,
         any_value(low) AS low, any_value(close) AS close, any_value(volume) AS volume, count(*) AS deliveries
  FROM numbered GROUP BY ticker, date, version)
SELECT ticker, date, valid_from, lead(valid_from) OVER (PARTITION BY ticker, date ORDER BY valid_from) AS valid_to,
       open, high, low, close, volume, deliveries FROM versions"""

BAR_QUALITY_SQL = """
WITH distinct_rows AS (SELECT ticker, count(*) AS n FROM (SELECT DISTINCT * FROM daily_bars) GROUP BY ticker),
days AS (SELECT ticker, date, count(DISTINCT fetched_at) AS deliveries FROM daily_bars GROUP BY ticker, date)
SELECT b.ticker, count(*) AS rows, count(*) - any_value(d.n) AS repeated_rows,
       count(DISTINCT b.date) AS bar_days,
       (SELECT count(*) FROM days WHERE days.ticker = b.ticker AND deliveries > 1) AS redelivered_days,
       count(*) FILTER (WHERE (NOT isfinite(close) AND NOT isinf(close))) AS nan_close,
       count(*) FILTER (WHERE close IS NULL) AS null_close,
       count(*) FILTER (WHERE close = 0 AND NOT (NOT isfinite(close) AND NOT isinf(close))) AS zero_price,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       min(b.date) AS first_date, max(b.date) AS last_date, max(fetched_at) AS last_fetched_at
FROM daily_bars b JOIN distinct_rows d USING (ticker) GROUP BY b.ticker"""

TECHNICAL_ROWS_SQL_CTE = WINDOW_BARS_SQL_CTE + """,
carried AS (
  SELECT ticker, date, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
  FROM window_bars),
step AS (
  SELECT *, close / NULLIF(lag(close, 1) OVER w, 0) - 1 AS r1
  FROM carried WINDOW w AS (PARTITION BY ticker ORDER BY date)),
tech AS (
  SELECT ticker, date, close,
         close / NULLIF(lag(close, 21) OVER w, 0) - 1 AS ret_21d,
         close / NULLIF(lag(close, 63) OVER w, 0) - 1 AS ret_63d,
         close / NULLIF(lag(close, 126) OVER w, 0) - 1 AS ret_126d,
         close / NULLIF(lag(close, 252) OVER w, 0) - 1 AS ret_252d,
         (close - m50) / NULLIF(m50, 0) AS dist_sma_50,
         (close - m200) / NULLIF(m200, 0) AS dist_sma_200,
         vol_21d,
         lead(close, 126) OVER w / NULLIF(close, 0) - 1 AS future_return
  FROM (SELECT *,
          CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING) = 50
               THEN avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING) END AS m50,
          CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING) = 200
               THEN avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING) END AS m200,
          CASE WHEN count(r1) OVER (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING) = 21
               THEN stddev_samp(r1) OVER (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING) END AS vol_21d
        FROM step)
  WINDOW w AS (PARTITION BY ticker ORDER BY date)),
labelled AS (
  SELECT *, CASE WHEN future_return IS NULL THEN NULL WHEN future_return >= 0.15 THEN 1 ELSE 0 END AS target
  FROM tech)"""

TECHNICAL_FEATURES_SQL = "WITH " + TECHNICAL_ROWS_SQL_CTE + " SELECT * FROM labelled"

MOMENTUM_SCREEN_SQL = ("WITH " + TECHNICAL_ROWS_SQL_CTE + """
SELECT ticker, max(date) AS last_date, arg_max(close, date) AS latest_close,
       arg_max(ret_63d, date) AS ret_63d, arg_max(ret_252d, date) AS ret_252d,
       arg_max(vol_21d, date) AS vol_21d, count(target) AS labelled_days,
       count(*) FILTER (WHERE target = 1) AS hit_days,
       (count(*) FILTER (WHERE target = 1)) / NULLIF(count(target), 0) AS hit_rate
FROM labelled GROUP BY ticker""")

SQL_FEATURE_VIEW_SQL = ("WITH " + WINDOW_BARS_SQL_CTE + """,
step AS (
  SELECT ticker, date, close, close / NULLIF(lag(close, 1) OVER w, 0) - 1 AS r1
  FROM window_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)),
feats AS (
  SELECT ticker, date, close,
         close / NULLIF(lag(close, 21) OVER w, 0) - 1 AS ret_21d,
         close / NULLIF(lag(close, 63) OVER w, 0) - 1 AS ret_63d,
         close / NULLIF(lag(close, 126) OVER w, 0) - 1 AS ret_126d,
         close / NULLIF(lag(close, 252) OVER w, 0) - 1 AS ret_252d,
         close / NULLIF(avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING), 0) - 1
           AS dist_sma_50,
         close / NULLIF(avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING), 0) - 1
           AS dist_sma_200,
         stddev_samp(r1) OVER (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING) AS vol_21d,
         lead(close, 126) OVER w / NULLIF(close, 0) - 1 AS future_return
  FROM step WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT *, CASE WHEN future_return IS NULL THEN NULL WHEN future_return >= 0.15 THEN 1.0 ELSE 0.0 END
  AS target FROM feats""")

LOW_PRICE_FLAG_SQL = ("WITH " + UNIVERSE_SQL_CTE + ", " + WINDOW_BARS_SQL_CTE + """,
latest AS (SELECT ticker, arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS latest_close
           FROM window_bars GROUP BY ticker)
SELECT t.ticker, l.latest_close, coalesce(l.latest_close <= 30, false) AS low_price
FROM tickers t LEFT JOIN latest l USING (ticker)""")

TICKER_ELIGIBILITY_SQL = ("WITH " + UNIVERSE_SQL_CTE + ", " + TECHNICAL_ROWS_SQL_CTE + """,
counts AS (SELECT ticker, count(*) AS bars, count(target) AS labelled,
                  count(*) FILTER (WHERE target = 1) AS positives FROM labelled GROUP BY ticker),
rows AS (SELECT t.ticker, coalesce(c.bars, 0) AS bars, coalesce(c.labelled, 0) AS labelled,
                coalesce(c.positives, 0) AS positives FROM tickers t LEFT JOIN counts c USING (ticker)),
reasons AS (SELECT *, CASE WHEN bars = 0 THEN 'no_bars' WHEN labelled = 0 THEN 'no_labelled_rows'
                           WHEN positives = 0 OR positives = labelled THEN 'single_class' END AS reason
            FROM rows)
SELECT *, reason IS NULL AS eligible FROM reasons""")
