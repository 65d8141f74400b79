"""Macro jobs: business-day grid, classification, features, YoY acceleration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from equiscreen import params
from equiscreen.operators import macro
from equiscreen.session import table_dir
from equiscreen.sources import sinks
from equiscreen.sources.tables import read_table

MACRO_FEATURE_SCHEMA = "feature string, date date, value double"


def observations(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                 years: int = params.HISTORY_YEARS) -> DataFrame:
    """Clean observations of the look-back window."""
    return macro.clean_observations(read_table(spark, data_dir, "macro_obs"), as_of, years)


def macro_business_day_grid(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                            years: int = params.HISTORY_YEARS) -> DataFrame:
    """All series on one Monday-Friday grid, latest observed row carried, plus ratios."""
    return macro.grid_with_ratios(observations(spark, data_dir, as_of, years), "row")


def macro_grid_value_fill(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                          years: int = params.HISTORY_YEARS) -> DataFrame:
    """The grid with each series' last known value carried, plus ratios."""
    return macro.grid_with_ratios(observations(spark, data_dir, as_of, years), "value")


def series_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind (economic, rate, price) and stress / acceleration flags of every series."""
    return macro.classify(macro.catalog_with_ratios(read_table(spark, data_dir, "macro_obs")))


def macro_feature_frame(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                        years: int = params.HISTORY_YEARS) -> DataFrame:
    """The long macro feature table, not written."""
    # The grid reads the observations several times.
    return macro.macro_features(sinks.materialise(observations(spark, data_dir, as_of, years)))


def macro_feature_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of: dt.date = params.AS_OF, years: int = params.HISTORY_YEARS) -> DataFrame:
    """Build and write the macro feature table once per run; return it."""
    path = table_dir(spark, data_dir, f"macro_features_{as_of:%Y%m%d}_{years}", out_dir)
    folder = sinks.publish(macro_feature_frame(spark, data_dir, as_of, years), path)
    return sinks.read_parquet_table(spark, folder, MACRO_FEATURE_SCHEMA)


def macro_feature_catalog(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                          years: int = params.HISTORY_YEARS) -> DataFrame:
    """Candidate macro features before empty ones are dropped: series, kind, counts, kept."""
    return macro.feature_catalog(observations(spark, data_dir, as_of, years))


def yoy_acceleration(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                     years: int = params.HISTORY_YEARS) -> DataFrame:
    """YoY acceleration of the growth-sensitive series on the row-carrying grid."""
    return macro.yoy_acceleration(macro_business_day_grid(spark, data_dir, as_of, years))


def sql_macro_feature_view(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                           years: int = params.HISTORY_YEARS) -> DataFrame:
    """The SQL form of the macro features (partial windows, nothing filled)."""
    return macro.sql_feature_view(observations(spark, data_dir, as_of, years))


# Reference SQL (DuckDB, raw tables as views) of the series classification.
SERIES_CLASSIFICATION_SQL = """
WITH catalog AS (
  SELECT series, bool_or(source = 'economic') AS economic FROM macro_obs GROUP BY series),
pairs(series, a, b) AS (VALUES ('ratio_copper_gold', 'HG=F', 'GC=F'), ('ratio_credit_spread', 'HYG', 'LQD'),
  ('ratio_consumer_risk', 'XLY', 'XLP'), ('ratio_risk_on_off', 'SPY', 'TLT'),
  ('ratio_tech_dominance', 'XLK', 'SPY'), ('ratio_intl_vs_us_bonds', 'IGOV', 'TLT')),
everything AS (
  SELECT * FROM catalog
  UNION ALL
  SELECT series, false FROM pairs
  WHERE a IN (SELECT series FROM catalog) AND b IN (SELECT series FROM catalog))
SELECT series,
  CASE WHEN economic THEN 'economic'
       WHEN regexp_matches(series, 'TNX|IRX|VIX|UNRATE|T10Y2Y|EPU|ratio_|HUTTTT|NFCI|BAML|UMCSENT') THEN 'rate'
       ELSE 'price' END AS kind,
  NOT economic AND regexp_matches(series, 'VIX|credit_spread|EPU') AS is_stress,
  NOT economic AND regexp_matches(series, 'CPIAUCSL|M2SL|PAYEMS|UNRATE|ASSETS|PROIND|PERMIT') AS has_accel
FROM everything"""


# DuckDB statements of the macro grid, its value-carrying variant, the YoY
# acceleration and the feature table, over the raw tables.  ``row_grid`` carries
# the latest observed row; ``value_grid`` each series' latest non-null value.
MACRO_GRID_SQL_CTE = """
obs AS (
  SELECT series, max(source) AS source, date,
         any_value(CASE WHEN isfinite(value) OR isinf(value) THEN value END) AS value
  FROM macro_obs WHERE date >= DATE '2025-12-30' - 1095 AND date < DATE '2025-12-30'
  GROUP BY series, date),
observed AS (SELECT DISTINCT date FROM obs),
grid_days AS (
  SELECT date FROM (
    SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS date FROM obs)
  WHERE isodow(date) <= 5),
series_list AS (SELECT DISTINCT series FROM obs),
pairs(name, a, b) AS (VALUES
  ('ratio_copper_gold', 'HG=F', 'GC=F'), ('ratio_credit_spread', 'HYG', 'LQD'),
  ('ratio_consumer_risk', 'XLY', 'XLP'), ('ratio_risk_on_off', 'SPY', 'TLT'),
  ('ratio_tech_dominance', 'XLK', 'SPY'), ('ratio_intl_vs_us_bonds', 'IGOV', 'TLT')),
grid_map AS (
  SELECT g.date, max(o.date) AS obs_date FROM grid_days g JOIN observed o ON o.date <= g.date GROUP BY g.date),
row_cells AS (
  SELECT s.series, m.date, o.value FROM series_list s CROSS JOIN grid_map m
  LEFT JOIN obs o ON o.series = s.series AND o.date = m.obs_date),
row_kept AS (
  SELECT * FROM row_cells WHERE date IN (SELECT date FROM row_cells GROUP BY date HAVING count(value) > 0)),
row_grid AS (
  SELECT * FROM row_kept
  UNION ALL
  SELECT p.name, x.date, x.value / NULLIF(y.value, 0)
  FROM pairs p JOIN row_kept x ON x.series = p.a JOIN row_kept y ON y.series = p.b AND y.date = x.date),
value_cells AS (
  SELECT s.series, g.date, arg_max(o.value, o.date) AS value
  FROM series_list s CROSS JOIN grid_days g
  LEFT JOIN obs o ON o.series = s.series AND o.date <= g.date AND o.value IS NOT NULL
  GROUP BY s.series, g.date),
value_kept AS (
  SELECT * FROM value_cells WHERE date IN (SELECT date FROM value_cells GROUP BY date HAVING count(value) > 0)),
value_grid AS (
  SELECT * FROM value_kept
  UNION ALL
  SELECT p.name, x.date, x.value / NULLIF(y.value, 0)
  FROM pairs p JOIN value_kept x ON x.series = p.a JOIN value_kept y ON y.series = p.b AND y.date = x.date),
kinds AS (
  SELECT series,
         CASE WHEN economic THEN 'economic'
              WHEN regexp_matches(series, 'TNX|IRX|VIX|UNRATE|T10Y2Y|EPU|ratio_|HUTTTT|NFCI|BAML|UMCSENT')
              THEN 'rate' ELSE 'price' END AS kind,
         NOT economic AND regexp_matches(series, 'VIX|credit_spread|EPU') AS is_stress,
         NOT economic AND regexp_matches(series, 'CPIAUCSL|M2SL|PAYEMS|UNRATE|ASSETS|PROIND|PERMIT') AS has_accel,
         regexp_matches(series, 'TNX|IRX|VIX|UNRATE|T10Y2Y|EPU|ratio_|HUTTTT|NFCI|BAML|UMCSENT') AS rate_name
  FROM (SELECT series, bool_or(source = 'economic') AS economic FROM obs GROUP BY series
        UNION ALL
        SELECT name, false FROM pairs
        WHERE a IN (SELECT series FROM series_list) AND b IN (SELECT series FROM series_list))),
win AS (
  SELECT g.series, g.date, g.value AS x, k.kind, k.is_stress, k.has_accel, k.rate_name,
    lag(g.value, 21) OVER w AS l21, lag(g.value, 63) OVER w AS l63, lag(g.value, 126) OVER w AS l126,
    lag(g.value, 252) OVER w AS l252, lag(g.value, 315) OVER w AS l315,
    CASE WHEN count(g.value) OVER (PARTITION BY g.series ORDER BY g.date ROWS 199 PRECEDING) = 200
         THEN avg(g.value) OVER (PARTITION BY g.series ORDER BY g.date ROWS 199 PRECEDING) END AS m200,
    CASE WHEN count(g.value) OVER (PARTITION BY g.series ORDER BY g.date ROWS 503 PRECEDING) = 504
         THEN avg(g.value) OVER (PARTITION BY g.series ORDER BY g.date ROWS 503 PRECEDING) END AS m504,
    CASE WHEN count(g.value) OVER (PARTITION BY g.series ORDER BY g.date ROWS 503 PRECEDING) = 504
         THEN stddev_samp(g.value) OVER (PARTITION BY g.series ORDER BY g.date ROWS 503 PRECEDING) END AS s504
  FROM row_grid g JOIN kinds k USING (series)
  WINDOW w AS (PARTITION BY g.series ORDER BY g.date)),
yoy AS (
  SELECT *, CASE WHEN rate_name THEN (x - l252) - (l63 - l315)
                 ELSE (x / NULLIF(l252, 0) - 1) - (l63 / NULLIF(l315, 0) - 1) END AS accel
  FROM win),
feature_cells AS (
  SELECT series, kind, series || '_Level' AS feature, date, x AS value FROM yoy WHERE kind IN ('economic', 'rate')
  UNION ALL SELECT series, kind, series || '_ZScore', date, (x - m504) / (s504 + 1e-8) FROM yoy WHERE kind = 'economic'
  UNION ALL SELECT series, kind, series || '_21D_diff', date, x - l21 FROM yoy WHERE kind = 'rate'
  UNION ALL SELECT series, kind, series || '_63D_diff', date, x - l63 FROM yoy WHERE kind = 'rate'
  UNION ALL SELECT series, kind, series || '_126D_diff', date, x - l126 FROM yoy WHERE kind = 'rate'
  UNION ALL SELECT series, kind, series || '_252D_diff', date, x - l252 FROM yoy WHERE kind = 'rate'
  UNION ALL SELECT series, kind, series || '_21D_ret', date, x / NULLIF(l21, 0) - 1 FROM yoy WHERE kind = 'price'
  UNION ALL SELECT series, kind, series || '_63D_ret', date, x / NULLIF(l63, 0) - 1 FROM yoy WHERE kind = 'price'
  UNION ALL SELECT series, kind, series || '_126D_ret', date, x / NULLIF(l126, 0) - 1 FROM yoy WHERE kind = 'price'
  UNION ALL SELECT series, kind, series || '_252D_ret', date, x / NULLIF(l252, 0) - 1 FROM yoy WHERE kind = 'price'
  UNION ALL SELECT series, kind, series || '_Dist_SMA200', date, x - m200 FROM yoy WHERE kind = 'rate'
  UNION ALL SELECT series, kind, series || '_Dist_SMA200', date, x / NULLIF(m200, 0) - 1 FROM yoy WHERE kind = 'price'
  UNION ALL SELECT series, kind, series || '_Roll_ZScore_2Y', date, (x - m504) / (s504 + 1e-8) FROM yoy WHERE is_stress
  UNION ALL SELECT series, kind, series || '_YoY_Accel_3M', date, accel FROM yoy WHERE has_accel),
finite_cells AS (
  SELECT series, kind, feature, date, CASE WHEN isfinite(value) THEN value END AS value FROM feature_cells),
kept_features AS (
  SELECT * FROM finite_cells
  WHERE feature IN (SELECT feature FROM finite_cells GROUP BY feature HAVING count(value) > 0)),
macro_features AS (
  SELECT feature, date, last_value(value IGNORE NULLS) OVER (
           PARTITION BY feature ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM kept_features)"""

MACRO_GRID_SQL = "WITH " + MACRO_GRID_SQL_CTE + " SELECT series, date, value FROM row_grid"

MACRO_GRID_VALUE_FILL_SQL = "WITH " + MACRO_GRID_SQL_CTE + " SELECT series, date, value FROM value_grid"

YOY_ACCELERATION_SQL = ("WITH " + MACRO_GRID_SQL_CTE + """
SELECT series || '_YoY_Accel_3M' AS feature, date, CASE WHEN isfinite(accel) THEN accel END AS value
FROM yoy WHERE regexp_matches(series, 'CPIAUCSL|M2SL|PAYEMS|UNRATE|ASSETS|PROIND|PERMIT')""")

MACRO_FEATURES_SQL = "WITH " + MACRO_GRID_SQL_CTE + " SELECT feature, date, value FROM macro_features"

MACRO_FEATURE_CATALOG_SQL = ("WITH " + MACRO_GRID_SQL_CTE + """
SELECT feature, any_value(series) AS series, any_value(kind) AS kind, count(*) AS grid_dates,
       count(value) AS non_null,
       min(date) FILTER (WHERE value IS NOT NULL) AS first_value_date, count(value) > 0 AS kept
FROM finite_cells GROUP BY feature""")

# The same features over the values present in each window, under plain SQL names.
SQL_MACRO_FEATURE_VIEW_SQL = ("WITH " + MACRO_GRID_SQL_CTE + """,
loose AS (
  SELECT y.*, avg(x) OVER (PARTITION BY series ORDER BY date ROWS 199 PRECEDING) AS a200,
         avg(x) OVER w AS a504, count(x) OVER w AS n504,
         CASE WHEN min(x) OVER w = max(x) OVER w THEN 0 ELSE stddev_samp(x) OVER w END AS d504,
         replace(replace(replace(replace(series, '^', ''), '=', ''), '-', '_'), '.', '_') AS name
  FROM yoy y WINDOW w AS (PARTITION BY series ORDER BY date ROWS 503 PRECEDING)),
scored AS (SELECT *, CASE WHEN n504 > 1 THEN (x - a504) / NULLIF(d504, 0) END AS z FROM loose),
cells AS (
  SELECT series, name || '_Level' AS feature, date, x AS value FROM scored WHERE kind IN ('economic', 'rate')
  UNION ALL SELECT series, name || '_ZScore', date, z FROM scored WHERE kind = 'economic'
  UNION ALL SELECT series, name || '_Roll_ZScore_2Y', date, z FROM scored WHERE is_stress
  UNION ALL SELECT series, name || '_YoY_Accel_3M', date, accel FROM scored WHERE has_accel
  UNION ALL SELECT series, name || '_Dist_SMA200', date, CASE WHEN kind = 'rate' THEN x - a200 ELSE x / NULLIF(a200, 0) - 1 END
    FROM scored WHERE kind <> 'economic'
  """ + "\n  ".join(
    f"UNION ALL SELECT series, name || '_{n}D_diff', date, x - l{n} FROM scored WHERE kind = 'rate' "
    f"UNION ALL SELECT series, name || '_{n}D_ret', date, x / NULLIF(l{n}, 0) - 1 FROM scored WHERE kind = 'price'"
    for n in params.MOMENTUM_OFFSETS) + """)
SELECT series, feature, date, CASE WHEN isfinite(value) THEN value END AS value FROM cells""")
