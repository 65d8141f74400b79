"""Macro series: business-day grid, cross-series ratios and feature expansion.

Everything is long form ``(series, date, value)``: series names are values, so
symbols such as ``DX-Y.NYB`` need no quoting and the number of series never
widens a schema.

The grid is every Monday-Friday between the first and last observed date.  Its
size is bounded by the calendar (at most 366 days a year of look-back), not by
the data, so the calendar is a small dimension table that may be broadcast.
Per-series windows are partitioned by series; a series has at most one row
per grid day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.functions import contains_any, nan_to_null, nonfinite_to_null, ratio
from equiscreen.operators.bars import history_filter
from equiscreen.operators.rolling import with_rolling

ECONOMIC = "economic"
RATE = "rate"
PRICE = "price"


def clean_observations(obs: DataFrame, as_of: dt.date = params.AS_OF,
                       years: int = params.HISTORY_YEARS) -> DataFrame:
    """Observations of the look-back window; exact repeats once, NaN as NULL."""
    kept = obs.filter(history_filter(as_of, years))
    return (kept.groupBy("series", "date")
            .agg(F.max("source").alias("source"), F.first("value").alias("value"))
            .select("series", "source", "date", nan_to_null("value").alias("value")))


def series_catalog(obs: DataFrame) -> DataFrame:
    """One row per series: whether any row of it is an economic release."""
    return obs.groupBy("series").agg(F.max(F.col("source") == ECONOMIC).alias("economic"))


def _weekday(col: Column) -> Column:
    return ~F.dayofweek(col).isin(1, 7)


def calendar(obs: DataFrame) -> DataFrame:
    """Every day between the first and last observed date.

    Columns: ``date``, ``is_grid`` (Monday-Friday) and ``last_obs`` (the latest
    date on which any series has a row, at or before ``date``).  The global
    window runs over calendar days only.
    """
    observed = obs.select("date").distinct().withColumn("observed", F.lit(True))
    days = obs.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    marked = days.join(F.broadcast(observed), "date", "left")
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return marked.select(
        "date", _weekday(F.col("date")).alias("is_grid"),
        F.last(F.when(F.col("observed"), F.col("date")), ignorenulls=True).over(running).alias("last_obs"))


def series_grid_rows(obs: DataFrame) -> DataFrame:
    """``(series, date)`` for every series and every Monday-Friday of the span.

    The span bounds reach each series row through a window over the series
    catalogue (tens of rows); each series then expands its own date sequence.
    """
    bounds = obs.groupBy("series").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    everyone = Window.partitionBy()
    spans = bounds.select(
        "series", F.min("lo").over(everyone).alias("lo"), F.max("hi").over(everyone).alias("hi"))
    days = spans.select("series", F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.filter(_weekday(F.col("date")))


def _drop_empty_dates(grid: DataFrame) -> DataFrame:
    """Drops grid dates on which every series is NULL."""
    any_value = F.count("value").over(Window.partitionBy("date"))
    return grid.withColumn("_n", any_value).filter(F.col("_n") > 0).drop("_n")


def business_day_grid(obs: DataFrame, fill: str = "row") -> DataFrame:
    """Series aligned on the Monday-Friday grid, as ``(series, date, value)``.

    ``fill="row"`` carries the latest observed *row*: a series' value on a grid
    day is its value on the latest date any series was observed, NULL if it has
    no row that day.  ``fill="value"`` carries each series' latest non-null
    value.  Grid dates where every series is NULL are dropped.
    """
    rows = series_grid_rows(obs)
    if fill == "row":
        cal = calendar(obs).filter("is_grid").select("date", "last_obs")
        keyed = rows.join(F.broadcast(cal), "date")
        values = obs.select("series", F.col("date").alias("last_obs"), "value")
        grid = keyed.join(values, ["series", "last_obs"], "left").select("series", "date", "value")
    elif fill == "value":
        marks = rows.select("series", "date", F.lit(None).cast("double").alias("value"),
                            F.lit(1).alias("_grid"))
        seen = obs.select("series", "date", "value", F.lit(0).alias("_grid"))
        w = (Window.partitionBy("series").orderBy("date", "_grid")
             .rowsBetween(Window.unboundedPreceding, 0))
        carried = marks.unionByName(seen).select(
            "series", "date", "_grid", F.last("value", ignorenulls=True).over(w).alias("value"))
        grid = carried.filter(F.col("_grid") == 1).select("series", "date", "value")
    else:
        raise ValueError("fill must be 'row' or 'value'")
    return _drop_empty_dates(grid)


def add_ratios(grid: DataFrame, pairs=params.RATIO_PAIRS) -> DataFrame:
    """Appends the cross-series ratios to the grid.

    One aggregation by date gathers the legs; a pair with a leg absent from the
    grid is skipped; a NULL leg or zero divisor gives NULL.
    """
    legs = sorted({s for _, a, b in pairs for s in (a, b)})
    by_date = grid.filter(F.col("series").isin(*legs)).groupBy("date").agg(
        *[F.max(F.when(F.col("series") == s, F.col("value"))).alias(f"v{i}") for i, s in enumerate(legs)],
        *[F.max(F.col("series") == s).alias(f"h{i}") for i, s in enumerate(legs)])
    idx = {s: i for i, s in enumerate(legs)}
    entries = [F.when(F.col(f"h{idx[a]}") & F.col(f"h{idx[b]}"),
                      F.struct(F.lit(name).alias("series"),
                               ratio(F.col(f"v{idx[a]}"), F.col(f"v{idx[b]}")).alias("value")))
               for name, a, b in pairs]
    ratios = by_date.select("date", F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    return grid.unionByName(ratios.select("series", "date", "value"))


def grid_with_ratios(obs: DataFrame, fill: str = "row") -> DataFrame:
    """The business-day grid plus the six cross-series ratios."""
    return add_ratios(business_day_grid(obs, fill))


def classify(catalog: DataFrame) -> DataFrame:
    """Kind and flags of each series: ``series, kind, is_stress, has_accel``."""
    economic = F.coalesce(F.col("economic"), F.lit(False))
    kind = (F.when(economic, ECONOMIC)
            .when(contains_any("series", params.RATE_KEYWORDS), RATE).otherwise(PRICE))
    return catalog.select(
        "series", kind.alias("kind"),
        (~economic & contains_any("series", params.STRESS_KEYWORDS)).alias("is_stress"),
        (~economic & contains_any("series", params.ACCEL_KEYWORDS)).alias("has_accel"))


def catalog_with_ratios(obs: DataFrame, pairs=params.RATIO_PAIRS) -> DataFrame:
    """Series catalogue plus each ratio whose two legs both occur (ratios are market series)."""
    catalog = series_catalog(obs)
    s = F.col("series")
    names = catalog.agg(F.array(*[
        F.when((F.count_if(s == a) > 0) & (F.count_if(s == b) > 0), F.lit(name))
        for name, a, b in pairs]).alias("names"))
    ratios = names.select(F.explode(F.filter("names", lambda n: n.isNotNull())).alias("series"))
    return catalog.unionByName(ratios.withColumn("economic", F.lit(False)))


def yoy_expr(x: Column, lag, is_rate: Column) -> Column:
    """Year-over-year change now minus the same change a quarter earlier.

    ``lag(x, n)`` returns the value ``n`` rows back.
    """
    y, q, yq = params.YOY_OFFSETS
    diff = (x - lag(x, y)) - (lag(x, q) - lag(x, yq))
    rets = (ratio(x, lag(x, y)) - 1) - (ratio(lag(x, q), lag(x, yq)) - 1)
    return nonfinite_to_null(F.when(is_rate, diff).otherwise(rets))


def _window_columns(grid: DataFrame, partial: bool = False) -> DataFrame:
    """Per series by date: the value, its lags, and means and deviations.

    Windows must be full, or with ``partial`` take the values that are there.  The series
    are dealt to all cores: these steps cost CPU, though the rows have few bytes.
    """
    rows = grid.select("series", "date", "value").repartition(grid.sparkSession.sparkContext.defaultParallelism * 2, "series")
    for name, length in (("trend", params.MACRO_SMA), ("score", params.ZSCORE_WINDOW)):
        rows = with_rolling(rows, "value", length, name, "series", partial=partial)
    w = Window.partitionBy("series").orderBy("date")
    lags = sorted(set(params.MOMENTUM_OFFSETS) | set(params.YOY_OFFSETS))
    return rows.select("series", "date", "value", *[F.lag("value", n).over(w).alias(f"lag{n}") for n in lags],
                       "trend_mean", "score_mean", "score_std")


def feature_rows(grid: DataFrame, kinds: DataFrame, partial: bool = False) -> DataFrame:
    """Long macro features ``(series, kind, feature, date, value)`` before dropping and filling.

    One window pass per series computes every candidate; an array of
    ``(name, value)`` structs keeps only the features of the series' kind.  With
    ``partial``, windows need not be full and a z-score without spread is NULL.
    """
    cols = _window_columns(grid, partial).join(F.broadcast(kinds), "series")
    x, kind = F.col("value"), F.col("kind")
    distance = x - F.col("score_mean")
    zscore = ratio(distance, F.col("score_std")) if partial else distance / (F.col("score_std") + F.lit(params.ZSCORE_EPS))

    def lag(_col, n):
        return F.col(f"lag{n}")

    def entry(cond: Column, suffix: str, value: Column) -> Column:
        name = F.concat(F.col("series"), F.lit("_" + suffix))
        return F.when(cond, F.struct(name.alias("feature"), value.alias("value")))

    eco, rate, price = kind == ECONOMIC, kind == RATE, kind == PRICE
    entries = [entry(eco | rate, "Level", x), entry(eco, "ZScore", zscore)]
    for n in params.MOMENTUM_OFFSETS:
        entries.append(entry(rate, f"{n}D_diff", x - lag(x, n)))
        entries.append(entry(price, f"{n}D_ret", ratio(x, lag(x, n)) - 1))
    entries.append(entry(rate, "Dist_SMA200", x - F.col("trend_mean")))
    entries.append(entry(price, "Dist_SMA200", ratio(x, F.col("trend_mean")) - 1))
    entries.append(entry(F.col("is_stress"), "Roll_ZScore_2Y", zscore))
    entries.append(entry(F.col("has_accel"), "YoY_Accel_3M",
                         yoy_expr(x, lag, contains_any("series", params.RATE_KEYWORDS))))
    exploded = cols.select("series", "kind", "date",
                           F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    return exploded.select("series", "kind", "feature", "date", nonfinite_to_null("value").alias("value"))


def finish_features(rows: DataFrame) -> DataFrame:
    """Drops features that are never non-null, then carries values forward.

    A feature belongs to one series, so rows dealt by series stay where they are.
    """
    by_feature = Window.partitionBy("series", "feature")
    running = by_feature.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    kept = rows.withColumn("_n", F.count("value").over(by_feature)).filter(F.col("_n") > 0)
    return kept.select("feature", "date", F.last("value", ignorenulls=True).over(running).alias("value"))


def feature_catalog(obs: DataFrame) -> DataFrame:
    """Every candidate macro feature with its series, kind and how often it has a value.

    ``kept`` is false for features that are never non-null on the grid (the
    feature table drops them).  One row per feature; the catalogue is bounded
    by series x feature kinds.
    """
    grid = grid_with_ratios(obs, "row")
    rows = feature_rows(grid, classify(catalog_with_ratios(obs)))
    counts = rows.groupBy("feature").agg(
        F.first("series").alias("series"), F.first("kind").alias("kind"),
        F.count(F.lit(1)).cast("bigint").alias("grid_dates"),
        F.count("value").cast("bigint").alias("non_null"),
        F.min(F.when(F.col("value").isNotNull(), F.col("date"))).alias("first_value_date"))
    return counts.select("feature", "series", "kind", "grid_dates", "non_null", "first_value_date",
                         (F.col("non_null") > 0).alias("kept"))


def macro_features(obs: DataFrame) -> DataFrame:
    """The macro feature table ``(feature, date, value)`` from clean observations."""
    grid = grid_with_ratios(obs, "row")
    kinds = classify(catalog_with_ratios(obs))
    return finish_features(feature_rows(grid, kinds))


def sql_feature_view(obs: DataFrame) -> DataFrame:
    """``series, feature, date, value`` with partial windows and nothing dropped or filled.

    Feature names are plain SQL identifiers: ``^`` and ``=`` are left out, ``-``
    and ``.`` become ``_``.
    """
    rows = feature_rows(grid_with_ratios(obs, "row"), classify(catalog_with_ratios(obs)), partial=True)
    suffix = F.substr("feature", F.length("series") + 1)
    return rows.select("series", F.concat(F.translate("series", "-.^=", "__"), suffix).alias("feature"), "date", "value")


def yoy_acceleration(grid: DataFrame) -> DataFrame:
    """YoY acceleration of every series named after a growth-sensitive indicator.

    Economic series are included here; the formula uses differences for names
    with a rate keyword and returns otherwise.  No filling.
    """
    applicable = grid.filter(contains_any("series", params.ACCEL_KEYWORDS))
    cols = _window_columns(applicable)

    def lag(_col, n):
        return F.col(f"lag{n}")

    value = yoy_expr(F.col("value"), lag, contains_any("series", params.RATE_KEYWORDS))
    return cols.select(F.concat(F.col("series"), F.lit("_YoY_Accel_3M")).alias("feature"),
                       "date", value.alias("value"))
