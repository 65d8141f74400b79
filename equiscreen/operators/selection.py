"""Training-set statistics of the model stage, computed for all tickers at once.

The model stage fits one pipeline per ticker and training scope (``scope`` -1
is all labelled rows; 0, 1, ... are all rows outside that fold).

Over the long training matrix every figure is a grouped aggregate keyed by ticker and
feature.  Median filling is folded into the algebra:
a feature's filled values are its non-null values plus ``n - k`` copies of the
median, so means, variances and class statistics of the filled column follow from
the non-null aggregates (Chan's pairwise update), without a second pass.

One row per day with the vector of all features (``values``) gives the same figures
without a row per day and feature: only these narrow rows are shuffled, and each
ticker's columns are described together.  Such results name a feature by its ``ordinal``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.session import ship_package

SCOPE_ALL = -1


def eligibility(tickers: DataFrame, features: DataFrame) -> DataFrame:
    """Per ticker: bars, labelled rows, positives and the reason the model cannot run."""
    counts = features.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"), F.count("target").alias("labelled"),
        F.count_if(F.col("target") == 1).alias("positives"))
    joined = tickers.select("ticker").distinct().join(counts, "ticker", "left")
    bars = F.coalesce(F.col("bars"), F.lit(0)).cast("bigint")
    labelled = F.coalesce(F.col("labelled"), F.lit(0)).cast("bigint")
    positives = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    reason = (F.when(bars == 0, "no_bars").when(labelled == 0, "no_labelled_rows")
              .when((positives == 0) | (positives == labelled), "single_class"))
    return joined.select("ticker", bars.alias("bars"), labelled.alias("labelled"),
                         positives.alias("positives"), reason.alias("reason"),
                         reason.isNull().alias("eligible"))


def stratified_folds(labelled: DataFrame, n_folds: int = params.N_FOLDS,
                     seed: int = params.SEED, key: str = "ticker") -> DataFrame:
    """Adds ``fold``: rows of each ``(key, target)`` dealt round-robin in a hashed order.

    The order is a hash of seed, key and date, so the assignment depends only on
    those and fold sizes within a class differ by at most one.
    """
    w = Window.partitionBy(key, "target").orderBy(F.xxhash64(F.lit(seed), F.col(key), F.col("date")),
                                                  F.col("date"))
    return labelled.withColumn("fold", ((F.row_number().over(w) - 1) % n_folds).cast("int"))


def balanced_weights(labelled: DataFrame, key: str = "ticker") -> DataFrame:
    """Adds ``weight = n / (2 n_class)`` per row of each key."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    n_c = F.count(F.lit(1)).over(Window.partitionBy(key, "target"))
    return labelled.withColumn("weight", n / (2.0 * n_c))


def with_scopes(train: DataFrame, n_folds: int = params.N_FOLDS) -> DataFrame:
    """Each labelled row once per training scope it belongs to.

    Scope -1 holds every row; scope ``f`` holds the rows outside fold ``f``.
    """
    scopes = F.array(F.lit(SCOPE_ALL), *[F.when(F.col("fold") != f, F.lit(f)) for f in range(n_folds)])
    return train.withColumn("scope", F.explode(F.filter(scopes, lambda s: s.isNotNull())))


def _filled_moments(k: Column, mean_k: Column, m2_k: Column, n: Column, med: Column):
    """Mean and sum of squared deviations of k values plus (n - k) copies of med."""
    k_d = k.cast("double")
    n_d = n.cast("double")
    fill = n_d - k_d
    mk = F.coalesce(mean_k, med)
    m2 = F.coalesce(m2_k, F.lit(0.0))
    delta = med - mk
    mean = mk + delta * fill / n_d
    m2_all = m2 + delta * delta * k_d * fill / n_d
    return mean, m2_all


def feature_stats(long_train: DataFrame, keys: tuple[str, ...] = ("ticker", "scope"),
                  approx_accuracy: int | None = None) -> DataFrame:
    """Per ``keys + (feature,)``: counts, exact median, status, filled mean and std.

    ``status`` is ``all_missing`` (no value), ``constant`` (all values equal) or
    ``kept``.  ``mean``/``std`` describe the median-filled column (population
    std) and are NULL unless the feature is kept.  For rows with ``ticker, target,
    values`` the keys are the ticker and each feature's ``ordinal``.
    """
    if "values" in long_train.columns:
        return scope_statistics(long_train.withColumn("fold", F.lit(SCOPE_ALL)), 0).drop("scope", "f_score")
    v = F.col("value")
    median = (F.percentile_approx(v, 0.5, approx_accuracy) if approx_accuracy
              else F.median(v))
    agg = long_train.groupBy(*keys, "feature").agg(
        F.count(F.lit(1)).alias("n"), F.count(v).alias("n_values"),
        median.cast("double").alias("median"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.avg(v).alias("mean_k"), F.var_pop(v).alias("var_k"))
    status = (F.when(F.col("n_values") == 0, "all_missing")
              .when(F.col("min") == F.col("max"), "constant").otherwise("kept"))
    mean, m2 = _filled_moments(F.col("n_values"), F.col("mean_k"),
                               F.col("var_k") * F.col("n_values"), F.col("n"), F.col("median"))
    kept = status == "kept"
    return agg.select(
        *keys, "feature", F.col("n").cast("bigint").alias("n"),
        F.col("n_values").cast("bigint").alias("n_values"), "median", status.alias("status"),
        F.when(kept, mean).alias("mean"),
        F.when(kept, F.sqrt(m2 / F.col("n").cast("double"))).alias("std"))


def trains(fold: Column, scope: Column, ordered: bool = False) -> Column:
    """Whether a row of ``fold`` trains the model of ``scope``.

    Scope -1 takes every row, scope ``f`` the rows outside fold ``f`` or, with
    ``ordered`` folds, the rows of earlier folds only.
    """
    return (scope == SCOPE_ALL) | ((fold < scope) if ordered else (fold != scope))


def in_scopes(parts: DataFrame, n_folds: int, ordered: bool = False) -> DataFrame:
    """Each row once per scope that it trains (:func:`trains`)."""
    scopes = F.sequence(F.lit(SCOPE_ALL), F.lit(n_folds - 1))
    return parts.withColumn("scope", F.explode(scopes)).filter(trains(F.col("fold"), F.col("scope"), ordered))


def time_folds(labelled: DataFrame, n_folds: int = params.N_FOLDS, key: str = "ticker") -> DataFrame:
    """Adds ``fold``: the latest rows of each key cut into ``n_folds`` equal runs by date.

    A run has ``n / (n_folds + 1)`` rows, rounded down; the rows before them get
    -1 and only train.
    """
    position = F.row_number().over(Window.partitionBy(key).orderBy(F.col("date").desc())) - 1
    size = F.floor(F.count(F.lit(1)).over(Window.partitionBy(key)) / (n_folds + 1))
    run = F.when(size > 0, n_folds - 1 - F.floor(position / F.greatest(size, F.lit(1)))).otherwise(-1)
    return labelled.withColumn("fold", F.greatest(run, F.lit(-1)).cast("int"))


def without_folds(folds: DataFrame, n_folds: int = params.N_FOLDS, ordered: bool = False,
                  key: str = "ticker") -> DataFrame:
    """Keys that can't be cross-validated: a fold's fitting rows lack a class, or an ordered fold is empty."""
    counts = in_scopes(folds.select(key, "fold", "target"), n_folds, ordered).filter(F.col("scope") != SCOPE_ALL) \
        .groupBy(key, "scope").agg(F.sum("target").alias("positives"), F.count(F.lit(1)).alias("rows"))
    usable = counts.filter((F.col("positives") > 0) & (F.col("positives") < F.col("rows"))).select(key, "scope")
    held = folds.filter("fold >= 0").select(key, F.col("fold").alias("scope")).distinct()
    tested = held.join(usable.withColumn("fits", F.lit(1)), [key, "scope"], "left").groupBy(key).agg(
        F.count("fits").alias("fitted"), F.count(F.lit(1)).alias("folds"))
    needed = F.lit(n_folds) if ordered else F.col("folds")
    return (folds.select(key).distinct().join(tested, key, "left")
            .filter(F.coalesce(F.col("fitted"), F.lit(0)) < F.coalesce(needed, F.lit(1))).select(key))


def _known_moments(x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count, mean, sum of squared deviations, least and greatest of each column's known values."""
    missing = np.isnan(x)
    gaps = missing if missing.any() else None
    count = len(x) - missing.sum(0)
    low, high = np.fmin.reduce(x), np.fmax.reduce(x)
    total = x.sum(0) if gaps is None else np.where(gaps, 0.0, x).sum(0)
    with np.errstate(all="ignore"):
        mean = np.where(low == high, low, total / np.maximum(count, 1))
        apart = x - mean
    if gaps is not None:
        apart[gaps] = 0.0
    return count, mean, np.einsum("ij,ij->j", apart, apart), low, high


def _united(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """The moments of all values of several parts together."""
    low, high = np.fmin.reduce([part[3] for part in parts]), np.fmax.reduce([part[4] for part in parts])
    count = sum(part[0] for part in parts)
    with np.errstate(all="ignore"):
        mean = sum(np.where(part[0] > 0, part[0] * part[1], 0.0) for part in parts) / count
        squares = sum(np.where(part[0] > 0, part[2] + part[0] * (part[1] - mean) ** 2, 0.0) for part in parts)
    same = low == high
    return count, np.where(same, low, mean), np.where(same, 0.0, squares), low, high


def _column_statistics(x: np.ndarray, classes: list[list[tuple[int, tuple[np.ndarray, ...]]]]) -> dict:
    """Statistics of each column of one training set (rows x features, NaN where missing).

    ``classes`` has the rows and moments (:func:`_known_moments`) of the parts that each class consists of.
    """
    rows = len(x)
    ordered = np.sort(x, axis=0)
    every = np.arange(x.shape[1])
    known = sum(part[0] for parts in classes for _, part in parts)
    low, high = ordered[0], ordered[np.maximum(known - 1, 0), every]
    middle = ordered[np.maximum(known - 1, 0) // 2, every]
    median = (middle + ordered[np.minimum(known // 2, rows - 1), every]) / 2
    filled = []
    for parts in classes:
        gaps = sum(size for size, _ in parts) - sum(part[0] for _, part in parts)
        fill = np.where(gaps > 0, median, np.nan)
        filled.append(_united([part for _, part in parts] + [(gaps, fill, 0.0, fill, fill)]))
    _, mean, squares, _, _ = _united(filled)
    between = sum(part[0] * (part[1] - mean) ** 2 for part in filled)
    within = sum(part[2] for part in filled)
    with np.errstate(all="ignore"):
        f_score = np.where((within == 0) & (between > 0), np.inf, between / (within / (rows - 2)) if rows > 2 else np.nan)
    status = np.where(known == 0, "all_missing", np.where(low == high, "constant", "kept"))
    kept = status == "kept"
    return {"n": np.full(len(every), rows), "n_values": known, "median": median, "middle": middle, "status": status,
            "mean": np.where(kept, mean, np.nan), "std": np.where(kept, np.sqrt(squares / rows), np.nan),
            "f_score": np.where(kept, f_score, np.nan)}


def _leading(found: dict, count: int) -> dict:
    """Only the features whose F score is among the ``count`` highest, with all ties of the last."""
    kept = found["status"] == "kept"
    score = np.where(kept & ~np.isnan(found["f_score"]), found["f_score"], -np.inf)
    limit = np.partition(score, -count)[-count] if len(score) > count else -np.inf
    chosen = np.flatnonzero(kept & (score >= limit))
    return {"ordinal": (chosen + 1).astype(np.int32)} | {name: values[chosen] for name, values in found.items()}


STATISTICS = ("scope int, n long, n_values long, median double, middle double, "
              "status string, mean double, std double, f_score double")


def _describe_columns(days: DataFrame, columns: tuple[str, ...], schema: str, describe) -> DataFrame:
    """Describe each ticker's features at once: ``ticker, ordinal`` and the columns of ``schema``.

    ``describe`` gets the matrix of ``values`` (rows x features, NaN where missing) and the
    arrays of ``columns``; it yields tables with one entry per feature, or per ``ordinal`` if
    it gives them.  A group is one
    ticker's window, at most one row per trading day, so the calendar bounds it, however
    large the input.
    """
    def describe_ticker(rows):
        import pyarrow as pa

        x = rows.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        ticker, every = rows.column("ticker")[0].as_py(), np.arange(1, x.shape[1] + 1, dtype=np.int32)
        return pa.concat_tables(
            pa.table({"ticker": pa.array([ticker] * len(found.get("ordinal", every)), pa.string())}
                     | {c: pa.array(v, from_pandas=True) for c, v in ({"ordinal": every} | found).items()})
            for found in describe(x.astype(float, copy=False), *(rows.column(c).to_numpy() for c in columns)))

    ship_package(days.sparkSession)
    return days.select("ticker", "values", *columns).groupBy("ticker").applyInArrow(
        describe_ticker, "ticker string, ordinal int, " + schema)


def scope_statistics(train: DataFrame, n_folds: int = params.N_FOLDS, ordered: bool = False,
                     final: bool = True, leading: int | None = None) -> DataFrame:
    """The columns of :func:`feature_stats` and the F score of every ``(ticker, scope, ordinal)``.

    ``train`` has ``ticker, fold, target, values`` of labelled rows; :func:`trains`
    tells which folds a scope holds; without ``final``, scope -1 is left out.  ``middle`` is the lower of a feature's two middle
    values, or the median itself.  With ``leading``, a scope has only the kept features that
    can be among so many best: the rows then don't grow with the number of features.
    """
    def statistics(x, fold, target):
        # The scopes share most of their rows, so each fold's moments are taken once.
        parts = [(f, label, rows.sum(), _known_moments(x[rows])) for f in np.unique(fold) for label in (True, False)
                 if (rows := (fold == f) & ((target == 1) == label)).any()]
        for scope in range(SCOPE_ALL if final else 0, n_folds):
            def trained(f, scope=scope):
                return (f < scope if ordered else f != scope) | (scope == SCOPE_ALL)

            inside = trained(fold)
            if inside.any():
                classes = [[(size, moments) for f, has, size, moments in parts if has == label and trained(f)]
                           for label in (True, False)]
                found = _column_statistics(x[inside], [of_class for of_class in classes if of_class])
                if leading:
                    found = _leading(found, leading)
                size = len(found["n"])
                yield {c: found.pop(c) for c in ("ordinal",) if c in found} | {"scope": np.full(size, scope, np.int32)} | found

    return _describe_columns(train, ("fold", "target"), STATISTICS, statistics)


def numbered_folds(folds: DataFrame) -> tuple[DataFrame, int]:
    """Renumber the folds of a table from 0, whatever their numbers, and count them.

    Rows with a negative fold or none get -1: they only train.
    """
    found = [r.fold for r in folds.filter("fold >= 0").select("fold").distinct().orderBy("fold").collect()]
    number = F.array_position(F.array(*map(F.lit, found)), F.col("fold")) - 1 if found else F.lit(-1)
    return folds.withColumn("fold", F.coalesce(number, F.lit(-1)).cast("int")), len(found)


CLASS_STATISTICS = "target int, n_c long, k_c long, mean_kc double, var_kc double"


def _class_statistics(x: np.ndarray, target: np.ndarray):
    for label in np.unique(target):
        part = x[target == label]
        known = ~np.isnan(part)
        count = known.sum(0)
        with np.errstate(all="ignore"):
            mean = np.where(known, part, 0.0).sum(0) / count
            spread = np.where(known, (part - mean) ** 2, 0.0).sum(0) / count
        same = np.full(x.shape[1], 1)
        yield {"target": (same * label).astype(np.int32), "n_c": same * len(part), "k_c": count, "mean_kc": mean, "var_kc": spread}


def class_stats(long_train: DataFrame, keys: tuple[str, ...] = ("ticker", "scope")) -> DataFrame:
    """Per ``keys + (feature, target)``: rows, non-null values, their mean and variance.

    For rows with ``ticker, target, values`` the keys are the ticker and each feature's ``ordinal``.
    """
    if "values" in long_train.columns:
        return _describe_columns(long_train, ("target",), CLASS_STATISTICS, _class_statistics)
    v = F.col("value")
    return long_train.groupBy(*keys, "feature", "target").agg(
        F.count(F.lit(1)).alias("n_c"), F.count(v).alias("k_c"),
        F.avg(v).alias("mean_kc"), F.var_pop(v).alias("var_kc"))


def anova_f(stats: DataFrame, classes: DataFrame, keys: tuple[str, ...] = ("ticker", "scope")) -> DataFrame:
    """Two-class F statistic of each kept feature on its median-filled values.

    ``F = SSB / (SSW / (n - 2))``; +Infinity when ``SSW = 0`` and ``SSB > 0``.
    """
    keys = (*keys, "feature" if "feature" in stats.columns else "ordinal")
    kept = stats.filter(F.col("status") == "kept").select(*keys, "n", "median", "mean")
    per_class = classes.join(kept, list(keys))
    mean_c, m2_c = _filled_moments(F.col("k_c"), F.col("mean_kc"), F.col("var_kc") * F.col("k_c"),
                                   F.col("n_c"), F.col("median"))
    parts = per_class.select(*keys, "n",
                             (F.col("n_c") * (mean_c - F.col("mean")) ** 2).alias("ssb"),
                             m2_c.alias("ssw"))
    sums = parts.groupBy(*keys).agg(F.first("n").alias("n"), F.sum("ssb").alias("ssb"),
                                                F.sum("ssw").alias("ssw"))
    dof = (F.col("n") - 2).cast("double")
    f = (F.when((F.col("ssw") == 0) & (F.col("ssb") > 0), F.lit(float("inf")))
         .otherwise(F.try_divide(F.col("ssb"), F.try_divide(F.col("ssw"), dof))))
    return sums.select(*keys, f.alias("f_score"))


def feature_ordinals(macro_features: DataFrame) -> DataFrame:
    """Fixed column order of the candidate features: bars, macro features by name, technicals.

    The numbering is one sort of the feature catalogue (a few hundred names:
    series x suffixes), which does not grow with the number of tickers or days.
    """
    spark = macro_features.sparkSession
    fixed = ([(f, 0, i) for i, f in enumerate(params.BAR_FEATURES)]
             + [(f, 2, i) for i, f in enumerate(params.TECHNICAL_FEATURES)])
    named = spark.createDataFrame(fixed, "feature string, grp int, pos int")
    macro = macro_features.select("feature").distinct().select(
        "feature", F.lit(1).alias("grp"), F.lit(0).alias("pos"))
    catalogue = named.unionByName(macro)
    order = Window.orderBy("grp", "pos", F.col("feature").cast("binary"))
    return catalogue.select("feature", F.row_number().over(order).cast("int").alias("ordinal"))


def top_k_features(f_scores: DataFrame, ordinals: DataFrame, k: int = params.ANOVA_K,
                   keys: tuple[str, ...] = ("ticker", "scope")) -> DataFrame:
    """The ``k`` highest F scores per key; NaN and NULL rank last, ties favour the higher ordinal."""
    scored = f_scores.join(F.broadcast(ordinals), "feature")
    f = F.col("f_score")
    usable = F.when(~F.isnan(f), f)
    w = Window.partitionBy(*keys).orderBy(usable.desc_nulls_last(), F.col("ordinal").desc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)


DRIFT = ("train_min double, train_max double, predict_values long, outside_values long, latest_value double, "
         "latest_outside boolean")


def range_drift(days: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per ticker and feature: how many values to predict lie outside the range of the training rows.

    ``days`` has ``ticker, date, target, values``; rows without a target are to be
    predicted.  ``latest_value`` decides the ticker's prediction.  Features without a
    training value are left out.
    """
    def drift(x, labelled, day):
        known, train = ~np.isnan(x), labelled[:, None]
        low = np.where(known & train, x, np.inf).min(0)
        high = np.where(known & train, x, -np.inf).max(0)
        slack = [tolerance * np.maximum(1.0, np.abs(limit)) for limit in (low, high)]
        with np.errstate(invalid="ignore"):
            outside = known & ((x < low - slack[0]) | (x > high + slack[1]))
        last = np.argmax(day)
        trained = (known & train).any(0)
        yield {"train_min": np.where(trained, low, np.nan), "train_max": np.where(trained, high, np.nan),
               "predict_values": (known & ~train).sum(0), "outside_values": (outside & ~train).sum(0),
               "latest_value": x[last], "latest_outside": np.where(known[last], outside[last].astype(object), None)}

    rows = days.withColumn("labelled", F.col("target").isNotNull()).withColumn("day", F.unix_date("date"))
    return _describe_columns(rows, ("labelled", "day"), DRIFT, drift).filter(F.col("train_min").isNotNull())
