"""Model stage: per-(ticker, scope) pipelines fitted for all tickers in one job.

Pipeline of one scope: median fill -> drop empty and constant features ->
standard scaling -> ANOVA top 40 -> forward selection of 12 by inner 3-fold
accuracy -> class-weighted penalised logistic regression.

Statistics come from ``selection``; screening, the scaled design and scoring are
Spark expressions.  The iterative part -- forward selection and the final fit --
runs in Python, in ``applyInPandas`` grouped by ``(ticker, scope)``.
Each group receives at most 40 scaled features per training row of one
ticker's look-back window, so a group is bounded by the calendar, not by the
size of the data set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.functions import sigmoid
from equiscreen.operators import logistic, matrix, selection
from equiscreen.session import ship_package

INTERCEPT = "(intercept)"
MODEL_SCHEMA = ("ticker string, scope int, term string, ordinal int, weight double, "
                "step int, cv_accuracy double, converged boolean")
KEYS = ("ticker", "scope")


def inner_folds(design: DataFrame, n_folds: int = params.N_FOLDS, seed: int = params.SEED) -> DataFrame:
    """Stratified folds inside each training scope (used for forward selection)."""
    w = Window.partitionBy("ticker", "scope", "target").orderBy(
        F.xxhash64(F.lit(seed), F.col("ticker"), F.col("date")), F.col("date"))
    return design.withColumn("inner_fold", ((F.row_number().over(w) - 1) % n_folds).cast("int"))


def scaled_design(train_long: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per ``(ticker, scope, date)``: the scaled values of the scope's features.

    ``train_long`` has ``(ticker, scope, date, target, feature, value)`` and
    ``terms`` ``(ticker, scope, feature, ordinal, median, mean, std)``.  ``x`` is
    ordered by ordinal and ``ordinals`` gives the ordinal of each slot; feature
    names stay out of the rows (the fits name their terms by a join on the
    ordinal), which keeps the shuffle and the Arrow batches lean.
    """
    joined = train_long.join(terms, [*KEYS, "feature"])
    z = (F.coalesce(F.col("value"), F.col("median")) - F.col("mean")) / F.col("std")
    rows = joined.groupBy(*KEYS, "date", "target").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", z.alias("z")))).alias("cells"))
    return rows.select(*KEYS, "date", "target", F.col("cells.z").alias("x"),
                       F.col("cells.ordinal").alias("ordinals"))


def term_lists(terms: DataFrame, *more: str) -> DataFrame:
    """``ticker, scope, terms``: the terms of each scope in column order, at most ``ANOVA_K`` of them."""
    return terms.groupBy(*KEYS).agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "median", "mean", "std", *more))).alias("terms"))


def _scaled(term):
    return (F.coalesce(matrix.value_at(term["ordinal"]), term["median"]) - term["mean"]) / term["std"]


def day_design(days: DataFrame, terms: DataFrame, with_macro) -> DataFrame:
    """The design of :func:`scaled_design` from one row per ticker, scope and day.

    ``days`` has ``ticker, scope, date, target, inner_fold``, and ``with_macro`` adds
    the macro features.  Rows dealt by ticker and scope stay where they are.
    """
    rows = with_macro(days.join(term_lists(terms), list(KEYS)))
    return rows.select(*KEYS, "date", "target", "inner_fold", F.transform("terms", _scaled).alias("x"),
                       F.col("terms.ordinal").alias("ordinals"))


def _fit_group(n_select: int | None):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        ticker, scope = pdf["ticker"].iloc[0], int(pdf["scope"].iloc[0])
        X = np.vstack(pdf["x"].to_numpy()).astype(float)
        y = pdf["target"].to_numpy().astype(float)
        ordinals = list(pdf["ordinals"].iloc[0])
        steps: list[int | None] = [None] * len(ordinals)
        cv: list[float | None] = [None] * len(ordinals)
        if n_select is None:
            chosen = list(range(len(ordinals)))
        else:
            chosen, scores = logistic.forward_select(X, y, pdf["inner_fold"].to_numpy(), n_select)
            for i, (j, s) in enumerate(zip(chosen, scores)):
                steps[j], cv[j] = i + 1, s
        order = sorted(chosen)
        theta, converged = logistic.fit_one(X[:, order], y)
        out = [(ticker, scope, INTERCEPT, None, float(theta[0]), None, None, converged)]
        for j, coef in zip(order, theta[1:]):
            out.append((ticker, scope, None, int(ordinals[j]), float(coef), steps[j], cv[j], converged))
        return pd.DataFrame(out, columns=["ticker", "scope", "term", "ordinal", "weight", "step",
                                          "cv_accuracy", "converged"])
    return fit


def fit_models(design: DataFrame, terms: DataFrame, n_select: int | None = params.FEATURES_TO_SELECT,
               partitions: int | None = None) -> DataFrame:
    """Fit every ``(ticker, scope)`` group; returns the model terms.

    With ``n_select`` the features are first chosen by forward selection over
    ``inner_fold``; without it all features of the design are used.  ``terms``
    (``ticker, scope, feature, ordinal``) names the fitted coefficients.  The
    groups are spread with an explicit repartition because their cost is CPU,
    which adaptive coalescing (it sees bytes) would otherwise pack into few tasks.
    """
    cols = [*KEYS, "date", "target", "x", "ordinals"]
    if n_select is not None:
        cols.append("inner_fold")
    data = design.select(*cols)
    if partitions:
        data = data.repartition(partitions, *KEYS)
    ship_package(design.sparkSession)
    fitted = data.groupBy(*KEYS).applyInPandas(_fit_group(n_select), MODEL_SCHEMA)
    named = terms.select(*KEYS, "ordinal", F.col("feature").alias("_feature"))
    return fitted.join(named, [*KEYS, "ordinal"], "left").select(
        *KEYS, F.coalesce(F.col("term"), F.col("_feature")).alias("term"), "ordinal", "weight", "step",
        "cv_accuracy", "converged")


def model_terms(models: DataFrame, stats: DataFrame) -> DataFrame:
    """Model terms with the scaling statistics of their scope (intercept separate).

    Terms whose feature has no usable statistics (no value, or zero spread) are
    left out of the sum.
    """
    feats = models.filter(F.col("term") != INTERCEPT).withColumnRenamed("term", "feature")
    usable = stats.filter((F.col("std") > 0) & F.col("mean").isNotNull())
    return feats.join(usable.drop(*(c for c in usable.columns if c not in (*KEYS, "feature", "ordinal", "median", "mean", "std"))),
                      [*KEYS, "feature"])


def score(rows_long: DataFrame, models: DataFrame, stats: DataFrame,
          keep_all_rows: bool = False) -> DataFrame:
    """Probability of each row under each model of its ticker.

    ``rows_long``: ``(ticker, scope, date, feature, value)`` rows to score (the
    scope picks the model).  Missing values take the training median, values
    are scaled with the scope's mean and std, and the sigmoid is applied to the
    intercept plus the weighted sum.  Pure Spark: a join and a grouped sum.
    The inner join keeps only the model's features of each row; with
    ``keep_all_rows`` a row without any usable term still gets the intercept's
    probability (use it when ``rows_long`` holds few features).
    """
    terms = model_terms(models, stats)
    how = "left" if keep_all_rows else "inner"
    contrib = rows_long.join(terms, [*KEYS, "feature"], how).select(
        *KEYS, "date",
        F.coalesce(F.col("weight") * (F.coalesce(F.col("value"), F.col("median")) - F.col("mean"))
                   / F.col("std"), F.lit(0.0)).alias("c"))
    sums = contrib.groupBy(*KEYS, "date").agg(F.sum("c").alias("s"))
    intercepts = models.filter(F.col("term") == INTERCEPT).select(*KEYS, F.col("weight").alias("b"))
    return sums.join(intercepts, list(KEYS)).select(*KEYS, "date", sigmoid(F.col("b") + F.col("s"))
                                                    .alias("prob"))


def score_days(days: DataFrame, models: DataFrame, stats: DataFrame, with_macro) -> DataFrame:
    """:func:`score` for one row per ticker, scope and day; ``with_macro`` adds the macro features."""
    lists = term_lists(model_terms(models.drop("ordinal"), stats), "weight")
    intercepts = models.filter(F.col("term") == INTERCEPT).select(*KEYS, F.col("weight").alias("b"))
    rows = days.join(lists.join(intercepts, list(KEYS)), list(KEYS))
    total = F.aggregate("terms", F.lit(0.0), lambda total, term: total + term["weight"] * _scaled(term))
    return with_macro(rows).select(*KEYS, "date", sigmoid(F.col("b") + total).alias("prob"))
