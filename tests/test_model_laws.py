"""Model-stage queries without a SQL statement, checked by their laws on the samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.operators import logistic, selection
from equiscreen.plans import model, prices


def test_folds_are_balanced_and_independent_of_partitioning(spark, medium_dir):
    folds = model.stratified_folds(spark, medium_dir)
    sizes = folds.groupBy("ticker", "target", "fold").count().groupBy("ticker", "target").agg(
        F.count("fold").alias("folds"), (F.max("count") - F.min("count")).alias("spread"))
    assert sizes.filter((F.col("spread") > 1)).count() == 0
    rows = model.labelled_rows(spark, medium_dir).select("ticker", "date", "target")
    shuffled = selection.stratified_folds(rows.repartition(7, "date").orderBy(F.rand(3)))
    a = {(r.ticker, r.date): r.fold for r in folds.collect()}
    b = {(r.ticker, r.date): r.fold for r in shuffled.collect()}
    assert a == b and set(a.values()) <= {0, 1, 2}


def test_approximate_medians_within_rank_bound(spark, small_dir):
    approx = {(r.ticker, r.feature): r for r in model.approx_feature_medians(spark, small_dir).collect()}
    train = model.training_matrix(spark, small_dir).filter(F.col("value").isNotNull())
    values = {}
    for r in train.select("ticker", "feature", "value").collect():
        values.setdefault((r.ticker, r.feature), []).append(r.value)
    assert set(approx) == set(values)
    for key, vals in values.items():
        s = np.sort(np.array(vals))
        n = len(s)
        row = approx[key]
        assert row.n_values == n
        ranks = np.nonzero(s == row.approx_median)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - n / 2)) <= 0.001 * n + 1, key


def test_grouped_fit_gradient_vanishes(spark, small_dir):
    fits = {}
    for r in model.grouped_logistic_fit(spark, small_dir).collect():
        fits.setdefault(r.ticker, {})[r.term] = r.weight
    eligible = {r.ticker for r in model.eligible_tickers(spark, small_dir).collect()}
    assert set(fits) == eligible and fits
    tech = prices.technical_frame(spark, small_dir).filter(F.col("target").isNotNull()).toPandas()
    for ticker, terms in fits.items():
        rows = tech[tech.ticker == ticker].sort_values("date")
        y = rows["target"].to_numpy(dtype=float)
        cols = []
        for f in params.TECHNICAL_FEATURES:
            x = rows[f].to_numpy(dtype=float)
            present = x[~np.isnan(x)]
            if len(present) == 0 or present.min() == present.max():
                assert f not in terms
                continue
            x = np.where(np.isnan(x), np.median(present), x)
            cols.append((f, (x - x.mean()) / x.std()))
        assert set(terms) == {"(intercept)"} | {f for f, _ in cols}
        X = np.column_stack([np.ones(len(y))] + [z for _, z in cols])
        theta = np.array([terms["(intercept)"]] + [terms[f] for f, _ in cols])
        w = logistic.balanced_weights(y, np.ones(len(y), dtype=bool))
        assert np.max(np.abs(logistic.gradient(theta, X, y, w))) < 1e-6, ticker


def test_out_of_fold_quality_is_consistent(spark, small_dir):
    from equiscreen.plans import cascade

    rows = cascade.out_of_fold_quality(spark, small_dir).collect()
    oof = model.out_of_fold_scores(spark, small_dir).filter(F.col("target").isNotNull()).toPandas()
    assert rows
    for r in rows:
        scores = oof[oof.ticker == r.ticker]
        assert r.labelled == len(scores) == r.tn + r.fp + r.fn + r.tp
        assert r.positives == int(scores.target.sum()) == r.fn + r.tp
        assert 0 < r.positives < r.labelled
        assert abs(r.accuracy - (r.tn + r.tp) / r.labelled) < 1e-12
        assert 0 <= r.ks <= 1 and (r.cutoff is None) == (r.ks == 0)
        if r.cutoff is not None:
            hit = scores.prob >= r.cutoff
            assert r.tp == int((hit & (scores.target == 1)).sum())
            tpr = r.tp / r.positives
            fpr = r.fp / (r.labelled - r.positives)
            assert abs((tpr - fpr) - r.ks) < 1e-12


def test_many_fits_share_a_bounded_number_of_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    assert model.fit_partitions(spark.range(80)) == 10
    assert model.fit_partitions(spark.range(10_000 * cores)) == 32 * cores
