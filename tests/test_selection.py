"""Training statistics: medians, filled moments, F scores, weights, folds."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from equiscreen.operators import selection

D0 = dt.date(2024, 1, 1)


def _long(spark, rows):
    return spark.createDataFrame(
        [("A", -1, D0 + dt.timedelta(days=i), t, f, v) for i, (t, f, v) in enumerate(rows)],
        "ticker string, scope int, date date, target int, feature string, value double")


def test_median_fill_and_moments(spark):
    rows = [(0, "x", 1.0), (0, "x", 2.0), (1, "x", 4.0), (1, "x", 10.0), (0, "x", None)]
    st = selection.feature_stats(_long(spark, rows)).collect()[0]
    assert st.median == 3.0 and st.n_values == 4 and st.n == 5 and st.status == "kept"
    filled = np.array([1.0, 2.0, 4.0, 10.0, 3.0])
    assert abs(st.mean - filled.mean()) < 1e-12 and abs(st.std - filled.std()) < 1e-12


def test_scaling_hand_case(spark):
    st = selection.feature_stats(_long(spark, [(0, "x", 1.0), (1, "x", 3.0)])).collect()[0]
    assert (st.mean, st.std) == (2.0, 1.0)


def test_anova_hand_case(spark):
    rows = [(0, "x", v) for v in (1.0, 2.0, 3.0)] + [(1, "x", v) for v in (4.0, 5.0, 6.0)]
    df = _long(spark, rows)
    f = selection.anova_f(selection.feature_stats(df), selection.class_stats(df)).collect()[0]
    assert abs(f.f_score - 13.5) < 1e-12


def test_statistics_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for f in ("a", "b", "c"):
        for _ in range(80):
            v = None if rng.random() < 0.2 else float(rng.randint(0, 9))
            rows.append((rng.randint(0, 1), f, v))
    rows += [(0, "k", 5.0), (1, "k", 5.0), (0, "e", None)]
    df = _long(spark, rows)
    stats = {r.feature: r for r in selection.feature_stats(df).collect()}
    fs = {r.feature: r.f_score for r in selection.anova_f(selection.feature_stats(df),
                                                          selection.class_stats(df)).collect()}
    assert stats["k"].status == "constant" and stats["e"].status == "all_missing"
    for f in ("a", "b", "c"):
        vals = [(t, v) for t, ff, v in rows if ff == f]
        med = float(np.median([v for _, v in vals if v is not None]))
        x = np.array([med if v is None else v for _, v in vals])
        y = np.array([t for t, _ in vals])
        assert abs(stats[f].median - med) < 1e-12
        assert abs(stats[f].mean - x.mean()) < 1e-12 and abs(stats[f].std - x.std()) < 1e-12
        m = x.mean()
        ssb = sum((y == c).sum() * (x[y == c].mean() - m) ** 2 for c in (0, 1))
        ssw = sum(((x[y == c] - x[y == c].mean()) ** 2).sum() for c in (0, 1))
        assert abs(fs[f] - ssb / (ssw / (len(x) - 2))) < 1e-9 * max(1.0, fs[f])


def test_weights_and_folds(spark):
    rows = [("A", D0 + dt.timedelta(days=i), t) for i, t in enumerate([0, 0, 0, 1])]
    df = spark.createDataFrame(rows, "ticker string, date date, target int")
    w = sorted(r.weight for r in selection.balanced_weights(df).collect())
    assert np.allclose(w, [2 / 3, 2 / 3, 2 / 3, 2.0])
    many = spark.createDataFrame([("A", D0 + dt.timedelta(days=i), i % 4 == 0) for i in range(100)],
                                 "ticker string, date date, t boolean").selectExpr("ticker", "date",
                                                                                    "cast(t as int) target")
    folds = selection.stratified_folds(many).collect()
    again = {(r.date, r.fold) for r in selection.stratified_folds(many.repartition(7)).collect()}
    assert {(r.date, r.fold) for r in folds} == again
    for cls in (0, 1):
        sizes = [sum(1 for r in folds if r.target == cls and r.fold == f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_top_k_ties_prefer_higher_ordinal(spark):
    f = spark.createDataFrame([("A", -1, "x", 2.0), ("A", -1, "y", 2.0), ("A", -1, "z", float("nan"))],
                              "ticker string, scope int, feature string, f_score double")
    ords = spark.createDataFrame([("x", 1), ("y", 2), ("z", 3)], "feature string, ordinal int")
    got = [r.feature for r in selection.top_k_features(f, ords, k=3).orderBy("rank").collect()]
    assert got == ["y", "x", "z"]


def _folded_rows(seed: int):
    """Small labelled rows of two tickers with nulls, ties, a constant and an empty feature."""
    rng = random.Random(seed)
    rows = []
    for ticker in ("A", "B"):
        for i in range(37):
            date = D0 + dt.timedelta(days=i)
            target, fold = rng.randint(0, 1), i % 3
            rows.append((ticker, fold, date, target, "x", rng.choice([None, 1.0, 2.0, 2.0, rng.random()])))
            rows.append((ticker, fold, date, target, "y", rng.gauss(100.0, 3.0)))
            rows.append((ticker, fold, date, target, "flat", 5.0 if i % 4 else None))
            rows.append((ticker, fold, date, target, "empty", None))
    return rows


def test_scope_statistics_equal_per_scope_aggregates(spark):
    rows = _folded_rows(7)
    names = ["x", "y", "flat", "empty"]
    long = selection.with_scopes(spark.createDataFrame(
        rows, "ticker string, fold int, date date, target int, feature string, value double"))
    want = {(r.ticker, r.scope, r.feature): r for r in selection.feature_stats(long).collect()}
    scores = {(r.ticker, r.scope, r.feature): r.f_score for r in selection.anova_f(
        selection.feature_stats(long), selection.class_stats(long)).collect()}
    days = {}
    for ticker, fold, date, target, feature, value in rows:
        days.setdefault((ticker, fold, date, target), {})[feature] = value
    wide = spark.createDataFrame([(t, f, y, [v[n] for n in names]) for (t, f, _, y), v in days.items()],
                                 "ticker string, fold int, target int, values array<double>")
    got = {(r.ticker, r.scope, names[r.ordinal - 1]): r for r in selection.scope_statistics(wide).collect()}
    assert set(got) == set(want) and len(got) == 2 * 4 * 4

    def close(a, b):
        return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(1, abs(b)))

    for key, r in want.items():
        assert (got[key].n, got[key].n_values, got[key].status) == (r.n, r.n_values, r.status), key
        assert all(close(got[key][c], r[c]) for c in ("median", "mean", "std")), key
        assert close(got[key].f_score, scores.get(key)), key


def test_only_features_that_can_lead_are_described(spark):
    rng = random.Random(3)
    # The last two features are equal, so both can be the second best; one is constant and one empty.
    rows = []
    for i in range(60):
        target, noise = i % 2, rng.random()
        rows.append(("A", i % 3, target, [rng.random(), 9.0 * target + noise, 5.0, None, rng.random(), target + noise, target + noise]))
    days = spark.createDataFrame(rows, "ticker string, fold int, target int, values array<double>")
    every = {(r.scope, r.ordinal): r for r in selection.scope_statistics(days).collect()}
    found = {(r.scope, r.ordinal): r for r in selection.scope_statistics(days, leading=2).collect()}
    assert set(found) == {(scope, ordinal) for scope in (-1, 0, 1, 2) for ordinal in (2, 6, 7)}
    assert all(every[key] == row for key, row in found.items())
    # With fewer usable features than asked for, all of them stay.
    assert {r.ordinal for r in selection.scope_statistics(days, leading=6).collect()} == {1, 2, 5, 6, 7}


def test_ordered_scopes_hold_earlier_folds(spark):
    wide = spark.createDataFrame([("A", f, i % 2, [float(10 * f + i)]) for f in (-1, 0, 1, 2) for i in range(f + 3)],
                                 "ticker string, fold int, target int, values array<double>")
    got = {r.scope: r.n for r in selection.scope_statistics(wide, 3, ordered=True).collect()}
    assert got == {-1: 14, 0: 2, 1: 5, 2: 9}


def test_folds_are_numbered_from_zero(spark):
    folds = spark.createDataFrame([(str(i), f) for i, f in enumerate([7, 3, None, -5, 3, 20])], "ticker string, fold int")
    found, count = selection.numbered_folds(folds)
    assert count == 3 and [r.fold for r in found.orderBy("ticker").collect()] == [1, 0, -1, -1, 0, 2]


def test_rows_with_all_features_give_the_figures_of_the_long_matrix(spark):
    names = ["x", "y", "flat", "empty"]
    rows = [(t, d, y, n, v) for t, _, d, y, n, v in _folded_rows(5)]
    long = spark.createDataFrame(rows, "ticker string, date date, target int, feature string, value double")
    days = {}
    for ticker, date, target, feature, value in rows:
        days.setdefault((ticker, date, target), {})[feature] = value
    wide = spark.createDataFrame([(*key, [v[n] for n in names]) for key, v in days.items()],
                                 "ticker string, date date, target int, values array<double>")
    keys, found = ("ticker",), []
    for frame in (long, wide):
        stats = selection.feature_stats(frame, keys)
        scores = selection.anova_f(stats, selection.class_stats(frame, keys), keys)
        label = "feature" if frame is long else "ordinal"
        found.append([{(r.ticker, r[label] if frame is long else names[r[label] - 1]): r for r in part.collect()}
                      for part in (stats, scores)])
    (want, want_f), (got, got_f) = found
    assert set(got) == set(want) and set(got_f) == set(want_f) and len(got_f) == 4
    for key, r in want.items():
        assert (got[key].n, got[key].n_values, got[key].status) == (r.n, r.n_values, r.status)
        assert all((got[key][c] is None) == (r[c] is None) and np.isclose(got[key][c] or 0, r[c] or 0) for c in ("median", "mean", "std"))
        known = sorted(v for t, _, _, n, v in rows if (t, n) == key and v is not None)
        assert got[key].middle == (known[(len(known) - 1) // 2] if known else None)
    assert all(np.isclose(got_f[key].f_score, r.f_score) for key, r in want_f.items())


def test_drift_counts_values_outside_the_training_range(spark):
    days = [(0, [1.0, None, 3.0]), (1, [2.0, None, None]), (None, [2.5, 1.0, None]), (None, [1.5, 1.0, 4.0]), (None, [0.0, 1.0, None])]
    frame = spark.createDataFrame([("A", D0 + dt.timedelta(days=i), t, v) for i, (t, v) in enumerate(days)],
                                  "ticker string, date date, target int, values array<double>")
    got = [tuple(r) for r in selection.range_drift(frame).orderBy("ordinal").collect()]
    assert got == [("A", 1, 1.0, 2.0, 3, 2, 0.0, True), ("A", 3, 3.0, 3.0, 1, 1, None, None)]
