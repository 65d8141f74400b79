"""KS cutoff, accuracy, confusion counts and quantile bins: hand cases and brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from equiscreen.operators import diagnostics as dg

D0 = dt.date(2024, 1, 1)


def _scores(spark, ticker, targets, probs):
    rows = [(ticker, D0 + dt.timedelta(days=i), t, p) for i, (t, p) in enumerate(zip(targets, probs))]
    return spark.createDataFrame(rows, "ticker string, date date, target int, prob double")


def test_ks_accuracy_confusion_hand_case(spark):
    s = _scores(spark, "A", [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    lab = dg.labelled(s)
    cut = dg.ks_cutoff(dg.roc_points(lab))
    r = cut.collect()[0]
    assert r.ks == 0.5 and r.cutoff == 0.8
    assert dg.cutoff_accuracy(lab, cut).collect()[0].accuracy == 0.75
    c = dg.confusion(lab, cut).collect()[0]
    assert (c.tn, c.fp, c.fn, c.tp) == (2, 0, 1, 1)


def test_no_separation_gives_null_cutoff(spark):
    s = _scores(spark, "A", [1, 0], [0.2, 0.9])
    lab = dg.labelled(s)
    cut = dg.ks_cutoff(dg.roc_points(lab))
    r = cut.collect()[0]
    assert r.ks == 0.0 and r.cutoff is None
    assert dg.cutoff_accuracy(lab, cut).collect()[0].accuracy == 0.5


def test_ks_matches_brute_force(spark):
    rng = random.Random(7)
    targets = [rng.randint(0, 1) for _ in range(300)]
    probs = [rng.randint(0, 20) / 20 for _ in range(300)]
    lab = dg.labelled(_scores(spark, "A", targets, probs))
    r = dg.ks_cutoff(dg.roc_points(lab)).collect()[0]
    P = sum(targets)
    N = len(targets) - P
    best, best_t = 0.0, None
    for t in sorted(set(probs), reverse=True):
        tpr = sum(1 for y, p in zip(targets, probs) if y == 1 and p >= t) / P
        fpr = sum(1 for y, p in zip(targets, probs) if y == 0 and p >= t) / N
        if tpr - fpr > best + 1e-15:
            best, best_t = tpr - fpr, t
    assert abs(r.ks - best) < 1e-12 and r.cutoff == best_t


def test_quantile_bins(spark):
    two = _scores(spark, "A", [0, 1], [0.1, 0.9])
    assert sorted(r.bin for r in dg.quantile_bins(two).collect()) == [0, 9]
    flat = _scores(spark, "B", [0, 1, 0, 1, 0, 1], [0.5] * 6)
    assert all(r.bin is None for r in dg.quantile_bins(flat).collect())


def test_quantile_bins_match_numpy(spark):
    rng = random.Random(3)
    probs = [rng.randint(0, 50) / 50 for _ in range(137)]
    s = _scores(spark, "A", [0] * len(probs), probs)
    got = {r.date: r.bin for r in dg.quantile_bins(s).collect()}
    edges = np.unique(np.quantile(np.array(probs), np.linspace(0, 1, 11)))
    for i, p in enumerate(probs):
        want = max(int(np.searchsorted(edges, p, side="left")) - 1, 0)
        assert got[D0 + dt.timedelta(days=i)] == want


def test_lift_and_decision(spark):
    s = _scores(spark, "A", [0, 0, 1, 1, None], [0.1, 0.4, 0.35, 0.8, 0.9])
    lift = dg.lift_table(dg.quantile_bins(s.filter("target is not null"))).collect()
    assert sum(r.rows for r in lift) == 4
    d = dg.stage1_decision(s, min_accuracy=0.7).collect()[0]
    assert d.latest_prob == 0.9 and d.predicted_class == "UP"


def test_backtest_takes_only_signals_a_buyer_can_hold(spark):
    day = lambda i: dt.date(2025, 1, 1) + dt.timedelta(days=i)
    # (row, target, score, return): signals at 0, 1, 3 and 6; holding three rows leaves 0, 3 and 6.
    rows = [(0, 1, 0.9, 0.2), (1, 0, 0.8, 0.1), (2, 0, 0.1, -0.4), (3, 1, 0.7, 0.3), (4, None, 0.9, None), (5, 0, 0.2, 0.0),
            (6, 1, 0.6, 0.4)]
    scores = spark.createDataFrame([(t, day(i), y, p, r) for t in "AB" for i, y, p, r in rows],
                                   "ticker string, date date, target int, prob double, future_return double")
    cutoffs = spark.createDataFrame([("A", 0.5), ("B", None)], "ticker string, cutoff double")
    got = {r.ticker: r for r in dg.backtest(scores, cutoffs, horizon=3).collect()}
    a, b = got["A"], got["B"]
    assert (a.labelled_days, a.signals, a.hits, a.entries, a.hit_rate) == (6, 4, 3, 3, 0.75)
    assert abs(a.entry_return - 0.3) < 1e-12 and abs(a.signal_return - 0.25) < 1e-12 and abs(a.all_return - 0.1) < 1e-12
    assert (b.signals, b.hits, b.entries, b.hit_rate, b.signal_return, b.entry_return) == (0, 0, 0, None, None, None)
