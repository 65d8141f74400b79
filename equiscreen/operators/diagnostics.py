"""Score diagnostics per ticker: ROC points, KS cutoff, accuracy, confusion, deciles, lift.

Input is a scores frame ``(ticker, date, target, prob)``; ``target`` is NULL on
unlabelled rows.  Every statistic is a grouped aggregate or a window keyed by
ticker, so all tickers are evaluated in one job.

The KS statistic is compared through its integer numerator ``tp * N - fp * P``
so ties between thresholds are exact, and the highest threshold wins a tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscreen import params

INF = float("inf")


def labelled(scores: DataFrame) -> DataFrame:
    """Labelled rows of tickers that have both classes, with ``P`` and ``N`` counts."""
    rows = scores.filter(F.col("target").isNotNull())
    w = Window.partitionBy("ticker")
    with_counts = rows.select("*", F.sum("target").over(w).alias("P"),
                              F.count(F.lit(1)).over(w).alias("_n"))
    both = with_counts.withColumn("N", F.col("_n") - F.col("P")).drop("_n")
    return both.filter((F.col("P") > 0) & (F.col("N") > 0))


def roc_points(lab: DataFrame) -> DataFrame:
    """TPR and FPR at +Infinity and at each distinct score, as integer counts too."""
    per_score = lab.groupBy("ticker", "prob").agg(
        F.sum("target").alias("pos"), F.count(F.lit(1)).alias("cnt"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    w = (Window.partitionBy("ticker").orderBy(F.col("prob").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    running = per_score.select(
        "ticker", F.col("prob").alias("threshold"), "P", "N",
        F.sum("pos").over(w).alias("tp"), F.sum(F.col("cnt") - F.col("pos")).over(w).alias("fp"))
    start = lab.groupBy("ticker").agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        "ticker", F.lit(INF).alias("threshold"), "P", "N", F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"))
    points = running.unionByName(start)
    return points.select(
        "ticker", "threshold", "tp", "fp", "P", "N",
        (F.col("tp") / F.col("P")).alias("tpr"), (F.col("fp") / F.col("N")).alias("fpr"))


def ks_cutoff(points: DataFrame) -> DataFrame:
    """Per ticker: KS statistic and the highest threshold reaching it (NULL when KS is 0)."""
    num = F.col("tp") * F.col("N") - F.col("fp") * F.col("P")
    best = points.groupBy("ticker").agg(
        F.max(F.struct(num.alias("num"), F.col("threshold").alias("threshold"))).alias("b"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    ks = F.col("b.num") / (F.col("P") * F.col("N")).cast("double")
    return best.select("ticker", ks.alias("ks"),
                       F.when(F.col("b.num") > 0, F.col("b.threshold")).alias("cutoff"))


def predicted(cutoff_col: str = "cutoff"):
    """1 where ``prob >= cutoff``; 0 otherwise or when the cutoff is NULL."""
    return F.when(F.col("prob") >= F.col(cutoff_col), 1).otherwise(0)


def cutoff_accuracy(lab: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Share of labelled rows whose prediction at the cutoff equals the label."""
    rows = lab.join(cutoffs.select("ticker", "cutoff"), "ticker")
    return rows.groupBy("ticker").agg(
        F.first("cutoff").alias("cutoff"),
        F.avg((predicted() == F.col("target")).cast("double")).alias("accuracy"))


def confusion(lab: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Two-by-two counts of predicted against actual class at each ticker's cutoff."""
    rows = lab.join(cutoffs.select("ticker", "cutoff"), "ticker")
    p, t = predicted(), F.col("target")
    return rows.groupBy("ticker").agg(
        F.count_if((p == 0) & (t == 0)).cast("bigint").alias("tn"),
        F.count_if((p == 1) & (t == 0)).cast("bigint").alias("fp"),
        F.count_if((p == 0) & (t == 1)).cast("bigint").alias("fn"),
        F.count_if((p == 1) & (t == 1)).cast("bigint").alias("tp"))


def quantile_edges(rows: DataFrame, q: int = params.LIFT_QUANTILES) -> DataFrame:
    """Per ticker: distinct quantile edges of ``prob``, ascending.

    Edge ``k`` sits at exact position ``k (n - 1) / q`` of the sorted scores and
    is interpolated linearly between its neighbours; positions are computed in
    integers.  Only the ``2 (q + 1)`` neighbour values per ticker are gathered.
    """
    w = Window.partitionBy("ticker").orderBy("prob")
    ranked = rows.select("ticker", "prob", (F.row_number().over(w) - 1).alias("idx"))
    sizes = ranked.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    ks = sizes.select("ticker", F.explode(F.sequence(F.lit(0), F.lit(q))).alias("k"), "n")
    pos = ks.select("ticker", "k", (F.col("k") * (F.col("n") - 1)).alias("num"))
    pos = pos.select("ticker", "k", F.floor(F.col("num") / q).cast("bigint").alias("lo"),
                     (F.col("num") % q).alias("rem"))
    pos = pos.withColumn("hi", F.when(F.col("rem") > 0, F.col("lo") + 1).otherwise(F.col("lo")))
    lo_v = ranked.select("ticker", F.col("idx").alias("lo"), F.col("prob").alias("a"))
    hi_v = ranked.select("ticker", F.col("idx").alias("hi"), F.col("prob").alias("b"))
    vals = pos.join(lo_v, ["ticker", "lo"]).join(hi_v, ["ticker", "hi"])
    t = F.col("rem") / F.lit(float(q))
    diff = F.col("b") - F.col("a")
    edge = F.when(t >= 0.5, F.col("b") - diff * (1 - t)).otherwise(F.col("a") + diff * t)
    return vals.groupBy("ticker").agg(F.array_sort(F.collect_set(edge)).alias("edges"))


def quantile_bins(rows: DataFrame, q: int = params.LIFT_QUANTILES) -> DataFrame:
    """Adds ``bin``: bin ``b`` covers ``(e_b, e_{b+1}]`` and the first also ``e_0``.

    With fewer than two distinct edges (constant scores) the bin is NULL.
    """
    edges = quantile_edges(rows, q)
    joined = rows.join(edges, "ticker")
    below = F.size(F.filter("edges", lambda e: e < F.col("prob")))
    b = F.greatest(below - 1, F.lit(0))
    return joined.withColumn("bin", F.when(F.size("edges") >= 2, b).cast("int")).drop("edges")


def lift_table(binned: DataFrame) -> DataFrame:
    """Positive rate per bin over the ticker's overall positive rate (not cumulative)."""
    overall = binned.groupBy("ticker").agg(F.avg(F.col("target").cast("double")).alias("overall"))
    per_bin = binned.filter(F.col("bin").isNotNull()).groupBy("ticker", "bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("target") == 1).cast("bigint").alias("positives"))
    out = per_bin.join(overall, "ticker").withColumn("rate", F.col("positives") / F.col("rows"))
    return out.select("ticker", "bin", "rows", "positives", "rate",
                      F.when(F.col("overall") > 0, F.col("rate") / F.col("overall")).alias("lift"))


def stage1_decision(scores: DataFrame, min_accuracy: float = params.MIN_CV_ACCURACY,
                    accuracy_scores: DataFrame | None = None) -> DataFrame:
    """UP when the latest unlabelled score reaches the KS cutoff and accuracy clears the bar.

    Cutoff and accuracy come from the labelled rows of ``accuracy_scores``
    (default: ``scores``); the latest score is the unlabelled row with the
    greatest date.  One row per ticker with both classes.
    """
    lab = labelled(accuracy_scores if accuracy_scores is not None else scores)
    cut = ks_cutoff(roc_points(lab))
    acc = cutoff_accuracy(lab, cut).select("ticker", F.col("accuracy").alias("cv_accuracy"))
    latest = (scores.filter(F.col("target").isNull()).groupBy("ticker")
              .agg(F.max_by("prob", "date").alias("latest_prob")))
    out = cut.join(acc, "ticker").join(latest, "ticker", "left")
    up = (F.col("latest_prob").isNotNull() & (F.col("cv_accuracy") >= min_accuracy)
          & F.col("cutoff").isNotNull() & (F.col("latest_prob") >= F.col("cutoff")))
    return out.select("ticker", "cv_accuracy", F.col("cutoff").alias("ks_cutoff"), "latest_prob",
                      F.when(up, params.UP).otherwise(params.NOT_UP).alias("predicted_class"))


def signal_dates(scores: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """All scored rows, labelled or not, whose score reaches the ticker's cutoff."""
    rows = scores.join(cutoffs.filter(F.col("cutoff").isNotNull()).select("ticker", "cutoff"), "ticker")
    return rows.filter(F.col("prob") >= F.col("cutoff")).select("ticker", "date", "prob")


def backtest(scores: DataFrame, cutoffs: DataFrame, horizon: int = params.HORIZON_DAYS) -> DataFrame:
    """What buying on signals earned per ticker, against buying on any labelled day.

    ``scores`` also has ``future_return``.  Entries are the signals a buyer can
    take who holds each purchase for ``horizon`` rows: the first one, then the
    next at least that many rows later.  One ticker's signals, bounded by the
    look-back window, are folded in date order.
    """
    row = F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    rows = labelled(scores.withColumn("row", row)).join(cutoffs.select("ticker", "cutoff"), "ticker", "left")
    signal = predicted() == 1
    gain = F.col("future_return")
    taken = F.when(signal, F.struct("row", F.col("future_return").alias("gain")))
    sums = rows.groupBy("ticker").agg(
        F.count("*").alias("labelled_days"), F.count_if(signal).alias("signals"),
        F.count_if(signal & (F.col("target") == 1)).alias("hits"), F.avg(gain).alias("all_return"),
        F.avg(F.when(signal, gain)).alias("signal_return"), F.array_sort(F.collect_list(taken)).alias("taken"))
    start = F.struct(F.lit(-horizon).alias("last"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total"))

    def step(state, s):
        entry = F.struct(s["row"].alias("last"), (state["n"] + 1).alias("n"), (state["total"] + s["gain"]).alias("total"))
        return F.when(s["row"] - state["last"] >= horizon, entry).otherwise(state)

    return sums.withColumn("held", F.aggregate("taken", start, step)).select(
        "ticker", "labelled_days", "signals", "hits", F.try_divide("hits", "signals").alias("hit_rate"), "all_return",
        "signal_return", F.col("held.n").alias("entries"), F.try_divide("held.total", "held.n").alias("entry_return"))
