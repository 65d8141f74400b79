"""Model-stage jobs: matrix, screening statistics, fits, out-of-fold scores, decision.

A model run keeps one row per ticker and day and one vector of macro features per
date; each step joins them to the values it needs, so the technical windows are
computed once and no run writes the long matrix.  The statistics jobs aggregate the
matrix on the fly.
"""

from __future__ import annotations

import datetime as dt
from copy import copy

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.operators import diagnostics, matrix, selection, training
from equiscreen.plans.macro import MACRO_GRID_SQL_CTE, macro_feature_job
from equiscreen.plans.prices import TECHNICAL_ROWS_SQL_CTE, raw_bars, technical_frame
from equiscreen.session import table_dir
from equiscreen.sources import sinks

MATRIX_SCHEMA = ("ticker string, date date, feature string, value double, split string, "
                 "target int, future_return double")
MATRIX_COLUMNS = ("ticker", "date", "feature", "value", "split", "target", "future_return")
CARRIED = ("open", "high", "low", "volume")
# Delivered bars behind one task that describes whole tickers, or writes their long rows.
BARS_PER_GROUP_TASK = 100_000
BARS_PER_WRITE_TASK = 15_000


def _tag(as_of: dt.date, years: int) -> str:
    return f"{as_of:%Y%m%d}_{years}"


def group_tasks(spark: SparkSession, data_dir: str, bars_per_task: int) -> int:
    """Tasks that whole tickers are dealt to: the more bars there are, the more tasks."""
    return max(spark.sparkContext.defaultParallelism * 4, raw_bars(spark, data_dir).count() // bars_per_task)


def model_matrix_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     as_of: dt.date = params.AS_OF, years: int = params.HISTORY_YEARS,
                     macro: DataFrame | None = None) -> DataFrame:
    """Write the long training / prediction matrix of every ticker and return it."""
    path = table_dir(spark, data_dir, f"model_matrix_{_tag(as_of, years)}", out_dir)
    rows = technical_frame(spark, data_dir, as_of, years, carry=CARRIED)
    if macro is None:
        macro = macro_feature_job(spark, data_dir, as_of=as_of, years=years)
    # Each task sorts its rows by partition; a few tickers' rows fit into memory.
    long = matrix.model_matrix(rows, macro, group_tasks(spark, data_dir, BARS_PER_WRITE_TASK))
    folder = sinks.publish(long, path, ("split", "ticker"))
    return sinks.read_parquet_table(spark, folder, MATRIX_SCHEMA).select(*MATRIX_COLUMNS)


def eligibility_table(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                      years: int = params.HISTORY_YEARS, universe: DataFrame | None = None) -> DataFrame:
    """Eligibility of each ticker of ``universe`` (default: every ticker with bars in the window)."""
    tech = technical_frame(spark, data_dir, as_of, years)
    if universe is None:
        return selection.eligibility(tech.select("ticker").distinct(), tech)
    uni = universe.select("ticker").distinct()
    return selection.eligibility(uni, tech.join(uni, "ticker", "left_semi"))


def eligible_tickers(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                     years: int = params.HISTORY_YEARS, universe: DataFrame | None = None) -> DataFrame:
    return eligibility_table(spark, data_dir, as_of, years, universe).filter("eligible").select("ticker")


def labelled_rows(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                  years: int = params.HISTORY_YEARS) -> DataFrame:
    """Labelled technical rows of eligible tickers."""
    tech = technical_frame(spark, data_dir, as_of, years)
    rows = tech.filter(F.col("target").isNotNull()).join(
        eligible_tickers(spark, data_dir, as_of, years), "ticker", "left_semi")
    return rows


def stratified_folds(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                     years: int = params.HISTORY_YEARS, n_folds: int = params.N_FOLDS,
                     seed: int = params.SEED) -> DataFrame:
    """Fold 0-2 of every labelled row of each eligible ticker (class ratio kept)."""
    rows = labelled_rows(spark, data_dir, as_of, years).select("ticker", "date", "target")
    return selection.stratified_folds(rows, n_folds, seed)


def balanced_class_weights(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                           years: int = params.HISTORY_YEARS) -> DataFrame:
    """Row weights ``n / (2 n_class)`` of each eligible ticker's labelled rows."""
    rows = labelled_rows(spark, data_dir, as_of, years).select("ticker", "date", "target")
    return selection.balanced_weights(rows)


class ModelStage:
    """Lazily built pieces of the model stage for one input folder and run."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 as_of: dt.date = params.AS_OF, years: int = params.HISTORY_YEARS,
                 tickers: DataFrame | None = None, universe: DataFrame | None = None,
                 n_folds: int = params.N_FOLDS, final: bool = True, every_feature: bool = False):
        """``universe``: tickers the stage considers (default: every ticker with bars
        in the look-back window; the screen passes the qualified tickers);
        ``tickers``: an optional further restriction (one ticker, a shard).  Only
        the bars of those tickers are read into the windows.

        Fits take most of the time.  With ``n_folds`` 0 only the final models are
        fitted; without ``final`` only those that out-of-fold scores need.  Statistics
        are kept for the features that can be screened in, or with ``every_feature`` for all."""
        self.spark, self.data_dir, self.out_dir = spark, data_dir, out_dir
        self.as_of, self.years = as_of, years
        self.ordered, self.n_folds, self.final = False, n_folds, final
        self.leading = None if every_feature else params.ANOVA_K
        self.origin: ModelStage | None = None
        self.chosen = universe.select("ticker").distinct() if universe is not None else None
        if tickers is not None:
            given = tickers.select("ticker").distinct()
            self.chosen = given if self.chosen is None else self.chosen.join(given, "ticker", "left_semi")
        self._cache: dict[str, DataFrame] = {}

    def with_folds(self, folds: DataFrame, ordered: bool = False, n_folds: int | None = None) -> ModelStage:
        """The same stage validated on other folds (``ticker, date, target, fold``).

        Folds don't change the final models, so both stages share them.
        Without ``n_folds`` the table tells how many there are and how they are numbered.
        """
        other = copy(self)
        other.ordered, other.n_folds, other.origin = ordered, n_folds, self
        if n_folds is None:
            folds, other.n_folds = selection.numbered_folds(folds)
        other._cache = {name: self._cache[name] for name in ("eligibility", "days", "macro", "ordinals", "vectors")
                        if name in self._cache}
        other._cache["folds"] = sinks.materialise(folds)
        return other

    def _once(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def days(self) -> DataFrame:
        """One row per ticker and day of the tickers considered."""
        def build():
            tasks = group_tasks(self.spark, self.data_dir, BARS_PER_GROUP_TASK)
            rows = technical_frame(self.spark, self.data_dir, self.as_of, self.years, CARRIED, self.chosen, tasks)
            return sinks.materialise(matrix.day_rows(rows, self.macro))
        return self._once("days", build)

    @property
    def eligibility(self) -> DataFrame:
        def build():
            listed = self.chosen if self.chosen is not None else self.days.select("ticker").distinct()
            return sinks.materialise(selection.eligibility(listed, self.days))
        return self._once("eligibility", build)

    @property
    def modelled(self) -> DataFrame:
        """The days of eligible tickers."""
        return self.days.join(self.eligibility.filter("eligible").select("ticker"), "ticker", "left_semi")

    def with_macro(self, days: DataFrame) -> DataFrame:
        """``days`` with the macro features of their grid dates."""
        def build():
            vectors = sinks.materialise(matrix.macro_vectors(self.macro, self.ordinals))
            cells = vectors.agg(F.sum(F.size("cells"))).first()[0] or 0
            return vectors, cells <= matrix.BROADCAST_CELLS
        return matrix.with_macro(days, *self._once("vectors", build))

    @property
    def macro(self) -> DataFrame:
        return self._once("macro", lambda: macro_feature_job(self.spark, self.data_dir,
                                                             as_of=self.as_of, years=self.years))

    @property
    def ordinals(self) -> DataFrame:
        return self._once("ordinals", lambda: selection.feature_ordinals(self.macro))

    def labelled(self) -> DataFrame:
        """``ticker, date, target`` of the training rows."""
        return self.modelled.filter(F.col("target").isNotNull()).select("ticker", "date", "target")

    @property
    def folds(self) -> DataFrame:
        def build():
            if not self.n_folds:
                return self.labelled().withColumn("fold", F.lit(-1))
            return sinks.materialise(selection.stratified_folds(self.labelled(), self.n_folds))
        return self._once("folds", build)

    @property
    def fallback(self) -> DataFrame:
        """Tickers whose folds can't all be fitted; their final model validates itself."""
        return self._once("fallback", lambda: sinks.materialise(
            selection.without_folds(self.folds, self.n_folds, self.ordered)))

    @property
    def train_days(self) -> DataFrame:
        """Training rows with their outer fold."""
        return self.modelled.join(self.folds.select("ticker", "date", "fold"), ["ticker", "date"])

    def screened(self):
        """Statistics with F scores, and top features, of every scope; both are checkpointed."""
        def build():
            # Dealt by ticker while the rows are narrow: the vectors are joined in place.
            # The check for both classes also sorts them by ticker, so the wide rows needn't be sorted.
            dealt = with_both_classes(self.train_days.repartition(self.spark.sparkContext.defaultParallelism * 4, "ticker"))
            rows = self.with_macro(dealt).withColumn("values", matrix.all_values())
            found = selection.scope_statistics(rows, self.n_folds, self.ordered, self.origin is None, self.leading)
            stats = sinks.materialise(found.join(F.broadcast(self.ordinals), "ordinal"))
            f_scores = stats.filter(F.col("status") == "kept").select(*training.KEYS, "feature", "f_score")
            top = sinks.materialise(selection.top_k_features(f_scores, self.ordinals, params.ANOVA_K,
                                                             training.KEYS))
            if self.origin:
                stats, top = (part.unionByName(whole.filter(F.col("scope") == selection.SCOPE_ALL))
                              for part, whole in zip((stats, top), self.origin.screened()))
            return stats, top
        return self._once("screened", build)

    def models(self) -> DataFrame:
        """Fitted terms of every (ticker, scope) whose training rows hold both classes, materialised once."""
        def build():
            stats, top = self.screened()
            terms = top.join(stats.drop("ordinal"), [*training.KEYS, "feature"]).select(
                *training.KEYS, "feature", "ordinal", "median", "mean", "std")
            final = F.col("scope") == selection.SCOPE_ALL
            if self.n_folds:
                marked = terms.join(self.fallback.withColumn("lacking", F.lit(True)), "ticker", "left")
                validated = F.col("lacking").isNull()
                needed = F.lit(self.origin is None) & (F.lit(self.final) | ~validated)
                terms = marked.filter(F.when(final, needed).otherwise(validated)).drop("lacking")
            # Dealt by ticker and scope while the rows are narrow: folds, features and fits need no further shuffle.
            scoped = selection.in_scopes(self.train_days, self.n_folds, self.ordered).drop("fold")
            dealt = scoped.repartition(fit_partitions(terms.select(*training.KEYS).distinct()), *training.KEYS)
            design = training.day_design(training.inner_folds(dealt), terms, self.with_macro)
            fitted = sinks.materialise(training.fit_models(design, terms, params.FEATURES_TO_SELECT))
            return fitted.unionByName(self.origin.models().filter(final)) if self.origin else fitted
        return self._once("models", build)

    def oof_scores(self) -> DataFrame:
        """Each labelled row scored by the model fitted without its fold.

        Where the folds can't be fitted, the final model scores the rows.
        """
        def build():
            stats, _ = self.screened()
            held = self.train_days.filter("fold >= 0").withColumnRenamed("fold", "scope")
            probs = training.score_days(held, self.models(), stats, self.with_macro).select("ticker", "date", "prob")
            own = self.final_scores().filter(F.col("target").isNotNull()).join(self.fallback, "ticker", "left_semi")
            probs = probs.join(self.fallback, "ticker", "left_anti").unionByName(own.select("ticker", "date", "prob"))
            labels = self.folds.select("ticker", "date", "target", "fold")
            return sinks.materialise(probs.join(labels, ["ticker", "date"]).select(
                "ticker", "date", "fold", "target", "prob"))
        return self._once("oof", build)

    def final_scores(self) -> DataFrame:
        """Every row (labelled or not) scored by the final model."""
        def build():
            stats, _ = self.screened()
            rows = self.modelled.withColumn("scope", F.lit(selection.SCOPE_ALL))
            probs = training.score_days(rows, self.models(), stats, self.with_macro)
            labels = self.modelled.select("ticker", "date", "target")
            return sinks.materialise(
                probs.join(labels, ["ticker", "date"]).select("ticker", "date", "target", "prob"))
        return self._once("final", build)

    def decision(self) -> DataFrame:
        """Stage-one decision from out-of-fold cutoffs and the final model's latest score."""
        return self._once("decision", lambda: sinks.materialise(diagnostics.stage1_decision(
            self.final_scores(), accuracy_scores=self.oof_scores())))


def fit_partitions(groups: DataFrame, groups_per_task: int = 8) -> int:
    """Tasks for fits whose cost is CPU: as many as there are groups to share, up to some tens per core.

    Every later step reads the models in as many parts, so more would cost more than they even out.
    """
    return max(1, min(-(-groups.count() // groups_per_task), groups.sparkSession.sparkContext.defaultParallelism * 32))


def training_matrix(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                    years: int = params.HISTORY_YEARS) -> DataFrame:
    """Labelled matrix rows of the tickers with both classes in long form, computed on the fly."""
    rows = with_both_classes(technical_frame(spark, data_dir, as_of, years, CARRIED))
    spread = rows.repartition(spark.sparkContext.defaultParallelism * 4, "ticker")
    macro = macro_feature_job(spark, data_dir, as_of=as_of, years=years)
    return matrix.model_matrix(spread, macro).filter(F.col("split") == "train")


def with_both_classes(rows: DataFrame) -> DataFrame:
    """The rows of tickers that have labels of both classes."""
    share = F.avg("target").over(Window.partitionBy("ticker"))
    return rows.withColumn("share", share).filter((F.col("share") > 0) & (F.col("share") < 1)).drop("share")


def matrix_days(spark: SparkSession, data_dir: str, as_of: dt.date, years: int,
                training: bool = False) -> tuple[DataFrame, DataFrame]:
    """``ticker, date, target, values``: the model matrix with one row per ticker and day, and each feature's ordinal.

    With ``training``, only the labelled days of tickers with both classes.  The rows
    are dealt by ticker before the macro features join them, to more tasks the more bars
    there are.
    """
    macro = macro_feature_job(spark, data_dir, as_of=as_of, years=years)
    ordinals = selection.feature_ordinals(macro)
    tasks = group_tasks(spark, data_dir, BARS_PER_GROUP_TASK)
    days = matrix.day_rows(technical_frame(spark, data_dir, as_of, years, CARRIED), macro).repartition(tasks, "ticker")
    if training:
        days = with_both_classes(days).filter(F.col("target").isNotNull())
    rows = matrix.with_macro(days, matrix.macro_vectors(macro, ordinals), macro.count() <= matrix.BROADCAST_CELLS)
    return rows.select("ticker", "date", "target", matrix.all_values().alias("values")), ordinals


def _named(figures: DataFrame, ordinals: DataFrame) -> DataFrame:
    return figures.join(F.broadcast(ordinals), "ordinal")


def prediction_drift_job(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                         years: int = params.HISTORY_YEARS) -> DataFrame:
    """Features of the days to predict that have left the range each stock's model was trained on."""
    days, ordinals = matrix_days(spark, data_dir, as_of, years)
    return _named(selection.range_drift(days), ordinals).select(
        "ticker", "feature", "train_min", "train_max", "predict_values", "outside_values", "latest_value", "latest_outside")


def training_stats(spark: SparkSession, data_dir: str, as_of: dt.date, years: int) -> DataFrame:
    """Statistics of every candidate feature per eligible ticker's training rows."""
    rows, ordinals = matrix_days(spark, data_dir, as_of, years, training=True)
    return _named(selection.feature_stats(rows, ("ticker",)), ordinals)


def feature_medians(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                    years: int = params.HISTORY_YEARS) -> DataFrame:
    """Exact median of every candidate feature per eligible ticker's training rows."""
    stats = training_stats(spark, data_dir, as_of, years)
    return stats.filter(F.col("n_values") > 0).select("ticker", "feature", "n_values", "median")


def approx_feature_medians(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                           years: int = params.HISTORY_YEARS, accuracy: int = 10000) -> DataFrame:
    """Medians that are values of the training set (rank error at most n / accuracy).

    A ticker's values of one feature are bounded by the calendar, so taking the lower
    middle value costs less than a sketch and is within any accuracy.
    """
    stats = training_stats(spark, data_dir, as_of, years)
    return stats.filter(F.col("n_values") > 0).select("ticker", "feature", "n_values", F.col("middle").alias("approx_median"))


def constant_features(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                      years: int = params.HISTORY_YEARS) -> DataFrame:
    """Status of each candidate feature per ticker: all_missing, constant or kept."""
    return training_stats(spark, data_dir, as_of, years).select("ticker", "feature", "n_values", "status")


def feature_scaling_stats(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                          years: int = params.HISTORY_YEARS) -> DataFrame:
    """Mean and population std of each kept feature after median filling."""
    stats = training_stats(spark, data_dir, as_of, years)
    return stats.filter(F.col("status") == "kept").select("ticker", "feature", "n", "mean", "std")


def anova_f_scores(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                   years: int = params.HISTORY_YEARS) -> DataFrame:
    """Two-class F statistic of every kept feature per ticker."""
    return _f_scores(spark, data_dir, as_of, years)[0]


def _f_scores(spark: SparkSession, data_dir: str, as_of: dt.date, years: int) -> tuple[DataFrame, DataFrame]:
    """The F scores, and the ordinals of the features that they were taken over."""
    rows, ordinals = matrix_days(spark, data_dir, as_of, years, training=True)
    scores = selection.anova_f(selection.feature_stats(rows, ("ticker",)), selection.class_stats(rows, ("ticker",)),
                               ("ticker",))
    return _named(scores, ordinals).select("ticker", "feature", "f_score"), ordinals


def anova_top_features(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                       years: int = params.HISTORY_YEARS, k: int = params.ANOVA_K) -> DataFrame:
    """The k best F scores per ticker, with rank and ordinal."""
    top = selection.top_k_features(*_f_scores(spark, data_dir, as_of, years), k, ("ticker",))
    return top.select("ticker", "feature", "f_score", "rank", "ordinal")


def grouped_logistic_fit(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                         years: int = params.HISTORY_YEARS) -> DataFrame:
    """One penalised, class-weighted logistic regression per ticker on its technical features.

    A ticker without a usable feature has only its intercept, which is 0 because
    the class weights balance.
    """
    rows = labelled_rows(spark, data_dir, as_of, years)
    long = rows.select("ticker", F.lit(selection.SCOPE_ALL).alias("scope"), "date", "target",
                       F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                                          for f in params.TECHNICAL_FEATURES])))
    stats = selection.feature_stats(long, training.KEYS)
    order = spark.createDataFrame([(f, i + 1) for i, f in enumerate(params.TECHNICAL_FEATURES)],
                                  "feature string, ordinal int")
    terms = stats.filter(F.col("status") == "kept").join(F.broadcast(order), "feature").select(
        *training.KEYS, "feature", "ordinal", "median", "mean", "std")
    design = training.scaled_design(long, terms)
    models = training.fit_models(design, terms, None, fit_partitions(rows.select("ticker").distinct()))
    bare = rows.select("ticker").distinct().join(terms.select("ticker"), "ticker", "left_anti").select(
        "ticker", F.lit(training.INTERCEPT).alias("term"), F.lit(0.0).alias("weight"))
    return models.select("ticker", "term", "weight").unionByName(bare)


def forward_selection(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                      years: int = params.HISTORY_YEARS) -> DataFrame:
    """The features chosen per ticker, in order, with the inner CV accuracy of each step."""
    stage = ModelStage(spark, data_dir, as_of=as_of, years=years, n_folds=0)
    models = stage.models().filter((F.col("scope") == selection.SCOPE_ALL) & F.col("step").isNotNull())
    return models.select("ticker", "step", F.col("term").alias("feature"), "ordinal", "cv_accuracy",
                         "weight")


def out_of_fold_scores(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                       years: int = params.HISTORY_YEARS) -> DataFrame:
    """Each labelled row scored by the pipeline fitted without its fold."""
    return ModelStage(spark, data_dir, as_of=as_of, years=years, final=False).oof_scores()


def feature_audit(spark: SparkSession, data_dir: str, as_of: dt.date = params.AS_OF,
                  years: int = params.HISTORY_YEARS) -> DataFrame:
    """Per ticker: fetched features, those dropped by screening and by forward selection."""
    stage = ModelStage(spark, data_dir, as_of=as_of, years=years, n_folds=0)
    return audit_lists(stage)


def audit_lists(stage: ModelStage) -> DataFrame:
    _, top = stage.screened()
    final = F.col("scope") == selection.SCOPE_ALL
    # Every trained ticker is offered all features, whether or not it has values of them.
    names = stage.ordinals.agg(F.sort_array(F.collect_list("feature")).alias("fetched"))
    fetched = stage.labelled().select("ticker").distinct().crossJoin(F.broadcast(names))
    screened = top.filter(final).groupBy("ticker").agg(F.sort_array(F.collect_list("feature")).alias("top"))
    chosen = (stage.models().filter(final & (F.col("term") != training.INTERCEPT))
              .groupBy("ticker").agg(F.sort_array(F.collect_list("term")).alias("chosen")))
    out = fetched.join(screened, "ticker", "left").join(chosen, "ticker", "left")
    empty = F.array().cast("array<string>")
    return out.select("ticker", F.col("fetched").alias("fetched_features"),
                      F.array_except("fetched", F.coalesce("top", empty)).alias("removed_by_anova"),
                      F.array_except(F.coalesce("top", empty), F.coalesce("chosen", empty))
                      .alias("removed_by_sfs"))


# DuckDB statement of the class weights, over the raw tables: labelled rows of
# tickers whose window holds both classes, weighted n / (2 n_class).
BALANCED_CLASS_WEIGHTS_SQL = ("WITH " + TECHNICAL_ROWS_SQL_CTE + """,
rows AS (SELECT ticker, date, CAST(target AS INTEGER) AS target FROM labelled WHERE target IS NOT NULL),
counts AS (SELECT ticker, count(*) AS n, count(*) FILTER (WHERE target = 1) AS pos FROM rows GROUP BY ticker
           HAVING pos > 0 AND pos < n)
SELECT r.ticker, r.date, r.target,
       c.n / (2.0 * CASE WHEN r.target = 1 THEN c.pos ELSE c.n - c.pos END) AS weight
FROM rows r JOIN counts c USING (ticker)""")

# DuckDB statements of the model matrix and the per-ticker training statistics,
# over the raw tables.  ``keyed`` gives each ticker row the latest macro grid
# date among the ticker's rows so far; ``train`` holds the labelled matrix rows
# of tickers whose window has both classes; ``status`` / ``filled`` describe
# the median-filled kept features.
MODEL_MATRIX_SQL_CTE = TECHNICAL_ROWS_SQL_CTE + ", " + MACRO_GRID_SQL_CTE + """,
bar_carry AS (
  SELECT ticker, date,
         last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
         last_value(low IGNORE NULLS) OVER w AS low, last_value(volume IGNORE NULLS) OVER w AS volume
  FROM window_bars
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
grid_dates AS (SELECT DISTINCT date FROM macro_features),
keyed AS (
  SELECT l.*, b.open, b.high, b.low, b.volume,
         max(CASE WHEN g.date IS NOT NULL THEN l.date END) OVER (
           PARTITION BY l.ticker ORDER BY l.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS macro_date
  FROM labelled l JOIN bar_carry b USING (ticker, date) LEFT JOIN grid_dates g ON g.date = l.date),
own_long AS (
  SELECT ticker, date, target, future_return, feature, value FROM (
    SELECT ticker, date, target, future_return, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
           CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume,
           ret_21d, ret_63d, ret_126d, ret_252d, dist_sma_50, dist_sma_200, vol_21d
    FROM keyed)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (open, high, low, close, volume, ret_21d, ret_63d, ret_126d,
                                                 ret_252d, dist_sma_50, dist_sma_200, vol_21d))),
macro_names AS (SELECT DISTINCT feature FROM macro_features),
macro_long AS (
  SELECT k.ticker, k.date, k.target, k.future_return, n.feature, m.value
  FROM keyed k CROSS JOIN macro_names n
  LEFT JOIN macro_features m ON m.feature = n.feature AND m.date = k.macro_date),
matrix AS (
  SELECT ticker, date, feature, value, CASE WHEN target IS NULL THEN 'predict' ELSE 'train' END AS split,
         CAST(target AS INTEGER) AS target, future_return
  FROM (SELECT * FROM own_long UNION ALL SELECT * FROM macro_long)),
eligible AS (
  SELECT ticker FROM labelled GROUP BY ticker
  HAVING count(*) FILTER (WHERE target = 1) > 0 AND count(*) FILTER (WHERE target = 0) > 0),
train AS (SELECT m.* FROM matrix m JOIN eligible USING (ticker) WHERE m.split = 'train'),
status AS (
  SELECT ticker, feature, count(*) AS n, count(value) AS n_values, median(value) AS median,
         CASE WHEN count(value) = 0 THEN 'all_missing' WHEN min(value) = max(value) THEN 'constant'
              ELSE 'kept' END AS status
  FROM train GROUP BY ticker, feature),
filled AS (
  SELECT t.ticker, t.feature, t.target, coalesce(t.value, s.median) AS x
  FROM train t JOIN status s USING (ticker, feature) WHERE s.status = 'kept'),
scaling AS (
  SELECT ticker, feature, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS std FROM filled GROUP BY ticker, feature),
class_means AS (
  SELECT ticker, feature, target, count(*) AS n_c, avg(x) AS m_c FROM filled GROUP BY ticker, feature, target),
anova AS (
  SELECT s.ticker, s.feature, s.n,
         (SELECT sum(c.n_c * (c.m_c - s.mean) * (c.m_c - s.mean)) FROM class_means c
          WHERE c.ticker = s.ticker AND c.feature = s.feature) AS ssb,
         (SELECT sum((f.x - c.m_c) * (f.x - c.m_c)) FROM filled f JOIN class_means c USING (ticker, feature, target)
          WHERE f.ticker = s.ticker AND f.feature = s.feature) AS ssw
  FROM scaling s),
f_scores AS (
  SELECT ticker, feature,
         CASE WHEN ssw = 0 AND ssb > 0 THEN CAST('Infinity' AS DOUBLE) ELSE ssb / (ssw / (n - 2)) END AS f_score
  FROM anova),
ordinals AS (
  SELECT feature, ordinal FROM (VALUES ('open', 1), ('high', 2), ('low', 3), ('close', 4), ('volume', 5)) v(feature, ordinal)
  UNION ALL
  SELECT feature, CAST(5 + row_number() OVER (ORDER BY feature) AS INTEGER) FROM macro_names
  UNION ALL
  SELECT feature, CAST(5 + (SELECT count(*) FROM macro_names) + k AS INTEGER) FROM (VALUES
    ('ret_21d', 1), ('ret_63d', 2), ('ret_126d', 3), ('ret_252d', 4), ('dist_sma_50', 5), ('dist_sma_200', 6),
    ('vol_21d', 7)) v(feature, k))"""

MODEL_MATRIX_SQL = "WITH " + MODEL_MATRIX_SQL_CTE + " SELECT * FROM matrix"

PREDICTION_DRIFT_SQL = ("WITH " + MODEL_MATRIX_SQL_CTE + """,
limits AS (
  SELECT ticker, feature, min(value) AS train_min, max(value) AS train_max FROM matrix
  WHERE split = 'train' AND value IS NOT NULL GROUP BY ticker, feature),
judged AS (
  SELECT m.*, l.train_min, l.train_max,
         value < train_min - 1e-9 * greatest(1, abs(train_min)) OR value > train_max + 1e-9 * greatest(1, abs(train_max)) AS outside
  FROM matrix m JOIN limits l USING (ticker, feature))
SELECT ticker, feature, any_value(train_min) AS train_min, any_value(train_max) AS train_max,
       count(value) FILTER (WHERE split = 'predict') AS predict_values,
       count(*) FILTER (WHERE split = 'predict' AND outside) AS outside_values,
       arg_max_null(value, date) AS latest_value, arg_max_null(outside, date) AS latest_outside
FROM judged GROUP BY ticker, feature""")

FEATURE_MEDIANS_SQL = ("WITH " + MODEL_MATRIX_SQL_CTE + """
SELECT ticker, feature, n_values, median FROM status WHERE n_values > 0""")

CONSTANT_FEATURES_SQL = ("WITH " + MODEL_MATRIX_SQL_CTE + """
SELECT ticker, feature, n_values, status FROM status""")

FEATURE_SCALING_STATS_SQL = ("WITH " + MODEL_MATRIX_SQL_CTE + """
SELECT ticker, feature, n, mean, std FROM scaling""")

ANOVA_F_SCORES_SQL = ("WITH " + MODEL_MATRIX_SQL_CTE + """
SELECT ticker, feature, f_score FROM f_scores""")

ANOVA_TOP_FEATURES_SQL = ("WITH " + MODEL_MATRIX_SQL_CTE + """,
ranked AS (
  SELECT f.ticker, f.feature, f.f_score, o.ordinal,
         CAST(row_number() OVER (PARTITION BY f.ticker ORDER BY
           CASE WHEN f.f_score IS NULL OR isnan(f.f_score) THEN 1 ELSE 0 END, f.f_score DESC, o.ordinal DESC)
           AS INTEGER) AS rank
  FROM f_scores f JOIN ordinals o USING (feature))
SELECT ticker, feature, f_score, rank, ordinal FROM ranked WHERE rank <= 40""")
