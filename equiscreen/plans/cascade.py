"""The cascade: stage one with payloads, stage two on survivors, final status, report.

Published files (below ``out_dir`` or the session's output root), each a folder
of versions; a run adds one that holds its own tickers only:

* ``payloads/``             one JSON payload per ticker;
* ``survivors/``            CSV ``Ticker`` of stage-one survivors;
* ``signal_dates/``         JSON ``{ticker, dates}`` for survivors;
* ``diagnostics/``          feature audit and rule details per ticker;
* ``final_buys/``           CSV ``Ticker`` of the final buy list, sorted;
* ``report/``               all payloads with execution date and parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.operators import bars as bar_ops
from equiscreen.operators import cascade, diagnostics, fundamentals, profiles, report, selection, training
from equiscreen.plans.fundamentals import SCORECARD_SQL, fundamentals_wide
from equiscreen.plans.model import ModelStage, audit_lists
from equiscreen.plans.prices import window_bars
from equiscreen.plans.universe import UNIVERSE_SQL_CTE, qualified_tickers
from equiscreen.session import table_dir
from equiscreen.sources import reports, sinks
from equiscreen.sources.tables import read_table

STAGE1_SCHEMA = ("ticker string, eligible boolean, reason string, cv_accuracy double, ks_cutoff double, "
                 "latest_prob double, predicted_class string, n_features int")
PAYLOAD_SCHEMA = reports.PREDICTION + ", ticker string"
PENDING = "PENDING"


def _out(spark, data_dir, out_dir, name):
    return table_dir(spark, data_dir, name, out_dir and f"{out_dir}/{name}")


def _parameters() -> Column:
    p = params.applied_parameters()
    return F.struct(F.lit(p["horizon_days"]).alias("horizon_days"),
                    F.lit(p["threshold"]).alias("threshold"),
                    F.lit(p["step1_history_years"]).alias("step1_history_years"),
                    F.lit(p["step2_history_years"]).alias("step2_history_years"),
                    F.lit(p["features_to_select"]).alias("features_to_select"))


def stage1_results(stage: ModelStage) -> DataFrame:
    """Stage-one row of every ticker of the stage's universe (ineligible ones NOT_UP)."""
    models = stage.models().filter((F.col("scope") == selection.SCOPE_ALL)
                                       & (F.col("term") != training.INTERCEPT))
    n_feat = models.groupBy("ticker").agg(F.count(F.lit(1)).cast("int").alias("n_features"))
    out = (stage.eligibility.select("ticker", "eligible", "reason")
           .join(stage.decision(), "ticker", "left").join(n_feat, "ticker", "left"))
    return out.select("ticker", "eligible", "reason", "cv_accuracy", "ks_cutoff", "latest_prob",
                      F.coalesce(F.col("predicted_class"), F.lit(params.NOT_UP)).alias("predicted_class"),
                      "n_features")


def weights_map(stage: ModelStage) -> DataFrame:
    """Per ticker: the final model's feature -> weight map (standardised units)."""
    terms = stage.models().filter((F.col("scope") == selection.SCOPE_ALL)
                                      & (F.col("term") != training.INTERCEPT))
    return terms.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("weights"))


def payload_rows(spark: SparkSession, data_dir: str, stage: ModelStage, results: DataFrame) -> DataFrame:
    """Prediction payload per ticker after stage one (stage two still pending for survivors)."""
    names = profiles.enrich(
        qualified_tickers(spark, data_dir).join(results.select("ticker"), "ticker", "right")
        .select("ticker", F.coalesce("listed_name", "ticker").alias("listed_name")),
        read_table(spark, data_dir, "profile_cache"))
    price = bar_ops.latest_close(window_bars(spark, data_dir, stage.as_of, stage.years))
    rows = (results.join(names, "ticker", "left").join(price, "ticker", "left")
            .join(weights_map(stage), "ticker", "left"))
    up = F.col("predicted_class") == params.UP
    return rows.select(
        F.col("ticker").alias("stock_name"), F.col("full_name").alias("company_name"),
        F.col("description").alias("company_description"), F.col("latest_close").alias("latest_price"),
        F.lit(stage.as_of).alias("prediction_date"), _parameters().alias("applied_parameters"),
        F.struct("cv_accuracy", "ks_cutoff", "latest_prob", "predicted_class",
                 F.col("weights").alias("selected_predictors_and_weights")).alias("step1_model"),
        F.struct(F.when(up, F.lit(PENDING)).otherwise(F.lit(None).cast("string")).alias("predicted_class"))
        .alias("step2_model"),
        F.when(up, F.lit(PENDING)).otherwise(F.lit(params.NOT_UP)).alias("final_prediction"),
        "ticker")


def stage1_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    as_of: dt.date = params.AS_OF, years: int = params.HISTORY_YEARS) -> DataFrame:
    """Run stage one, publish its payloads and return them, one column per field.

    One row per ticker that has a model, to check published payloads field by field.
    """
    stage = ModelStage(spark, data_dir, out_dir, as_of, years, universe=qualified_tickers(spark, data_dir))
    payloads = payload_rows(spark, data_dir, stage, stage1_results(stage))
    folder = sinks.write_json(payloads, _out(spark, data_dir, out_dir, "stage1_payloads"), ("ticker",))
    stored = spark.read.schema(PAYLOAD_SCHEMA).json(folder)
    return (stored.join(stage.eligibility.filter("eligible").select("ticker"), "ticker", "left_semi")
            .select("ticker", "company_name", "company_description", "latest_price", "prediction_date",
                    "applied_parameters.*", "step1_model.*",
                    F.col("step1_model.predicted_class").alias("final_prediction")))


def _write_stage1(spark, data_dir, out_dir, stage, results):
    payloads = payload_rows(spark, data_dir, stage, results)
    sinks.write_json(payloads, _out(spark, data_dir, out_dir, "payloads"), ("ticker",))
    passed = cascade.survivors(results)
    sinks.write_csv(passed.orderBy("ticker"), _out(spark, data_dir, out_dir, "survivors"), {"ticker": "Ticker"})
    cut = results.select("ticker", F.col("ks_cutoff").alias("cutoff"))
    dates = diagnostics.signal_dates(stage.final_scores().join(passed, "ticker", "left_semi"), cut)
    signal = dates.groupBy("ticker").agg(F.sort_array(F.collect_list("date")).alias("dates"))
    sinks.write_json(signal, _out(spark, data_dir, out_dir, "signal_dates"))
    sinks.write_json(step1_diagnostics(stage), _out(spark, data_dir, out_dir, "diagnostics_step1"),
                     ("ticker",))


def step1_diagnostics(stage: ModelStage) -> DataFrame:
    """Feature audit, confusion counts and lift of the out-of-fold scores per ticker."""
    oof = diagnostics.labelled(stage.oof_scores())
    cut = diagnostics.ks_cutoff(diagnostics.roc_points(oof))
    conf = diagnostics.confusion(oof, cut)
    lift = diagnostics.lift_table(diagnostics.quantile_bins(oof)).groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("bin", "rows", "positives", "rate", "lift"))).alias("lift"))
    # A model whose final fit didn't converge is marked, not dropped.
    fits = (stage.models().filter(F.col("scope") == selection.SCOPE_ALL).groupBy("ticker")
            .agg(F.min("converged").alias("converged")))
    audit = audit_lists(stage).join(fits, "ticker", "left")
    out = audit.join(cut, "ticker", "left").join(conf, "ticker", "left").join(lift, "ticker", "left")
    return out.select("ticker", F.struct(
        "fetched_features", "removed_by_anova", "removed_by_sfs", "converged", "ks", "cutoff",
        F.struct("tn", "fp", "fn", "tp").alias("cv_confusion"), "lift").alias("step1_macro"))


def stage1_screen_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of: dt.date = params.AS_OF, years: int = params.HISTORY_YEARS,
                      tickers: DataFrame | None = None, write: bool = True) -> DataFrame:
    """Fit, validate and decide stage one for every qualified ticker; publish payloads.

    Returns one row per ticker: eligibility, out-of-fold accuracy at the KS
    cutoff, latest probability and UP / NOT_UP.
    """
    stage = ModelStage(spark, data_dir, out_dir, as_of, years, tickers=tickers,
                       universe=qualified_tickers(spark, data_dir))
    folder = sinks.publish(stage1_results(stage), _out(spark, data_dir, out_dir, "stage1"))
    results = sinks.read_parquet_table(spark, folder, STAGE1_SCHEMA)
    if write:
        _write_stage1(spark, data_dir, out_dir, stage, results)
    return results


def rule_details(card: DataFrame) -> DataFrame:
    """Ten flags, score, required score, both dates and the figures behind the rules."""
    latest = [f for f in fundamentals.FIGURES]
    previous = ["total_revenue", "net_income", "operating_income", "total_debt"]
    return card.select("ticker", F.struct(
        *[F.col(r) for r in fundamentals.RULE_FLAGS], F.col("score"),
        F.lit(params.MIN_RULE_SCORE).alias("required_score"),
        F.date_format("latest_date", "yyyy-MM-dd").alias("latest_date"),
        F.date_format("previous_date", "yyyy-MM-dd").alias("previous_date"),
        F.struct(*[F.col(f) for f in latest]).alias("latest"),
        F.struct(*[F.col(f"prev_{f}").alias(f) for f in previous]).alias("previous")).alias("step2_funds"))


def read_survivor_lists(spark: SparkSession, pattern: str) -> DataFrame:
    """All survivor CSV lists matching ``pattern``, de-duplicated."""
    lists = spark.read.option("header", True).schema("Ticker string").csv(pattern)
    return lists.select(F.col("Ticker").alias("ticker")).filter(F.col("ticker").isNotNull()).distinct()


def merge_payloads(spark: SparkSession, path: str, stage2: DataFrame) -> None:
    """Publish the stored payloads with stage two added for each survivor; a missing
    payload becomes a stub holding only the ticker."""
    s2 = stage2.select("ticker", F.col("step2_class").alias("_s2"), F.col("final_prediction").alias("_final"))
    newest = sinks.current(spark, path)
    stored = (spark.read.schema(PAYLOAD_SCHEMA).json(newest) if newest
              else spark.createDataFrame([], PAYLOAD_SCHEMA))
    merged = stored.join(s2, "ticker", "full")
    scored = F.col("_final").isNotNull()
    out = merged.select(
        F.coalesce(F.col("stock_name"), F.col("ticker")).alias("stock_name"), "company_name",
        "company_description", "latest_price", "prediction_date", "applied_parameters", "step1_model",
        F.when(scored, F.struct(F.col("_s2").alias("predicted_class"))).otherwise(F.col("step2_model"))
        .alias("step2_model"), F.coalesce("_final", "final_prediction").alias("final_prediction"), "ticker")
    sinks.write_json(out, path, ("ticker",))


def stage2_screen(spark: SparkSession, data_dir: str, passed: DataFrame, out_dir: str | None = None,
                  write: bool = True) -> DataFrame:
    """Stage two for the given survivors: scores, payload merge, rule details, buy list."""
    passed = passed.select("ticker").distinct()
    card = fundamentals.scorecard(fundamentals_wide(spark, data_dir, passed))
    result = spark.read.parquet(sinks.publish(cascade.stage2_for_survivors(passed, card),
                                              _out(spark, data_dir, out_dir, "stage2")))
    if write:
        merge_payloads(spark, _out(spark, data_dir, out_dir, "payloads"), result)
        sinks.write_json(rule_details(card.join(passed, "ticker", "left_semi")),
                         _out(spark, data_dir, out_dir, "diagnostics_step2"), ("ticker",))
        sinks.write_csv(cascade.buy_list(result), _out(spark, data_dir, out_dir, "final_buys"),
                        {"ticker": "Ticker"})
    return result.select("ticker", "latest_date", "previous_date", "score", "step2_class", "final_prediction")


def stage2_screen_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      survivor_lists: str | None = None,
                      survivors: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Score the accounts of stage-one survivors and write the final buy list.

    ``survivors`` holds their tickers, as a frame with a ``ticker`` column or as
    names; ``survivor_lists`` is a path pattern of survivor CSV files (shards).
    Without either, every qualified ticker is treated as a survivor.
    """
    if isinstance(survivors, DataFrame):
        passed = survivors
    elif survivors is not None:
        passed = spark.createDataFrame([(t,) for t in survivors], "ticker string")
    elif survivor_lists:
        passed = read_survivor_lists(spark, survivor_lists)
    else:
        passed = qualified_tickers(spark, data_dir).select("ticker")
    return stage2_screen(spark, data_dir, passed, out_dir)


def _cascade(spark, data_dir, out_dir, tickers=None, as_of=params.AS_OF, years=params.HISTORY_YEARS):
    s1 = stage1_screen_job(spark, data_dir, out_dir, as_of, years, tickers=tickers)
    s2 = stage2_screen(spark, data_dir, cascade.survivors(s1), out_dir)
    final = cascade.final_status(s1, s2.select("ticker", F.col("step2_class").alias("predicted_class")))
    rows = (final.join(s1.select("ticker", "cv_accuracy", "ks_cutoff", "latest_prob", "reason"), "ticker")
            .join(s2.select("ticker", "score"), "ticker", "left"))
    return rows.select("ticker", "step1_class", "cv_accuracy", "ks_cutoff", "latest_prob", "reason",
                       "step2_class", "score", "final_prediction")


def buy_signals_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: dt.date = params.AS_OF, years: int = params.HISTORY_YEARS) -> DataFrame:
    """The whole screen over the qualified universe: status of every ticker and the buy list."""
    return _cascade(spark, data_dir, out_dir, None, as_of, years)


def single_ticker_screen(spark: SparkSession, data_dir: str, ticker: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The two-stage screen for one ticker (default: the first qualified ticker by name).

    Its files go to a folder of their own and leave those of the whole universe alone.
    """
    uni = qualified_tickers(spark, data_dir).select("ticker")
    chosen = (uni.filter(F.col("ticker") == ticker) if ticker
              else uni.orderBy("ticker").limit(1))
    return _cascade(spark, data_dir, _out(spark, data_dir, out_dir, "single_ticker"), chosen)


def batch_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     execution_date: dt.date | None = None) -> DataFrame:
    """Run the cascade and publish every payload with the execution date and parameters."""
    buy_signals_cascade(spark, data_dir, out_dir)
    payloads = spark.read.schema(PAYLOAD_SCHEMA).json(
        sinks.current(spark, _out(spark, data_dir, out_dir, "payloads")))
    run_date = F.lit(execution_date) if execution_date else F.current_date()
    folder = reports.write_report(payloads.drop("ticker"), _out(spark, data_dir, out_dir, "report"), run_date, _parameters())
    return reports.report_predictions(reports.read_report(spark, folder))


def comparison(spark: SparkSession, previous: str, current: str) -> DataFrame:
    """What changed between two published reports: each ticker's status then and now.

    Both are paths of reports in any form.  The run dates stand on every row, or
    are null for a report that doesn't tell its own.
    """
    stored, runs = [], []
    for path in (previous, current):
        report_files = reports.read_report(spark, path)
        runs.append(F.lit(report_files.agg(F.max("execution_date")).first()[0]).cast("date"))
        stored.append(reports.report_predictions(report_files).select(
            F.col("stock_name").alias("ticker"), "final_prediction", "step1_model.cv_accuracy"))
    return (report.compare_reports(*stored)
            .select("ticker", "previous_status", "current_status", "previous_accuracy", "current_accuracy",
                    runs[0].alias("previous_run"), runs[1].alias("current_run"), "change"))


def report_view(spark: SparkSession, data_dir: str, out_dir: str | None = None, term: str = "",
                status: str = "ALL", sort_key: str = "final_prediction", ascending: bool = True,
                stored: str | None = None) -> DataFrame:
    """Searchable, sortable display rows of all predictions, split into buys and others.

    ``stored`` is the path of a published report to show; without it a new one is made.
    """
    report_rows = (reports.report_predictions(reports.read_report(spark, stored)) if stored
                   else batch_report_job(spark, data_dir, out_dir))
    flat = report_rows.select(
        F.col("stock_name").alias("ticker"), "company_name", "latest_price",
        F.col("step1_model.cv_accuracy").alias("cv_accuracy"), F.col("step1_model.ks_cutoff").alias("ks_cutoff"),
        F.col("step1_model.predicted_class").alias("step1_class"), "final_prediction")
    flagged = report.low_price_flag(flat.withColumnRenamed("latest_price", "latest_close")) \
        .withColumnRenamed("latest_close", "latest_price")
    rows = report.filter_rows(report.report_rows(flagged), term, status)
    return report.sort_rows(rows, sort_key, ascending)


def signal_dates_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For stage-one survivors, the dates the final model signalled."""
    stage = ModelStage(spark, data_dir, out_dir, universe=qualified_tickers(spark, data_dir))
    results = stage1_results(stage)
    passed = cascade.survivors(results)
    cut = results.select("ticker", F.col("ks_cutoff").alias("cutoff"))
    dates = diagnostics.signal_dates(stage.final_scores().join(passed, "ticker", "left_semi"), cut)
    signal = dates.groupBy("ticker").agg(F.sort_array(F.collect_list("date")).alias("dates"))
    path = sinks.write_json(signal, _out(spark, data_dir, out_dir, "signal_dates_export"))
    return spark.read.schema("ticker string, dates array<date>").json(path)


def diagnostics_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per ticker: the stage-one feature audit and the stage-two rule details in one document."""
    stage = ModelStage(spark, data_dir, out_dir, universe=qualified_tickers(spark, data_dir))
    s1 = step1_diagnostics(stage)
    card = fundamentals.scorecard(fundamentals_wide(spark, data_dir, qualified_tickers(spark, data_dir)))
    doc = s1.join(rule_details(card), "ticker", "full")
    path = sinks.write_json(doc, _out(spark, data_dir, out_dir, "diagnostics"), ("ticker",))
    return spark.read.schema(doc.schema).json(path)


def consolidate_survivors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          shards: int = 3) -> DataFrame:
    """Run stage one in ticker shards, each writing its survivor list and signal-date
    map, then merge them: survivors de-duplicated and sorted with their signal dates
    (for a ticker in several maps, the last file read wins)."""
    stage = ModelStage(spark, data_dir, out_dir, universe=qualified_tickers(spark, data_dir))
    results = stage1_results(stage)
    shard = F.pmod(F.xxhash64("ticker"), F.lit(shards)).alias("shard")
    passed = cascade.survivors(results).select("ticker", shard)
    cut = results.select("ticker", F.col("ks_cutoff").alias("cutoff"))
    dates = diagnostics.signal_dates(stage.final_scores().join(passed, "ticker", "left_semi"), cut)
    signal = dates.groupBy("ticker").agg(F.sort_array(F.collect_list("date")).alias("dates")).select(
        "ticker", "dates", shard)
    base = sinks.next_version(spark, _out(spark, data_dir, out_dir, "shards"))
    passed.withColumnRenamed("ticker", "Ticker").write.partitionBy("shard") \
        .option("header", True).csv(f"{base}/survivors")
    signal.write.partitionBy("shard").json(f"{base}/signal_dates")
    return consolidate(spark, f"{base}/survivors", f"{base}/signal_dates")


def consolidate(spark: SparkSession, survivor_pattern: str, signal_pattern: str) -> DataFrame:
    """Merge shard outputs: distinct survivors, sorted, with their signal dates.

    Both arguments are folders or glob patterns; a folder whose shards found no
    survivor holds no data file and reads as empty."""
    survivors = read_survivor_lists(spark, survivor_pattern)
    maps = (spark.read.schema("ticker string, dates array<date>").json(signal_pattern)
            .select("ticker", "dates", F.col("_metadata.file_path").alias("file")))
    last = maps.groupBy("ticker").agg(F.max_by("dates", "file").alias("signal_dates"))
    return survivors.join(last, "ticker", "left").orderBy("ticker")


# DuckDB statement of stage two with every qualified ticker as a survivor.
STAGE2_SCREEN_SQL = ("WITH " + UNIVERSE_SQL_CTE + """,
card AS (""" + SCORECARD_SQL + """),
scored AS (
  SELECT t.ticker, c.latest_date, c.previous_date, c.score, coalesce(c.predicted_class, 'NOT_UP') AS step2_class
  FROM tickers t LEFT JOIN card c USING (ticker))
SELECT *, CASE WHEN step2_class = 'UP' THEN 'UP_FINAL_BUY' ELSE 'UP' END AS final_prediction FROM scored""")


def out_of_fold_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: dt.date = params.AS_OF, years: int = params.HISTORY_YEARS) -> DataFrame:
    """Model quality per ticker from its out-of-fold scores, as one flat table.

    Every ticker with bars whose window holds both classes: labelled rows and
    positives, the KS statistic and cutoff, the accuracy at the cutoff and the
    two-by-two confusion counts -- the figures stage one bases its decision on,
    for reviewing models across the whole universe at once.
    """
    stage = ModelStage(spark, data_dir, out_dir, as_of, years, final=False)
    oof = diagnostics.labelled(stage.oof_scores())
    cut = diagnostics.ks_cutoff(diagnostics.roc_points(oof))
    acc = diagnostics.cutoff_accuracy(oof, cut).select("ticker", "accuracy")
    conf = diagnostics.confusion(oof, cut)
    counts = oof.groupBy("ticker").agg(F.count(F.lit(1)).cast("bigint").alias("labelled"),
                                       F.count_if(F.col("target") == 1).cast("bigint").alias("positives"))
    return (counts.join(cut, "ticker").join(acc, "ticker").join(conf, "ticker")
            .select("ticker", "labelled", "positives", "ks", "cutoff", "accuracy", "tn", "fp", "fn", "tp"))
