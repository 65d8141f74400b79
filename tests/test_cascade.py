"""The cascade's published files and merged results, on values."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import threading

import pytest
from pyspark.sql import functions as F

from equiscreen import params
from equiscreen.operators import fundamentals, selection, training
from equiscreen.plans import cascade, model, prices, profiles
from equiscreen.plans.fundamentals import fundamental_scorecard
from equiscreen.sources import sinks

LATEST, PREVIOUS = dt.date(2025, 9, 30), dt.date(2025, 6, 30)
GOOD = {"total_revenue": (120, 100), "net_income": (20, 10), "operating_cash_flow": (30, 30), "free_cash_flow": (5, 5),
        "operating_income": (30, 20), "current_assets": (50, 50), "current_liabilities": (20, 20), "total_debt": (10, 20),
        "stockholders_equity": (100, 100)}


@pytest.fixture()
def accounts(spark, tmp_path):
    """Made-up statements: ZED and ABC pass all rules, BAD fails, ONE has a single quarter."""
    rows = []
    for ticker, figures in (("ZED", GOOD), ("ABC", GOOD), ("BAD", {f: (-v[1], v[0]) for f, v in GOOD.items()}), ("ONE", GOOD)):
        for figure, values in figures.items():
            for period, value in list(zip((LATEST, PREVIOUS), values))[:1 if ticker == "ONE" else 2]:
                rows.append((ticker, period, "income", fundamentals.item_name(figure), float(value)))
    data = str(tmp_path / "data")
    spark.createDataFrame(rows, "ticker string, period_end date, statement string, item string, value double") \
        .write.parquet(f"{data}/fin_statements.parquet")
    return data


def _files(folder, ending):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(ending)]


def test_stage_two_merges_payloads_and_writes_the_buy_list(spark, accounts, tmp_path):
    out = str(tmp_path / "out")
    stored = [("ABC", "Abc AG", "PENDING"), ("OUT", "Outsider AG", params.NOT_UP)]
    payloads = spark.createDataFrame([], cascade.PAYLOAD_SCHEMA).unionByName(
        spark.createDataFrame(stored, "ticker string, company_name string, final_prediction string")
        .withColumn("stock_name", F.col("ticker")), allowMissingColumns=True)
    sinks.write_json(payloads, f"{out}/payloads", ("ticker",))
    got = cascade.stage2_screen_job(spark, accounts, out, survivors=["ZED", "ABC", "BAD", "ONE", "GONE", "ABC"])
    assert {r.ticker: (r.score, r.step2_class, r.final_prediction) for r in got.collect()} == {
        "ZED": (10, "UP", "UP_FINAL_BUY"), "ABC": (10, "UP", "UP_FINAL_BUY"), "BAD": (1, "NOT_UP", "UP"),
        "ONE": (None, "NOT_UP", "UP"), "GONE": (None, "NOT_UP", "UP")}
    buys = "".join(open(f).read() for f in sorted(_files(f"{out}/final_buys", ".csv")))
    assert [line for line in buys.split("\n") if line and line != "Ticker"] == ["ABC", "ZED"] and buys.startswith("Ticker\n")
    merged = {r.ticker: r for r in spark.read.schema(cascade.PAYLOAD_SCHEMA).json(sinks.current(spark, f"{out}/payloads")).collect()}
    assert set(merged) == {"ZED", "ABC", "BAD", "ONE", "GONE", "OUT"}
    assert merged["ABC"].company_name == "Abc AG" and merged["ABC"].final_prediction == "UP_FINAL_BUY"
    assert merged["OUT"].final_prediction == params.NOT_UP and merged["OUT"].step2_model is None
    stub = merged["GONE"]
    assert (stub.stock_name, stub.company_name, stub.latest_price, stub.step2_model.predicted_class) == ("GONE", None, None, "NOT_UP")
    documents = [json.loads(line) for f in _files(f"{out}/diagnostics_step2", ".json") for line in open(f)]
    assert sorted(d["step2_funds"]["score"] for d in documents if d["step2_funds"]["score"] is not None) == [1, 10, 10]
    assert {d["step2_funds"]["latest"]["total_revenue"] for d in documents} >= {120.0}


def test_shards_merge_without_repeats(spark, tmp_path):
    for shard, (tickers, dates) in enumerate(((["B", "A"], "2025-01-02"), (["A", "C"], "2025-01-03"), ([], None))):
        os.makedirs(tmp_path / f"lists/{shard}"), os.makedirs(tmp_path / f"maps/{shard}")
        (tmp_path / f"lists/{shard}/part.csv").write_text("\n".join(["Ticker", *tickers]) + "\n")
        (tmp_path / f"maps/{shard}/part.json").write_text(
            "".join(json.dumps({"ticker": t, "dates": [dates]}) + "\n" for t in tickers if t != "C"))
    got = cascade.consolidate(spark, f"{tmp_path}/lists/*", f"{tmp_path}/maps/*").collect()
    assert [(r.ticker, r.signal_dates and [str(d) for d in r.signal_dates]) for r in got] == [
        ("A", ["2025-01-03"]), ("B", ["2025-01-02"]), ("C", None)]


@pytest.fixture(scope="module")
def screened(spark, medium_dir, tmp_path_factory):
    """One full run on the sample, then a run for a single ticker into the same folder."""
    out = str(tmp_path_factory.mktemp("screen"))
    status = cascade.buy_signals_cascade(spark, medium_dir, out).toPandas().set_index("ticker")
    lists = {name: sinks.versions(spark, f"{out}/{name}") for name in ("payloads", "survivors", "final_buys")}
    one = cascade.single_ticker_screen(spark, medium_dir, status.index[0], out).toPandas().set_index("ticker")
    return out, status, lists, one


def test_status_follows_from_both_stages(spark, medium_dir, screened):
    out, status, _, _ = screened
    eligible = {r.ticker for r in prices.ticker_eligibility(spark, medium_dir).filter("eligible").collect()}
    cards = {r.ticker: r.predicted_class for r in fundamental_scorecard(spark, medium_dir).collect()}
    assert set(status.index[status["reason"].isna()]) == eligible
    for ticker, r in status.iterrows():
        up = r.latest_prob >= r.ks_cutoff and r.cv_accuracy >= params.MIN_CV_ACCURACY
        assert r.step1_class == ("UP" if up else "NOT_UP")
        final = "NOT_UP" if not up else "UP_FINAL_BUY" if cards.get(ticker) == "UP" else "UP"
        assert r.final_prediction == final
    payloads = spark.read.schema(cascade.PAYLOAD_SCHEMA).json(sinks.current(spark, f"{out}/payloads")).collect()
    assert {p.ticker: p.final_prediction for p in payloads} == status["final_prediction"].to_dict()
    weights = [p.step1_model.selected_predictors_and_weights for p in payloads if p.ticker in eligible]
    assert all(0 < len(w) <= params.FEATURES_TO_SELECT for w in weights)


def test_one_ticker_run_leaves_the_universe_alone(spark, screened):
    out, status, lists, one = screened
    assert list(one.index) == [status.index[0]]
    assert one.iloc[0].final_prediction == status.iloc[0].final_prediction
    assert one.iloc[0].latest_prob == pytest.approx(status.iloc[0].latest_prob)
    assert lists == {name: sinks.versions(spark, f"{out}/{name}") for name in lists}


def test_only_the_models_a_result_needs_are_fitted(spark, small_dir, monkeypatch):
    """Selected features come from final models, out-of-fold scores from those of the folds."""
    fitted = []

    def fit(design, terms, *more):
        fitted.append({tuple(r) for r in terms.select("ticker", "scope").distinct().collect()})
        return fit_models(design, terms, *more)

    fit_models = training.fit_models
    monkeypatch.setattr(training, "fit_models", fit)
    whole = model.ModelStage(spark, small_dir)
    want = whole.models().filter("scope = -1 and step is not null").select("ticker", "step", "term").collect()
    got = model.forward_selection(spark, small_dir).select("ticker", "step", "feature").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    scores = model.out_of_fold_scores(spark, small_dir)
    assert scores.select("ticker", "date", "fold").exceptAll(whole.folds.select("ticker", "date", "fold")).isEmpty()
    lacking = {r.ticker for r in whole.fallback.collect()}
    final = {key for key in fitted[0] if key[1] == -1}
    assert fitted[1] == final and fitted[2] == {key for key in fitted[0] if key[1] >= 0 or key[0] in lacking}
    assert scores.count() == whole.folds.count()
    fitted.clear()
    timed = whole.with_folds(selection.time_folds(whole.labelled()), ordered=True, n_folds=3)
    assert {r.scope for r in timed.models().select("scope").distinct().collect()} >= {-1}
    assert all(scope >= 0 for _, scope in fitted[0])


def test_tables_hold_the_rows_of_their_own_run(spark, small_dir, tmp_path):
    out = str(tmp_path / "features")
    earlier = prices.technical_feature_job(spark, small_dir, out, as_of=dt.date(2021, 12, 30))
    before = earlier.count()
    now = prices.technical_feature_job(spark, small_dir, out)
    assert now.exceptAll(prices.technical_feature_job(spark, small_dir, write=False)).count() == 0
    assert now.count() == prices.technical_feature_job(spark, small_dir, write=False).count() and earlier.count() == before


def test_new_cache_rows_reach_later_runs(spark, small_dir, tmp_path):
    data = str(tmp_path / "data")
    os.makedirs(data)
    for name in ("instrument_dump", "profile_arrivals"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{data}/{name}.parquet")
    first = profiles.profile_cache_upsert_job(spark, small_dir, str(tmp_path / "cache")).count()
    cache = spark.read.parquet(f"{small_dir}/profile_cache.parquet")
    more = spark.createDataFrame([("NEW.DE", "New AG", "text", dt.datetime(2025, 1, 1))], cache.schema)
    cache.unionByName(more).write.parquet(f"{data}/profile_cache.parquet")
    got = profiles.profile_cache_upsert_job(spark, data, str(tmp_path / "cache"))
    assert got.count() == first + 1 and got.filter("ticker = 'NEW.DE'").count() == 1
