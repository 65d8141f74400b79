"""Queries with a SQL statement of their result match it on the sf0.01 sample."""

from __future__ import annotations

import os

import pytest

from equiscreen.plans import cascade, fundamentals, macro, model, prices, profiles, universe
from equiscreen.streaming import bars as bar_stream
from equiscreen.streaming import profiles as profile_stream
from tests.compare import assert_same, assert_same_sequence

CASES = [
    (prices.bar_delivery_merge, prices.BAR_DELIVERY_MERGE_SQL, ["ticker", "date"]),
    (prices.bar_quality_report, prices.BAR_QUALITY_SQL, ["ticker"]),
    (prices.closed_history_window, prices.CLOSED_HISTORY_WINDOW_SQL, ["ticker", "date"]),
    (prices.latest_close_per_ticker, prices.LATEST_CLOSE_SQL, ["ticker"]),
    (lambda s, d: prices.technical_feature_job(s, d, write=False), prices.TECHNICAL_FEATURES_SQL,
     ["ticker", "date"]),
    (prices.momentum_screen, prices.MOMENTUM_SCREEN_SQL, ["ticker"]),
    (prices.sql_feature_view, prices.SQL_FEATURE_VIEW_SQL, ["ticker", "date"]),
    (fundamentals.fundamentals_wide, fundamentals.FUNDAMENTALS_WIDE_SQL, ["ticker", "period_end"]),
    (fundamentals.fundamental_scorecard, fundamentals.SCORECARD_SQL, ["ticker"]),
    (fundamentals.rule_history, fundamentals.RULE_HISTORY_SQL, ["ticker", "period_end"]),
    (fundamentals.rule_value_job, fundamentals.RULE_VALUE_SQL, ["rule"]),
    (fundamentals.scorecard_gap_audit, fundamentals.SCORECARD_GAP_SQL, ["ticker"]),
    (prices.bar_version_history, prices.BAR_VERSION_HISTORY_SQL, ["ticker", "date", "valid_from"]),
    (bar_stream.technical_feature_stream, prices.TECHNICAL_FEATURES_SQL, ["ticker", "date"]),
    (fundamentals.fundamentals_matrix_job, fundamentals.FUNDAMENTALS_MATRIX_SQL, ["ticker", "period_end"]),
    (macro.series_classification, macro.SERIES_CLASSIFICATION_SQL, ["series"]),
    (macro.macro_business_day_grid, macro.MACRO_GRID_SQL, ["series", "date"]),
    (macro.macro_grid_value_fill, macro.MACRO_GRID_VALUE_FILL_SQL, ["series", "date"]),
    (macro.yoy_acceleration, macro.YOY_ACCELERATION_SQL, ["feature", "date"]),
    (macro.sql_macro_feature_view, macro.SQL_MACRO_FEATURE_VIEW_SQL, ["series", "feature", "date"]),
    (macro.macro_feature_job, macro.MACRO_FEATURES_SQL, ["feature", "date"]),
    (macro.macro_feature_catalog, macro.MACRO_FEATURE_CATALOG_SQL, ["feature"]),
    (cascade.stage2_screen_job, cascade.STAGE2_SCREEN_SQL, ["ticker"]),
    (universe.instrument_dump_quarantine, universe.DUMP_QUARANTINE_SQL, ["line_no"]),
    (prices.low_price_flag, prices.LOW_PRICE_FLAG_SQL, ["ticker"]),
    (prices.ticker_eligibility, prices.TICKER_ELIGIBILITY_SQL, ["ticker"]),
    (profiles.profile_enrichment, profiles.PROFILE_ENRICHMENT_SQL, ["ticker"]),
    (profiles.profile_cache_upsert_job, profiles.PROFILE_CACHE_UPSERT_SQL, ["ticker"]),
    (model.balanced_class_weights, model.BALANCED_CLASS_WEIGHTS_SQL, ["ticker", "date"]),
    (bar_stream.bar_stream_upsert, bar_stream.BAR_STREAM_UPSERT_SQL, ["ticker", "date"]),
    (bar_stream.latest_price_stream, bar_stream.LATEST_PRICE_STREAM_SQL, ["ticker"]),
    (profile_stream.profile_arrival_stream, profile_stream.PROFILE_ARRIVAL_STREAM_SQL, ["ticker"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, query, sql, keys):
    assert_same(query(spark, medium_dir), sql, medium_dir, keys)


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_universe_matches_reference_sql(spark, data_root, sample):
    """Qualified records in line order, repeats kept (the dump is small at every size)."""
    folder = os.path.join(data_root, sample)
    if not os.path.isdir(folder):
        pytest.skip("sample not present")
    rows = universe.ticker_universe_job(spark, folder, write=False)
    assert_same_sequence(rows, universe.TICKER_UNIVERSE_SQL, folder)


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, query, sql, keys):
    """The sample with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no sample with odd rows")
    assert_same(query(spark, odd), sql, odd, keys)


MODEL_CASES = [
    (model.prediction_drift_job, model.PREDICTION_DRIFT_SQL, ["ticker", "feature"]),
    (model.feature_medians, model.FEATURE_MEDIANS_SQL, ["ticker", "feature"]),
    (model.constant_features, model.CONSTANT_FEATURES_SQL, ["ticker", "feature"]),
    (model.feature_scaling_stats, model.FEATURE_SCALING_STATS_SQL, ["ticker", "feature"]),
    (model.anova_f_scores, model.ANOVA_F_SCORES_SQL, ["ticker", "feature"]),
    (model.anova_top_features, model.ANOVA_TOP_FEATURES_SQL, ["ticker", "feature"]),
]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,keys", MODEL_CASES, ids=[c[0].__name__ for c in MODEL_CASES])
def test_model_statistics_match_reference_sql(spark, data_root, sample, query, sql, keys):
    folder = os.path.join(data_root, sample)
    if not os.path.isdir(folder):
        pytest.skip("sample not present")
    assert_same(query(spark, folder), sql, folder, keys)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_model_matrix_matches_reference_sql(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    if not os.path.isdir(folder):
        pytest.skip("sample not present")
    assert_same(model.model_matrix_job(spark, folder), model.MODEL_MATRIX_SQL, folder,
                ["ticker", "date", "feature"])
