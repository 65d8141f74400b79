"""Accounting rules: strict comparisons, zero filling, NULLs failing in the history."""

from __future__ import annotations

import datetime as dt

from equiscreen.operators import fundamentals

Q1, Q2 = dt.date(2025, 3, 31), dt.date(2025, 6, 30)
COLS = ("ticker string, period_end date, total_revenue double, net_income double, "
        "operating_cash_flow double, free_cash_flow double, operating_income double, "
        "current_assets double, current_liabilities double, total_debt double, stockholders_equity double")


def test_boundaries_fail_and_missing_debt_passes(spark):
    wide = spark.createDataFrame([
        ("A", Q1, 100.0, 1.0, 1.0, 1.0, 1.0, 100.0, 100.0, 50.0, 100.0),
        ("A", Q2, 100.0, 3.0, 1.0, 1.0, 1.0, 120.0, 100.0, None, 100.0),
    ], COLS)
    card = fundamentals.scorecard(wide).collect()[0]
    assert card.r8 is False and card.r10 is False
    assert card.r9 is True
    history = {r.period_end: r.total_score for r in fundamentals.rule_history(wide).collect()}
    # In the history the latest quarter's NULL debt fails the debt rule.
    assert history[Q2] == 4


def test_single_quarter_is_not_up_without_score(spark):
    wide = spark.createDataFrame([("B", Q2, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], COLS)
    card = fundamentals.scorecard(wide).collect()[0]
    assert card.score is None and card.predicted_class == "NOT_UP" and card.r1 is None


def test_item_comes_wholly_from_first_statement(spark):
    rows = [("A", Q1, "income", "Net Income", None), ("A", Q1, "cash_flow", "Net Income", 5.0),
            ("A", Q2, "cash_flow", "Net Income", 7.0), ("A", Q2, "balance", "Goodwill", 1.0),
            ("C", Q1, "cash_flow", "Net Income", 3.0)]
    st = spark.createDataFrame(rows, "ticker string, period_end date, statement string, item string, value double")
    got = {(r.ticker, r.period_end): r.net_income for r in fundamentals.fundamentals_wide(st).collect()}
    assert got == {("A", Q1): None, ("A", Q2): None, ("C", Q1): 3.0}
