"""Default parameters and fixed vocabularies of the screen.

The defaults are the values the screen applies; every operator takes them as
keyword arguments so a caller can change them.
"""

from __future__ import annotations

import datetime as _dt

# "Today" of a run.  Bars dated on or after it are still open and are dropped.
AS_OF = _dt.date(2025, 12, 30)
# Look-back of the model stage in years of 365 days.
HISTORY_YEARS = 3
# Look-back reported for the accounting stage (only the last two quarters are used).
STAGE2_HISTORY_YEARS = 4
# Label: forward return over this many rows must reach the threshold.
HORIZON_DAYS = 126
THRESHOLD = 0.15
# Model stage.
FEATURES_TO_SELECT = 12
ANOVA_K = 40
N_FOLDS = 3
SEED = 42
MIN_CV_ACCURACY = 0.65
LIFT_QUANTILES = 10
# Accounting stage: rules that must pass out of ten.
MIN_RULE_SCORE = 7
# A price at or below this (EUR) makes a prediction unreliable in the report.
LOW_PRICE_LIMIT = 30.0

# Momentum offsets (rows) and moving-average lengths of the stock features.
MOMENTUM_OFFSETS = (21, 63, 126, 252)
SMA_LENGTHS = (50, 200)
VOL_WINDOW = 21
# Macro windows: trend length and rolling z-score length (rows).
MACRO_SMA = 200
ZSCORE_WINDOW = 504
ZSCORE_EPS = 1e-8
# Year-over-year acceleration offsets (rows): year, quarter, year + quarter.
YOY_OFFSETS = (252, 63, 315)

# Instrument qualification: exact instrument type and product groups kept.
QUALIFIED_TYPE = "CS"
QUALIFIED_GROUPS = ("DEUTSCHLAND", "DAX", "MDAX", "SDAX")
TICKER_SUFFIX = ".DE"
# Header names of the instrument dump columns the qualifier reads.
DUMP_MNEMONIC = "Mnemonic"
DUMP_INSTRUMENT = "Instrument"
DUMP_TYPE = "Instrument Type"
DUMP_GROUP = "Product Assignment Group Description"
# Field texts read as missing values in the instrument dump.
NA_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A")

# Series-name keywords (case-sensitive substrings) that classify macro series.
RATE_KEYWORDS = ("TNX", "IRX", "VIX", "UNRATE", "T10Y2Y", "EPU", "ratio_",
                 "HUTTTT", "NFCI", "BAML", "UMCSENT")
STRESS_KEYWORDS = ("VIX", "credit_spread", "EPU")
ACCEL_KEYWORDS = ("CPIAUCSL", "M2SL", "PAYEMS", "UNRATE", "ASSETS", "PROIND", "PERMIT")

# Cross-series ratios: name, numerator series, denominator series.
RATIO_PAIRS = (
    ("ratio_copper_gold", "HG=F", "GC=F"),
    ("ratio_credit_spread", "HYG", "LQD"),
    ("ratio_consumer_risk", "XLY", "XLP"),
    ("ratio_risk_on_off", "SPY", "TLT"),
    ("ratio_tech_dominance", "XLK", "SPY"),
    ("ratio_intl_vs_us_bonds", "IGOV", "TLT"),
)

# Statement priority: an item found in several statements comes from the first.
STATEMENT_ORDER = ("income", "balance", "cash_flow")
# Figures the accounting rules read.
RULE_FIGURES = (
    "total_revenue", "net_income", "operating_cash_flow", "free_cash_flow", "operating_income", "current_assets",
    "current_liabilities", "total_debt", "stockholders_equity",
)
# Figures of the full fundamentals matrix.  Statements name them in capitalised words.
MATRIX_FIGURES = (
    "total_revenue", "operating_revenue", "gross_profit", "operating_income", "ebit", "ebitda", "net_income",
    "net_income_common_stockholders", "basic_eps", "diluted_eps", "total_assets", "current_assets",
    "total_liabilities_net_minority_interest", "current_liabilities", "total_debt", "net_debt",
    "cash_and_cash_equivalents", "stockholders_equity", "working_capital", "retained_earnings",
    "operating_cash_flow", "investing_cash_flow", "financing_cash_flow", "free_cash_flow", "capital_expenditure",
    "repayment_of_debt", "issuance_of_debt",
)
UPPER_CASE_WORDS = ("ebit", "ebitda", "eps")

# Bar columns used as candidate model features, in feature order.
BAR_FEATURES = ("open", "high", "low", "close", "volume")
# Technical feature columns, in feature order.
TECHNICAL_FEATURES = ("ret_21d", "ret_63d", "ret_126d", "ret_252d",
                      "dist_sma_50", "dist_sma_200", "vol_21d")

NO_DESCRIPTION = "No description available."

# Final statuses.
UP = "UP"
NOT_UP = "NOT_UP"
UP_FINAL_BUY = "UP_FINAL_BUY"


def applied_parameters() -> dict:
    """The parameters a run reports in each prediction payload."""
    return {
        "horizon_days": HORIZON_DAYS,
        "threshold": THRESHOLD,
        "step1_history_years": HISTORY_YEARS,
        "step2_history_years": STAGE2_HISTORY_YEARS,
        "features_to_select": FEATURES_TO_SELECT,
    }
