"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from equiscreen.functions.columns import (
    contains_any,
    full_window,
    nan_to_null,
    nonfinite_to_null,
    ratio,
    rows_window,
    sigmoid,
    ticker_window,
)

__all__ = ["contains_any", "full_window", "nan_to_null", "nonfinite_to_null", "ratio",
           "rows_window", "sigmoid", "ticker_window"]
