"""Column expressions used across the screen.

Conventions:

* A missing number is NULL.  NaN is turned into NULL where data enters, because
  Spark orders NaN above every number (``NaN >= 0.15`` is true).
* Division goes through ``try_divide`` so a zero divisor gives NULL instead of
  an error (ANSI mode) or an infinity.
* Rolling statistics need a full window of non-null values, as in pandas
  ``rolling(n)``; :func:`full_window` adds that guard to a Spark frame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; other values pass."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def nonfinite_to_null(col: str | Column) -> Column:
    """NaN and +/- infinity become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` with NULL for a zero or NULL divisor and for non-finite results."""
    return nonfinite_to_null(F.try_divide(num, den))


def ticker_window(key: str = "ticker", order: str = "date") -> WindowSpec:
    """Rows of one key in time order; offsets count rows, not days."""
    return Window.partitionBy(key).orderBy(order)


def rows_window(w: WindowSpec, n: int) -> WindowSpec:
    """The last ``n`` rows up to and including the current one."""
    return w.rowsBetween(1 - n, 0)


def full_window(value: Column, agg, w: WindowSpec, n: int) -> Column:
    """``agg(value)`` over the last ``n`` rows, NULL unless all ``n`` values are present."""
    frame = rows_window(w, n)
    return F.when(F.count(value).over(frame) == n, agg(value).over(frame))


def contains_any(col: str | Column, words: Iterable[str]) -> Column:
    """True if the text contains any of ``words`` (case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.lit(False)
    for word in words:
        out = out | c.contains(word)
    return out


def sigmoid(z: Column) -> Column:
    """Logistic function, stable for large ``|z|``."""
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))
