from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from equiscreen.operators.rolling import with_means, with_rolling


@pytest.fixture(scope="module")
def values():
    """Made-up series: plain, with gaps, constant, tiny moves on a high level, a jump from huge to small, short."""
    rng = random.Random(6)
    return {
        "plain": [rng.gauss(50, 20) for _ in range(400)],
        "gaps": [None if rng.random() < 0.05 or 100 < i < 180 else rng.random() for i in range(400)],
        "constant": [0.1] * 300,
        "high": [1e9 + rng.random() * 1e-3 for _ in range(300)],
        "jump": [1e12] * 150 + [rng.random() * 1e-3 for _ in range(250)],
        "short": [1.0, 2.0, None],
        "empty": [None] * 100,
    }


@pytest.mark.parametrize("partial", [False, True])
@pytest.mark.parametrize("length", [2, 7, 64, 100])
def test_equals_every_window(spark, values, length, partial):
    rows = [(k, i, v) for k, series in values.items() for i, v in enumerate(series)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "series string, day int, v double")
    found = with_rolling(df, "v", length, "w", "series", "day", partial).toPandas().sort_values(["series", "day"])
    for series, got in found.groupby("series"):
        for i, (mean, std) in enumerate(zip(got["w_mean"], got["w_std"])):
            window = [v for v in values[series][max(0, i - length + 1):i + 1] if v is not None]
            known = len(window) >= (1 if partial else length)
            assert (mean == pytest.approx(float(np.mean(window, dtype=np.longdouble)), rel=1e-12)) if known else pd.isna(mean)
            if known and len(window) > 1:
                exact = float(np.std(np.array(window, np.longdouble), ddof=1))
                # No mean is known better than its last digit.
                assert std == (0 if min(window) == max(window) else pytest.approx(exact, rel=1e-9, abs=np.spacing(max(window))))
            else:
                assert pd.isna(std)


def test_short_and_long_means_agree_in_form(spark, values):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(values["plain"])], "ticker string, date int, close double")
    got = with_means(df, "close", (5, 90)).toPandas().sort_values("date")
    assert list(got.columns) == ["ticker", "date", "close", "mean_5", "mean_90"]
    for n in (5, 90):
        assert np.allclose(got[f"mean_{n}"], pd.Series(values["plain"]).rolling(n).mean(), equal_nan=True, rtol=1e-12)
