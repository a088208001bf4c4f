"""Seasonal thresholds: counts of the test weeks are predicted, and lasting changes are found."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import duckdb
import numpy as np
import pytest

from beatline.operators import seasonal


def test_thresholds_are_the_smallest_that_hold():
    means = np.array([0.0, 0.001, 0.01, 0.02, 0.5, 3.0, 40.0])
    above = lambda mean, k: 1 - sum(math.exp(-mean) * mean ** i / math.factorial(i) for i in range(k + 1))
    for mean, k in zip(means, seasonal.poisson_thresholds(means)):
        assert above(mean, int(k)) <= 0.01 and (k == 0 or above(mean, int(k) - 1) > 0.01)


def test_last_change_of_level():
    r = np.random.default_rng(2)
    days = np.full(150, 7)
    assert seasonal.last_change(r.poisson(10, 150), days) == 0
    for new in (20, 5):
        assert abs(seasonal.last_change(np.r_[r.poisson(10, 124), r.poisson(new, 26)], days) - 124) <= 4


def test_lasting_change_moves_the_level(spark):
    r, rows, start = np.random.default_rng(1), [], datetime(2022, 1, 3)
    for week in range(108):
        for district, before, after in (("up", 12, 24), ("down", 24, 12), ("same", 12, 12)):
            for _ in range(r.poisson(before if week < 78 else after)):
                rows.append((len(rows), district, (start + timedelta(weeks=week, hours=int(r.integers(0, 168)))).strftime("%m/%d/%Y %I:%M:%S %p")))
    rows += [rows[0], (None, "up", rows[0][2]), (-1, None, rows[0][2]), (-2, "up", "bad")]
    got = seasonal.seasonal_thresholds(spark.createDataFrame(rows, "id long, district string, date string")).toPandas()
    level = got.groupby("district")["expected_count"].sum()
    assert level["up"] == pytest.approx(24, rel=0.2) and level["down"] == pytest.approx(12, rel=0.2) and level["same"] == pytest.approx(12, rel=0.2)
    since = got.groupby("district")["level_since"].first()
    assert since["same"] == date(2022, 1, 3) and abs((since["up"] - date(2023, 7, 3)).days) <= 35
    assert seasonal.seasonal_thresholds(spark.createDataFrame([], "id long, district string, date string")).count() == 0
