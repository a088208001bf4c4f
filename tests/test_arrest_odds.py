"""Predicted arrests: learned from earlier crimes only, as good as the known shares by crime type."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from beatline.operators import arrest_odds


def ranked_right(outcome: pd.Series, score: pd.Series) -> float:
    """Share of pairs of an arrest and a non-arrest in the right order (area under the ROC curve)."""
    n = outcome.sum()
    return (score.rank()[outcome == 1].sum() - n * (n + 1) / 2) / (n * (len(outcome) - n))


def incidents(spark, rows):
    """Made-up crimes: id, days ago, type, arrest."""
    filled = [(i, None if ago is None else (datetime(2024, 6, 1, 13) - timedelta(days=ago)).strftime("%m/%d/%Y %I:%M:%S %p"), kind, arrest)
              for i, ago, kind, arrest in rows]
    out = spark.createDataFrame(filled, "id long, date string, primary_type string, arrest boolean")
    return out.select("*", *[F.lit(None).cast("string").alias(c) for c in ("description", "location_description", "district", "updated_on")],
                      F.lit(None).cast("boolean").alias("domestic"))


def test_recent_outcomes_teach_nothing(spark):
    history = [(i, 400 + i, "THEFT" if i % 2 else "FRAUD", i % 2 == 0) for i in range(100)]
    recent = [(1000, 0, "THEFT", None), (1001, 0, "THEFT", True), (1002, 364, "FRAUD", False), (1003, 5, None, True),
              (1004, 5, "UNSEEN", True), (1005, None, "THEFT", True), (1006, 365, "THEFT", False)]
    got = dict(map(tuple, arrest_odds.arrest_predictions(incidents(spark, history + recent)).collect()))
    assert set(got) == {1001, 1002, 1003, 1004}
    assert got[1001] < 0.1 and got[1002] > 0.9 and 0 < got[1003] < 1 and 0 < got[1004] < 1


def test_no_history(spark):
    assert arrest_odds.arrest_predictions(incidents(spark, [])).count() == 0
    assert [tuple(r) for r in arrest_odds.arrest_predictions(incidents(spark, [(1, 0, "THEFT", True)])).collect()] == [(1, 0.5)]
    same = [(i, 400, "THEFT", False) for i in range(5)] + [(9, 0, "THEFT", True)]
    assert [r["id"] for r in arrest_odds.arrest_predictions(incidents(spark, same)).collect()] == [9]
