"""Expected incidents by hour of the week, and alert thresholds that follow from them.

A district's incidents are taken to come at a weekly level that now and then changes for
good, spread over the hours of the week by a fixed profile.  The weeks of the history are cut
where a change of level explains them much better, and the last part gives the present level.
Only counts by week and by hour of the week are looked at, so the work for a district is
bounded by the length of the history.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.expressions import parse_incident_time

TEST_DAYS = 28
HOURS = 168
# Incidents that an hour is taken to have had before any count, so that profiles of few
# incidents stay near that of all districts, and that one near an even spread.
PRIOR = 20
CHANCE = 0.01  # that a quiet hour exceeds its threshold


def last_change(counts: np.ndarray, days: np.ndarray, shortest: int = 4) -> int:
    """The first week of the present level: the best split into Poisson levels, each new one at a price."""
    total, length, n = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(days)], len(counts)
    price, best, opened = 4 * np.log(max(n, 2)), np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        starts = np.arange(0, max(end - shortest, 0) + 1)
        events, spent = total[end] - total[starts], length[end] - length[starts]
        fit = np.where(events > 0, -events * np.log(np.maximum(events, 1) / spent), 0.0)
        costs = np.where((starts == 0) | (starts >= shortest), best[starts] + fit + price * (starts > 0), np.inf)
        opened[end] = int(np.argmin(costs))
        best[end] = costs[opened[end]]
    return int(opened[n])


def poisson_thresholds(means: np.ndarray, chance: float = CHANCE) -> np.ndarray:
    """The smallest whole numbers that Poisson counts exceed with at most ``chance``."""
    limits, term = np.zeros(len(means), "i8"), np.exp(-means)
    reached = term.copy()
    while (open_ := 1 - reached > chance).any():
        limits[open_] += 1
        term = np.where(open_, term * means / np.maximum(limits, 1), term)
        reached = np.where(open_, reached + term, reached)
    return limits


def seasonal_thresholds(incidents: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """``expected_count``, ``alert_threshold`` and ``level_since`` per district and ``hour_of_week``.

    Learned from all days but the last ``test_days``.  Each combination of id, district and
    time counts once; null districts and times don't count.  Hour 0 is Monday, 00:00 UTC.
    """
    day = F.unix_date(F.to_date("occurred_at"))
    hour = (F.weekday("occurred_at") * 24 + F.hour("occurred_at")).alias("hour")
    crimes = incidents.select("id", "district", parse_incident_time(F.col("date")).alias("occurred_at")) \
        .where("id IS NOT NULL AND district IS NOT NULL AND occurred_at IS NOT NULL").distinct() \
        .groupBy("district", day.alias("day"), hour).agg(F.count(F.lit(1)).alias("n"))
    first, last = crimes.agg(F.min("day"), F.max("day")).first()
    first, days = first or 0, max((last or 0) - test_days + 1 - (first or 0), 0)  # of the history
    history = crimes.where(F.col("day") < first + days)
    week = F.floor((F.col("day") - first - days % 7) / 7) + (1 if days % 7 else 0)  # the last week is whole
    counted = history.groupBy("district", F.lit("week").alias("by"), week.cast("int").alias("at")).agg(F.sum("n").alias("n")) \
        .unionByName(history.groupBy("district", F.lit("hour").alias("by"), F.col("hour").cast("int").alias("at")).agg(F.sum("n").alias("n")))
    everywhere = np.full(HOURS, float(PRIOR))
    for at, n in history.groupBy("hour").agg(F.sum("n")).collect():  # one row for each hour of the week
        everywhere[at] += n
    everywhere /= everywhere.sum()
    lengths = np.array([days % 7] * (days % 7 > 0) + [7] * (days // 7))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        weeks, hours = np.zeros(len(lengths)), PRIOR * HOURS * everywhere
        for by, counts in (("week", weeks), ("hour", hours)):
            part = rows[rows["by"] == by]
            np.add.at(counts, part["at"].to_numpy(), part["n"].to_numpy())
        start = last_change(weeks, lengths)
        level = 7 * weeks[start:].sum() / lengths[start:].sum()
        expected = level * hours / hours.sum()
        since = pd.Timestamp(0) + timedelta(days=int(first + lengths[:start].sum()))
        return pd.DataFrame({"district": rows["district"].iloc[0], "hour_of_week": range(HOURS), "expected_count": expected,
                             "alert_threshold": poisson_thresholds(expected), "level_since": since.date()})

    return counted.groupBy("district").applyInPandas(
        learn, "district string, hour_of_week int, expected_count double, alert_threshold long, level_since date")
