"""Alert throttling: at most one alert per key per cooldown.

A breach raises an alert when its key has no earlier alert or when it comes at
least ``cooldown`` after the key's last *emitted* alert.  Suppressed breaches
do not extend the cooldown, so the rule is a fold over each key's breaches in
time order and cannot be written with ``lag`` alone.

The fold is cut into blocks of time.  What a block does depends only on the
last alert before it, and only through the block's first alert, so its effect
is a short table: for each possible first alert, the last alert it leads to.
These tables are made in parallel, chained per key (a few rows for each block,
however many breaches it holds), and then every block raises its alerts on its
own.  Of breaches at the same time only the first can raise an alert, so a
block never holds more rows than distinct times.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from beatline.operators.joins import unbounded
from beatline.operators.windows import micros, time_slot
from beatline.session import shared_root

_NEVER = -(1 << 62)


def block_exits(times: np.ndarray, start: int, cooldown: int) -> tuple[np.ndarray, np.ndarray]:
    """What a block of sorted distinct ``times`` from ``start`` on does to the last alert.

    Returns ``upto`` and ``last``, both ascending: when the cooldown of the alert before the
    block ends at or before ``upto[i]`` (and after ``upto[i - 1]``), the block's last alert
    is ``last[i]``.  When it ends after all of ``upto``, the block raises none.
    """
    following = np.searchsorted(times, times + cooldown)
    jump = np.where(following < len(times), following, np.arange(len(times)))
    while not np.array_equal(onward := jump[jump], jump):
        jump = onward
    reachable = int(np.searchsorted(times, start + cooldown)) + 1
    upto, last = times[:reachable], times[jump[:reachable]]
    keep = np.r_[last[1:] != last[:-1], True]
    return upto[keep], last[keep]


def raised_alerts(times: np.ndarray, before: int, cooldown: int) -> list[int]:
    """Places in sorted ``times`` that raise an alert when the last one came at ``before``."""
    places, at = [], int(np.searchsorted(times, before + cooldown))
    while at < len(times):
        places.append(at)
        at = int(np.searchsorted(times, times[at] + cooldown))
    return places


def throttle(breaches: DataFrame, key: str = "district", time: str = "event_time",
             order: tuple[str, ...] = ("partition", "offset"),
             cooldown: timedelta | int = timedelta(seconds=60),
             block: timedelta | int = timedelta(hours=1)) -> DataFrame:
    """The breaches that raise an alert, with the input's columns.

    Breaches at the same time rank by ``order``.  ``block`` is the span of time that one
    task folds; it changes the work's layout, never the result.
    """
    c = micros(cooldown)
    if c <= 0:
        return breaches
    shared_root(breaches.sparkSession)
    span, columns = max(micros(block), c), breaches.columns
    first = (
        breaches.groupBy(key, F.unix_micros(time).alias("_t"))
        .agg(F.min(F.struct(*order, F.struct(*columns).alias("_row"))).alias("_first"))
        .select(key, "_t", time_slot(F.col("_t"), span).alias("_block"), "_first._row").checkpoint()
    )
    key_field = breaches.schema[key]
    longs = lambda *names: StructType([key_field, *[StructField(n, LongType()) for n in names]])

    def exits(rows: pd.DataFrame) -> pd.DataFrame:
        number = rows["_block"].iloc[0]
        upto, last = block_exits(np.sort(rows["_t"].to_numpy()), int(number) * span, c)
        return pd.DataFrame({key: [rows[key].iloc[0]] * len(upto), "_block": number, "_upto": upto, "_last": last})

    def entries(rows: pd.DataFrame) -> pd.DataFrame:
        before, found = _NEVER, []
        for number, steps in rows.sort_values(["_block", "_upto"]).groupby("_block"):
            found.append((rows[key].iloc[0], number, before))
            step = int(np.searchsorted(steps["_upto"].to_numpy(), before + c))
            if step < len(steps):
                before = int(steps["_last"].iloc[step])
        return pd.DataFrame(found, columns=[key, "_block", "_before"])

    def alerts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_t")
        return rows.iloc[raised_alerts(rows["_t"].to_numpy(), int(rows["_before"].iloc[0]), c)][[key, "_t"]]

    effects = first.select(key, "_t", "_block").groupBy(key, "_block").applyInPandas(exits, longs("_block", "_upto", "_last"))
    before = effects.groupBy(key).applyInPandas(entries, longs("_block", "_before")).withColumnRenamed(key, "_key") \
        .withColumnRenamed("_block", "_number")
    fired = first.select(key, "_t", "_block").join(
        unbounded(before), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_number"))) \
        .select(key, "_t", "_block", "_before").groupBy(key, "_block").applyInPandas(alerts, longs("_t")) \
        .select(F.col(key).alias("_key"), F.col("_t").alias("_at"))
    return first.join(unbounded(fired), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_t") == F.col("_at")), "left_semi").select("_row.*")
