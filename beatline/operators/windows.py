"""Per-key event counts over time: trailing windows and hopping windows.

Trailing count: for every event, the number of its key's events at or before
it (in time, then tie-break order) whose time lies in ``[t - window, t]``, both
ends closed.  Events with equal times count 1, 2, 3 in tie-break order, which a
plain range frame (3, 3, 3) does not give.  Every event before it in that order
is either inside the window or older than ``t - window``, so the count is the
event's row number minus the number of events older than the window: one row
frame and one range frame over the same sort.

Parallelism must not be capped by the number of keys (a busy district can
carry a third of all events), so the frames are evaluated per (key, time
slot).  A slot is as long as the window; each event also goes, as a context
row, to the next slot, so every frame lies inside its own slot.  No task holds
more than two windows of one key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def micros(span: timedelta | int | float) -> int:
    """A duration as whole microseconds (numbers are seconds)."""
    if isinstance(span, timedelta):
        return span // timedelta(microseconds=1)
    return int(round(float(span) * 1_000_000))


def time_slot(t_micros: Column, slot_micros: int) -> Column:
    """Index of the slot holding ``t_micros`` (floor division, exact in integers)."""
    return ((t_micros - F.pmod(t_micros, F.lit(slot_micros))) / F.lit(slot_micros)).cast("long")


def slotted_with_context(events: DataFrame, time: str, reach: int, slot: int) -> DataFrame:
    """Events with ``_t`` (micros), ``_slot`` and ``_own``; an event within ``reach``
    of the next slot's start is repeated there with ``_own`` false."""
    t = F.unix_micros(F.col(time))
    base = events.withColumn("_t", t).withColumn("_slot", time_slot(F.col("_t"), slot))
    near_next = F.col("_t") >= (F.col("_slot") + 1) * F.lit(slot) - F.lit(reach)
    shift = F.explode(F.when(near_next, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    return base.select("*", shift.alias("_shift")) \
        .withColumn("_slot", F.col("_slot") + F.col("_shift")) \
        .withColumn("_own", F.col("_shift") == 0).drop("_shift")


def trailing_counts(events: DataFrame, key: str = "district", time: str = "timestamp",
                    order: tuple[str, ...] = ("partition", "offset"),
                    window: timedelta | int = timedelta(minutes=5),
                    out: str = "window_count") -> DataFrame:
    """Every event with its trailing count ``out`` (see the module text)."""
    w = micros(window)
    rows = slotted_with_context(events, time, w, max(w, 1))
    in_order = Window.partitionBy(key, "_slot").orderBy("_t", *order)
    too_old = Window.partitionBy(key, "_slot").orderBy("_t").rangeBetween(Window.unboundedPreceding, -w - 1)
    counted = rows.withColumn("_rn", F.row_number().over(in_order)) \
        .withColumn(out, (F.col("_rn") - F.count(F.lit(1)).over(too_old)).cast("bigint"))
    return counted.where(F.col("_own")).drop("_t", "_slot", "_own", "_rn")


def hopping_counts(events: DataFrame, key: str = "district", time: str = "timestamp",
                   size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Events per (key, window) for windows ``[s, s + size)`` starting on every
    ``slide`` boundary; only windows holding an event appear.  Aggregated with
    map-side partial counts, so a busy key costs no more than a quiet one."""
    win = F.window(F.col(time), size, slide)
    return events.groupBy(F.col(key), win.alias("_w")).agg(F.count(F.lit(1)).alias("event_count")) \
        .select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                "event_count")
