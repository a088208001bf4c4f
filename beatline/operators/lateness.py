"""Messages that came too late, judged by the clock of the topic itself.

A message's clock is the largest timestamp among all messages received strictly before it.
It is a running maximum over the whole topic, yet no task sees all of it: messages shrink to
one row for each time of arrival, these rows are summed up within minutes, and only one row
a minute is chained.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.operators.windows import micros

# How far behind the clock a message may lie before the alert stream calls it late.
ALLOWED_LATENESS = timedelta(minutes=10)


def clock_by_arrival(messages: DataFrame) -> DataFrame:
    """``received_at`` and ``newest``, the largest timestamp received strictly before (null: none)."""
    arrivals = messages.groupBy("received_at").agg(F.max("timestamp").alias("_largest")) \
        .withColumn("_minute", F.date_trunc("minute", "received_at"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    minutes = arrivals.groupBy("_minute").agg(F.max("_largest").alias("_largest")).select(
        "_minute", F.max("_largest").over(before(Window.orderBy("_minute"))).alias("_earlier"))
    within = F.max("_largest").over(before(Window.partitionBy("_minute").orderBy("received_at")))
    return arrivals.withColumn("_within", within).join(minutes, "_minute").select(
        "received_at", F.greatest("_earlier", "_within").alias("newest"))


def late_messages(messages: DataFrame, allowed=ALLOWED_LATENESS) -> DataFrame:
    """The messages whose timestamp lies more than ``allowed`` before the clock, with ``seconds_late``.

    Valid or not, redelivered copies too.  An allowed lateness of ``seconds_late`` would have
    kept the message.
    """
    behind = F.unix_micros("newest") - F.unix_micros("timestamp")
    return messages.join(clock_by_arrival(messages), "received_at").where(behind > micros(allowed)) \
        .select("partition", "offset", "timestamp", "received_at", "value", (behind / 1_000_000).alias("seconds_late"))


LATE_FEED_MESSAGES_SQL = """
WITH clocked AS (
    SELECT *, max("timestamp") OVER (ORDER BY received_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest
    FROM delayed_feed)
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', received_at) AS received_at, value,
       (epoch_us(newest) - epoch_us("timestamp")) / 1e6 AS seconds_late
FROM clocked WHERE epoch_us(newest) - epoch_us("timestamp") > 600000000
"""
