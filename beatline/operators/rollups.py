"""Daily summaries of the feed, and longer spans answered from them alone.

A summary holds a district's day in a few kilobytes: the number of messages, a sketch of its
distinct cases (HyperLogLog) and one of its delays (KLL).  Sketches merge without loss, so a
case seen on several days counts once, and any span of days has the same small error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.functions.expressions import parse_incident_time

CASE_BITS = 14     # about 1 % error
DELAY_DETAIL = 800  # about 0.3 % error in rank


def daily_summaries(valid: DataFrame) -> DataFrame:
    """One row per district and UTC day of valid events, to be stored.

    A delay is the time from the incident's date to the message, in seconds; dates that don't
    parse have none.
    """
    delay = (F.unix_micros("timestamp") - F.unix_micros(parse_incident_time(F.col("date")))) / 1_000_000
    return valid.groupBy("district", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("message_count"), F.hll_sketch_agg("case_number", CASE_BITS).alias("cases"),
        F.count(delay).alias("delay_count"), F.kll_sketch_agg_double(delay, DELAY_DETAIL).alias("delays"))


def merged_summaries(summaries: DataFrame, *span: Column) -> DataFrame:
    """Message count, distinct cases and delay quantiles per district and ``span`` of days."""
    quantile = lambda share: F.when(F.col("_delays") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(share)))
    return summaries.groupBy("district", *span).agg(
        F.sum("message_count").alias("message_count"), F.hll_sketch_estimate(F.hll_union_agg("cases")).alias("case_count"),
        F.sum("delay_count").alias("_delays"), F.kll_merge_agg_double("delays").alias("_sketch")) \
        .withColumn("median_delay", quantile(0.5)).withColumn("p95_delay", quantile(0.95)).drop("_delays", "_sketch")


def weekly_rollup(summaries: DataFrame) -> DataFrame:
    """The summaries by week; ``week`` is its Monday."""
    return merged_summaries(summaries, F.to_date(F.date_trunc("week", "day")).alias("week"))
