"""District alerts: trailing count -> threshold -> cooldown -> alert records.

The batch form here is the exact statement of what the streaming job raises:
events are ordered per district by (timestamp, partition, offset); an event's
count covers its district's events in ``[t - window, t]``; a breach is a count
strictly above the threshold; a breach alerts when the district has no earlier
alert or the last emitted alert is at least ``cooldown`` old.  It serves
backfills and checks of the stream.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.expressions import iso_timestamp
from beatline.operators.events import decoded, lenient_event_districts, strict_valid_events
from beatline.operators.joins import unbounded
from beatline.operators.throttle import throttle
from beatline.operators.windows import micros, time_slot, trailing_counts
from beatline.session import shared_root

# Defaults of the alert rule.
WINDOW = timedelta(minutes=5)
THRESHOLD = 5
COOLDOWN = timedelta(seconds=60)
SEVERITY = "HIGH"


def district_trailing_counts(events: DataFrame, window=WINDOW) -> DataFrame:
    """partition, offset, district, event_time, window_count for every event."""
    narrow = events.select("partition", "offset", "district", "timestamp")
    return trailing_counts(narrow, key="district", time="timestamp", window=window).select(
        "partition", "offset", "district", F.col("timestamp").alias("event_time"), "window_count")


def threshold_breaches(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Counts strictly above ``threshold``, with the threshold attached."""
    return counts.where(F.col("window_count") > F.lit(threshold)) \
        .withColumn("threshold", F.lit(threshold).cast("int"))


def alert_records(alerts: DataFrame, severity: str = SEVERITY) -> DataFrame:
    """district, alert_time, event_count, threshold, severity."""
    return alerts.select("district", F.col("event_time").alias("alert_time"),
                         F.col("window_count").cast("bigint").alias("event_count"),
                         F.col("threshold").cast("int").alias("threshold"),
                         F.lit(severity).alias("severity"))


def district_alerts(events: DataFrame, window=WINDOW, threshold: int = THRESHOLD,
                    cooldown=COOLDOWN) -> DataFrame:
    """Alerts over events that carry partition, offset, timestamp and district."""
    breaches = threshold_breaches(district_trailing_counts(events, window), threshold)
    return alert_records(throttle(breaches, key="district", time="event_time", cooldown=cooldown))


def strict_alerts(feed: DataFrame, window=WINDOW, threshold: int = THRESHOLD,
                  cooldown=COOLDOWN) -> DataFrame:
    """Alerts over strictly valid feed messages."""
    return district_alerts(strict_valid_events(feed), window, threshold, cooldown)


def lenient_alerts(feed: DataFrame, window=WINDOW, threshold: int = THRESHOLD,
                   cooldown=COOLDOWN) -> DataFrame:
    """Alerts over every JSON-object message; a missing district is ``UNKNOWN``."""
    return district_alerts(lenient_event_districts(feed), window, threshold, cooldown)


def alert_documents(alerts: DataFrame) -> DataFrame:
    """Alerts as stored in the document log, with the time as ISO text."""
    return alerts.select("district", "event_count", "threshold",
                         iso_timestamp(F.col("alert_time")).alias("timestamp"),
                         F.col("severity"))


def alert_table_rows(alerts: DataFrame) -> DataFrame:
    """Alerts as stored in the relational table."""
    return alerts.select("district", "alert_time", "event_count", "threshold",
                         F.col("severity").alias("alert_severity_level"))


def district_alert_summary(alerts: DataFrame) -> DataFrame:
    """Alerts per district and UTC day, with the largest trailing count among them."""
    return alerts.groupBy("district", F.to_date("alert_time").alias("day")).agg(
        F.count(F.lit(1)).alias("alert_count"), F.max("event_count").alias("peak_count"))


def district_daily_trailing_peak(counts: DataFrame) -> DataFrame:
    """Each district's highest trailing count per UTC day, alert or not."""
    return counts.groupBy("district", F.to_date("event_time").alias("day")).agg(F.max("window_count").alias("peak_count"))


def counted_messages(valid: DataFrame, window=WINDOW, threshold: int = THRESHOLD, cooldown=COOLDOWN,
                     carried: tuple[str, ...] = ()) -> DataFrame:
    """Every alert over ``valid`` events with the messages that its count holds, one row for each.

    Alerts and messages are joined by district and window-long slots of time; a message can
    belong to alerts of its own slot and of the next.  The messages are validated once.
    """
    shared_root(valid.sparkSession)
    events = valid.select("partition", "offset", "timestamp", "district", *carried).checkpoint()
    breaches = threshold_breaches(district_trailing_counts(events, window), threshold)
    w = max(micros(window), 1)
    raised = throttle(breaches, key="district", time="event_time", cooldown=cooldown).select(
        F.col("district").alias("_district"), F.col("event_time").alias("alert_time"), F.unix_micros("event_time").alias("_at"),
        F.col("partition").alias("_partition"), F.col("offset").alias("_offset"),
        time_slot(F.unix_micros("event_time"), w).alias("_slot"))
    t = F.unix_micros("timestamp")
    placed = events.select("*", t.alias("_t"), F.explode(F.array(time_slot(t, w), time_slot(t, w) + 1)).alias("_in"))
    counted = placed.join(unbounded(raised), (F.col("district") == F.col("_district")) & (F.col("_in") == F.col("_slot"))
                          & (F.col("_t") >= F.col("_at") - micros(window))
                          & (F.struct("_t", "partition", "offset") <= F.struct("_at", "_partition", "_offset")))
    return counted.select("district", "alert_time", "partition", "offset", *carried)


def alert_payloads(feed: DataFrame, window=WINDOW, threshold: int = THRESHOLD, cooldown=COOLDOWN) -> DataFrame:
    """Every strict alert with the full messages behind it.  The texts are joined last, by message."""
    return counted_messages(strict_valid_events(feed), window, threshold, cooldown) \
        .join(unbounded(feed.select("partition", "offset", "value")), ["partition", "offset"]) \
        .select("district", "alert_time", "partition", "offset", "value")


def message_counts(feed: DataFrame, window=WINDOW, threshold: int = THRESHOLD,
                   cooldown=COOLDOWN) -> DataFrame:
    """Batch form of the lenient stream's counters: one row with messages
    received, messages that are JSON objects, and lenient alerts raised."""
    messages = decoded(feed).select(F.lit(1).alias("_r"), F.col("_is_object").cast("int").alias("_p"),
                                    F.lit(0).alias("_a"))
    raised = district_alerts(lenient_event_districts(feed), window, threshold, cooldown) \
        .select(F.lit(0).alias("_r"), F.lit(0).alias("_p"), F.lit(1).alias("_a"))
    return messages.unionByName(raised).agg(F.sum("_r").cast("bigint").alias("received"),
                                            F.sum("_p").cast("bigint").alias("parsed"),
                                            F.sum("_a").cast("bigint").alias("alerted"))
