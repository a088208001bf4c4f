"""Alerts that late messages have been counted into.

The alert stream raises an alert as soon as the watermark allows, and Spark drops what comes
later than that.  A second query logs every valid event, late or not.  Settling finds the
districts that a late event belongs to and computes their alerts anew over the log; all
others keep the alerts that the stream raised.  The settled table therefore equals the batch
result in any split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.operators import alerts as alert_ops
from beatline.operators.windows import micros
from beatline.sources import stores
from beatline.streaming.alert_stream import validated_events, without_end
from beatline.streaming.batch_log import start_batch_log

EVENT_LOG_SCHEMA = "partition long, offset long, timestamp timestamp, district string, batch_id string"


def start_event_log(messages: DataFrame, folder: str, checkpoint: str, validation: str = "strict", trigger: dict | None = None,
                    end_topic: str | None = None):
    """Log partition, offset, timestamp and district of every valid message; returns the StreamingQuery."""
    return start_batch_log(without_end(messages, end_topic), lambda batch: validated_events(batch, validation).select(
        F.col("partition").cast("long").alias("partition"), "offset", "timestamp", "district"), folder, checkpoint, trigger)


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(EVENT_LOG_SCHEMA).parquet(folder)


def districts_with_late_events(log: DataFrame, lateness) -> DataFrame:
    """Districts with an event that the alert stream may have dropped.

    Those are events more than ``lateness`` behind the newest one of their own or an earlier
    batch, so the alert stream may cut its batches elsewhere than the log.
    """
    batches = log.groupBy(F.col("batch_id").alias("_batch")).agg(F.max("timestamp").alias("_newest")) \
        .withColumn("_number", F.regexp_extract("_batch", r"(\d+)$", 1).cast("long")) \
        .withColumn("_clock", F.max("_newest").over(Window.orderBy("_number").rangeBetween(Window.unboundedPreceding, 0)))
    oldest = log.groupBy("district", "batch_id").agg(F.min("timestamp").alias("_oldest"))
    behind = F.unix_micros("_clock") - F.unix_micros("_oldest")
    return oldest.join(batches, F.col("batch_id") == F.col("_batch")).where(behind > micros(lateness)).select("district").distinct()


def settle_alerts(log: DataFrame, store: stores.Store, lateness, table: str = "alerts", settled: str = "settled_alerts",
                  window=alert_ops.WINDOW, threshold: int = alert_ops.THRESHOLD, cooldown=alert_ops.COOLDOWN) -> DataFrame:
    """Replace the table ``settled`` by all alerts, late events included, and return it.

    ``lateness`` is that of the alert stream, whose alerts are in ``table``.
    """
    spark = log.sparkSession
    late = districts_with_late_events(log, lateness)
    anew = alert_ops.district_alerts(log.join(late, "district", "left_semi"), window, threshold, cooldown)
    kept = stores.read_alert_rows(spark, store, table).join(late, "district", "left_anti")
    stores.write_result(kept.unionByName(alert_ops.alert_table_rows(anew)), settled, store)
    return stores.read_result(spark, settled, store)
