"""Batch jobs over the incident feed table.

These compute, over the whole recorded feed, exactly what the streaming jobs
raise message by message; they serve backfills, the dashboard's alert panel and
checks of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.operators import alerts as alert_ops
from beatline.operators import events as event_ops
from beatline.operators import asof
from beatline.operators import rollups
from beatline.operators import serving
from beatline.operators import windows
from beatline.operators.cases import combined_district_counts
from beatline.session import configure_session, new_run_dir
from beatline.sources import csv_exports, tables


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return tables.read_feed(spark, data_dir)


def strict_valid_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose eight required fields are all present and truthy."""
    return event_ops.strict_valid_events(_feed(spark, data_dir))


def rejected_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages strict validation rejects, with the reason."""
    return event_ops.rejected_events(_feed(spark, data_dir))


def lenient_event_districts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON-object message with its resolved district."""
    return event_ops.lenient_event_districts(_feed(spark, data_dir))


def keyed_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly valid events keyed by district with the alert-path fields."""
    return event_ops.keyed_events(strict_valid_events_job(spark, data_dir))


def district_trailing_counts_job(spark: SparkSession, data_dir: str, window=alert_ops.WINDOW) -> DataFrame:
    """Each valid event's count of its district's events in the trailing window (five minutes)."""
    return alert_ops.district_trailing_counts(strict_valid_events_job(spark, data_dir), window)


def threshold_breaches_job(spark: SparkSession, data_dir: str, window=alert_ops.WINDOW,
                           threshold: int = alert_ops.THRESHOLD) -> DataFrame:
    """Trailing counts strictly above the threshold (five by default)."""
    return alert_ops.threshold_breaches(district_trailing_counts_job(spark, data_dir, window), threshold)


def alerts_batch_replay_job(spark: SparkSession, data_dir: str, window=alert_ops.WINDOW,
                            threshold: int = alert_ops.THRESHOLD, cooldown=alert_ops.COOLDOWN) -> DataFrame:
    """The strict alerts over the whole feed, computed as one batch (defaults: five
    minutes, more than five events, sixty seconds between a district's alerts)."""
    return alert_ops.strict_alerts(_feed(spark, data_dir), window, threshold, cooldown)


def lenient_alerts_batch_job(spark: SparkSession, data_dir: str, window=alert_ops.WINDOW,
                             threshold: int = alert_ops.THRESHOLD, cooldown=alert_ops.COOLDOWN) -> DataFrame:
    """The lenient alerts over the whole feed, computed as one batch."""
    return alert_ops.lenient_alerts(_feed(spark, data_dir), window, threshold, cooldown)


def alert_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each strict alert shaped as its alert-log document."""
    return alert_ops.alert_documents(alerts_batch_replay_job(spark, data_dir))


def latest_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest strict alerts."""
    return serving.latest_alerts(alerts_batch_replay_job(spark, data_dir))


def dashboard_live_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard alert panel over the strict alert documents."""
    return serving.dashboard_live_alerts(alert_documents_job(spark, data_dir))


def incident_messages(spark: SparkSession, export_path: str) -> DataFrame:
    """Feed messages built from an incident CSV export read by header name:
    ``line`` (1-based, in file order) and ``value`` (the JSON message, one per
    data line, repeated lines included)."""
    configure_session(spark)
    export = csv_exports.with_line_numbers(csv_exports.read_export_by_header(spark, export_path))
    payload = event_ops.event_payload(export, keep=["line"])
    return payload.select("line", event_ops.encode_event(payload).alias("value"))


def hopping_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per district in five-minute windows advancing every minute."""
    return windows.hopping_counts(strict_valid_events_job(spark, data_dir))


def rejected_event_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per hour and reason, to watch the health of the topic."""
    return event_ops.rejected_event_reasons(rejected_events_job(spark, data_dir))


def district_alert_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's alert history per district and day."""
    return alert_ops.district_alert_summary(alerts_batch_replay_job(spark, data_dir))


def district_daily_trailing_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's highest five-minute count per day, to tune the alert threshold."""
    return alert_ops.district_daily_trailing_peak(district_trailing_counts_job(spark, data_dir))


def alert_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every strict alert with the full messages behind it."""
    return alert_ops.alert_payloads(_feed(spark, data_dir))


def alert_case_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every strict alert's cases as the stored incidents described them at that moment."""
    messages = alert_ops.counted_messages(strict_valid_events_job(spark, data_dir), carried=("case_number",))
    return asof.alert_case_records(messages, tables.read_incidents(spark, data_dir))


def weekly_feed_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cases and delays per district and week, from stored daily summaries alone."""
    path = new_run_dir(spark, "daily_summaries")
    rollups.daily_summaries(strict_valid_events_job(spark, data_dir)).write.parquet(path)
    return rollups.weekly_rollup(spark.read.parquet(path))


def combined_district_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per district from the stored incidents, plus live ones that they don't hold yet."""
    return combined_district_counts(tables.read_incidents(spark, data_dir), strict_valid_events_job(spark, data_dir))
