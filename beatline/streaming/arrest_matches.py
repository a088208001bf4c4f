"""Arrests matched to incidents while both stream in.

A stream-stream join keeps both sides in state, so a match is found whichever side comes
first and however late the other is.  Old rows are never given up: an export may deliver an
arrest or a revised incident at any time.  The state lives in RocksDB, on the executors'
disks, as it grows with the tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.expressions import parse_incident_time
from beatline.operators.trends import PARSED_TIME_SQL
from beatline.operators.windows import micros

# How long after an incident an arrest still counts as its result.
REACH = timedelta(days=30)

MATCH_SCHEMA = "id long, case_number string, occurred_at timestamp, cb_no string, arrested_at timestamp"

STATE_CONF = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def arrest_matches(incidents: DataFrame, arrests: DataFrame, reach=REACH) -> DataFrame:
    """Incidents and arrests of one case, the arrest up to ``reach`` after the incident.

    Works on tables and on streams.  Repeated and revised rows give repeated matches.
    """
    crimes = incidents.select("id", "case_number", parse_incident_time(F.col("date")).alias("occurred_at")) \
        .where("case_number IS NOT NULL AND occurred_at IS NOT NULL")
    made = arrests.select("cb_no", F.col("case_number").alias("_case"), parse_incident_time(F.col("arrest_date")).alias("arrested_at")) \
        .where("_case IS NOT NULL AND arrested_at IS NOT NULL")
    passed = F.unix_micros("arrested_at") - F.unix_micros("occurred_at")
    return crimes.join(made, (F.col("case_number") == F.col("_case")) & passed.between(0, micros(reach))) \
        .select("id", "case_number", "occurred_at", "cb_no", "arrested_at")


def start_match_query(incidents: DataFrame, arrests: DataFrame, folder: str, checkpoint: str, reach=REACH,
                      trigger: dict | None = None):
    """Append matches to a Parquet folder as they are found; returns the StreamingQuery."""
    conf = incidents.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        conf.set(key, value)
    try:  # a query copies the session's settings when it starts
        return arrest_matches(incidents, arrests, reach).writeStream.format("parquet").option("path", folder) \
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(**(trigger or {"availableNow": True})).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The matches found so far, each combination of incident, time and arrest once."""
    return spark.read.schema(MATCH_SCHEMA).parquet(folder).dropDuplicates(["id", "occurred_at", "cb_no"])


ARREST_MATCHES_SQL = f"""
WITH crimes AS (SELECT id, case_number, {PARSED_TIME_SQL} AS occurred_at FROM incidents),
made AS (SELECT cb_no, case_number, {PARSED_TIME_SQL.replace("(date", "(arrest_date")} AS arrested_at FROM arrest_records)
SELECT DISTINCT id, crimes.case_number, occurred_at, cb_no, arrested_at
FROM crimes JOIN made ON crimes.case_number = made.case_number AND arrested_at BETWEEN occurred_at AND occurred_at + INTERVAL 30 DAY
"""
