"""As-of join: each row with the last record of its key up to its time.

Rows and records of a key are laid along one time axis, so the join costs one sort and no
row meets more than one record.  The axis is cut into spans of time, so a key with much
history is spread over many tasks; the last record of each span is carried to later ones.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.expressions import parse_incident_time
from beatline.operators.feed_sql import STRICT_ALERTS_SQL, STRICT_VALID_EVENTS_SQL
from beatline.operators.joins import unbounded
from beatline.operators.trends import PARSED_TIME_SQL
from beatline.operators.windows import micros, time_slot

SPAN = timedelta(days=30)


def last_record(rows: DataFrame, records: DataFrame, key: str, time: str, record_time: str, span=SPAN) -> DataFrame:
    """``rows`` with ``record``: a struct of the latest of ``records`` with the same ``key`` and
    ``record_time`` not after ``time``; null if there is none.

    Of records that tie for latest one is taken, whole.  Null keys and times match nothing.
    """
    slot = lambda name: time_slot(F.unix_micros(name), micros(span)).alias("_slot")
    record = F.struct(*records.columns)
    usable = records.where(F.col(key).isNotNull() & F.col(record_time).isNotNull())
    latest = usable.groupBy(F.col(key).alias("_key"), F.unix_micros(record_time).alias("_t"), slot(record_time)) \
        .agg(F.max(record).alias("_record"))
    asked = rows.select(F.col(key).alias("_key"), F.unix_micros(time).alias("_t"), slot(time), F.struct(*rows.columns).alias("_row"))
    axis = latest.withColumn("_row", F.lit(None).cast(asked.schema["_row"].dataType)) \
        .unionByName(asked.withColumn("_record", F.lit(None).cast(latest.schema["_record"].dataType)))
    # A record at a row's own time counts, so records come first.
    within = Window.partitionBy("_key", "_slot").orderBy("_t", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    answered = axis.withColumn("_within", F.last("_record", ignorenulls=True).over(within)).where("_row IS NOT NULL")
    # One row for each span of a key that has records, and one for each that has rows.
    carried = axis.groupBy("_key", "_slot").agg(F.max_by("_record", F.when(F.col("_record").isNotNull(), F.col("_t"))).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select(F.col("_key").alias("_k"), F.col("_slot").alias("_s"), F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    return answered.join(unbounded(carried), (F.col("_key") == F.col("_k")) & (F.col("_slot") == F.col("_s")), "left") \
        .select("_row.*", F.coalesce("_within", "_before").alias("record"))


def alert_case_records(messages: DataFrame, incidents: DataFrame) -> DataFrame:
    """What the stored records said about each alert's cases at the time of the alert.

    ``messages`` has ``district``, ``alert_time``, ``partition``, ``offset`` and ``case_number``.
    Only records of these cases take part, and only exports up to the alert.
    """
    records = incidents.select("case_number", parse_incident_time(F.col("updated_on")).alias("updated_at"),
                               F.col("id").alias("incident_id"), "primary_type", "arrest")
    wanted = records.join(unbounded(messages.select("case_number").distinct()), "case_number", "left_semi")
    return last_record(messages, wanted, "case_number", "alert_time", "updated_at").select(
        "district", "alert_time", "partition", "offset", "case_number",
        "record.updated_at", "record.incident_id", "record.primary_type", "record.arrest")


ALERT_CASE_RECORDS_SQL = f"""
WITH alerts AS ({STRICT_ALERTS_SQL}), valid AS ({STRICT_VALID_EVENTS_SQL}), counted AS (
    SELECT a.district, a.alert_time, v."partition", v."offset", v.case_number
    FROM alerts a JOIN valid v ON v.district = a.district AND v."timestamp" BETWEEN a.alert_time - INTERVAL 5 MINUTE AND a.alert_time
    QUALIFY row_number() OVER (PARTITION BY a.district, a.alert_time ORDER BY v."timestamp", v."partition", v."offset") <= a.event_count
), records AS (
    SELECT case_number, {PARSED_TIME_SQL.replace("(date", "(updated_on")} AS updated_at, id AS incident_id, primary_type, arrest FROM incidents
)
SELECT counted.*, updated_at, incident_id, primary_type, arrest
FROM counted ASOF LEFT JOIN records ON counted.case_number = records.case_number AND alert_time >= updated_at
"""
