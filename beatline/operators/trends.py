"""Time trends of incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.expressions import calendar_parts, parse_incident_time


def incident_calendar(incidents: DataFrame) -> DataFrame:
    """Every incident row with its parsed occurrence time and calendar parts.

    Columns: id, date, occurred_at, year, month, day_of_week, hour_of_day.
    A date not in the export layout gives null time and parts.
    """
    parsed = incidents.select("id", "date", parse_incident_time(F.col("date")).alias("occurred_at"))
    return parsed.select("id", "date", "occurred_at", *calendar_parts(F.col("occurred_at")))


def dated_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents whose date parses, with ``occurred_at``."""
    return incidents.withColumn("occurred_at", parse_incident_time(F.col("date"))).where(
        F.col("occurred_at").isNotNull())


def crime_trends(incidents: DataFrame) -> DataFrame:
    """Incident rows per (year, month, weekday, hour) of the parsed date.

    Rows with an unparseable date are left out; repeated and revised rows
    count each time.  The year comes from the parsed date, not the year column.
    """
    occurred = parse_incident_time(F.col("date"))
    dated = incidents.select(occurred.alias("occurred_at")).where(F.col("occurred_at").isNotNull())
    return dated.groupBy(*calendar_parts(F.col("occurred_at"))).agg(
        F.count(F.lit(1)).alias("crime_count"))


def monthly_totals(trends: DataFrame) -> DataFrame:
    """Total crimes per calendar month over all years, from the crime trends table."""
    return trends.groupBy("month").agg(F.sum("crime_count").cast("bigint").alias("total_crimes")) \
        .orderBy("month")


def incidents_by_district(incidents: DataFrame) -> DataFrame:
    """Incident rows per district text (null is a group); no arrest fan-out."""
    return incidents.groupBy("district").agg(F.count(F.lit(1)).alias("crime_count"))


# DuckDB statements that state the same results over the raw tables.
PARSED_TIME_SQL = ("CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} "
                   "[0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') "
                   "THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END")

CRIME_TRENDS_SQL = f"""
WITH parsed AS (SELECT {PARSED_TIME_SQL} AS t FROM incidents)
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week, CAST(hour(t) AS INTEGER) AS hour_of_day,
       count(*) AS crime_count
FROM parsed WHERE t IS NOT NULL
GROUP BY ALL
"""

INCIDENT_CALENDAR_SQL = f"""
WITH parsed AS (SELECT id, date, {PARSED_TIME_SQL} AS t FROM incidents)
SELECT id, date, t AS occurred_at, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week, CAST(hour(t) AS INTEGER) AS hour_of_day
FROM parsed
"""

MONTHLY_TOTALS_SQL = f"""
WITH parsed AS (SELECT {PARSED_TIME_SQL} AS t FROM incidents)
SELECT CAST(month(t) AS INTEGER) AS month, count(*) AS total_crimes
FROM parsed WHERE t IS NOT NULL GROUP BY ALL ORDER BY month
"""

INCIDENTS_BY_DISTRICT_SQL = """
SELECT district, count(*) AS crime_count FROM incidents GROUP BY district
"""
