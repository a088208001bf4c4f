"""Cases across the crime, arrest and violence records, linked by exact case number.

Every table is reduced to one row per case before any join, so several arrests, victims or
revisions of a case never multiply each other's counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.expressions import rate


def case_files(incidents: DataFrame, arrests: DataFrame, violence: DataFrame) -> DataFrame:
    """One file per non-null case number of any table: counts of incidents, arrests and victims,
    and the sorted crime types and charge statutes."""
    known = F.col("case_number").isNotNull()
    crimes = incidents.where(known).groupBy("case_number").agg(
        F.count_distinct("id").alias("incident_count"), F.collect_set("primary_type").alias("primary_types"))
    statutes = F.array_distinct(F.flatten(F.collect_set(F.array_compact(F.array(*[f"charge_{k}_statute" for k in range(1, 5)])))))
    charged = arrests.where(known).groupBy("case_number").agg(
        F.count_distinct("cb_no").alias("arrest_count"), statutes.alias("charge_statutes"))
    victims = violence.where(known).groupBy("case_number").agg(F.count(F.lit(1)).alias("victim_count"))
    joined = crimes.join(charged, "case_number", "full").join(victims, "case_number", "full")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    texts = lambda name: F.array_sort(F.coalesce(name, F.array().cast("array<string>"))).alias(name)
    return joined.select("case_number", count("incident_count"), texts("primary_types"), count("arrest_count"),
                         texts("charge_statutes"), count("victim_count"))


def violence_clearance(violence: DataFrame, arrests: DataFrame) -> DataFrame:
    """Per district: homicide and shooting cases, those with a dated arrest, and their share."""
    cases = violence.where(F.col("case_number").isNotNull()).select("district", "case_number").distinct()
    cleared = arrests.where(F.col("case_number").isNotNull() & F.col("arrest_date").isNotNull()) \
        .select("case_number").distinct().withColumn("cleared", F.lit(1))
    return cases.join(cleared, "case_number", "left").groupBy("district").agg(
        F.count(F.lit(1)).alias("case_count"), F.count("cleared").alias("cleared_count")) \
        .withColumn("clearance_rate", rate(F.col("cleared_count"), F.col("case_count"), 4))


def combined_district_counts(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Cases per district: those of the stored incidents, and live ones that no incident has yet."""
    stored = incidents.where(F.col("case_number").isNotNull()).select("district", "case_number").distinct()
    live = events.where(F.col("case_number").isNotNull()).select("district", "case_number").distinct() \
        .join(stored.select("case_number"), "case_number", "left_anti").select("district", "case_number")
    sides = stored.select("district", F.lit(1).alias("batch"), F.lit(0).alias("live")).unionByName(
        live.select("district", F.lit(0).alias("batch"), F.lit(1).alias("live")))
    return sides.groupBy("district").agg(F.sum("batch").alias("batch_cases"), F.sum("live").alias("live_cases"),
                                         F.count(F.lit(1)).alias("total_cases"))


CASE_FILES_SQL = """
WITH crimes AS (
    SELECT case_number, count(DISTINCT id) AS n, list_sort(list(DISTINCT primary_type) FILTER (primary_type IS NOT NULL)) AS texts
    FROM incidents WHERE case_number IS NOT NULL GROUP BY 1
), statutes AS (
    SELECT case_number, unnest([charge_1_statute, charge_2_statute, charge_3_statute, charge_4_statute]) AS statute
    FROM arrest_records WHERE case_number IS NOT NULL
), charges AS (
    SELECT case_number, list_sort(list(DISTINCT statute)) AS texts FROM statutes WHERE statute IS NOT NULL GROUP BY 1
), arrests AS (
    SELECT case_number, count(DISTINCT cb_no) AS n FROM arrest_records WHERE case_number IS NOT NULL GROUP BY 1
), victims AS (
    SELECT case_number, count(*) AS n FROM violence_victims WHERE case_number IS NOT NULL GROUP BY 1
), cases AS (
    SELECT case_number FROM crimes UNION SELECT case_number FROM arrests UNION SELECT case_number FROM victims
)
SELECT case_number, coalesce(crimes.n, 0) AS incident_count, coalesce(crimes.texts, []) AS primary_types,
       coalesce(arrests.n, 0) AS arrest_count, coalesce(charges.texts, []) AS charge_statutes, coalesce(victims.n, 0) AS victim_count
FROM cases LEFT JOIN crimes USING (case_number) LEFT JOIN arrests USING (case_number)
LEFT JOIN charges USING (case_number) LEFT JOIN victims USING (case_number)
"""

VIOLENCE_CLEARANCE_SQL = """
WITH cases AS (SELECT DISTINCT district, case_number FROM violence_victims WHERE case_number IS NOT NULL),
cleared AS (SELECT DISTINCT case_number AS c FROM arrest_records WHERE case_number IS NOT NULL AND arrest_date IS NOT NULL)
SELECT district, count(*) AS case_count, count(c) AS cleared_count, round(count(c) / count(*), 4) AS clearance_rate
FROM cases LEFT JOIN cleared ON case_number = c GROUP BY district
"""
