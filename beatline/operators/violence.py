"""Violence and gunshot statistics.

Flags compare as exact text: only ``Y`` and ``N`` count as homicide / non-fatal
shooting, only ``Y`` as a gunshot injury.  ``YES``, ``y``, ``UNKNOWN`` and null
count towards the row total alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.expressions import count_where, rate
from beatline.operators.arrests import ranked_top


def violence_summary(violence: DataFrame) -> DataFrame:
    """Per (month column, district), years pooled: homicides, non-fatal shootings,
    gunshot injuries, total rows and the 4-decimal gunshot share."""
    return violence.groupBy("month", "district").agg(
        count_where(F.col("homicide_victim") == "Y").alias("homicides"),
        count_where(F.col("homicide_victim") == "N").alias("non_fatal_shootings"),
        count_where(F.col("gunshot_injury_i") == "Y").alias("gunshot_injuries"),
        F.count(F.lit(1)).alias("total_incidents"),
    ).withColumn("gunshot_proportion", rate(F.col("gunshot_injuries"), F.col("total_incidents")))


def violence_by_community(violence: DataFrame) -> DataFrame:
    """Rows per community area (null is a group)."""
    return violence.groupBy("community_area").agg(F.count(F.lit(1)).alias("violence_count"))


def violence_by_district(violence: DataFrame) -> DataFrame:
    """Rows per district text (null is a group)."""
    return violence.groupBy("district").agg(F.count(F.lit(1)).alias("violence_count"))


def top_violent_communities(by_community: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` community areas with most records; ties by area text, null last."""
    order = [F.col("violence_count").desc(), F.col("community_area").asc_nulls_last()]
    return ranked_top(by_community, k, order).select("rank", "community_area", "violence_count")


VIOLENCE_ANALYSIS_SQL = """
SELECT month, district,
       count(*) FILTER (WHERE homicide_victim = 'Y') AS homicides,
       count(*) FILTER (WHERE homicide_victim = 'N') AS non_fatal_shootings,
       count(*) FILTER (WHERE gunshot_injury_i = 'Y') AS gunshot_injuries,
       count(*) AS total_incidents,
       CAST((count(*) FILTER (WHERE gunshot_injury_i = 'Y') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE)
         / 10000 AS gunshot_proportion
FROM violence_victims GROUP BY month, district
"""

VIOLENCE_BY_COMMUNITY_SQL = """
SELECT community_area, count(*) AS violence_count FROM violence_victims GROUP BY community_area
"""

VIOLENCE_BY_DISTRICT_SQL = """
SELECT district, count(*) AS violence_count FROM violence_victims GROUP BY district
"""

TOP_VIOLENT_COMMUNITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY violence_count DESC, community_area ASC NULLS LAST) AS INTEGER) AS rank,
       community_area, violence_count
FROM ({VIOLENCE_BY_COMMUNITY_SQL}) ORDER BY rank LIMIT 10
"""
