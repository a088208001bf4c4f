"""Charges that the arrests for each type of crime lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def charges_by_crime_type(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """``arrest_count`` and ``felony_count`` per ``primary_type`` and charged ``statute``.

    An arrest (``cb_no``) counts once for each type among the incidents of its case, and once
    for a statute however often it is charged.  Both sides are reduced to distinct rows before
    they meet, so copies and revisions change no count.
    """
    charge = F.explode(F.array(*[F.struct(F.col(f"charge_{k}_statute").alias("statute"), F.col(f"charge_{k}_type").alias("type")) for k in range(1, 5)]))
    charged = arrests.where("case_number IS NOT NULL").select("cb_no", "case_number", charge.alias("charge")).where("charge.statute IS NOT NULL") \
        .groupBy("cb_no", "case_number", F.col("charge.statute").alias("statute")) \
        .agg(F.max(F.coalesce(F.col("charge.type") == "F", F.lit(False)).cast("int")).alias("felony"))
    types = incidents.where("case_number IS NOT NULL").select("case_number", "primary_type").distinct()
    return charged.join(types, "case_number").groupBy("primary_type", "statute").agg(
        F.count(F.lit(1)).alias("arrest_count"), F.sum("felony").alias("felony_count"))


CHARGES_BY_CRIME_TYPE_SQL = f"""
WITH charged AS ({" UNION ALL ".join(
    f"SELECT cb_no, case_number, charge_{k}_statute AS statute, charge_{k}_type AS type FROM arrest_records" for k in range(1, 5))})
SELECT primary_type, statute, count(DISTINCT cb_no) AS arrest_count, count(DISTINCT cb_no) FILTER (type = 'F') AS felony_count
FROM charged JOIN incidents USING (case_number) WHERE statute IS NOT NULL GROUP BY ALL
"""
