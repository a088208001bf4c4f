"""Cross-dataset measures per district and their correlations.

Every input here is a per-district aggregate, so the joins run over a few
dozen rows; the heavy work is the aggregation of each table, which Spark does
with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.expressions import pearson, zero_if_undefined
from beatline.operators import arrests as arrest_ops
from beatline.operators import offenders as offender_ops
from beatline.operators import trends as trend_ops
from beatline.operators import violence as violence_ops

# Labels of the stored correlations table.
ARREST_VIOLENCE_LABEL = "Violence vs Arrest Rate (by district)"
OFFENDER_CRIME_LABEL = "Offender Density vs Crime Count (by district)"


def arrest_violence_pairs(rate_by_district: DataFrame, violence_by_district: DataFrame) -> DataFrame:
    """Districts in both results, with the unrounded arrest rate and violence count."""
    return rate_by_district.select("district", "arrest_rate").join(
        violence_by_district.select("district", "violence_count"), "district", "inner")


def offender_crime_pairs(offenders_by_district: DataFrame, incidents_by_district: DataFrame) -> DataFrame:
    """Districts in both counts, side by side; stations play no part."""
    return offenders_by_district.select("district", "offender_count").join(
        incidents_by_district.select("district", "crime_count"), "district", "inner")


def correlation(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """One row with Pearson ``r``; null for < 2 rows or a constant column.

    Floating-point moments depend on the order rows are merged in, and shuffle
    fetch order varies between runs.  The input has one row per district (a few
    dozen), so it is summed in a single partition in a fixed order and a rerun
    stores the identical value.
    """
    ordered = pairs.repartition(1).sortWithinPartitions(*pairs.columns)
    return ordered.agg(pearson(F.col(x), F.col(y)).alias("r"))


def correlations(arrest_violence_r: DataFrame, offender_crime_r: DataFrame) -> DataFrame:
    """The stored two-row table; a null correlation is stored as 0.0."""
    def labelled(df: DataFrame, label: str) -> DataFrame:
        return df.select(F.lit(label).alias("correlation_type"),
                         zero_if_undefined(F.col("r")).alias("correlation_value"))
    return labelled(arrest_violence_r, ARREST_VIOLENCE_LABEL).unionByName(
        labelled(offender_crime_r, OFFENDER_CRIME_LABEL))


def district_measures(incidents: DataFrame, arrests: DataFrame, violence: DataFrame,
                      offenders: DataFrame) -> dict[str, DataFrame]:
    """The four per-district aggregates the cross-dataset results are built from."""
    placed = offender_ops.offenders_with_district(offenders, offender_ops.block_districts(incidents))
    return {
        "crimes": trend_ops.incidents_by_district(incidents),
        "rates": arrest_ops.arrest_rate_by_district(incidents, arrests),
        "violence": violence_ops.violence_by_district(violence),
        "offenders": offender_ops.offenders_by_district(placed),
    }


def district_scorecard(stations: DataFrame, measures: dict[str, DataFrame]) -> DataFrame:
    """One row per station district: incident count, unrounded arrest rate,
    violence count and registry count, matched on exact district text.  A missing
    count is 0, a missing rate null."""
    card = stations.select("district", "district_name")
    for name, cols in (("crimes", ["crime_count"]), ("rates", ["arrest_rate"]),
                       ("violence", ["violence_count"]), ("offenders", ["offender_count"])):
        card = card.join(measures[name].select("district", *cols), "district", "left")
    return card.select(
        "district", "district_name",
        F.coalesce("crime_count", F.lit(0)).cast("bigint").alias("crime_count"),
        "arrest_rate",
        F.coalesce("violence_count", F.lit(0)).cast("bigint").alias("violence_count"),
        F.coalesce("offender_count", F.lit(0)).cast("bigint").alias("offender_count"))


ARREST_VIOLENCE_PAIRS_SQL = f"""
SELECT r.district, r.arrest_rate, v.violence_count
FROM ({arrest_ops.ARREST_RATE_BY_DISTRICT_SQL}) r
JOIN ({violence_ops.VIOLENCE_BY_DISTRICT_SQL}) v ON r.district = v.district
"""

OFFENDER_CRIME_PAIRS_SQL = f"""
SELECT o.district, o.offender_count, c.crime_count
FROM ({offender_ops.OFFENDERS_BY_DISTRICT_SQL}) o
JOIN ({trend_ops.INCIDENTS_BY_DISTRICT_SQL}) c ON o.district = c.district
"""


def _pearson_sql(pairs_sql: str, x: str, y: str) -> str:
    return f"""
SELECT CASE WHEN count(*) >= 2 AND stddev_pop({x}) > 0 AND stddev_pop({y}) > 0
            THEN greatest(-1.0, least(1.0, covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y}))))
       END AS r
FROM ({pairs_sql})
"""


CORR_ARREST_VIOLENCE_SQL = _pearson_sql(ARREST_VIOLENCE_PAIRS_SQL, "arrest_rate", "violence_count")
CORR_OFFENDER_CRIME_SQL = _pearson_sql(OFFENDER_CRIME_PAIRS_SQL, "offender_count", "crime_count")

CORRELATIONS_SQL = f"""
SELECT '{ARREST_VIOLENCE_LABEL}' AS correlation_type, coalesce(r, 0.0) AS correlation_value
FROM ({CORR_ARREST_VIOLENCE_SQL})
UNION ALL
SELECT '{OFFENDER_CRIME_LABEL}', coalesce(r, 0.0) FROM ({CORR_OFFENDER_CRIME_SQL})
"""

DISTRICT_SCORECARD_SQL = f"""
SELECT s.district, s.district_name, coalesce(c.crime_count, 0) AS crime_count, r.arrest_rate,
       coalesce(v.violence_count, 0) AS violence_count, coalesce(o.offender_count, 0) AS offender_count
FROM police_stations s
LEFT JOIN ({trend_ops.INCIDENTS_BY_DISTRICT_SQL}) c ON s.district = c.district
LEFT JOIN ({arrest_ops.ARREST_RATE_BY_DISTRICT_SQL}) r ON s.district = r.district
LEFT JOIN ({violence_ops.VIOLENCE_BY_DISTRICT_SQL}) v ON s.district = v.district
LEFT JOIN ({offender_ops.OFFENDERS_BY_DISTRICT_SQL}) o ON s.district = o.district
"""
