"""Sex-offender registry by district.

Registry entries carry a home block but no district, so each block is first
given one district from the incidents reported on it, and entries are placed
through their block.  "Density" is a plain count of entries per district; no
area, population or distance enters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.operators.joins import left_join_skipping_null_keys


def block_districts(incidents: DataFrame) -> DataFrame:
    """One district per block text: that of the lowest-id incident on the block
    (smallest district text among equal ids).  Rows with a null block or district
    do not vote; blocks seen only with null districts are absent.

    The lowest id per block is a hash aggregate with map-side partial sums, so a
    block holding a large share of all incidents is reduced before the shuffle;
    only the rows of those ids compare their district texts.
    """
    voters = incidents.where(F.col("block").isNotNull() & F.col("district").isNotNull()).select("block", "id", "district")
    first = voters.groupBy("block").agg(F.min("id").alias("id"))
    return voters.join(first, ["block", "id"]).groupBy("block").agg(F.min("district").alias("district"))


def flag_priority(victim_minor: F.Column) -> F.Column:
    """True exactly when the victim-minor flag is ``Y``; never null."""
    return victim_minor.eqNullSafe(F.lit("Y"))


def offenders_with_district(offenders: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every registry row with the district of its block (null when unmatched) and
    its priority flag.  Columns: last, first, block, victim_minor, district, priority_flag."""
    placed = left_join_skipping_null_keys(
        offenders.select("last", "first", "block", "victim_minor"), blocks, "block")
    return placed.select("last", "first", "block", "victim_minor", "district",
                         flag_priority(F.col("victim_minor")).alias("priority_flag"))


def priority_offenders(placed: DataFrame) -> DataFrame:
    """Registry rows whose victim-minor flag is exactly ``Y``."""
    return placed.where(F.col("priority_flag")).drop("priority_flag")


def offenders_by_district(placed: DataFrame) -> DataFrame:
    """Registry rows per district (unmatched rows form the null group)."""
    return placed.groupBy("district").agg(F.count(F.lit(1)).alias("offender_count"))


def sex_offender_density(by_district: DataFrame, stations: DataFrame) -> DataFrame:
    """Districts that have a station, with its name and address, busiest first.

    The station table is a small dimension (one row per district); Spark's
    planner broadcasts it after checking its size and joins by shuffle otherwise.
    """
    station = stations.select("district", "district_name", F.col("address").alias("station_address"))
    joined = by_district.join(station, "district", "inner")
    order = [F.col("offender_count").desc(), F.col("district").asc()]
    return joined.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("rank", "district", "district_name", "station_address", "offender_count")


BLOCK_DISTRICTS_SQL = """
SELECT block, district
FROM incidents WHERE block IS NOT NULL AND district IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY block ORDER BY id, district) = 1
"""

OFFENDERS_WITH_DISTRICT_SQL = f"""
SELECT o.last, o.first, o.block, o.victim_minor, b.district,
       coalesce(o.victim_minor = 'Y', false) AS priority_flag
FROM offender_registry o LEFT JOIN ({BLOCK_DISTRICTS_SQL}) b ON o.block = b.block
"""

PRIORITY_OFFENDERS_SQL = f"""
SELECT last, first, block, victim_minor, district FROM ({OFFENDERS_WITH_DISTRICT_SQL}) WHERE priority_flag
"""

OFFENDERS_BY_DISTRICT_SQL = f"""
SELECT district, count(*) AS offender_count FROM ({OFFENDERS_WITH_DISTRICT_SQL}) GROUP BY district
"""

SEX_OFFENDER_DENSITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d.offender_count DESC, d.district) AS INTEGER) AS rank,
       d.district, s.district_name, s.address AS station_address, d.offender_count
FROM ({OFFENDERS_BY_DISTRICT_SQL}) d JOIN police_stations s ON d.district = s.district
"""
