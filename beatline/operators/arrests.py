"""Arrest rates over the incident-arrest match.

Incidents link to arrest records by case number (left outer, one-to-many).
The rates count *matched rows*: an incident with two arrest records adds two to
both the crime and the arrest count, and "arrested" means the arrest record has
a non-null arrest date.  Race exists only on arrest records (unmatched rows get
``UNKNOWN``), so known-race groups mostly show a rate of 1.0; the breakdown does
not measure the chance of arrest by race.

The aggregates never materialise the row-level join: arrest records are first
reduced to one row per (case number[, race]) holding how many records and how
many dated records the case has, and incidents are joined to that summary.
This keeps the fan-out out of the shuffle and pre-aggregates before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.expressions import rate
from beatline.operators.joins import left_join_skipping_null_keys


def incidents_with_arrests(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """Row-level left outer match of incidents to arrest records on case number.

    Columns: id, case_number, primary_type, district (incident), cb_no,
    arrest_date (unparsed text), race (arrest; null when unmatched).
    """
    left = incidents.select("id", "case_number", "primary_type", "district")
    right = arrests.select("case_number", "cb_no", "arrest_date", "race")
    return left_join_skipping_null_keys(left, right, "case_number")


def fill_unknown(col: str = "race") -> F.Column:
    return F.coalesce(F.col(col), F.lit("UNKNOWN")).alias(col)


def arrest_counts(incidents: DataFrame, arrests: DataFrame, by: list[str]) -> DataFrame:
    """``total_crimes`` and ``total_arrests`` of the incident-arrest match, grouped by ``by``.

    ``by`` is drawn from primary_type, district and race (race from the arrest
    record, ``UNKNOWN`` when missing or unmatched).
    """
    with_race = "race" in by
    case_keys = ["case_number", fill_unknown("race")] if with_race else ["case_number"]
    per_case = arrests.where(F.col("case_number").isNotNull()).groupBy(*case_keys).agg(
        F.count(F.lit(1)).alias("n_records"), F.count("arrest_date").alias("n_dated"))
    incident_cols = ["case_number"] + [c for c in by if c != "race"]
    matched = left_join_skipping_null_keys(incidents.select(*incident_cols), per_case, "case_number")
    if with_race:
        matched = matched.withColumn("race", fill_unknown("race"))
    return matched.groupBy(*by).agg(
        F.sum(F.coalesce("n_records", F.lit(1))).cast("bigint").alias("total_crimes"),
        F.sum(F.coalesce("n_dated", F.lit(0))).cast("bigint").alias("total_arrests"))


def with_rate(counts: DataFrame, digits: int | None = 4) -> DataFrame:
    return counts.withColumn("arrest_rate", rate(F.col("total_arrests"), F.col("total_crimes"), digits))


def rollup_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Re-aggregate finer arrest counts (e.g. the stored per-race table) to ``by``."""
    return counts.groupBy(*by).agg(F.sum("total_crimes").cast("bigint").alias("total_crimes"),
                                   F.sum("total_arrests").cast("bigint").alias("total_arrests"))


def arrest_rates(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """Counts and 4-decimal rate per (primary_type, district, race)."""
    return with_rate(arrest_counts(incidents, arrests, ["primary_type", "district", "race"]))


def arrest_rate_by_type(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """Counts and 4-decimal rate per primary type."""
    return with_rate(arrest_counts(incidents, arrests, ["primary_type"]))


def arrest_rate_by_district(incidents: DataFrame, arrests: DataFrame) -> DataFrame:
    """Counts and unrounded rate per district text."""
    return with_rate(arrest_counts(incidents, arrests, ["district"]), digits=None)


def ranked_top(df: DataFrame, k: int, order: list) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank``; the sort is a top-k, and the
    numbering runs over at most ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_arrest_rates(by_type: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` types with the highest rounded rate; ties by type, null last."""
    order = [F.col("arrest_rate").desc_nulls_last(), F.col("primary_type").asc_nulls_last()]
    return ranked_top(by_type, k, order).select("rank", "primary_type", "total_crimes",
                                                "total_arrests", "arrest_rate")


def arrest_rate_chart(top: DataFrame, k: int = 10) -> DataFrame:
    """Bar chart rows from the stored top table: rank, primary_type, arrest_rate."""
    order = [F.col("arrest_rate").desc_nulls_last(), F.col("primary_type").asc_nulls_last()]
    return ranked_top(top.select("primary_type", "arrest_rate"), k, order).select(
        "rank", "primary_type", "arrest_rate")


# DuckDB statements that state the same results over the raw tables.  Rates
# are rounded half up with integer arithmetic, which is exact.
MATCH_SQL = """
matched AS (
  SELECT i.id, i.case_number, i.primary_type, i.district, a.cb_no, a.arrest_date, a.race
  FROM incidents i LEFT JOIN arrest_records a ON i.case_number = a.case_number)
"""


def _round4_sql(a: str, b: str) -> str:
    return f"CAST(({a} * 20000 + {b}) // (2 * {b}) AS DOUBLE) / 10000"


INCIDENTS_WITH_ARRESTS_SQL = f"WITH {MATCH_SQL} SELECT * FROM matched"

ARREST_RATES_SQL = f"""
WITH {MATCH_SQL}, g AS (
  SELECT primary_type, district, coalesce(race, 'UNKNOWN') AS race, count(*) AS total_crimes,
         count(arrest_date) AS total_arrests
  FROM matched GROUP BY ALL)
SELECT *, {_round4_sql('total_arrests', 'total_crimes')} AS arrest_rate FROM g
"""

ARREST_RATE_BY_TYPE_SQL = f"""
WITH {MATCH_SQL}, g AS (
  SELECT primary_type, count(*) AS total_crimes, count(arrest_date) AS total_arrests
  FROM matched GROUP BY ALL)
SELECT *, {_round4_sql('total_arrests', 'total_crimes')} AS arrest_rate FROM g
"""

ARREST_RATE_BY_DISTRICT_SQL = f"""
WITH {MATCH_SQL}
SELECT district, count(*) AS total_crimes, count(arrest_date) AS total_arrests,
       count(arrest_date) / count(*) AS arrest_rate
FROM matched GROUP BY ALL
"""

TOP_ARREST_RATES_SQL = f"""
WITH by_type AS ({ARREST_RATE_BY_TYPE_SQL})
SELECT CAST(row_number() OVER (ORDER BY arrest_rate DESC, primary_type ASC NULLS LAST) AS INTEGER) AS rank,
       primary_type, total_crimes, total_arrests, arrest_rate
FROM by_type ORDER BY rank LIMIT 10
"""

ARREST_RATE_CHART_SQL = f"""
SELECT rank, primary_type, arrest_rate FROM ({TOP_ARREST_RATES_SQL})
"""
