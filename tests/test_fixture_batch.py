"""Batch operators on a small hand-built input with known results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from beatline.operators import arrests, correlation, hotspots, offenders, trends, violence
from beatline.sources import schemas


def _frame(spark, schema, rows, columns):
    """A frame with the full fixed schema; columns not given are null."""
    full = []
    for row in rows:
        values = dict(zip(columns, row))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def data(spark):
    # Made-up incidents, arrests, victims, registry entries and stations for the test.
    inc_cols = ["id", "case_number", "date", "block", "primary_type", "district", "arrest", "latitude",
                "longitude"]
    incidents = _frame(spark, schemas.INCIDENTS, [
        (1, "C1", "01/07/2024 12:05:00 AM", "B1", "THEFT", "1", False, 41.80, -87.60),
        (2, "C2", "01/14/2024 12:40:00 AM", "B1", "THEFT", "2", True, 41.81, -87.61),
        (3, "C3", "02/05/2024 12:00:00 PM", "B2", "BATTERY", "2", True, 41.90, -87.70),
        (4, "C4", "not a date", "B3", "BATTERY", "3", False, None, -87.70),
        (5, None, "02/05/2024 11:59:59 PM", "B4", "THEFT", None, False, 41.91, -87.71),
        (6, "C6", "01/07/2024 12:30:00 AM", "B2", "THEFT", "2", True, 41.80, None),
    ], inc_cols)
    arrest_rows = _frame(spark, schemas.ARRESTS, [
        ("1", "C1", "01/08/2024 01:00:00 AM", "G1"),
        ("2", "C1", "unparseable", "G2"),
        ("3", "C3", "02/06/2024 03:00:00 PM", None),
        ("4", "C4", None, "G1"),
        ("5", None, "02/07/2024 03:00:00 PM", "G1"),
        ("6", "C9", "02/08/2024 03:00:00 PM", "G2"),
    ], ["cb_no", "case_number", "arrest_date", "race"])
    violence_rows = _frame(spark, schemas.VIOLENCE, [
        (1, "1", "10", "Y", "Y"), (1, "1", "10", "N", "Y"), (1, "1", None, None, "YES"),
        (2, "2", None, "y", "N"), (2, "3", "20", "N", "Y"), (2, "3", None, "N", None),
    ], ["month", "district", "community_area", "homicide_victim", "gunshot_injury_i"])
    offender_rows = _frame(spark, schemas.OFFENDERS, [
        ("B1", "Y"), ("B1", "N"), ("B2", None), ("B3", "y"), ("B9", "Y"),
    ], ["block", "victim_minor"])
    stations = _frame(spark, schemas.STATIONS, [
        ("1", "North", "1 First St"), ("2", "South", "2 Second St"), ("003", "West", "3 Third St"),
    ], ["district", "district_name", "address"])
    return {"incidents": incidents, "arrests": arrest_rows, "violence": violence_rows,
            "offenders": offender_rows, "stations": stations}


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_crime_trends_and_monthly_totals(data):
    t = trends.crime_trends(data["incidents"])
    # Midnight, noon, Sunday = 1; the unparseable date is left out.
    assert rows(t, "year", "month", "day_of_week", "hour_of_day", "crime_count") == sorted(
        [(2024, 1, 1, 0, 3), (2024, 2, 2, 12, 1), (2024, 2, 2, 23, 1)], key=repr)
    assert rows(trends.monthly_totals(t), "month", "total_crimes") == [(1, 3), (2, 2)]


def test_match_fans_out_and_skips_null_keys(data):
    matched = arrests.incidents_with_arrests(data["incidents"], data["arrests"])
    assert matched.count() == 7
    assert matched.where(F.col("id") == 5).select("cb_no").first()[0] is None


def test_arrest_rates_count_matched_rows(data):
    got = rows(arrests.arrest_rates(data["incidents"], data["arrests"]),
               "primary_type", "district", "race", "total_crimes", "total_arrests", "arrest_rate")
    assert got == sorted([("BATTERY", "2", "UNKNOWN", 1, 1, 1.0), ("BATTERY", "3", "G1", 1, 0, 0.0),
                          ("THEFT", "1", "G1", 1, 1, 1.0), ("THEFT", "1", "G2", 1, 1, 1.0),
                          ("THEFT", "2", "UNKNOWN", 2, 0, 0.0), ("THEFT", None, "UNKNOWN", 1, 0, 0.0)], key=repr)


def test_top_arrest_rates(data):
    top = arrests.top_arrest_rates(arrests.arrest_rate_by_type(data["incidents"], data["arrests"]))
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [
        (1, "BATTERY", 2, 1, 0.5), (2, "THEFT", 5, 2, 0.4)]


def test_violence_summary_exact_flags(data):
    got = rows(violence.violence_summary(data["violence"]), "month", "district", "homicides",
               "non_fatal_shootings", "gunshot_injuries", "total_incidents", "gunshot_proportion")
    assert got == sorted([(1, "1", 1, 1, 2, 3, 0.6667), (2, "2", 0, 0, 0, 1, 0.0),
                          (2, "3", 0, 2, 1, 2, 0.5)], key=repr)


def test_top_communities_rank_the_null_area(data):
    top = violence.top_violent_communities(violence.violence_by_community(data["violence"]))
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [(1, None, 3), (2, "10", 2), (3, "20", 1)]


def test_offender_placement_and_density(data):
    blocks = offenders.block_districts(data["incidents"])
    assert rows(blocks, "block", "district") == [("B1", "1"), ("B2", "2"), ("B3", "3")]
    placed = offenders.offenders_with_district(data["offenders"], blocks)
    assert placed.where("priority_flag").count() == 2
    assert placed.where(F.col("priority_flag").isNull()).count() == 0
    density = offenders.sex_offender_density(offenders.offenders_by_district(placed), data["stations"])
    # '003' is not '3', so district 3 has no station.
    assert [tuple(r) for r in density.orderBy("rank").collect()] == [
        (1, "1", "North", "1 First St", 2), (2, "2", "South", "2 Second St", 1)]


def test_correlations(data):
    m = correlation.district_measures(data["incidents"], data["arrests"], data["violence"], data["offenders"])
    r1 = correlation.correlation(correlation.arrest_violence_pairs(m["rates"], m["violence"]),
                                 "arrest_rate", "violence_count").first()[0]
    r2 = correlation.correlation(correlation.offender_crime_pairs(m["offenders"], m["crimes"]),
                                 "offender_count", "crime_count").first()[0]
    assert r1 == pytest.approx(0.654654, abs=1e-6)
    assert r2 == pytest.approx(-0.5, abs=1e-9)


def test_correlation_is_null_when_undefined(spark):
    constant = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert correlation.correlation(constant, "x", "y").first()[0] is None
    assert correlation.correlation(single, "x", "y").first()[0] is None
    stored = correlation.correlations(correlation.correlation(constant, "x", "y"),
                                      correlation.correlation(single, "x", "y"))
    assert [r[1] for r in stored.collect()] == [0.0, 0.0]


def test_located_needs_both_coordinates(spark, data):
    assert hotspots.located_incidents(data["incidents"]).count() == 4
    nan = spark.createDataFrame([(1, float("nan"), 1.0), (2, 1.0, 1.0)], "id long, latitude double, longitude double")
    assert hotspots.located_incidents(nan).count() == 1
