"""Column expressions on hand-picked values."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from beatline.functions import expressions as ex
from beatline.functions.json_fields import is_truthy_json


@pytest.mark.parametrize("text,expected", [
    ("01/07/2024 12:05:00 AM", datetime(2024, 1, 7, 0, 5)),
    ("02/05/2024 12:00:00 PM", datetime(2024, 2, 5, 12, 0)),
    ("02/05/2024 11:59:59 PM", datetime(2024, 2, 5, 23, 59, 59)),
    ("1/7/2024 12:05:00 AM", None),
    (" 01/07/2024 12:05:00 AM", None),
    ("2024-01-07T00:05:00", None),
    ("02/30/2024 12:00:00 PM", None),
    ("", None),
    (None, None),
])
def test_parse_incident_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "d string").select(ex.parse_incident_time(F.col("d"))).first()[0]
    assert (got.replace(tzinfo=None) if got else None) == expected


def test_calendar_parts_sunday_is_one(spark):
    row = spark.createDataFrame([("01/07/2024 11:30:00 PM",)], "d string") \
        .select(*ex.calendar_parts(ex.parse_incident_time(F.col("d")))).first()
    assert tuple(row) == (2024, 1, 1, 23)


def test_rate_rounds_half_up(spark):
    row = spark.createDataFrame([(57, 800), (2, 3), (1, 0)], "a long, b long") \
        .select(ex.rate(F.col("a"), F.col("b")).alias("r")).collect()
    assert [r["r"] for r in row] == [0.0713, 0.6667, None]


def test_first_present_and_zero_fallback(spark):
    row = spark.createDataFrame([("", None, "x", float("nan"))], "a string, b string, c string, v double") \
        .select(ex.first_present(F.col("a"), F.col("b"), F.col("c")).alias("f"),
                ex.zero_if_undefined(F.col("v")).alias("z")).first()
    assert row["f"] == "x" and row["z"] == 0.0


@pytest.mark.parametrize("text,truthy", [
    ('"x"', True), ('" "', True), ('"0"', True), ('"false"', True), ("1", True), ("-0.5", True),
    ("[0]", True), ('{"a":1}', True), ('""', False), ("false", False), ("null", False), ("0", False),
    ("-0", False), ("0.0", False), ("0e10", False), ("[]", False), ("{}", False), (None, False),
])
def test_json_truthiness(spark, text, truthy):
    got = spark.createDataFrame([(text,)], "j string").select(is_truthy_json(F.col("j"))).first()[0]
    assert got is truthy


def test_only_own_run_folders_are_removed(spark, scratch):
    import os

    from beatline.session import new_run_dir, remove_run_dir
    folder = new_run_dir(spark, "probe")
    spark.range(1).write.parquet(folder)
    remove_run_dir(spark, folder)
    assert not os.path.exists(folder.removeprefix("file:"))
    with pytest.raises(KeyError):
        remove_run_dir(spark, scratch)
