"""Strict and lenient validation of feed messages, case by case."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from beatline.operators import events
from beatline.sources import schemas

# A complete message whose district is "7" (made-up incident for the test).
BASE = {"CASE NUMBER": "JX1", "DATE": "06/01/2024 10:00:00 AM", "BLOCK": "001XX W TEST ST",
        "PRIMARY TYPE": "THEFT", "DISTRICT": "7", "ARREST": "true", "LATITUDE": "41.8",
        "LONGITUDE": "-87.6"}


def changed(**fields) -> str:
    msg = dict(BASE)
    for key, value in fields.items():
        key = key.replace("_", " ")
        if value is KeyError:
            msg.pop(key, None)
        else:
            msg[key] = value
    return json.dumps(msg)


def renamed(old: str, new: str) -> str:
    msg = dict(BASE)
    msg[new] = msg.pop(old)
    return json.dumps(msg)


# (message text, strict outcome, lenient district or None when rejected)
CASES = [
    (json.dumps(BASE), "kept", "7"),
    (changed(ARREST="false"), "kept", "7"),
    (changed(ARREST=False), "missing_fields", "7"),
    (changed(LATITUDE=""), "missing_fields", "7"),
    (changed(LATITUDE=None), "missing_fields", "7"),
    (changed(LATITUDE=0), "missing_fields", "7"),
    (changed(LATITUDE=0.0), "missing_fields", "7"),
    (changed(LATITUDE=[]), "missing_fields", "7"),
    (changed(LATITUDE={}), "missing_fields", "7"),
    (changed(LATITUDE=" "), "kept", "7"),
    (changed(LATITUDE="0"), "kept", "7"),
    (changed(DATE="not a date"), "kept", "7"),
    (changed(DISTRICT=7), "kept", "7"),
    (changed(DISTRICT=" 7"), "kept", " 7"),
    (renamed("DISTRICT", "District"), "missing_fields", "7"),
    (renamed("DISTRICT", "district"), "missing_fields", "7"),
    (changed(DISTRICT=""), "missing_fields", "UNKNOWN"),
    (changed(DISTRICT=0), "missing_fields", "UNKNOWN"),
    (changed(DISTRICT=KeyError), "missing_fields", "UNKNOWN"),
    ("{}", "missing_fields", "UNKNOWN"),
    ("[1]", "parse_error", None),
    ("5", "parse_error", None),
    ("null", "parse_error", None),
    ('"text"', "parse_error", None),
    ("{bad", "parse_error", None),
    ("", "parse_error", None),
    (None, "parse_error", None),
    # Text behind the object makes the message invalid.
    (json.dumps(BASE) + " garbage", "parse_error", None),
    (json.dumps(BASE) + '{"a":1}', "parse_error", None),
    (json.dumps(BASE) + "]", "parse_error", None),
    (json.dumps(BASE) + "}", "parse_error", None),
    (json.dumps(BASE) + ', {"a": 1}', "parse_error", None),
    (" " + json.dumps(BASE) + " \n", "kept", "7"),
    # Numbers keep their spelling, nested values the order of their keys.
    (changed(DISTRICT=7.0), "kept", "7.0"),
    (json.dumps(BASE).replace('"DISTRICT": "7"', '"DISTRICT": 7.50'), "kept", "7.50"),
    (json.dumps(BASE).replace('"DISTRICT": "7"', '"DISTRICT" : 1e2'), "kept", "1e2"),
    (changed(DISTRICT={"b": 1, "a": 2}), "kept", '{"b":1,"a":2}'),
    (changed(DISTRICT=True), "kept", "true"),
    # A repeated key counts by its last occurrence.
    ('{"CASE NUMBER": "JX1", "DATE": "d", "BLOCK": "b", "PRIMARY TYPE": "t", "DISTRICT": "", '
     '"ARREST": "true", "LATITUDE": "1", "LONGITUDE": "2", "DISTRICT": "9"}', "kept", "9"),
]


@pytest.fixture(scope="module")
def feed(spark):
    t = datetime(2024, 6, 1, tzinfo=timezone.utc)
    rows = [(i, 0, t, "incidents", None, value) for i, (value, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, schemas.FEED)


def test_strict_validation(feed):
    kept = {r["offset"] for r in events.strict_valid_events(feed).collect()}
    rejected = {r["offset"]: r["reason"] for r in events.rejected_events(feed).collect()}
    for i, (value, outcome, _) in enumerate(CASES):
        if outcome == "kept":
            assert i in kept and i not in rejected, value
        else:
            assert rejected.get(i) == outcome and i not in kept, value


def test_strict_fields_are_text(feed):
    row = events.strict_valid_events(feed).where("offset = 12").first()
    assert row["district"] == "7" and row["arrest"] == "true" and row["case_number"] == "JX1"


def test_lenient_districts(feed):
    got = {r["offset"]: r["district"] for r in events.lenient_event_districts(feed).collect()}
    for i, (value, _, district) in enumerate(CASES):
        assert got.get(i) == district, value


def test_event_payload_from_headers(spark):
    # Title Case headers; an empty field becomes JSON null; values stay text.
    export = spark.createDataFrame([("C1", "", "B", "T", "7", "false", "41.1", "-87.1", "extra")],
                                   ["Case Number", "Date", "Block", "Primary Type", "District", "Arrest",
                                    "Latitude", "Longitude", "Beat"])
    payload = events.event_payload(export)
    value = payload.select(events.encode_event(payload).alias("v")).first()["v"]
    assert json.loads(value) == {"CASE NUMBER": "C1", "DATE": None, "BLOCK": "B", "PRIMARY TYPE": "T",
                                 "DISTRICT": "7", "ARREST": "false", "LATITUDE": "41.1", "LONGITUDE": "-87.1"}
    assert list(json.loads(value)) == events.EVENT_KEYS
    upper = spark.createDataFrame([("C2", "7")], ["CASE NUMBER", "DISTRICT"])
    payload = events.event_payload(upper)
    decoded = json.loads(payload.select(events.encode_event(payload)).first()[0])
    assert decoded["CASE NUMBER"] == "C2" and decoded["DISTRICT"] == "7" and decoded["BLOCK"] is None


def test_each_message_is_parsed_once(spark):
    from beatline.sources import tables

    from .conftest import data_dir
    feed = tables.read_feed(spark, data_dir("sf0.001"))
    for found in (events.strict_valid_events(feed), events.rejected_events(feed),
                  events.lenient_event_districts(feed)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson(") == 1


def test_numbers_keep_the_spelling_of_their_own_field(spark):
    # Made-up messages: the same key again, nested or behind, with another spelling.
    fields = '"CASE NUMBER": "J", "DATE": "d", "BLOCK": "b", "PRIMARY TYPE": "p", "ARREST": "false", "LATITUDE": %s, "LONGITUDE": "1"'
    values = ['{"DISTRICT": 7.0, "NOTES": {"DISTRICT": 7}, ' + fields % "41.80" + "}", '{"NOTES": [{"DISTRICT": 7.00}], "DISTRICT": 7, ' + fields % "4e1" + "}",
              '{"DISTRICT": 7.00, "DISTRICT": 7.0, ' + fields % '"x"' + "}"]
    rows = [(n, 0, None, "t", None, value) for n, value in enumerate(values)]
    got = events.strict_valid_events(spark.createDataFrame(rows, schemas.FEED)).orderBy("offset").collect()
    assert [(row.district, row.latitude) for row in got] == [("7.0", "41.80"), ("7", "4e1"), ("7.0", "x")]
