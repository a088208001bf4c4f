"""CSV exports, result stores and alert stores: exact round trips."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from beatline.plans import feed_jobs
from beatline.sources import csv_exports, schemas, stores


def write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_positional_binding(spark, scratch):
    # Made-up registry rows for the test.  Header names are ignored; a bad number becomes
    # null; missing trailing fields are null; extra fields are dropped; quoted commas,
    # doubled quotes, spaces and "" survive.
    text = ('whatever,names,here,at,all,x,y,z,m\n'
            'Smith, John ,"B1, rear","M","W",01/01/1970,"5""10",180,Y,extra\n'
            'Doe,,"",F\n')
    path = write_text(f"{scratch}/offenders.csv", text)
    rows = csv_exports.read_offenders_csv(spark, path).collect()
    assert len(rows) == 2
    assert tuple(rows[0]) == ("Smith", " John ", "B1, rear", "M", "W", "01/01/1970", '5"10', "180", "Y")
    assert tuple(rows[1]) == ("Doe", None, "", "F", None, None, None, None, None)
    stations = write_text(f"{scratch}/stations.csv",
                          "D,N,A,C,S,Z,W,P,F,T,X,Y,LAT,LON,LOC\n7,Seven,1 St,,,,,,,,abc,2.5,41.1,-87.1,\n")
    st = csv_exports.read_stations_csv(spark, stations).first()
    assert st["x_coordinate"] is None and st["y_coordinate"] == 2.5 and st["district"] == "7"


def test_incident_export_round_trip(spark, scratch):
    # Odd rows: empty and padded dates, trailing spaces, quotes and commas, nulls.
    base = {f.name: None for f in schemas.INCIDENTS.fields}
    rows = [
        {**base, "id": 1, "date": "01/07/2024 12:05:00 AM", "block": "001XX W A ST ", "description": 'say "hi", ok',
         "arrest": True, "latitude": 41.5, "year": 2024},
        {**base, "id": 2, "date": "", "block": "b", "description": ""},
        {**base, "id": 2, "date": "", "block": "b", "description": ""},
        {**base, "id": 3, "date": " 01/07/2024 12:05:00 AM"},
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in schemas.INCIDENTS.fields) for r in rows],
                               schemas.INCIDENTS)
    folder = f"{scratch}/crime"
    df.toDF(*[f.name.upper().replace("_", " ") for f in schemas.INCIDENTS.fields]).coalesce(1) \
        .write.options(**csv_exports.CSV_WRITE_OPTIONS).csv(folder)
    back = csv_exports.read_incidents_csv(spark, folder)
    assert back.columns == [f.name for f in schemas.INCIDENTS.fields] + ["occurred_at"]
    got = sorted((tuple(r)[:-1] for r in back.collect()), key=repr)
    assert got == sorted((tuple(r) for r in df.collect()), key=repr)
    parsed = {r["id"]: r["occurred_at"] for r in back.collect()}
    assert parsed[1] is not None and parsed[2] is None and parsed[3] is None


def test_line_numbers_and_messages(spark, scratch):
    lines = ["Case Number,Date,Block,Primary Type,District,Arrest,Latitude,Longitude"]
    lines += [f"C{i},01/01/2024 01:00:00 AM,B,THEFT,{i % 3},false,41.{i},-87.{i}" for i in range(50)]
    lines.append(lines[1])
    path = write_text(f"{scratch}/export.csv", "\n".join(lines) + "\n")
    messages = feed_jobs.incident_messages(spark, path).orderBy("line").collect()
    assert [r["line"] for r in messages] == list(range(1, 52))
    first = json.loads(messages[0]["value"])
    assert first == {"CASE NUMBER": "C0", "DATE": "01/01/2024 01:00:00 AM", "BLOCK": "B", "PRIMARY TYPE": "THEFT",
                     "DISTRICT": "0", "ARREST": "false", "LATITUDE": "41.0", "LONGITUDE": "-87.0"}
    assert messages[50]["value"] == messages[0]["value"]


def test_result_overwrite_and_alert_appends(spark, scratch):
    store = stores.Store(folder=scratch)
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(3, 4), (5, 6)], "x int, y int")
    stores.write_result(a, "t", store)
    stores.write_result(b, "t", store)
    assert sorted(tuple(r) for r in stores.read_result(spark, "t", store).collect()) == [(3, 4), (5, 6)]
    t = datetime(2024, 6, 1, tzinfo=timezone.utc)
    rows = spark.createDataFrame([("1", t, 6, 5, "HIGH")], stores.ALERT_ROW_SCHEMA)
    stores.append_alert_rows(rows, store)
    stores.append_alert_rows(rows.withColumn("district", F.lit("2")), store)
    assert sorted(r["district"] for r in stores.read_alert_rows(spark, store).collect()) == ["1", "2"]
    docs = spark.createDataFrame([("1", 6, 5, "2024-06-01T00:00:00", "HIGH")], stores.ALERT_DOCUMENT_SCHEMA)
    stores.append_alert_documents(docs, store)
    stores.append_alert_documents(docs, store)
    assert stores.read_alert_documents(spark, store).count() == 2


def test_jdbc_store(spark, scratch):
    # Embedded in-memory Derby: a database only this process sees, no server or port.
    url = f"jdbc:derby:memory:beatline{abs(hash(scratch))};create=true"
    store = stores.Store(jdbc_url=url, properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    try:
        spark.createDataFrame([(1, "a")], "x int, y string").write.jdbc(url, "probe", mode="overwrite",
                                                                        properties=store.properties)
    except Exception as missing:
        pytest.skip(f"Derby driver not usable here: {str(missing)[:120]}")
    t = datetime(2024, 6, 1, tzinfo=timezone.utc)
    rows = spark.createDataFrame([("1", t, 6, 5, "HIGH"), ("2", t, 7, 5, "HIGH")], stores.ALERT_ROW_SCHEMA)
    stores.replace_batch_rows(rows, "a-0", store, "ALERTS")
    stores.replace_batch_rows(rows, "a-0", store, "ALERTS")
    stores.replace_batch_rows(rows.limit(1), "a-1", store, "ALERTS")
    stores.replace_batch_rows(rows, "b-0", store, "ALERTS")
    stores.append_alert_rows(rows.limit(1), store, "ALERTS")
    assert stores.read_alert_rows(spark, store, "ALERTS").count() == 6
    stores.write_result(rows, "RESULT", store)
    stores.write_result(rows.limit(1), "RESULT", store)
    assert stores.read_result(spark, "RESULT", store).count() == 1


def test_exports_bind_by_name(spark, scratch):
    # Columns in another order, other spellings, an unknown column and a missing one.
    path = write_text(f"{scratch}/stations.csv", 'X COORDINATE,extra,District Name,district\n1.5,x,"Old, Town",7\nbad,y,"",\n')
    rows = csv_exports.read_csv_by_name(spark, path, schemas.STATIONS)
    assert rows.schema == schemas.STATIONS
    assert [(r.district, r.district_name, r.x_coordinate, r.fax) for r in rows.collect()] == [("7", "Old, Town", 1.5, None), (None, "", None, None)]
    audit = {r.column_name: tuple(r)[2:] for r in csv_exports.column_audit({"stations": rows}).collect()}
    assert audit["district_name"] == ("string", 2, 2, 2) and audit["x_coordinate"] == ("double", 2, 1, 1) and audit["fax"] == ("string", 2, 0, 0)


def test_lines_count_on_from_file_to_file(spark, scratch):
    spark.range(50, numPartitions=1).repartitionByRange(4, "id").sortWithinPartitions("id").write.option("header", "true").csv(f"{scratch}/export")
    export = csv_exports.read_export_by_header(spark, f"{scratch}/export")
    assert len(export.inputFiles()) == 4
    assert {row["line"]: row["id"] for row in csv_exports.with_line_numbers(export).collect()} == {n + 1: str(n) for n in range(50)}
