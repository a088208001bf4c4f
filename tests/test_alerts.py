"""Trailing counts, breaches and throttled alerts against a plain sequential model."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beatline.operators import alerts, asof, throttle, windows

from .test_stream import message

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = "partition int, offset long, district string, timestamp timestamp"


def model(events, window_s=300, threshold=5, cooldown_s=60):
    """Sequential statement of the rule: per district in (time, partition, offset)
    order, count [t - window, t] among events up to this one; alert on a count
    above the threshold when no alert or the last alert is >= cooldown old."""
    counts, fired, last = {}, [], {}
    ordered = sorted(events, key=lambda e: (e[2], e[3], e[0], e[1]))
    seen = {}
    for p, o, d, t in ordered:
        history = seen.setdefault(d, [])
        history.append(t)
        n = sum(1 for u in history if t - u <= timedelta(seconds=window_s))
        counts[(p, o)] = n
        if n > threshold and (d not in last or t - last[d] >= timedelta(seconds=cooldown_s)):
            fired.append((d, t, n))
            last[d] = t
    return counts, sorted(fired)


def frame(spark, events):
    return spark.createDataFrame(events, SCHEMA)


def run(spark, events, **rule):
    df = frame(spark, events)
    counts = {(r["partition"], r["offset"]): r["window_count"]
              for r in alerts.district_trailing_counts(df, rule.get("window", alerts.WINDOW)).collect()}
    fired = sorted((r["district"], r["alert_time"].replace(tzinfo=timezone.utc), r["event_count"])
                   for r in alerts.district_alerts(df, **rule).collect())
    return counts, fired


def fixture_events():
    """District A: closed window and cooldown edge; B: equal times; C: never above 5."""
    spec = {"A": [0, 10, 20, 30, 40, 50, 60, 109, 110, 300, 301, 700], "B": [0] * 7, "C": [0, 1, 2, 3, 4]}
    events, offset = [], 0
    for district, seconds in spec.items():
        for s in seconds:
            events.append((0, offset, district, T0 + timedelta(seconds=s)))
            offset += 1
    return events


def test_hand_fixture(spark):
    counts, fired = run(spark, fixture_events())
    by_district = {}
    for (_, o), n in sorted(counts.items()):
        by_district.setdefault(fixture_events()[o][2], []).append(n)
    assert by_district["A"] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10, 1]
    assert by_district["B"] == [1, 2, 3, 4, 5, 6, 7]
    assert by_district["C"] == [1, 2, 3, 4, 5]
    def at(seconds):
        return T0 + timedelta(seconds=seconds)
    assert fired == sorted([("A", at(50), 6), ("A", at(110), 9), ("A", at(300), 10), ("B", at(0), 6)])


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_many_events_match_a_closed_form(spark, reuse):
    """210,000 events: in district d one every d + 1 seconds, and d + 1 at each of these times."""
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        n = 70_000
        parts = [spark.range(n * d, n * (d + 1)).select(
            F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(str(d)).alias("district"),
            F.floor((F.col("id") - n * d) / (d + 1)).alias("place")) for d in range(3)]
        events = parts[0].union(parts[1]).union(parts[2]).withColumn(
            "timestamp", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("place") * (F.col("district").cast("int") + 1)))
        rows = alerts.district_trailing_counts(events).select("offset", "district", "window_count").toPandas()
        d = rows["district"].astype(int)
        at = rows["offset"] - n * d
        inside = (at // (d + 1)).clip(upper=300 // (d + 1))  # earlier times of the window
        assert len(rows) == 3 * n and (rows["window_count"] == inside * (d + 1) + at % (d + 1) + 1).all()
        fired = alerts.district_alerts(events).groupBy("district").count().collect()
        # The first breach is the sixth event; from then on an alert falls on every 60th second.
        want = {str(k): len(range(5 // (k + 1) * (k + 1), (n - 1) // (k + 1) * (k + 1) + 1, 60)) for k in range(3)}
        assert dict(map(tuple, fired)) == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_cooldown_blocks_match_one_fold(spark):
    r = random.Random(8)
    times = sorted({r.choice([0, 0, 5000, 9000]) + r.randint(0, 400) for _ in range(300)})
    want, last = [], None
    for t in times:
        if last is None or t >= last + 60:
            want.append(t)
            last = t
    rows = spark.createDataFrame([(0, t, key, T0 + timedelta(seconds=t)) for t in times for key in ("a", None)],
                                 "partition int, offset long, district string, event_time timestamp")
    for block in (60, 77, 3600, 100_000):
        fired = throttle.throttle(rows, block=timedelta(seconds=block)).collect()
        for key in ("a", None):
            assert sorted(row["offset"] for row in fired if row["district"] == key) == want


event_lists = st.lists(
    st.tuples(st.integers(0, 1), st.sampled_from(["1", "2", "10"]), st.integers(0, 2000)),
    min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=event_lists, window=st.sampled_from([30, 120, 300]), threshold=st.integers(1, 4),
       cooldown=st.sampled_from([1, 60, 200]))
def test_matches_model(spark, raw, window, threshold, cooldown):
    events = [(p, i, d, T0 + timedelta(seconds=s)) for i, (p, d, s) in enumerate(raw)]
    want_counts, want_fired = model(events, window, threshold, cooldown)
    counts, fired = run(spark, events, window=timedelta(seconds=window), threshold=threshold,
                        cooldown=timedelta(seconds=cooldown))
    assert counts == want_counts
    assert fired == want_fired


def test_hopping_windows(spark):
    df = frame(spark, [(0, 0, "1", T0 + timedelta(seconds=30)), (0, 1, "1", T0 + timedelta(seconds=61)),
                       (0, 2, "2", T0)])
    got = {(r["district"], r["window_start"].replace(tzinfo=timezone.utc)): r["event_count"]
           for r in windows.hopping_counts(df).collect()}
    # Each event falls in five windows; window starts are whole minutes.
    assert got[("1", T0)] == 2 and got[("1", T0 - timedelta(minutes=4))] == 1
    assert got[("1", T0 + timedelta(minutes=1))] == 1
    assert sum(v for (d, _), v in got.items() if d == "1") == 10
    assert len([k for k in got if k[0] == "2"]) == 5


def test_alert_shapes(spark):
    df = frame(spark, fixture_events())
    found = alerts.district_alerts(df)
    docs = alerts.alert_documents(found)
    assert docs.columns == ["district", "event_count", "threshold", "timestamp", "severity"]
    texts = {r["timestamp"] for r in docs.collect()}
    assert "2024-01-01T00:00:50" in texts
    frac = spark.createDataFrame([(T0 + timedelta(microseconds=1500),)], "t timestamp")
    from beatline.functions.expressions import iso_timestamp
    assert frac.select(iso_timestamp(F.col("t"))).first()[0] == "2024-01-01T00:00:00.001500"


@pytest.mark.parametrize("rule", [{}, {"window": timedelta(hours=24), "cooldown": timedelta(seconds=17280)}])
def test_runs_on_real_feed(spark, rule):
    from beatline.sources import tables

    from .conftest import data_dir
    feed = tables.read_feed(spark, data_dir("sf0.001"))
    assert alerts.strict_alerts(feed, **rule).count() >= 0


def test_alert_payloads_are_the_counted_messages(spark):
    from beatline.sources import tables

    from .conftest import data_dir
    feed = tables.read_feed(spark, data_dir("sf0.001"))
    found = alerts.alert_payloads(feed, threshold=2)
    counts = found.groupBy("district", "alert_time").count()
    raised = alerts.strict_alerts(feed, threshold=2).select("district", "alert_time", "event_count")
    assert counts.exceptAll(raised).isEmpty() and raised.exceptAll(counts).isEmpty() and not raised.isEmpty()
    assert found.join(feed, ["partition", "offset", "value"]).where(
        "timestamp BETWEEN alert_time - INTERVAL 5 MINUTES AND alert_time").count() == found.count()


def executed_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_alert_payloads_send_no_table_whole_to_the_driver(spark):
    """Also tables that look small are sorted: their size is a guess that real feeds exceed."""
    feed = spark.createDataFrame([(0, n, T0, message("1")) for n in range(4)], "partition int, offset long, timestamp timestamp, value string")
    assert "Broadcast" not in executed_plan(alerts.alert_payloads(feed, threshold=2))


def test_alert_case_records_send_no_table_whole_to_the_driver(spark):
    messages = spark.createDataFrame([("1", T0, 0, 1, "A1")], "district string, alert_time timestamp, partition int, offset long, case_number string")
    incidents = spark.createDataFrame([("A1", "12/30/2023 10:00:00 AM", 7, "THEFT", True)],
                                      "case_number string, updated_on string, id long, primary_type string, arrest boolean")
    found = asof.alert_case_records(messages, incidents)
    assert "Broadcast" not in executed_plan(found)
    assert found.first()["incident_id"] == 7
