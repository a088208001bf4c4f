"""Streaming jobs on a small replayed feed: equal to batch across micro-batches,
restarts and retries."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from beatline.sources import schemas
from beatline.streaming import feed_stream

T0 = datetime(2024, 6, 1, tzinfo=timezone.utc)
END = "replay-end"


def message(district, case="JX") -> str:
    # Made-up incident message for the test.
    return json.dumps({"CASE NUMBER": case, "DATE": "06/01/2024 10:00:00 AM", "BLOCK": "001XX W TEST ST",
                       "PRIMARY TYPE": "THEFT", "DISTRICT": district, "ARREST": "false",
                       "LATITUDE": "41.8", "LONGITUDE": "-87.6"})


def feed_rows():
    """Bursts in districts 1 and 2, equal times, invalid messages, and arrival
    times that step back a few seconds."""
    rows, offset = [], 0
    plan = [("1", s) for s in [0, 5, 10, 12, 14, 16, 18, 70, 71, 72, 130, 131, 132, 133, 134, 135, 200]]
    plan += [("2", 40)] * 7 + [("2", s) for s in [100, 101, 102, 103, 104, 105, 106, 400, 401]]
    plan += [(" 2", 41)] * 6
    plan.sort(key=lambda p: p[1])
    for district, second in plan:
        rows.append((offset, 0, T0 + timedelta(seconds=second), "incidents", None, message(district)))
        offset += 1
    # Out of order within a few seconds, and rejects.
    rows.append((offset, 1, T0 + timedelta(seconds=13), "incidents", None, message("1")))
    rows.append((offset + 1, 1, T0 + timedelta(seconds=20), "incidents", None, "{bad"))
    rows.append((offset + 2, 1, T0 + timedelta(seconds=21), "incidents", None, "{}"))
    return rows


def stage(spark, rows, source, index):
    spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.parquet(f"{source}/chunk-{index:03d}")


def end_marker(last):
    return [(0, -1, last + timedelta(days=1), END, None, None)]


def replay(spark, root, start, rows, chunks=6, marker=True):
    """Stage the first half, drain, restart with the rest; returns all progress reports."""
    # Arrival order: partition 1 lags five seconds behind its timestamps, so its
    # messages reach the query after later-stamped ones.
    rows = sorted(rows, key=lambda r: (r[2] + timedelta(seconds=5 * r[1]), r[1], r[0]))
    size = -(-len(rows) // chunks)
    parts = [rows[i:i + size] for i in range(0, len(rows), size)]
    source, progress = f"{root}/source", []
    half = len(parts) // 2
    for i in range(half):
        stage(spark, parts[i], source, i)

    def drain():
        q = start(feed_stream.read_feed_stream(spark, f"{source}/chunk-*", max_per_trigger=1), root)
        q.awaitTermination()
        progress.extend(q.recentProgress)
    drain()
    for i in range(half, len(parts)):
        stage(spark, parts[i], source, i)
    if marker:
        stage(spark, end_marker(max(r[2] for r in rows)), source, len(parts))
    drain()
    return progress


def alert_set(df):
    return sorted((r["district"], r["alert_time"].replace(tzinfo=timezone.utc) if r["alert_time"].tzinfo is None
                   else r["alert_time"], r["event_count"]) for r in df.collect())


RULE = {"window": timedelta(seconds=60), "threshold": 3, "cooldown": timedelta(seconds=30)}


def test_archive_keeps_every_message_once(spark, scratch):
    rows = feed_rows()

    def start(messages, root):
        return feed_stream.archive_stream(messages, f"{root}/archive", f"{root}/checkpoint")
    replay(spark, scratch, start, rows, marker=False)
    archived = feed_stream.read_archive(spark, f"{scratch}/archive")
    assert archived.count() == len(rows)
    assert archived.select("partition", "offset").distinct().count() == len(rows)
    assert sorted(r["value"] or "" for r in archived.collect()) == sorted(r[5] or "" for r in rows)


def test_latest_start_skips_existing_messages(spark, scratch):
    stage(spark, feed_rows(), f"{scratch}/source", 0)
    messages = feed_stream.read_feed_stream(spark, f"{scratch}/source/chunk-*", starting="latest",
                                            start_marker_dir=f"{scratch}/start")
    q = messages.writeStream.format("parquet").option("path", f"{scratch}/out") \
        .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.schema(schemas.FEED).parquet(f"{scratch}/out").count() == 0


def test_publish_stream_from_export_files(spark, scratch):
    import os
    headers = ["Case Number", "Date", "Block", "Primary Type", "District", "Arrest", "Latitude", "Longitude"]
    os.makedirs(f"{scratch}/exports")
    for n, lines in enumerate([3, 4]):
        with open(f"{scratch}/exports/part-{n}.csv", "w", encoding="utf-8") as fh:
            fh.write(",".join(headers) + "\n")
            for i in range(lines):
                fh.write(f"C{n}{i},06/01/2024 10:00:00 AM,B,THEFT,{i},false,41.8,-87.6\n")
    exports = feed_stream.read_export_stream(spark, f"{scratch}/exports", headers, max_files_per_trigger=1)
    q = feed_stream.publish_stream(exports, "incidents", f"{scratch}/checkpoint", folder=f"{scratch}/topic")
    q.awaitTermination()
    topic = spark.read.parquet(f"{scratch}/topic")
    assert topic.count() == 7
    assert topic.select("offset").distinct().count() == 7
    cases = sorted(json.loads(r["value"])["CASE NUMBER"] for r in topic.collect())
    assert cases == ["C00", "C01", "C02", "C10", "C11", "C12", "C13"]
    messages = feed_stream.read_feed_stream(spark, f"{scratch}/topic")
    assert messages.isStreaming


def test_latest_start_delivers_later_messages_across_restart(spark, scratch):
    from datetime import datetime as dt
    source = f"{scratch}/source"
    stage(spark, feed_rows(), source, 0)

    def drain():
        messages = feed_stream.read_feed_stream(spark, f"{source}/chunk-*", starting="latest",
                                                start_marker_dir=f"{scratch}/start")
        q = messages.writeStream.format("parquet").option("path", f"{scratch}/out") \
            .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
        q.awaitTermination()
    drain()
    later = dt.now(timezone.utc) + timedelta(hours=1)
    stage(spark, [(1000 + i, 0, later + timedelta(seconds=i), "incidents", None, message("4")) for i in range(3)],
          source, 1)
    drain()
    out = spark.read.schema(schemas.FEED).parquet(f"{scratch}/out")
    assert sorted(r["offset"] for r in out.collect()) == [1000, 1001, 1002]


def test_republished_batch_replaces_its_messages(spark, scratch):
    export = spark.createDataFrame([("C1", "7"), ("C2", "8")], ["Case Number", "District"])
    publish = feed_stream._publish_batch("incidents", f"{scratch}/topic")
    publish(export, 5)
    publish(export, 5)
    publish(export.limit(1), 6)
    topic = spark.read.parquet(f"{scratch}/topic")
    assert topic.count() == 3
    assert sorted(r["offset"] for r in topic.collect()) == [5 << 40, (5 << 40) + 1, 6 << 40]
