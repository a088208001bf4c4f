"""Nearest sites, as-of records, late messages and bursts on small inputs with known results."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from beatline.operators import asof
from beatline.sources import schemas
from beatline.streaming import arrest_matches

from .test_stream import message

T0 = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)


def test_last_record_across_spans_of_time(spark):
    r = random.Random(5)
    at = lambda: T0 + timedelta(days=r.randint(0, 400), hours=r.choice([0, 0, 5]))
    records = [(r.choice("abc"), at(), n) for n in range(60)] + [(None, T0, -1), ("a", None, -2)]
    rows = [(n, r.choice("abcd"), at()) for n in range(200)] + [(900, None, at()), (901, "a", None)]
    got = asof.last_record(spark.createDataFrame(rows, "n int, key string, t timestamp"),
                           spark.createDataFrame(records, "key string, since timestamp, v int"), "key", "t", "since").collect()
    assert len(got) == len(rows)
    by_n = {row.n: row.record for row in got}
    for n, key, t in rows:
        before = [(since, v) for k, since, v in records if k == key and k and since and t and since <= t]
        found = by_n[n]
        if not before:
            assert found is None
        else:
            latest = max(since for since, _ in before)
            assert found.v in [v for since, v in before if since == latest]


def delayed_rows():
    """Made-up messages: some hours late, some exactly at the limit, many received at one instant."""
    r, rows = random.Random(6), []
    for n in range(300):
        received = T0 + timedelta(seconds=20 * (n // 3))
        late = r.choice([0, 0, 0, 1, 600, 620, 7200, -30])
        rows.append((n, n % 2, received - timedelta(seconds=late), received, "t", None, r.choice([message(r.choice("12")), "{}"])))
    return rows


def streamed(spark, rows, schema, folder, files):
    """The rows as a stream that delivers one of ``files`` files in each micro-batch."""
    for n in range(files):
        spark.createDataFrame(rows[n::files], schema).coalesce(1).write.parquet(f"{folder}/part-{n}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part-*")


def test_arrests_match_whichever_side_comes_first(spark, scratch):
    crime = lambda id_, case, date: tuple({"id": id_, "case_number": case, "date": date}.get(f.name) for f in schemas.INCIDENTS)
    arrest = lambda cb, case, date: tuple({"cb_no": cb, "case_number": case, "arrest_date": date}.get(f.name) for f in schemas.ARRESTS)
    crimes = [crime(1, "A", "06/01/2024 10:00:00 AM"), crime(1, "A", "06/01/2024 10:00:00 AM"), crime(2, None, "06/01/2024 10:00:00 AM"),
              crime(3, "B", "06/01/2024 10:00:00 AM"), crime(4, "A", "bad")]
    arrests = [arrest("x", "A", "07/01/2024 10:00:00 AM"), arrest("y", "A", "07/01/2024 10:00:01 AM"), arrest("z", "A", "06/01/2024 10:00:00 AM"),
               arrest("v", None, "06/01/2024 10:00:00 AM"), arrest("x", "A", "07/01/2024 10:00:00 AM"), arrest("w", "B", "05/31/2024 10:00:00 AM")]
    for first, second in (("i", "a"), ("a", "i")):
        root = f"{scratch}/{first}"
        spark.createDataFrame(crimes[:1], schemas.INCIDENTS).write.parquet(f"{root}/i/0")
        spark.createDataFrame(arrests[:1], schemas.ARRESTS).write.parquet(f"{root}/a/0")
        for side in (first, second):  # a stop and a restart lie between the two deliveries
            rows, schema = (crimes, schemas.INCIDENTS) if side == "i" else (arrests, schemas.ARRESTS)
            spark.createDataFrame(rows[1:], schema).write.parquet(f"{root}/{side}/1")
            read = lambda kind, schema: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/{kind}/*")
            arrest_matches.start_match_query(read("i", schemas.INCIDENTS), read("a", schemas.ARRESTS), f"{root}/out", f"{root}/chk").awaitTermination()
        assert sorted((row.id, row.cb_no) for row in arrest_matches.read_matches(spark, f"{root}/out").collect()) == [(1, "x"), (1, "z")]


def plain_hotspots(rows: list[tuple[float, float]], radius: float, least: int) -> list[tuple]:
    copies = Counter(rows)
    points = list(copies)
    near = [[j for j, q in enumerate(points) if (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= radius ** 2] for p in points]
    core, group = [sum(copies[points[j]] for j in n) >= least for n in near], {}
    order = sorted((i for i in range(len(points)) if core[i]), key=lambda i: (points[i][1], points[i][0]))
    for start in order:
        if start not in group:
            number, todo = len(set(group.values())), [start]
            while todo:
                i = todo.pop()
                if i not in group:
                    group[i] = number
                    todo += [j for j in near[i] if core[j]]
    away = lambda i, j: (points[i][0] - points[j][0]) ** 2 + (points[i][1] - points[j][1]) ** 2
    border = [min(((away(i, j), group[j]) for j in near[i] if core[j]), default=(0, None))[1] for i in range(len(points))]
    return [(*p, core[i], group.get(i, border[i])) for i, p in enumerate(points)]
