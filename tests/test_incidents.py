"""Revision merging and k-means hotspots."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from beatline.operators import hotspots, revisions
from beatline.sources import schemas, tables

from .conftest import data_dir


def incident(id_, updated, arrest, district="1"):
    values = {f.name: None for f in schemas.INCIDENTS.fields}
    values.update(id=id_, updated_on=updated, arrest=arrest, district=district)
    return tuple(values[f.name] for f in schemas.INCIDENTS.fields)


def test_latest_versions(spark):
    df = spark.createDataFrame([
        incident(1, "01/02/2024 10:00:00 AM", False),
        incident(1, "01/03/2024 10:00:00 AM", True),
        incident(1, "not a date", False),
        incident(2, None, True), incident(2, None, True),
        incident(3, "01/02/2024 10:00:00 PM", True), incident(3, "01/02/2024 10:00:00 AM", False),
    ], schemas.INCIDENTS)
    got = {r["id"]: (r["updated_on"], r["arrest"]) for r in revisions.latest_versions(df).collect()}
    assert got == {1: ("01/03/2024 10:00:00 AM", True), 2: (None, True), 3: ("01/02/2024 10:00:00 PM", True)}
    assert revisions.latest_versions(df).columns == df.columns


def test_hotspots_ignore_partitioning(spark):
    incidents = tables.read_incidents(spark, data_dir("sf0.001"))
    a = hotspots.hotspot_clusters(incidents)
    b = hotspots.hotspot_clusters(incidents.repartition(7, "district"))
    key = ["id", "latitude", "longitude", "cluster_id"]
    assert a.select(key).exceptAll(b.select(key)).count() == 0
    centroids = hotspots.hotspot_centroids(a)
    assert centroids.agg(F.sum("incident_count")).first()[0] == a.count()
    sample = hotspots.hotspot_sample(a)
    assert sample.count() == min(100, a.count())
