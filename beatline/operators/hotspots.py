"""Spatial hotspots: k-means over incident coordinates.

Located incidents (both coordinates present and not NaN; no range check, so
far-off points take part) are clustered by MLlib's k-means on raw (latitude,
longitude) degrees with Euclidean distance.

MLlib's k-means|| start samples each partition with a seed derived from the
partition index, so the same rows split differently give different clusters.
The input is therefore hash-partitioned by row content into a count of
partitions that depends only on the data, and sorted within each partition,
before fitting.  Centres are then numbered by latitude, then longitude, and
every point is labelled with its nearest centre by a plain column expression
(ties go to the lower number).

MLlib may stop at its iteration cap before labels settle, so the fit is
followed by distributed Lloyd rounds (assign with a column expression, average
per cluster, bring the ``k`` means to the driver) until every centre equals the
mean of the points nearest to it.  The published labels are then consistent:
each point carries its nearest centre, and each centre is its cluster's mean.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per partition fed to the k-means fit.
ROWS_PER_FIT_PARTITION = 20_000


def located_incidents(incidents: DataFrame) -> DataFrame:
    """id, latitude, longitude of incidents with both coordinates (not null, not NaN)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return incidents.where(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)) \
        .select("id", "latitude", "longitude")


def fit_input(located: DataFrame) -> DataFrame:
    """Located points partitioned by content into a count that depends only on the
    data, sorted within partitions, with a ``features`` vector column."""
    rows = located.count()
    parts = max(1, math.ceil(rows / ROWS_PER_FIT_PARTITION))
    stable = located.select("id", "latitude", "longitude") \
        .repartition(parts, "id", "latitude", "longitude") \
        .sortWithinPartitions("id", "latitude", "longitude")
    return VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(stable)


def fit_centres(points: DataFrame, k: int = 10, seed: int = 1, max_iter: int = 1000,
                tol: float = 1e-9) -> list[tuple[float, float]]:
    """Fit MLlib k-means on ``fit_input`` rows and return the centres sorted by
    (latitude, longitude).  Only the ``k`` centres reach the driver."""
    if points.isEmpty():
        return []
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features").fit(points)
    return sorted((float(c[0]), float(c[1])) for c in model.clusterCenters())


def refine_centres(located: DataFrame, centres: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Lloyd rounds from ``centres`` until every centre is the mean of the points nearest to it.

    Equal points are counted once for all rounds.  Each round lowers the sum of squared
    distances, so groupings don't come back and the rounds end by themselves; should rounding
    make centres swing between places a hair apart, the first repetition ends them.  A centre
    that attracts no point keeps its place.  Returns centres sorted by (latitude, longitude).
    """
    centres, seen = sorted(centres), set()
    if not centres:
        return centres
    points = located.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        while tuple(centres) not in seen:
            seen.add(tuple(centres))
            labelled = points.withColumn("cluster_id", nearest_centre(F.col("latitude"), F.col("longitude"), centres))
            mean = lambda name: (F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name)
            means = {r["cluster_id"]: (r["latitude"], r["longitude"])
                     for r in labelled.groupBy("cluster_id").agg(mean("latitude"), mean("longitude")).collect()}
            # Sums of fractions depend a little on their order; what is left after rounding doesn't.
            centres = sorted(tuple(round(v, 12) for v in means.get(i, c)) for i, c in enumerate(centres))
    finally:
        points.unpersist()
    return centres


def nearest_centre(lat: F.Column, lon: F.Column, centres: list[tuple[float, float]]) -> F.Column:
    """Number of the nearest centre; the lower number wins a tie."""
    candidates = [F.struct(((lat - F.lit(c_lat)) ** 2 + (lon - F.lit(c_lon)) ** 2).alias("d"),
                           F.lit(i).alias("i"))
                  for i, (c_lat, c_lon) in enumerate(centres)]
    best = candidates[0] if len(candidates) == 1 else F.least(*candidates)
    return best["i"].cast("int")


def assign_hotspots(located: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """Every located row with ``cluster_id``."""
    return located.select("id", "latitude", "longitude",
                          nearest_centre(F.col("latitude"), F.col("longitude"), centres).alias("cluster_id"))


def hotspot_clusters(incidents: DataFrame, k: int = 10, seed: int = 1, max_iter: int = 1000,
                     tol: float = 1e-9) -> DataFrame:
    """id, latitude, longitude, cluster_id for every located incident row."""
    located = located_incidents(incidents)
    # One cached copy serves the fit and the refinement (MLlib does not cache an input
    # that is already cached); the labels come from a fresh pass.
    points = fit_input(located).persist()
    try:
        centres = refine_centres(points, fit_centres(points, k, seed, max_iter, tol))
    finally:
        points.unpersist()
    return assign_hotspots(located, centres)


def hotspot_centroids(clusters: DataFrame) -> DataFrame:
    """Per cluster: the mean of its points and its row count."""
    return clusters.groupBy("cluster_id").agg(F.avg("latitude").alias("latitude"),
                                              F.avg("longitude").alias("longitude"),
                                              F.count(F.lit(1)).alias("incident_count"))


def hotspot_sample(clusters: DataFrame, n: int = 100) -> DataFrame:
    """The stored map table: the ``n`` lowest-id labelled points (a top-k)."""
    return clusters.orderBy("id", "latitude", "longitude", "cluster_id").limit(n) \
        .select("cluster_id", "latitude", "longitude")


LOCATED_INCIDENTS_SQL = """
SELECT id, latitude, longitude FROM incidents
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
"""
