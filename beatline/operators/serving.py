"""Dashboard and command-line reads of stored results.

Every read is a top-k (``TakeOrderedAndProject``) or a limit over a stored
table, so it never sorts more than ``n`` rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.operators.arrests import ranked_top


def latest_alerts(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest alerts (ties by district), ranked."""
    order = [F.col("alert_time").desc(), F.col("district").asc_nulls_last()]
    return ranked_top(alerts, n, order).select("rank", "district", "alert_time", "event_count", "threshold")


def dashboard_live_alerts(documents: DataFrame, n: int = 10) -> DataFrame:
    """The alert panel: the ``n`` newest alert documents, shown sorted by district
    as text (so ``10`` precedes ``2``) and newest first within a district."""
    docs = documents.withColumn("_time", F.try_to_timestamp(F.col("timestamp")))
    newest = docs.orderBy(F.col("_time").desc(), F.col("district").asc_nulls_last()).limit(n)
    shown = [F.col("district").asc_nulls_last(), F.col("_time").desc()]
    return newest.withColumn("rank", F.row_number().over(Window.orderBy(*shown)).cast("int")) \
        .select("rank", "district", "timestamp", "event_count", "threshold")


def result_preview(result: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a stored result, as the command-line check prints them."""
    return result.limit(n)


def hotspot_map_points(hotspots: DataFrame, n: int = 1000) -> DataFrame:
    """Up to ``n`` stored hotspot points as lat, lon and cluster_id."""
    return hotspots.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                           "cluster_id").limit(n)
