"""How likely recent crimes lead to an arrest, learned from earlier ones.

A logistic regression over what is known when a crime is reported.  Crimes that agree in all
of it are counted before the fit, so its size is bounded by the kinds of crimes, not by the
length of the history.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.expressions import parse_incident_time
from beatline.operators.revisions import latest_versions
from beatline.session import shared_root

TEST_DAYS = 365
HASHED_FEATURES = 1 << 12
PENALTY = 1e-4


def described_crimes(incidents: DataFrame) -> DataFrame:
    """``id``, ``occurred_at``, ``arrest`` and the details that a prediction may rest on, for current dated crimes."""
    at = F.col("occurred_at")
    return latest_versions(incidents).withColumn("occurred_at", parse_incident_time(F.col("date"))) \
        .where("occurred_at IS NOT NULL AND arrest IS NOT NULL").select(
            "id", "occurred_at", F.col("arrest").cast("double").alias("arrest"),
            "primary_type", F.concat_ws("|", "primary_type", "description").alias("description"), "location_description",
            F.col("domestic").cast("string").alias("domestic"), "district", F.floor(F.hour(at) / 6).cast("string").alias("part_of_day"))


def arrest_predictions(incidents: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """``id`` and ``arrest_probability`` of the crimes less than ``test_days`` before the latest one.

    Only earlier crimes are learned from.  Missing details and values not seen before say
    nothing; with no earlier crime at all every probability is one half.
    """
    shared_root(incidents.sparkSession)
    crimes = described_crimes(incidents).checkpoint()
    details = crimes.columns[3:]
    latest = crimes.agg(F.max("occurred_at")).first()[0]
    recent = F.col("occurred_at") > F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {int(test_days)} DAYS")
    earlier = crimes.where(~recent).groupBy("arrest", *details).agg(F.count(F.lit(1)).cast("double").alias("crimes"))
    if latest is None or earlier.isEmpty():
        return crimes.where(recent).select("id", F.lit(0.5).alias("arrest_probability"))
    hasher = FeatureHasher(inputCols=details, outputCol="features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(labelCol="arrest", weightCol="crimes", regParam=PENALTY, maxIter=50).fit(hasher.transform(earlier))
    return model.transform(hasher.transform(crimes.where(recent))).select(
        "id", vector_to_array("probability")[1].alias("arrest_probability"))
