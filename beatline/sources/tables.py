"""Readers for the Parquet tables of a data folder.

A data folder holds one Parquet table per input (``incidents.parquet``,
``arrest_records.parquet`` ...).  Each reader binds the fixed schema, so Spark
prunes columns and pushes filters into the scan; no reader drops a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.expressions import parse_incident_time
from beatline.sources import schemas


def table_path(data_dir: str, stem: str) -> str:
    return f"{data_dir.rstrip('/')}/{stem}.parquet"


def read_table(spark: SparkSession, data_dir: str, stem: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, stem))


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents", schemas.INCIDENTS)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "police_stations", schemas.STATIONS)


def read_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrest_records", schemas.ARRESTS)


def read_violence(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "violence_victims", schemas.VIOLENCE)


def read_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offender_registry", schemas.OFFENDERS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident topic's messages as a static table."""
    return read_table(spark, data_dir, "incident_feed", schemas.FEED)


def with_occurred_at(incidents: DataFrame) -> DataFrame:
    """Add ``occurred_at``, the incident text date parsed as a UTC wall-clock time."""
    return incidents.withColumn("occurred_at", parse_incident_time(F.col("date")))


def load_datasets(spark: SparkSession, data_dir: str, register: bool = True) -> dict[str, DataFrame]:
    """Bind the five batch inputs to their fixed schemas, optionally as temp views.

    Keys are ``incidents``, ``stations``, ``arrests``, ``violence`` and
    ``offenders``; incidents gain ``occurred_at``.  No rows are dropped.
    """
    frames = {name: read_table(spark, data_dir, stem, schema)
              for name, (stem, schema) in schemas.DATASETS.items()}
    frames["incidents"] = with_occurred_at(frames["incidents"])
    if register:
        for name, frame in frames.items():
            frame.createOrReplaceTempView(name)
    return frames


def dataset_row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset with its row count, computed as one Spark job."""
    parts = [frame.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("dataset"), "row_count") for name, frame in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# DuckDB statement stating the row counts of the five inputs.
LOAD_DATASETS_SQL = """
SELECT 'incidents' AS dataset, count(*) AS row_count FROM incidents
UNION ALL SELECT 'stations', count(*) FROM police_stations
UNION ALL SELECT 'arrests', count(*) FROM arrest_records
UNION ALL SELECT 'violence', count(*) FROM violence_victims
UNION ALL SELECT 'offenders', count(*) FROM offender_registry
"""
