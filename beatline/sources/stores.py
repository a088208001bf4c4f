"""Result tables, the relational alert table and the alert document log.

A store is either a folder on a shared file system (Parquet tables, JSON-lines
documents) or a JDBC database.  Result tables are replaced on every run; alert
stores only ever grow.  Every write to an alert store has a name of its own,
kept in the column ``batch_id``: stream sinks name a micro-batch by query and
number, so a re-executed batch replaces its own rows instead of adding copies,
and other queries and appended rows stay untouched.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

# Fixed schemas of the two alert stores as read back.
ALERT_ROW_SCHEMA = StructType([
    StructField("district", StringType()), StructField("alert_time", TimestampType()),
    StructField("event_count", LongType()), StructField("threshold", IntegerType()),
    StructField("alert_severity_level", StringType())])

ALERT_DOCUMENT_SCHEMA = StructType([
    StructField("district", StringType()), StructField("event_count", LongType()),
    StructField("threshold", IntegerType()), StructField("timestamp", StringType()),
    StructField("severity", StringType())])


@dataclass(frozen=True)
class Store:
    """Where tables live: ``folder`` for files, or ``jdbc_url`` with connection properties."""
    folder: str | None = None
    jdbc_url: str | None = None
    properties: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"


# --- result tables: replaced, never appended ---------------------------------

def write_result(df: DataFrame, name: str, store: Store) -> None:
    """Replace table ``name`` with ``df``."""
    if store.jdbc_url:
        df.write.jdbc(store.jdbc_url, name, mode="overwrite",
                      properties={**store.properties, "truncate": "true"})
    else:
        df.write.mode("overwrite").parquet(store.path(name))


def read_result(spark: SparkSession, name: str, store: Store) -> DataFrame:
    if store.jdbc_url:
        return spark.read.jdbc(store.jdbc_url, name, properties=store.properties)
    return spark.read.parquet(store.path(name))


# --- alert stores: append only ------------------------------------------------

def append_alert_rows(rows: DataFrame, store: Store, table: str = "alerts") -> None:
    """Append alert rows (district, alert_time, event_count, threshold,
    alert_severity_level) to the relational table; earlier rows stay."""
    replace_batch_rows(rows, f"append-{uuid.uuid4().hex}", store, table)


def read_alert_rows(spark: SparkSession, store: Store, table: str = "alerts") -> DataFrame:
    """The relational alert table without any store-assigned id or batch column."""
    cols = [f.name for f in ALERT_ROW_SCHEMA.fields]
    if store.jdbc_url:
        return spark.read.jdbc(store.jdbc_url, table, properties=store.properties).select(*cols)
    return spark.read.schema(ALERT_ROW_SCHEMA).parquet(store.path(table)).select(*cols)


def append_alert_documents(documents: DataFrame, store: Store, log: str = "alert_logs") -> None:
    """Append alert documents as JSON lines; earlier documents stay."""
    replace_batch_documents(documents, f"append-{uuid.uuid4().hex}", store, log)


def read_alert_documents(spark: SparkSession, store: Store, log: str = "alert_logs") -> DataFrame:
    """The document log read with its fixed schema; any store id or batch folder
    column is left out."""
    return spark.read.schema(ALERT_DOCUMENT_SCHEMA).json(store.path(log)) \
        .select(*[f.name for f in ALERT_DOCUMENT_SCHEMA.fields])


# --- per-batch idempotent writes for stream sinks ----------------------------

def replace_batch_rows(rows: DataFrame, batch: str, store: Store, table: str) -> None:
    """Write the alert rows of ``batch`` so that writing the batch again adds nothing.

    Files: the rows form partition ``batch_id=...``, replaced as a whole.
    JDBC: the batch is written in one transaction (one partition), and skipped
    when the table already holds rows of that batch.
    """
    tagged = rows.select(*[F.col(f.name).cast(f.dataType) for f in ALERT_ROW_SCHEMA.fields], F.lit(batch).alias("batch_id"))
    if store.jdbc_url:
        spark = rows.sparkSession
        try:
            done = not spark.read.jdbc(store.jdbc_url, table, properties=store.properties) \
                .where(F.col("batch_id") == batch).isEmpty()
        except Exception as missing:  # the table does not exist before the first batch
            if "exist" not in str(missing).lower():
                raise
            done = False
        if not done:
            tagged.coalesce(1).write.option("createTableColumnTypes", "batch_id VARCHAR(128)") \
                .jdbc(store.jdbc_url, table, mode="append", properties=store.properties)
        return
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch_id").parquet(store.path(table))


def replace_batch_documents(documents: DataFrame, batch: str, store: Store, log: str) -> None:
    """Write the documents of ``batch`` under ``batch_id=...``, replacing a previous attempt."""
    documents.select(*[F.col(f.name).cast(f.dataType) for f in ALERT_DOCUMENT_SCHEMA.fields], F.lit(batch).alias("batch_id")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").json(store.path(log))
