"""The incident topic as a stream, and publishing incident exports to it.

The live source is Kafka (``kafka.bootstrap.servers`` in ``kafka_options``).
A folder that receives Parquet files of feed messages (same columns as the
Kafka source) serves for replays and tests.  Progress is kept in the query's
checkpoint, so a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from beatline.operators import events as event_ops
from beatline.session import configure_session
from beatline.sources.csv_exports import CSV_OPTIONS, with_line_numbers
from beatline.sources.schemas import FEED


def _start_position_ms(spark: SparkSession, marker_dir: str) -> int:
    """The wall-clock start of a query begun at "latest", fixed on its first start."""
    try:
        return int(spark.read.json(marker_dir).first()["start_ms"])
    except Exception as missing:  # first start: record it
        if "PATH_NOT_FOUND" not in str(missing) and "does not exist" not in str(missing):
            raise
    start_ms = int(time.time() * 1000)
    spark.createDataFrame([(start_ms,)], "start_ms long").coalesce(1).write.mode("errorifexists").json(marker_dir)
    return start_ms


def read_feed_stream(spark: SparkSession, source: str, starting: str = "earliest",
                     max_per_trigger: int | None = None, kafka_options: dict | None = None,
                     start_marker_dir: str | None = None) -> DataFrame:
    """Messages of the incident topic: offset, partition, timestamp, topic, key, value.

    ``source`` is a topic name when ``kafka_options`` is given, else a folder (or
    glob) of Parquet message files.  ``starting`` is ``earliest`` or ``latest``;
    for folders, ``latest`` keeps only messages whose timestamp is after the
    query's first start, which is recorded in ``start_marker_dir``.
    """
    configure_session(spark)
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").options(**kafka_options) \
            .option("subscribe", source).option("startingOffsets", starting)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        raw = reader.load()
        return raw.select("offset", "partition", "timestamp", "topic", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(FEED)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    messages = reader.parquet(source)
    if starting == "latest":
        if not start_marker_dir:
            raise ValueError("a folder source started at 'latest' needs start_marker_dir")
        start_ms = _start_position_ms(spark, start_marker_dir)
        messages = messages.where(F.col("timestamp") > F.timestamp_millis(F.lit(start_ms)))
    return messages


def archive_stream(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Append every raw message (partition, offset, timestamp, value) to a Parquet
    archive.  The file sink commits each batch once through its own log, so a
    restart neither loses nor repeats a message."""
    writer = messages.select("partition", "offset", "timestamp", "value").writeStream \
        .format("parquet").option("path", folder).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's contents (only files committed by the sink's log are read)."""
    return spark.read.schema("partition int, offset long, timestamp timestamp, value string").parquet(folder)


def read_export_stream(spark: SparkSession, folder: str, headers: list[str],
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Incident export files arriving in ``folder`` as a stream, every field as text.

    A stream needs its schema up front, so ``headers`` names the export's
    columns in file order; each file's own header line is skipped.
    """
    schema = StructType([StructField(h, StringType()) for h in headers])
    reader = spark.readStream.schema(schema).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def _publish_batch(topic: str, folder: str):
    def publish(export: DataFrame, batch_id: int) -> None:
        numbered = with_line_numbers(export)
        payload = event_ops.event_payload(numbered, keep=["line"])
        messages = payload.select(
            (F.lit(batch_id).cast("long") * F.lit(1 << 40) + F.col("line") - 1).alias("offset"),
            F.lit(0).alias("partition"), F.current_timestamp().alias("timestamp"), F.lit(topic).alias("topic"),
            F.lit(None).cast("string").alias("key"), event_ops.encode_event(payload).alias("value"))
        messages.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder)
    return publish


def publish_stream(exports: DataFrame, topic: str, checkpoint: str, kafka_options: dict | None = None,
                   folder: str | None = None, trigger: dict | None = None):
    """Publish one unkeyed JSON message per export line as files arrive.

    To Kafka with ``kafka_options``; otherwise to a folder topic, where each
    micro-batch is written under its batch id (a replayed batch replaces its
    own messages) and offsets are ``batch_id * 2**40 + line - 1``.
    """
    writer_trigger = trigger or {"availableNow": True}
    if kafka_options is not None:
        payload = event_ops.event_payload(exports)
        return payload.select(F.lit(None).cast("string").alias("key"), event_ops.encode_event(payload).alias("value")) \
            .writeStream.format("kafka").options(**kafka_options).option("topic", topic) \
            .option("checkpointLocation", checkpoint).trigger(**writer_trigger).start()
    if folder is None:
        raise ValueError("give kafka_options or a folder")
    return exports.writeStream.foreachBatch(_publish_batch(topic, folder)) \
        .option("checkpointLocation", checkpoint).trigger(**writer_trigger).start()
