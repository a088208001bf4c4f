"""Publishing incident messages to the topic.

The live topic is Kafka (``kafka_options`` with ``kafka.bootstrap.servers``);
messages are unkeyed.  Without Kafka options the topic is a folder of Parquet
message files with the Kafka source's columns, which the stream readers accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_messages(messages: DataFrame, topic: str, kafka_options: dict | None = None,
                     folder: str | None = None) -> None:
    """Append ``messages`` (a ``value`` column, optional ``line``) to the topic.

    In a folder topic, partition 0 holds the messages and ``offset`` is the
    message's line number minus one, so a line keeps its place.
    """
    if kafka_options is not None:
        messages.select(F.lit(None).cast("string").alias("key"), "value").write.format("kafka") \
            .options(**kafka_options).option("topic", topic).save()
        return
    if folder is None:
        raise ValueError("give kafka_options or a folder")
    offset = (F.col("line") - 1) if "line" in messages.columns else F.monotonically_increasing_id()
    messages.select(offset.cast("long").alias("offset"), F.lit(0).alias("partition"),
                    F.current_timestamp().alias("timestamp"), F.lit(topic).alias("topic"),
                    F.lit(None).cast("string").alias("key"), F.col("value").cast("string").alias("value")) \
        .write.mode("append").parquet(folder)
