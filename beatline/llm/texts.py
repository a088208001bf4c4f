"""Small text helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from beatline.session import shared_root

# The ASCII white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Texts go to Python in batches of at most this size, so one batch of very long texts
# doesn't fill a worker's memory.
BATCH_BYTES = "16m"


def bound_batches(spark: SparkSession) -> None:
    """Bound the session's Arrow batches by bytes, not only by rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``, for a session with bounded batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_text(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stored(rows: DataFrame) -> DataFrame:
    """The rows, computed once and written to the shared checkpoint folder.

    Later reads don't depend on the executors that made them.  Spark deletes the files
    with the DataFrame when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_root(rows.sparkSession)
    return rows.checkpoint()
