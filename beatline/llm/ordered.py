"""Running totals along a global order, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType

from beatline.session import new_run_dir


def written(rows: DataFrame, job: str) -> DataFrame:
    """The rows as Parquet files below the shared folder, for tables with long values."""
    path = new_run_dir(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


@F.pandas_udf(LongType())
def total_before(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """For each row the total of the rows before it in its partition."""
    total = 0
    for part in parts:
        ends = part.cumsum() + total
        yield ends - part
        total = int(ends.iloc[-1]) if len(ends) else total


def along_order(rows: DataFrame, order: list[Column], amount: Column, job: str) -> DataFrame:
    """The rows with ``before``, the total of ``amount`` over all rows that come earlier in ``order``.

    The rows are sorted into ranges; each range sums up by itself, and only the ranges'
    totals are summed one after the other.  ``order`` should leave no large ties, so that
    ranges can be cut anywhere.
    """
    sorted_rows = written(
        rows.withColumn("_amount", amount).orderBy(*order)
        .select("*", F.spark_partition_id().alias("_range")).withColumn("_within", total_before("_amount")), job)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sorted_rows.groupBy("_range").agg(F.sum("_amount").alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    return (sorted_rows.join(F.broadcast(ranges), "_range")  # one row for each range
            .withColumn("before", F.col("_start") + F.col("_within")).drop("_range", "_amount", "_within", "_start"))
