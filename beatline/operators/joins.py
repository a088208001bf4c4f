"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reducers over which rows with a null join key are spread.
NULL_KEY_SPREAD = 256


def unbounded(table: DataFrame) -> DataFrame:
    """``table`` for a join in which it is sorted, never sent whole to the driver and every executor.

    Spark guesses sizes from compressed files.  Behind filters, groups and exploded arrays the
    guess can be far too low, so a table that grows with the input must not be left to it.
    """
    return table.hint("merge")


def left_join_skipping_null_keys(left: DataFrame, right: DataFrame, key: str,
                                 spread: int = NULL_KEY_SPREAD) -> DataFrame:
    """Left outer equi-join on ``key`` that keeps null keys from piling onto one reducer.

    A null key never matches, yet a plain shuffle join sends every null-key row
    to the same reducer, one huge task when many keys are missing.  The join
    therefore also matches on a salt column: 0 for every right row and every
    keyed left row, a random bucket in ``[0, spread)`` for null-key left rows.
    Keyed rows join exactly as before; null-key rows spread over ``spread``
    reducers (copies of one row included) and come out with null right-hand
    columns.  One scan of each side, no extra pass.  Spark recomputes a
    randomly keyed shuffle as a whole stage after a lost executor, so the result
    stays exact under failures.
    """
    salt = F.when(F.col(key).isNull(), F.floor(F.rand(29) * spread)).otherwise(F.lit(0)).cast("int")
    salted_left = left.withColumn("_null_salt", salt)
    salted_right = right.where(F.col(key).isNotNull()).withColumn("_null_salt", F.lit(0))
    joined = salted_left.join(salted_right, [key, "_null_salt"], "left")
    return joined.select(*left.columns, *[c for c in right.columns if c != key])
