"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, up to ``max_repeats`` rounds of
them.  A queued document finishes at its source's words so far, divided by the source's
weight.  All queues are merged by finish time and cut where the total budget, the size of
the whole corpus, is used up.  A source that runs out early leaves its share to the others
in proportion to their weights.

Running totals never put a source into one task: each source is dealt into slots of about
``SLOT_ROWS`` shuffled documents, and only slot totals are summed along the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from beatline.llm.texts import stored, whole_text

WORD = r"[^\x20\x09-\x0D]+"
SLOT_ROWS = 10_000


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3), source_col: str = "source") -> DataFrame:
    """``source`` and ``weight``: the weights of ``cycle`` in turn, sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select(F.col(source_col).alias("source")).distinct().select(
        "source", F.element_at(weights, (place % len(cycle) + 1).cast("int")).alias("weight"))


def source_targets(sized: DataFrame, weights: DataFrame, max_repeats: int) -> DataFrame:
    """One row per source: its size, weight, slots and target in words.

    The total of all sizes is shared by weight; no target exceeds ``max_repeats`` times the
    source's size, and what is left over is shared again.  With the sources in the order in
    which they reach their limit, the common level is the greatest of the levels that each
    number of limited sources would give.
    """
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(onward)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.ceil(F.count(F.lit(1)) / SLOT_ROWS).alias("slots"))
    return (
        totals.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("level", level).withColumn("level", F.max("level").over(everything))
        .select(F.col("source").alias("_source"), "source_size", "weight", "slots",
                F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def queued(sized: DataFrame, targets: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Each document with ``used``: its source's words up to and including it, in shuffled order."""
    shuffled = F.pmod(F.col("place"), F.lit(1 << 40)) / float(1 << 40)
    dealt = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("slot", F.floor(shuffled * F.col("slots")))
        .withColumn("shuffled", shuffled)
    )
    along = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        dealt.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
        .select(F.col("source").alias("_source"), F.col("slot").alias("_slot"), F.coalesce(F.sum("slot_size").over(along), F.lit(0)).alias("earlier"))
    )
    within = Window.partitionBy("source", "slot").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (
        dealt.join(earlier, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slot") == F.col("_slot")))
        .withColumn("used", F.col("earlier") + F.sum("size").over(within))
        .select("doc_id", "source", "size", "source_size", "weight", "target", "used", *carried)
    )


def finish_time(repeat: int | Column) -> Column:
    return (F.col("source_size") * repeat + F.col("used")) / F.col("weight")


def closing_time(queue: DataFrame, max_repeats: int) -> float:
    """The finish time at which the merged queues have used up the budget."""
    merged = stored(
        queue.where("size > 0")
        .select("size", F.explode(F.array(*[finish_time(r) for r in range(max_repeats)])).alias("finish"))
        .repartitionByRange("finish").withColumn("part", F.spark_partition_id()))
    budget = queue.agg(F.sum("size")).first()[0] or 0
    along = Window.orderBy("part")
    parts = merged.groupBy("part").agg(F.sum("size").alias("words")).withColumn("end", F.sum("words").over(along))
    last = parts.where(F.col("end") >= budget).orderBy("part").select("part", F.col("end") - F.col("words")).first()
    if last is None:
        return 0.0
    part, start = last
    so_far = F.lit(start) + F.sum("size").over(Window.partitionBy("part").orderBy("finish"))
    closing = merged.where(F.col("part") == part).withColumn("so_far", so_far).where(F.col("so_far") <= budget)
    before = merged.where(F.col("part") < part)
    return closing.select("finish").union(before.select("finish")).agg(F.max("finish")).first()[0] or 0.0


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 1,
                carried: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has one row (``source``, ``weight`` > 0) for each source; sources without a
    row are left out.  Returns ``doc_id``, ``source``, ``size`` (words of the whole text),
    ``source_size``, ``target`` (words the source should give) and ``repeats`` (0 to
    ``max_repeats``), then the columns ``carried`` from ``docs``.  A null source is a source of its own; null texts have size 0.
    Documents that finish at the same time are taken together.  The order depends on
    ``seed`` and the ids alone, so reruns agree; repeated rows queue one behind the other.
    An empty table gives an empty result.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("place"), *carried))
    queue = stored(queued(sized, source_targets(sized, weights, max_repeats), carried))
    end = closing_time(queue, max_repeats)
    taken = sum((finish_time(r) <= end).cast("int") for r in range(max_repeats))
    return queue.select("doc_id", "source", "size", "source_size", "target", taken.alias("repeats"), *carried)
