"""How quality filters interact: what each removes at every place in every order of them.

Filters are named by letters.  A document matters only through the set of filters that it
fails, so the corpus shrinks to one count for each part and set.  Each set is then followed
through all orders, and the weighted results are added up element by element.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, functions as F

from beatline.llm.texts import stored, whole_text

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on a text: few words (A), repeated words (B), capitals (C), symbols (D)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def followed(cell: Column, orders: Column, n_filters: int) -> Column:
    """The measures of one cell (``failed``, ``n``, ``good``, ``toxic``) at every step of every order."""
    n, failed, nothing = cell["n"], cell["failed"], F.lit(0).cast("long")

    def step(state: Column, place: Column, order: Column) -> Column:
        letter = F.substring(order, place, 1)
        fails = F.contains(failed, letter)
        removed = fails & ~state["gone"]
        gone = state["gone"] | fails
        count = lambda condition, size: F.when(condition, size).otherwise(nothing)
        measures = [
            count(~gone, n), count(removed, n), count(fails & state["gone"], n), count(failed == letter, n),
            count(removed, cell["good"]), count(removed, cell["toxic"]),
            # Each filter that a document fails is the first of them in an equal share of all orders.
            count(fails, (factorial(n_filters) * n / F.greatest(F.length(failed), F.lit(1))).cast("long")),
        ]
        row = F.struct(*[m.alias(name) for m, name in zip(measures, MEASURES)])
        return F.struct(F.concat(state["rows"], F.array(row)).alias("rows"), gone.alias("gone"))

    row_type = "array<struct<" + ",".join(f"{name}:bigint" for name in MEASURES) + ">>"
    start = F.struct(F.array().cast(row_type).alias("rows"), F.lit(False).alias("gone"))
    steps = F.sequence(F.lit(1), F.lit(n_filters))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(
        steps, start, lambda state, place: step(state, place, order), lambda end: end["rows"])))


def interactions(cells: DataFrame, letters: str) -> DataFrame:
    """One row for each ``part``, ``filter_order`` and ``step``, from cells (``part``, ``failed``, ``n``, ``good``, ``toxic``)."""
    names = ["".join(p) for p in permutations(letters)]
    orders = F.array(*map(F.lit, names))
    zero = F.struct(*[F.lit(0).cast("long").alias(m) for m in MEASURES])
    added = lambda a, b: F.struct(*[(a[m] + b[m]).alias(m) for m in MEASURES])
    totals = F.aggregate("cells", F.array_repeat(zero, len(names) * len(letters)),
                         lambda sums, cell: F.zip_with(sums, followed(cell, orders, len(letters)), added))
    place = F.col("place")
    return (
        cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))  # one for each set of filters
        .select("part", F.posexplode(totals).alias("place", "found"))
        .select("part", F.element_at(orders, (F.floor(place / len(letters)) + 1).cast("int")).alias("filter_order"),
                (place % len(letters) + 1).cast("int").alias("step"), "found.*")
    )


def audit_filters(docs: DataFrame, labels: DataFrame, filters=text_filters, copies: str = "E",
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What each filter does in every order, for each part of a corpus.

    ``filters`` gives the failure conditions of a text by letter.  The letter ``copies``
    stands for one more filter: documents whose text is that of a smaller id, anywhere in the
    corpus.  ``labels`` has ``quality`` and ``toxic`` (1 or not) by id.

    Returns ``part``, ``filter_order``, ``step`` and counts of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, gone before), ``unique_fails``
    (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed, by label), and
    ``shapley`` (removed by the step's filter, summed over all orders).

    Null texts count as empty, null parts as the empty string.  A null id is larger than all
    others; repeated rows are no copies of each other, as their ids are equal, but each
    counts.  Of repeated labels the larger values hold.  An empty table gives an empty result.
    """
    text = whole_text(text_col)
    conditions = filters(text)
    letters = "".join([*conditions, copies])
    judged = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in conditions.items()]).alias("failed")))
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("_first")).withColumnRenamed("digest", "_digest")
    marks = labels.groupBy(F.col(id_col).alias("_labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    original = F.col("_digest").isNotNull()
    cells = (
        judged.join(firsts, F.col("doc_id").eqNullSafe(F.col("_first")) & (F.col("digest") == F.col("_digest")), "left")
        .withColumn("failed", F.concat("failed", F.when(original, "").otherwise(copies)))
        .join(marks, F.col("doc_id") == F.col("_labelled"), "left")
        .groupBy("part", "failed").agg(
            F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).cast("long").alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).cast("long").alias("toxic"))
    )
    return interactions(cells, letters)
