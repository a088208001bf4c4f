"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from beatline.session import new_run_dir, remove_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``links`` (a, b).

    Each round shuffles the nodes, points every node to its first neighbour in that order,
    follows the pointers once more, and merges nodes into where they point.  Pointers form
    short chains in a random order, so a fixed share of the nodes goes at every round, also
    in long chains of links.  Links to oneself and repeated links do no
    harm; links with a null end are ignored.
    """
    spark, folders, turn = links.sparkSession, [], 0

    def written(**tables: DataFrame) -> list[DataFrame]:
        """The tables as files; unlike a checkpoint they have their real size, which grows with no round."""
        folders.append(new_run_dir(spark, "components"))
        for name, table in tables.items():
            table.write.parquet(f"{folders[-1]}/{name}")
        return [spark.read.parquet(f"{folders[-1]}/{name}") for name in tables]

    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    nodes, rest = written(nodes=nodes, rest=_between(links, "a", "b"))
    while not rest.isEmpty():
        shuffled = lambda node, turn=turn: F.struct(F.xxhash64(F.lit(turn), node).alias("order"), F.col(node).alias("node"))
        near = (rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
                .groupBy("a").agg(F.min(shuffled("b")).alias("to"))
                .select(F.col("a").alias("at"), F.least(shuffled("a"), "to")["node"].alias("to")))
        onward = near.select(F.col("at").alias("to"), F.col("to").alias("onward"))
        moved, = written(moved=near.join(onward, "to").select("at", F.col("onward").alias("to")))
        rest = _between(
            rest.join(moved.select(F.col("at").alias("a"), F.col("to").alias("ta")), "a")
            .join(moved.select(F.col("at").alias("b"), F.col("to").alias("tb")), "b"), "ta", "tb")
        nodes = nodes.join(moved.withColumnRenamed("at", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        nodes, rest = written(nodes=nodes, rest=rest)
        turn += 1
        while len(folders) > 1:
            remove_run_dir(spark, folders.pop(0))
    smallest = nodes.groupBy("root").agg(F.min("node").alias("smallest"))
    return nodes.join(smallest, "root").select("node", F.col("smallest").alias("root"))


def _between(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links between different nodes, the smaller one first."""
    return links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
