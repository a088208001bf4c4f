"""Registry entries of one person, found although names or details are written differently.

Entries have no key, so pairs are judged by how well their fields agree.  Agreement that is
common among people who are the same, and rare among people who are not, speaks for a match.
The second rate comes from random pairs of the table, the first from expectation-maximisation
over the pairs that share a search key.  Only counts of agreement patterns reach the driver;
there are at most a few thousand patterns, however many entries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.operators.joins import unbounded
from beatline.session import new_run_dir, shared_root

DETAILS = ["last", "first", "block", "gender", "race", "birth_date", "height", "weight", "victim_minor"]
LEAST_PROBABILITY = 0.9
RANDOM_GROUP = 8    # entries that are compared with one another for the rates of random pairs

# How two entries agree in a field: 2 equal, 1 close, 0 different; -1 where one of them lacks it.
FIELDS = ["last", "first", "birth_date", "block", "gender", "race", "height", "weight"]
# What is assumed of entries of the same person before any pair is seen: the shares of
# different, close and equal values, with the weight of this many pairs.
SAME_PERSON, ASSUMED_PAIRS = np.array([0.05, 0.1, 0.85]), 20


def described(registry: DataFrame) -> DataFrame:
    """Each different entry once, with ``entry_id`` (a digest of its details), ``copies`` and comparable details."""
    tidy = lambda name: F.nullif(F.upper(F.trim(F.col(name))), F.lit(""))
    height = F.expr("try_cast(height AS int)")
    return registry.groupBy(*DETAILS).agg(F.count(F.lit(1)).alias("copies")).select(
        F.md5(F.to_json(F.struct(*DETAILS))).alias("entry_id"), *DETAILS, "copies",
        F.struct(*[tidy(c).alias(c) for c in ("last", "first", "block", "gender", "race")],
                 F.to_date(F.try_to_timestamp("birth_date", F.lit("MM/dd/yyyy"))).alias("birth_date"),
                 (F.floor(height / 100) * 12 + height % 100).alias("height"),
                 F.expr("try_cast(weight AS int)").alias("weight")).alias("d"))


def search_keys(d: Column) -> Column:
    """Keys of which two entries of a person share at least one; each joins two or three details."""
    last, first, born = F.soundex(d["last"]), F.soundex(d["first"]), d["birth_date"]
    filed = lambda kind, *parts: F.concat(F.lit(kind), *[F.concat(F.lit("|"), part.cast("string")) for part in parts])
    return F.array_distinct(F.array_compact(F.array(
        filed("last", last, born), filed("first", first, born), filed("block", last, first, d["block"]),
        filed("day", last, first, F.date_format(born, "MM-dd")),
        filed("year", last, first, F.year(born)), filed("year", first, last, F.year(born)))))  # also for swapped names


def agreement(a: Column, b: Column) -> Column:
    """How two entries agree in each of ``FIELDS``, as an array."""

    def level(name: str, close: Column) -> Column:
        x, y = a[name], b[name]
        return F.when(x.isNull() | y.isNull(), -1).when(x == y, 2).when(close, 1).otherwise(0)

    def spelled_alike(name: str) -> Column:
        return (F.levenshtein(a[name], b[name], 2) >= 0) & (F.least(F.length(a[name]), F.length(b[name])) > 3)

    swapped = (a["last"] == b["first"]) & (a["first"] == b["last"])
    x, y = a["birth_date"], b["birth_date"]
    same = [(part(x) == part(y)).cast("int") for part in (F.year, F.month, F.day)]
    turned = (F.year(x) == F.year(y)) & (F.month(x) == F.day(y)) & (F.day(x) == F.month(y))
    close = {
        "last": spelled_alike("last") | swapped, "first": spelled_alike("first") | swapped,
        "birth_date": (same[0] + same[1] + same[2] == 2) | turned,
        "block": F.levenshtein(a["block"], b["block"], 2) >= 0,
        "height": F.abs(a["height"] - b["height"]) <= 2, "weight": F.abs(a["weight"] - b["weight"]) <= 20,
    }
    return F.array(*[level(name, close.get(name, F.lit(False))).cast("int") for name in FIELDS])


def compared(entries: DataFrame, key: Column) -> DataFrame:
    """``a``, ``b`` and ``levels`` for every two entries with the same ``key``, once for each key they share."""
    filed = entries.select("entry_id", "d", key.alias("key"))
    left, right = (filed.select("key", F.col("entry_id").alias(side), F.col("d").alias(f"d{side}")) for side in "ab")
    return left.join(unbounded(right), "key").where("a < b").select("a", "b", agreement(F.col("da"), F.col("db")).alias("levels"))


def candidates(entries: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``levels`` for every two entries that share a search key, each pair once."""
    return compared(entries, F.explode(search_keys(F.col("d")))).distinct()


def pattern_counts(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different agreement patterns and how many pairs show each."""
    rows = pairs.groupBy("levels").count().orderBy("levels").collect()
    return np.array([r["levels"] for r in rows], int).reshape(-1, len(FIELDS)), np.array([r["count"] for r in rows], float)


def level_shares(patterns: np.ndarray, weights: np.ndarray, assumed: np.ndarray) -> np.ndarray:
    """For each field the shares of its levels 0 to 2 among weighted patterns, on top of ``assumed`` pairs."""
    held = np.array([[weights[patterns[:, f] == level].sum() for level in range(3)] for f in range(len(FIELDS))]) + assumed
    return held / held.sum(axis=1, keepdims=True)


def fit_weights(patterns: np.ndarray, counts: np.ndarray, different: np.ndarray, all_pairs: float) -> tuple[np.ndarray, float]:
    """Log-likelihood ratios of the levels of each field, and the log odds of a match among all pairs.

    ``different`` has the level shares of random pairs.  Pairs without a common search key
    count as different people.
    """
    assumed = SAME_PERSON * ASSUMED_PAIRS
    same, matches = np.tile(SAME_PERSON, (len(FIELDS), 1)), 1.0
    while True:
        ratios, odds = np.log(same / different), np.log(matches / max(all_pairs - matches, 1.0))
        likely = counts * probabilities(patterns, ratios, odds)
        previous, matches = matches, max(likely.sum(), 1e-3)
        same = level_shares(patterns, likely, assumed)
        if abs(matches - previous) <= 1e-6 * previous:
            return np.log(same / different), float(np.log(matches / max(all_pairs - matches, 1.0)))


def probabilities(patterns: np.ndarray, ratios: np.ndarray, odds: float) -> np.ndarray:
    """That pairs with these patterns are the same person; a missing value says nothing."""
    gains = np.where(patterns >= 0, ratios[np.arange(len(FIELDS)), np.maximum(patterns, 0)], 0.0)
    return 1 / (1 + np.exp(-np.clip(odds + gains.sum(axis=1), -500, 500)))


def persons(links: DataFrame) -> DataFrame:
    """``entry_id`` and ``person_id``, the smallest entry that links lead to, for every linked entry.

    Each round takes the smallest id among an entry's neighbours and then that one's own, so
    a chain of entries needs few rounds.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "persons")

    def written(rows: DataFrame, name: str) -> DataFrame:
        """The rows as files, so that plans and size estimates don't grow with the rounds."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    known, turn = both.groupBy(F.col("a").alias("entry_id")).agg(F.least(F.min("b"), F.min("a")).alias("person_id")), 0
    known = written(known, "round-0")
    while True:
        of = known.select(F.col("entry_id").alias("b"), F.col("person_id").alias("near"))
        nearest = both.join(of, "b").groupBy(F.col("a").alias("entry_id")).agg(F.min("near").alias("near"))
        moved = known.join(nearest, "entry_id").select("entry_id", F.col("person_id").alias("before"), F.least("person_id", "near").alias("to"))
        onward = known.select(F.col("entry_id").alias("to"), F.col("person_id").alias("onward"))
        turn += 1
        moved = written(moved.join(onward, "to").select("entry_id", "before", F.least("to", "onward").alias("person_id")), f"round-{turn}")
        known = moved.select("entry_id", "person_id")
        if moved.where("before != person_id").isEmpty():
            return known


def link_registry(registry: DataFrame, least: float = LEAST_PROBABILITY) -> DataFrame:
    """Every different entry with the person it belongs to.

    Columns: ``person_id`` (the same for all entries of a person), ``entry_id``, the entry's
    details as written, ``copies`` (rows that repeat it), ``links`` (other entries found to be
    the same person with at least the probability ``least``) and ``probability`` of the
    likeliest of them (null without any).  Entries without a birth date are compared only
    with those of a similar name on the same block.  An empty table gives an empty result.
    """
    shared_root(registry.sparkSession)
    entries = described(registry).checkpoint()
    n = entries.count()
    pairs = candidates(entries).checkpoint()
    at_random = compared(entries, F.pmod(F.xxhash64("entry_id"), F.lit(max(n // RANDOM_GROUP, 1))))
    different = level_shares(*pattern_counts(at_random), np.full(3, 0.5))
    patterns, counts = pattern_counts(pairs)
    ratios, odds = fit_weights(patterns, counts, different, n * (n - 1) / 2)
    score = F.lit(odds)
    for f, field in enumerate(ratios.tolist()):
        level = F.col("levels")[f]
        score += F.when(level == 2, field[2]).when(level == 1, field[1]).when(level == 0, field[0]).otherwise(0.0)
    links = pairs.select("a", "b", (1 / (1 + F.exp(-score))).alias("probability")).where(F.col("probability") >= least).checkpoint()
    ends = links.select(F.explode(F.array("a", "b")).alias("entry_id"), "probability")
    strength = ends.groupBy("entry_id").agg(F.count(F.lit(1)).alias("links"), F.max("probability").alias("probability"))
    return entries.join(persons(links).join(strength, "entry_id"), "entry_id", "left").select(
        F.coalesce("person_id", "entry_id").alias("person_id"), "entry_id", *DETAILS, "copies",
        F.coalesce("links", F.lit(0)).alias("links"), "probability")
