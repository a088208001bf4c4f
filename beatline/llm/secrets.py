"""Secrets in text: strong patterns, and weak parts of credentials that occur together.

A password assignment, an access key id or a long hexadecimal string is reported wherever
it stands.  An account name, a random-looking string or a web address is no secret by
itself.  Such weak parts are reported only if a complementary part stands within ``scope``
characters, from the end of the one to the start of the other: a secret next to an
identifier or an endpoint, or the other way round.  Parts that overlap, such as a key inside
a web address, are no distance apart.  The parts of a document are joined by intervals, filed
under slots of ``scope`` characters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from beatline.llm.texts import stored, whole_text

SCOPE = 300
IDENTIFIER, SECRET, ENDPOINT = range(3)


@dataclass(frozen=True)
class Kind:
    """A pattern, the group whose length counts, its least length and the part it can play."""

    name: str
    pattern: str
    group: int
    least: int
    part: int
    strong: bool = True
    also: str = ""  # what the group must match as well


KINDS = [
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, SECRET),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 18, IDENTIFIER),
    Kind("hex", r"[0-9a-f]{16,}", 0, 16, SECRET),
    Kind("identifier", r"""(?i:access_?key_?id|client_?id|account|username|user|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""",
         1, 3, IDENTIFIER, strong=False),
    Kind("secret", r"[A-Za-z0-9+/_=-]{24,}", 0, 24, SECRET, strong=False, also=r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"),
    Kind("endpoint", r"""[a-z][a-z0-9+]*://[^\s"'<>]+""", 0, 8, ENDPOINT, strong=False),
]


def matches(text: Column, kind: Kind) -> Column:
    """The pattern's matches, leftmost first: each with its length, its group and the length of text before it."""
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.slice(F.split(text, kind.pattern), F.lit(1), F.size(whole))
    return F.when(F.size(whole) > 0, F.arrays_zip(
        F.transform(between, F.char_length).alias("gap"),
        F.transform(whole, F.char_length).alias("length"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)).alias("value")))


def spans_of(scanned: DataFrame) -> DataFrame:
    """``row``, ``kind`` (its number), ``start`` and ``end`` of every match that is long enough."""
    along = Window.partitionBy("row", "kind").orderBy("at")
    found = scanned.select("row", F.explode(F.array(*[
        F.struct(F.lit(n).alias("kind"), F.col(kind.name).alias("found")) for n, kind in enumerate(KINDS)])).alias("of"))
    fits = F.lit(False)
    for n, kind in enumerate(KINDS):
        rule = (F.col("kind") == n) & (F.char_length("value") >= kind.least)
        fits |= rule & F.col("value").rlike(kind.also) if kind.also else rule
    return (
        found.where("of.found IS NOT NULL").select("row", "of.kind", F.posexplode("of.found").alias("at", "match"))
        .select("row", "kind", "at", "match.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(along))
        .where(fits).select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def linked_parts(spans: DataFrame, scope: int) -> DataFrame:
    """The weak spans that have a complementary part within ``scope`` characters."""
    parts = F.lit([kind.part for kind in KINDS])
    placed = spans.withColumn("part", parts[F.col("kind")])
    # Each span is filed under all slots that it touches, a weak one also under those within its scope.
    slots = lambda reach: F.explode(F.sequence(F.floor((F.col("start") - reach) / scope), F.floor((F.col("end") + reach) / scope)))
    others = placed.select(F.col("row").alias("_row"), F.col("part").alias("_part"), F.col("start").alias("_start"),
                           F.col("end").alias("_end"), slots(0).alias("_slot"))
    complementary = (F.col("part") != F.col("_part")) & ((F.col("part") == SECRET) | (F.col("_part") == SECRET))
    gap = F.greatest("start", "_start") - F.least("end", "_end")  # below zero where they overlap
    weak = [n for n, kind in enumerate(KINDS) if not kind.strong]
    return placed.where(F.col("kind").isin(weak)).withColumn("slot", slots(scope)).join(
        others, (F.col("row") == F.col("_row")) & (F.col("slot") == F.col("_slot")) & complementary & (gap <= scope), "left_semi") \
        .select(*spans.columns).distinct()


def secret_spans(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``, an array of (``start``, ``kind`` number, ``end``), by start, then kind.

    Positions count code points from 0, ends are exclusive.  Matches of one kind don't
    overlap; those of different kinds may.  Null and empty texts have no spans; every row
    gives a row, also a repeated one; an empty table gives an empty result; other columns
    are ignored.
    """
    scanned = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
        .select("row", "doc_id", *[matches(F.col("text"), kind).alias(kind.name) for kind in KINDS]))
    spans = stored(spans_of(scanned))
    strong = [n for n, kind in enumerate(KINDS) if kind.strong]
    reported = spans.where(F.col("kind").isin(strong)).unionByName(linked_parts(spans, scope))
    by_row = reported.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    return scanned.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.lit([kind.name for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
