"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Two texts are equal when they are identical after all ASCII white space is deleted.
Each text is read once, into a row of a few numbers and its digest; texts are never
shuffled.  A row survives the first two levels when another row has the same normalised
length and the same hash of the first characters; only survivors are compared by their
full digest, and everything else is known to be unique without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from beatline.llm.texts import WHITE_SPACE, stored, whole_text

PREFIX_CHARS = 128


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Each document's group of equal texts and the one row that represents it.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).  The row with the longest original text
    stays, on a tie the one with the smallest id.  Null texts count as empty and form one
    group with empty and blank ones.  Rows that repeat an id and its text are equal too:
    they share their ``keep_id`` and count one by one in ``group_size``.  A null id
    ranks before all others.  An empty table gives an empty result; other columns are ignored.
    """
    text = whole_text(F.col(text_col))
    profile = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.char_length(text).alias("chars"),
                    F.translate(text, WHITE_SPACE, "").alias("body"))
        .select("doc_id", "chars", F.char_length("body").alias("length"),
                F.xxhash64(F.substring("body", 1, prefix_chars)).alias("prefix"),
                F.sha2("body", 256).alias("text_sha256"))
    )
    # Both sides of the joins below come straight from a shuffle, so Spark can split a key
    # that very many rows share; the small aggregates are therefore stored first.
    shared = stored(profile.groupBy("length", "prefix").count().where("count > 1").drop("count"))
    survivors = profile.join(shared, ["length", "prefix"], "left_semi")
    groups = stored(
        survivors.groupBy("text_sha256")
        .agg(F.count(F.lit(1)).alias("members"),
             F.min(F.struct((-F.col("chars")).alias("order"), "doc_id")).alias("first"))
        .where("members > 1")
    )
    return profile.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("members").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        (F.col("members").isNull() | F.col("doc_id").eqNullSafe(F.col("first.doc_id"))).alias("kept"),
        "text_sha256",
    )
