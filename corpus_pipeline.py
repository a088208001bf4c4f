"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes all documents that the one before it kept.  ``run`` writes every stage's
result below the shared folder of the session and reads it again for the next stage, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from beatline.llm.bpe import encode_and_decode, load_tokenizer
from beatline.llm.exact_dedup import exact_duplicate_groups
from beatline.llm.language_id import UNKNOWN, fit_language_model, language_column
from beatline.llm.mixing import cycled_weights, mix_sources
from beatline.llm.simhash_dedup import near_duplicates
from beatline.llm.texts import bound_batches, read_table, stored
from beatline.session import new_run_dir


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with ``_row``, which no two rows share and which is the same at every read.

    Ids don't serve for this: they may be null or repeated.  A row read from a file has its
    place there; other rows are stored with a number.
    """
    try:
        return docs.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_row"))
    except AnalysisException:
        return stored(docs.select("*", F.monotonically_increasing_id().alias("_row")))


def with_keys(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose ``_row`` is in ``chosen``, without it."""
    return rows.join(chosen.select(F.col("_row").alias("_chosen")), F.col("_row") == F.col("_chosen"), "left_semi").drop("_row")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents in a known language; those without a letter or a likely language go.

    Nothing goes for lack of labels: without any labelled text all documents stay.
    """
    bound_batches(spark)
    model = fit_language_model(docs)
    if not model.langs:
        return docs
    found = language_column(docs, model)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= 0.5))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the longest original of each group of equal texts, on a tie the smallest id."""
    rows = with_row_keys(docs)
    keyed = rows.select(F.struct("doc_id", "_row").alias("_key"), "text")
    return with_keys(rows, exact_duplicate_groups(keyed, id_col="_key").where("kept").select("doc_id._row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the smallest id of each group linked by SimHash; a null id comes last."""
    bound_batches(spark)
    rows = with_row_keys(docs)
    keyed = rows.select(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_row").alias("_key"), "text")
    return with_keys(rows, near_duplicates(keyed, id_col="_key").where("doc_id <=> component_id").select("doc_id._row"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each document as often as its source's weight asks for: not at all, once or repeatedly."""
    rows = with_row_keys(docs)
    taken = mix_sources(rows, cycled_weights(docs), carried=("_row",)).where("repeats > 0").select(
        F.col("_row").alias("_taken"), F.explode(F.sequence(F.lit(1), "repeats")).alias("_repeat"))
    return rows.join(taken, F.col("_row") == F.col("_taken")).drop("_row", "_taken", "_repeat")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (packed, 32 bits each), and whether they decode to its text."""
    bound_batches(spark)
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    return encode_and_decode(texts, load_tokenizer(spark), keep_text=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", (F.col("decoded") == F.col("text")).alias("round_trip"))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("mixing sources", mix_to_weights),
    ("tokenization", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the token ids of the final mix."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
