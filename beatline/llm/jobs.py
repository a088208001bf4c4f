"""Corpus jobs of ``(spark, data_dir)``: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from beatline.llm.bpe import encode_and_decode, load_tokenizer
from beatline.llm.exact_dedup import exact_duplicate_groups
from beatline.llm.filter_audit import audit_filters
from beatline.llm.language_id import fit_language_model, held_out, language_column
from beatline.llm.licenses import license_notices
from beatline.llm.mixing import cycled_weights, mix_sources
from beatline.llm.packing import pack_documents
from beatline.llm.quality import fit_line_labels, quality_column
from beatline.llm.resampling import resample_to_target
from beatline.llm.secrets import KINDS, secret_spans, span_text
from beatline.llm.simhash_dedup import near_duplicates
from beatline.llm.substring_dedup import remove_repeated_strings
from beatline.llm.texts import read_table
from beatline.llm.toxicity import fit_toxicity, toxicity_column


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the row that stays."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY body ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY body ORDER BY chars DESC, doc_id) AS kept,
       sha256(body) AS text_sha256
FROM bodies
"""


def bpe_round_trip_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(docs, load_tokenizer(spark, tokenizer_path)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted from its text; a quarter is kept from training."""
    docs = read_table(spark, data_dir, "documents").withColumn("_held_out", held_out("doc_id", 4, 2))
    model = fit_language_model(docs.where(~F.col("_held_out")))
    return docs.select("doc_id", F.col("_held_out").alias("held_out"),
                       language_column(docs, model).alias("found")).select("doc_id", "held_out", "found.*")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at weights 1, 2, 3 in turn."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, cycled_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")


def simhash_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash (3-word shingles) and its group at 2 or fewer differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labelled ones."""
    docs, kept_back = read_table(spark, data_dir, "documents"), held_out("doc_id", 3, 1)
    weights = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~kept_back))
    return docs.select("doc_id", kept_back.alias("held_out"), toxicity_column(docs, weights).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names, in set phrases or in notices close to a template."""
    found = license_notices(read_table(spark, data_dir, "documents"))
    base = F.coalesce("base.labels", F.array().cast("array<string>"))
    return found.select(
        "doc_id", "n_words", F.coalesce("base.places", F.lit(0).cast("long")).alias("n_base"), "base.first_word", "base.last_word",
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "notices")), ",").alias("labels"),
        F.when(F.col("base").isNotNull(), 1.0).otherwise(F.col("containment")).alias("score"))


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document, as counts and places."""
    found = secret_spans(read_table(spark, data_dir, "documents"))
    base = [n for n, kind in enumerate(KINDS) if kind.strong]
    count = lambda number: F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")
    return found.select(
        "doc_id", *[count(n).alias(f"n_{KINDS[n].name}") for n in base],
        F.sha2(span_text(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics, and whether it stays."""
    docs = read_table(spark, data_dir, "documents")
    weights = fit_line_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", quality_column(F.col("text"), weights).alias("found")).select("doc_id", "found.*")


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur more than once."""
    lengths = F.transform("spans", lambda s: (s["end"] - s["start"]).cast("long"))
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def target_resampling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the quarter of them drawn by it."""
    drawn = resample_to_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of them."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packing_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where the token ids of every document lie in training sequences of 2048."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), load_tokenizer(spark, tokenizer_path))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
