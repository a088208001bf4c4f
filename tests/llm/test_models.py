"""Trained models on texts they haven't seen, and the mix of sources."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from beatline.llm import jobs
from beatline.llm.language_id import UNKNOWN, fit_language_model, labelled_sample, language_column
from beatline.llm.mixing import cycled_weights, mix_sources
from tests.conftest import data_dir
from tests.llm import plain


def test_language_of_unseen_texts(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    seen = jobs.language_id_job(spark, folder).join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    right, total = seen.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert total > 100 and right > 0.97


def test_rare_languages_keep_their_words(spark):
    # Made-up words: many of a common language, each seen three times, and a few of a rare one.
    r = random.Random(4)
    common = ["".join(r.choices("abcdefghijklm", k=9)) for _ in range(30_000)]
    rows = [(n, " ".join(common[n % 100::100]), "common", "web") for n in range(300)]
    rows += [(300 + n, "bakelo midafe gecki", "rare", "web") for n in range(1)]
    model = fit_language_model(plain.odd_frame(spark, rows))
    seen = plain.odd_frame(spark, [(0, "gecki bakelo", None, "web"), (1, " ".join(common[:5]), None, "web")])
    found = seen.select("doc_id", language_column(seen, model)["lang_pred"]).collect()
    assert dict(map(tuple, found)) == {0: "rare", 1: "common"}


def test_sample_of_rows_without_id(spark):
    rows = [(None, f"text {n}", "en" if n % 50 else "rare", "web") for n in range(5000)]
    docs = plain.odd_frame(spark, rows).select("doc_id", "text", "lang")
    sizes = dict(map(tuple, labelled_sample(docs, "doc_id", "lang", 200).groupBy("lang").count().collect()))
    assert 120 < sizes["en"] < 300 and sizes["rare"] == 100


def test_texts_without_letters_have_no_language(spark):
    docs = plain.odd_frame(spark)
    rows = docs.select("doc_id", "text", language_column(docs, fit_language_model(docs)).alias("found")).collect()
    for row in rows:
        assert (row.found.lang_pred == UNKNOWN) == (not any(map(str.isalpha, row.text or ""))) and 0 <= row.found.score <= 1


def test_toxicity_of_unseen_texts(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = jobs.toxicity_job(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert rows.toxic[rows.predicted == 1].mean() > 0.95 and rows.predicted[rows.toxic == 1].mean() > 0.7


def test_quality_follows_the_labels(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = jobs.quality_job(spark, folder).where("NOT base_failed").join(labels, "doc_id").toPandas()
    assert rows.kept[rows.quality == 1].mean() > 0.98 and rows.kept[rows.quality == 0].mean() < 0.1


@pytest.mark.parametrize("slot_rows", [10_000, 7])
def test_mix_meets_its_targets(spark, monkeypatch, slot_rows):
    monkeypatch.setattr("beatline.llm.mixing.SLOT_ROWS", slot_rows)
    # A small source of great weight can give three times its size at most.
    rows = [(n, "w " * (1 + n % 9), "en", "big" if n % 20 else "small" if n % 40 else None) for n in range(4000)]
    docs = plain.odd_frame(spark, rows)
    weights = spark.createDataFrame([("big", 1.0), ("small", 5.0), (None, 0.01)], "source string, weight double")
    mix = mix_sources(docs, weights)
    found = mix.toPandas()
    assert len(found) == 4000 and found.repeats.between(0, 3).all()
    total = found["size"].sum()
    by_source = found.assign(taken=found["size"] * found.repeats).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by_source.target["small"] == 3 * by_source["size"]["small"]
    assert abs(by_source.target.sum() - total) < 1 and ((by_source.taken - by_source.target).abs() < 20).all()
    assert sorted(map(str, mix.collect())) == sorted(map(str, mix_sources(docs, weights).collect()))


def test_weights_follow_code_points(spark):
    docs = plain.odd_frame(spark, [(n, "w", None, s) for n, s in enumerate(["b", "B", None, "é", "z", "z"])])
    assert dict(map(tuple, cycled_weights(docs).collect())) == {"B": 1, "b": 2, "z": 3, "é": 1, None: 2}
