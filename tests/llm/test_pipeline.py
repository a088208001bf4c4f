"""Every operator and pipeline stage on odd and on empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beatline.llm import jobs
from tests.llm import plain


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Two folders with the tables of a corpus: odd rows, and no rows at all."""
    made = []
    for name, rows in (("odd", plain.odd_documents()), ("empty", [])):
        folder = str(tmp_path_factory.mktemp(name))
        docs = plain.odd_frame(spark, rows)
        docs.write.parquet(f"{folder}/documents.parquet")
        docs.select("doc_id", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id") % 2).alias("quality"), (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")
                    ).write.parquet(f"{folder}/labels.parquet")
        made.append((folder, len(rows)))
    return made


@pytest.mark.parametrize("job", [
    jobs.substring_dedup_job, jobs.simhash_dedup_job, jobs.bpe_round_trip_job, jobs.quality_job, jobs.license_scan_job,
    jobs.source_mix_job, jobs.secret_scan_job, jobs.toxicity_job, jobs.language_id_job, jobs.exact_dedup_job])
def test_jobs_return_a_row_for_each_document(spark, folders, job):
    for folder, rows in folders:
        found = job(spark, folder).collect()
        assert len(found) == rows and all("doc_id" in row for row in found)


def test_stages_keep_columns_and_clean_documents(spark, folders):
    for folder, rows in folders:
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns
            ids = [row.doc_id for row in kept.select("doc_id").collect()]
            assert set(ids) <= {row.doc_id for row in docs.select("doc_id").collect()}
            if rows and name == "exact deduplication":
                assert 104 in ids and not {103, 105} & set(ids)
            if rows and name == "language identification":
                assert not {100, 101, 102, 109} & set(ids) and len(ids) == rows - 4


def test_rows_with_null_and_repeated_ids_count_one_by_one(spark, tmp_path):
    texts = [(None, "one text of some words"), (None, "one text of some words"), (None, "another tale entirely"), (7, "third"), (7, "third")]
    made = plain.odd_frame(spark, [(n, text, "en", "web") for n, text in texts])
    made.write.parquet(f"{tmp_path}/documents")
    for docs in (made, spark.read.parquet(f"{tmp_path}/documents")):
        for stage, rows in ((corpus_pipeline.drop_exact_duplicates, 3), (corpus_pipeline.drop_near_duplicates, 3), (corpus_pipeline.mix_to_weights, 5)):
            kept = stage(spark, docs, str(tmp_path))
            assert kept.columns == docs.columns and kept.count() == rows
            assert {row.text for row in kept.select("text").collect()} == {text for _, text in texts}


def test_whole_pipeline(spark, folders):
    for folder, rows in folders:
        found = corpus_pipeline.run(spark, folder)
        assert found.where("NOT round_trip").isEmpty() and (found.count() > 0) == (rows > 0)
