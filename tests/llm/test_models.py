"""Held-out accuracy of the learned operators, on the sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from fxledger.llm import jobs
from tests.conftest import DATA_DIR

TABLES = str(DATA_DIR / "sf0.01")


def test_quality_scores_separate_held_out_labels(spark):
    labels = spark.read.parquet(f"{TABLES}/labels.parquet")
    found = jobs.quality_scores(spark, TABLES).where("held_out").join(labels, "doc_id")
    right = found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{TABLES}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, TABLES).where("held_out").join(docs, "doc_id")
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97
