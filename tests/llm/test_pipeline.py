"""The corpus pipeline from documents to token ids, and its stages on odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_pipeline_from_documents_to_token_ids(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    ids = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and {r["doc_id"] for r in rows} <= ids
    assert all(r["ids"] for r in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:3]], ids=lambda stage: stage.__name__)
def test_stages_keep_columns_of_odd_rows(spark, odd_docs, no_docs, stage):
    folder = os.path.join(data_dir(), "sf0.001")
    docs = odd_docs.select("*", *[F.lit("own").alias(c) for c in ("id", "y", "key", "row", "blob_id")])
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    assert 0 < left.count() <= docs.count()
    assert stage(spark, no_docs, folder).count() == 0
