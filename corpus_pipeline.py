"""A corpus pipeline: from raw documents to token ids, one written table per stage.

Stages run in order; each takes the session, the documents its predecessor kept and the folder
of tables, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.llm import bpe, corpus_jobs, mixing, quality_classifier, secret_scan, simhash
from emberstar.llm.tables import stored, unused_name
from emberstar.session import scratch_path


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier takes for poor."""
    model = quality_classifier.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    name = unused_name(docs.columns, "by")
    scored = docs.withColumn(name, quality_classifier.quality_scores(docs, model))
    return scored.where(F.col(name)["score"] >= corpus_jobs.LEAST_QUALITY).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle_words=4, distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    ledger = scratch_path(spark, "secret-ledger")
    secret_scan.update_ledger(docs, ledger)
    return secret_scan.redact(docs, ledger)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights; shuffle."""
    name = unused_name(docs.columns, "copy")
    return mixing.mix_sources(docs, exponent=0.5, copy_column=name).drop(name)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in the order of the mixture."""
    return bpe.encode(docs, corpus_jobs.byte_level_tokenizer())


STAGES = [
    ("quality classifier", reject_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixture", mix_to_weights),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = corpus_jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
