"""Ready-to-run corpus jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder that holds ``documents`` (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``, ``quality``) and ``benchmark``
(``item_id``, ``text``) as Parquet. Most return one row per document. Tokenizer files are found in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.llm import (
    bpe,
    language_id,
    mixing,
    order_minhash,
    packing,
    phrases,
    quality_classifier,
    quality_rules,
    ranked_search,
    repeated_passages,
    secret_scan,
    simhash,
    token_files,
)
from emberstar.session import scratch_path

END_OF_DOCUMENT = 2
# Documents that score lower are rejected.
LEAST_QUALITY = 0.5


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def byte_level_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Order MinHash fingerprints, tried on each document's next neighbour and on a half-rewritten copy.

    The copy ends in the beginning of the next document by falling id; its likeness shows how the
    fingerprint reacts to an edit of known size, and the neighbour's what unrelated texts score.
    """
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = order_minhash.with_fingerprint(docs, F.col("text"), "sketch")
    docs = order_minhash.with_next(docs, "doc_id", F.xxhash64("text"), {"text": "next_text", "sketch": "next_sketch"})
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    docs = order_minhash.with_fingerprint(docs, F.col("edited"), "edited_sketch")
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash.as_text("sketch").alias("fingerprint"),
        order_minhash.as_text("edited_sketch").alias("edited_fingerprint"),
        order_minhash.likeness("sketch", "edited_sketch").alias("near_edited"),
        order_minhash.likeness("sketch", "next_sketch").alias("near_next"),
    )


def _joined_spans(findings: Column) -> Column:
    text = lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
    return F.array_join(F.transform(findings, text), ",")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, found through a new ledger of scanned contents."""
    docs, ledger = documents(spark, folder).select("doc_id", "text"), scratch_path(spark, "secret-ledger")
    secret_scan.update_ledger(docs, ledger)
    found = secret_scan.findings_by_document(docs, ledger, columns=("doc_id",))
    base = ("assign", "access", "hex")
    of_kind = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(_joined_spans(F.filter("findings", lambda f: f["kind"].isin(*base))), 256).alias("base_sha256"),
        _joined_spans(F.col("findings")).alias("spans"),
    )


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the co-trained classifier, and whether it is kept."""
    docs = documents(spark, folder)
    model = quality_classifier.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = docs.select("doc_id", quality_classifier.quality_scores(docs, model).alias("by"))
    return scores.select(
        "doc_id",
        F.col("by.text").alias("text_score"),
        F.col("by.metadata").alias("metadata_score"),
        F.col("by.score").alias("score"),
        (F.col("by.score") >= LEAST_QUALITY).alias("kept"),
    )


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into compact files, then list where each document is in them."""
    out = scratch_path(spark, "token-ids")
    files = token_files.write_token_files(documents(spark, folder), byte_level_tokenizer(), out, END_OF_DOCUMENT)
    return token_files.read_token_files(files, out)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    left = repeated_passages.remove_repeated_passages(documents(spark, folder), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    encoded = bpe.encode(documents(spark, folder), byte_level_tokenizer())
    return _token_digests(bpe.decode(encoded, byte_level_tokenizer()))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of the corpus in which small sources are lifted, in random order."""
    return mixing.mix_sources(documents(spark, folder), exponent=0.5)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.identify_languages(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.judge_quality(documents(spark, folder))
    first = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select(*first, "n_stop_words", "stop_words_known", "n_lines", "failed")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over four-word shingles."""
    found = simhash.near_duplicates(documents(spark, folder), shingle_words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two and three words that keep together, the best of each language."""
    found = phrases.mine_phrases(documents(spark, folder), longest=3, least=10, absorbed_percent=50, top=2000)
    return found.withColumnRenamed("group", "lang")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of 2048 tokens over all documents, as one row per piece of a document."""
    packed = packing.pack_documents(documents(spark, folder), word_tokenizer(), end_id=1, size=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where its text leaked."""
    return ranked_search.search(spark.read.parquet(f"{folder}/benchmark.parquet"), documents(spark, folder), top=10)
