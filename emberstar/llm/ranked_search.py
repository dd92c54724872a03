"""Ranked lexical search for many queries at once, over vectors ordered by length."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emberstar.llm.tables import id_and_text, stored
from emberstar.llm.word_blocks import blocks, separators, split_words

# Terms are runs of digits, letters and all characters beyond ASCII.
TABLE = separators(bytes(b for b in range(128) if not chr(b).isalnum()))
# A block of queries is searched for in one go; both bounds keep what each task holds small.
BLOCK_QUERIES, BLOCK_CHARS = 1000, 1 << 22


class Weights(NamedTuple):
    """Corpus statistics: documents with terms, their terms, and the weight of each query term."""

    n_docs: int
    n_terms: int
    of_term: np.ndarray


class Bucket:
    """Documents of similar length: what each term adds to their scores, ordered by term."""

    def __init__(self, batch: pa.RecordBatch, weights: Weights) -> None:
        self.doc_ids = batch.column(0)
        sizes = pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False) // 4
        terms, tf = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<i4").astype(np.int64) for k in (2, 3))
        rows = np.repeat(np.arange(len(sizes)), sizes)
        parts = weights.of_term[terms] * impacts(tf, batch.column(1).to_numpy()[rows], weights)
        self.squares = np.bincount(rows, parts.astype(float) ** 2, len(sizes))
        order = np.argsort(terms, kind="stable")
        self.rows, self.parts = rows[order], parts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights.of_term) + 1))

    def postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = [slice(self.starts[t], self.starts[t + 1]) for t in terms]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *(self.rows[s] for s in at)]), np.concatenate([none, *(self.parts[s] for s in at)])

    def search(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that score ``least`` or more for a query, and their scores.

        A query is the vector with a one for each of its terms, so by Cauchy and Schwarz no score
        exceeds the product of both lengths. The rarer half of the terms is added up first; it
        bounds what the others can still add by what is left of both lengths.
        """
        none = np.zeros(0, np.int64)
        if not len(terms) or math.sqrt(len(terms) * self.squares.max(initial=0)) * SLACK < least:
            return none, none
        terms = terms[np.argsort(self.starts[terms + 1] - self.starts[terms], kind="stable")]
        half = (len(terms) + 1) // 2
        rows, parts = self.postings(terms[:half])
        partial = np.bincount(rows, parts, len(self.doc_ids))
        rest = np.maximum(self.squares - np.bincount(rows, parts.astype(float) ** 2, len(self.doc_ids)), 0)
        left = np.flatnonzero((partial + np.sqrt(rest * (len(terms) - half))) * SLACK >= least)
        # The survivors are scored again, in whole numbers.
        place = np.full(len(self.doc_ids), -1)
        place[left] = np.arange(len(left))
        scores = np.zeros(len(left), np.int64)
        for some in (terms[:half], terms[half:]):
            rows, parts = self.postings(some)
            kept = place[rows] >= 0
            np.add.at(scores, place[rows[kept]], parts[kept])
        found = scores >= least
        return left[found], scores[found]


# Bounds are computed in floating point; this keeps rounding from pruning a document.
SLACK = 1 + 1e-9


def impacts(tf: np.ndarray, n: np.ndarray, weights: Weights) -> np.ndarray:
    """The saturated frequency of terms in documents of ``n`` terms, in millionths; all integers."""
    m = 10 + 90 * n * weights.n_docs // weights.n_terms
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _query_blocks(queries: DataFrame) -> Iterator[list[Row]]:
    block, chars = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        chars += len(row["text"])
        if len(block) == BLOCK_QUERIES or chars > BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _term_counts(texts: DataFrame, vocabulary: pa.StringArray) -> DataFrame:
    """Per document with any term ``n``, and number and frequency of each term of ``vocabulary``.

    Rows with a ``key`` count over many documents instead: those with the term ``key``, all of
    them (-1) and their terms (-2).
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known = ["doc_id", "n", "terms", "tf", "key"], len(vocabulary)
        with_term, n_docs, n_terms, id_of = np.zeros(known, np.int64), 0, 0, None
        for batch in batches:
            id_of, done = batch.column(0).type, 0
            for part in blocks(batch.column(1)):
                words = split_words(part, TABLE)
                number = pc.index_in(words.words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
                terms, rows = number[words.codes], np.repeat(np.arange(len(part)), words.counts)
                pairs, tf = np.unique((rows * known + terms)[terms >= 0], return_counts=True)
                rows, terms = np.divmod(pairs, max(known, 1))
                with_term += np.bincount(terms, minlength=known)
                n_docs, n_terms = n_docs + np.count_nonzero(words.counts), n_terms + len(words.codes)
                ends = 4 * np.searchsorted(rows, np.arange(len(part) + 1))
                packed = [
                    pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(x.astype("<i4").tobytes())])
                    for x in (terms, tf)
                ]
                columns = [batch.column(0).slice(done, len(part)), pa.array(words.counts.astype(np.int64)), *packed, pa.nulls(len(part), pa.int32())]
                done += len(part)
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(ends[1:] > ends[:-1]))
        if id_of is not None:
            key = np.flatnonzero(with_term)
            n = np.concatenate([with_term[key], [n_docs, n_terms]])
            none = pa.nulls(len(n), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.nulls(len(n), id_of), pa.array(n), none, none, pa.array(np.append(key, [-1, -2]).astype(np.int32))], names)

    return texts.mapInArrow(count, f"doc_id {id_type}, n long, terms binary, tf binary, key int")


def _weights(counted: DataFrame, known: int) -> Weights:
    totals = dict(counted.where("key is not null").groupBy("key").agg(F.sum("n")).collect())
    n_docs = totals.get(-1, 0)
    of_term = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * totals.get(t, 0) + 1))) for t in range(known)]
    return Weights(n_docs, max(totals.get(-2, 0), 1), np.array(of_term, np.int64))


def _by_length(vectors: DataFrame, weights: Weights) -> DataFrame:
    """``vectors`` with their length, the longest first, equal ones dealt out by their id."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                lengths = pa.array(np.sqrt(Bucket(batch, weights).squares))
                yield pa.RecordBatch.from_arrays([*batch.columns, lengths], [*batch.schema.names, "length"])

    schema = StructType([*vectors.schema, StructField("length", DoubleType())])
    order = [F.desc("length"), F.col("doc_id")]
    return vectors.mapInArrow(measure, schema).repartitionByRange(*order).sortWithinPartitions(*order)


def _search(vectors: DataFrame, terms_of: list[np.ndarray], weights: Weights, least: np.ndarray, top: int) -> DataFrame:
    """The ``top`` documents of each query that score ``least`` or more, by ``query`` number."""
    id_type = vectors.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits, best = least.copy(), {}
        for batch in batches:
            bucket = Bucket(batch, weights)
            for query, terms in enumerate(terms_of):
                rows, scores = bucket.search(terms, int(limits[query]))
                if not len(rows):
                    continue
                found = pa.table({"doc_id": bucket.doc_ids.take(pa.array(rows)), "score": scores})
                if query in best:
                    found = pa.concat_tables([best[query], found])
                if len(found) > top:
                    order = pc.sort_indices(found, [("score", "descending"), ("doc_id", "ascending")], null_placement="at_start")
                    found = found.take(order[:top])
                if len(found) == top:
                    limits[query] = max(limits[query], pc.min(found["score"]).as_py())
                best[query] = found
        for query, found in best.items():
            number = pa.array([query] * len(found), pa.int32())
            yield from found.append_column("query", number).combine_chunks().to_batches()

    return vectors.select("doc_id", "n", "terms", "tf").mapInArrow(search, f"doc_id {id_type}, score long, query int")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(
    queries: DataFrame,
    docs: DataFrame,
    top: int = 10,
    query_id: str = "item_id",
    query_text: str = "text",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The ``top`` documents of each query by a saturated term-frequency score, in whole numbers.

    Queries are taken in blocks of bounded size. For each block the documents are cut down to
    vectors over the block's terms, and the vectors are ordered by length. The longest ones are
    searched first; the scores that they reach let later tasks skip short vectors, and most
    documents inside a bucket, without scoring them.

    Each term counts once in a query and a null text has none. Documents that share no term with
    a query are not listed, so it may get fewer than ``top`` rows or none. Equal scores go by
    ascending id, null first; repeated rows are ranked one by one. Returns the query id under its
    own name, ``rank`` from 1, ``doc_id`` and ``score``.
    """
    spark = docs.sparkSession
    wanted, texts = id_and_text(queries, query_id, query_text), id_and_text(docs, id_column, text_column)
    kind = wanted.schema["doc_id"].dataType
    result = spark.createDataFrame([], f"`{query_id}` {kind.simpleString()}, rank int, doc_id {texts.schema['doc_id'].dataType.simpleString()}, score long")
    for block in _query_blocks(wanted):
        words = split_words(pa.array([row["text"] for row in block], pa.string()), TABLE)
        terms_of = [np.unique(codes) for codes in np.split(words.codes, np.cumsum(words.counts)[:-1])]
        counted = stored(_term_counts(texts, words.words), "term-counts")
        weights = _weights(counted, len(words.words))
        vectors = stored(_by_length(counted.where("key is null").drop("key"), weights), "vectors-by-length")

        least = np.ones(len(block), np.int64)
        longest = vectors.agg(F.percentile_approx("length", 0.98)).first()[0]
        if longest is not None:
            first = _ranked(_search(vectors.where(F.col("length") >= longest), terms_of, weights, least, top), top)
            for query, score in first.where(F.col("rank") == top).select("query", "score").collect():
                least[query] = score
        found = _ranked(_search(vectors, terms_of, weights, least, top), top)
        numbers = spark.createDataFrame([(i, row["doc_id"]) for i, row in enumerate(block)], f"query int, `{query_id}` {kind.simpleString()}")
        result = result.unionByName(found.join(F.broadcast(numbers), "query").select(query_id, "rank", "doc_id", "score"))
    return result
