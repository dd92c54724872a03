"""Ranked search against a plain score of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from emberstar.llm import ranked_search
from emberstar.llm.ranked_search import search


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute(queries: list[tuple], docs: list[tuple], top: int) -> list[tuple]:
    tf = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in tf), sum(c.total() for _, c in tf)
    df = Counter(t for _, c in tf for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, c in tf:
            m = 10 + 90 * c.total() * n_docs // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        out += [(item, rank, i if known else None, -score) for rank, (score, known, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


QUERIES = [(1, "The of and ÄÖ"), (2, None), (3, "no_such_word"), (4, "two, TWO words; same"), (5, "id here 日本語"), (5, "one")]


@pytest.mark.parametrize("top", [1, 10])
def test_matches_plain_scores(spark, odd_docs, odd_rows, top):
    queries = QUERIES + [(10 + i, row[1][:300]) for i, row in enumerate(odd_rows[8:20])]
    found = search(spark.createDataFrame(queries, "item_id int, text string"), odd_docs, top).collect()
    assert sorted(map(tuple, found), key=str) == brute(queries, [(r[0], r[1]) for r in odd_rows], top)


def test_pruning_and_blocks_of_queries(spark, monkeypatch):
    """Made-up documents in many buckets, with many equal scores, searched for in three blocks."""
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 10, 60])))) for i in range(3000)]
    docs += [(5000 - i, docs[7][1]) for i in range(500)]
    queries = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(24)] + [(99, docs[7][1])]
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 10)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        frames = [spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((queries, "item_id"), (docs, "doc_id"))]
        found = search(*frames).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found), key=str) == brute(queries, docs, 10)


def test_nothing_to_search(spark, odd_docs, no_docs):
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    assert search(queries, no_docs).count() == 0
    assert search(queries.limit(0), odd_docs).count() == 0
