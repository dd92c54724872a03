"""Order MinHash and SimHash against plain Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from emberstar.llm import order_minhash, simhash
from emberstar.llm.components import connected_components


def test_edits_lower_the_likeness_step_by_step(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(600)]
    other = ["".join(rng.choices("ijklmnop", k=5)) for _ in range(600)]
    texts = {
        "same": words,
        "one word less": words[:300] + words[301:],
        "half new": words[:300] + other[:300],
        "all new": other,
    }
    rows = [(name, " ".join(words), " ".join(text)) for name, text in texts.items()]
    df = spark.createDataFrame(rows, "name string, a string, b string")
    df = order_minhash.with_fingerprint(df, F.col("a"), "x")
    df = order_minhash.with_fingerprint(df, F.col("b"), "y")
    near = {r["name"]: r["near"] for r in df.select("name", order_minhash.likeness("x", "y").alias("near")).collect()}
    assert near["same"] == 1 > near["one word less"] > 0.85
    assert near["one word less"] > near["half new"] > near["all new"] == 0


def test_order_alone_changes_the_fingerprint(spark):
    rng = random.Random(2)
    blocks = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(10)]
    df = spark.createDataFrame([(" ".join(blocks), " ".join(blocks[::-1]))], "a string, b string")
    df = order_minhash.with_fingerprint(df, F.col("a"), "x")
    df = order_minhash.with_fingerprint(df, F.col("b"), "y")
    assert df.select(order_minhash.likeness("x", "y")).first()[0] < 0.7


def test_repeated_sequences_are_numbered(spark):
    df = spark.createDataFrame([("a b c d e " * 3, "a b c d e " * 30)], "a string, b string")
    df = order_minhash.with_fingerprint(df, F.col("a"), "x")
    df = order_minhash.with_fingerprint(df, F.col("b"), "y")
    row = df.select(F.size("x").alias("x"), F.size("y").alias("y")).first()
    assert 5 < row["x"] <= 11 < row["y"]


def test_fingerprint_of_odd_rows(odd_docs, no_docs):
    df = order_minhash.with_fingerprint(odd_docs, F.col("text"), "sketch")
    by_text = defaultdict(set)
    for row in df.select("text", order_minhash.as_text("sketch").alias("f")).collect():
        by_text[row["text"] or ""].add(row["f"])
    assert all(len(found) == 1 for found in by_text.values())
    assert by_text[""] == by_text[" \t\n"] == {""}
    assert df.columns == [*odd_docs.columns, "sketch"]
    assert order_minhash.with_fingerprint(no_docs, F.col("text"), "sketch").count() == 0


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_next_row_in_descending_order(spark, odd_docs, no_docs, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
        found = order_minhash.with_next(docs, "doc_id", F.xxhash64("text"), {"doc_id": "next"}).collect()
        ids = sorted((r["doc_id"] for r in found), reverse=True)
        assert len(ids) == docs.count()
        assert {r["doc_id"]: r["next"] for r in found} == dict(zip(ids, ids[1:] + ids[:1]))
        one = order_minhash.with_next(docs.where("doc_id = 3"), "doc_id", F.lit(0), {"doc_id": "next"}).first()
        assert one["next"] == 3
        whole = order_minhash.with_next(odd_docs, "doc_id", F.xxhash64("text"), {"text": "next"})
        assert whole.count() == odd_docs.count()
        assert order_minhash.with_next(no_docs, "doc_id", F.lit(0), {"text": "next"}).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def plain_simhash(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(odd_docs, odd_rows, no_docs):
    groups = {}
    for row in simhash.near_duplicates(odd_docs).collect():
        assert row["simhash"] % 2**64 in {plain_simhash(r[1]) for r in odd_rows if r[0] == row["doc_id"]}
        groups[row["simhash"] % 2**64] = row["component_id"]
    prints = {plain_simhash(r[1]) for r in odd_rows}
    assert set(groups) == prints
    for start in prints:
        reached, todo = {start}, [start]
        while todo:
            at = todo.pop()
            new = {p for p in prints - reached if (p ^ at).bit_count() <= 4}
            reached |= new
            todo += new
        ids = [r[0] for r in odd_rows if plain_simhash(r[1]) in reached and r[0] is not None]
        assert groups[start] == min(ids, default=None)
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("chain", [1, 2, 3])
def test_segment_chains_lose_no_pair(spark, chain):
    rng = random.Random(chain)
    prints = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base, *(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(6))}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "simhash long")
    found = {(r["a"], r["b"]) for r in simhash.near_pairs(df, 4, chain).collect()}
    wanted = {(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert found == wanted and len(wanted) > 100


def test_varied_fingerprints_are_not_collected_for_a_broadcast(spark):
    plan = simhash.near_pairs(spark.range(10).withColumnRenamed("id", "simhash"))._jdf.queryExecution().executedPlan()
    assert "SortMergeJoin" in plan.toString() and "Broadcast" not in plan.toString()


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    groups = simhash.near_duplicates(odd_docs)
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == groups.select("component").distinct().count()
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 160)]
    random.Random(3).shuffle(path)
    df = spark.createDataFrame([*path, *star, (7, 7), (None, 3), (3, 2)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(df).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
