"""Collocated phrases of a corpus, found by dynamic itemset counting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberstar.llm.tables import stored
from emberstar.llm.word_blocks import Words, blocks, cut_words, separators, with_dictionary

# Phrases do not cross these marks, and words end at spaces and tabs.
TABLE = separators(b" \t", b".,;:!?\n\x0b\x0c\r")
SLICE_BITS = 20
# Texts that a scan hashes at a time, small enough to stay in the processor's cache.
SCAN_BYTES = 1 << 20
NEVER = 255


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _phrase_hashes(block: Words, groups: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1: a hash of the phrase at every place, and whether one piece holds it."""
    words = _mix(_mix(block.hashes()) + np.repeat(groups, block.counts))
    hashes, whole = words, np.ones(len(words), bool)
    yield hashes, whole
    for k in range(1, min(longest, len(words))):
        hashes = _mix(hashes[:-1] * np.uint64(3) + words[k:])
        whole = whole[:-1] & ~block.opens[k:]
        yield hashes, whole


class Counter:
    """Estimated phrase counts so far: ``reached`` has the scan after which a cell got to ``least``.

    Phrases share cells, so a count is never too low: a phrase may become active too early or
    without need, but never too late, and no frequent phrase is missed.
    """

    def __init__(self, bits: int, least: int) -> None:
        self.bits, self.least = bits, least
        self.counts = np.zeros(1 << bits, np.min_scalar_type(least))
        self.reached = np.full(1 << bits, NEVER, np.uint8)

    def add(self, low: int, counts: np.ndarray, scan: int) -> bool:
        """Add the counts of a stretch of cells; true if one of them got to ``least``."""
        at = slice(low, low + len(counts))
        self.counts[at] = _sum(self.counts[at], counts, self.least)
        new = (self.counts[at] == self.least) & (self.reached[at] == NEVER)
        self.reached[at][new] = scan + 1
        return bool(new.any())


def _sum(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    return np.minimum(a.astype(np.int64) + b, most).astype(a.dtype)


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _group_hashes(groups: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    coded = groups.dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(g) for g in coded.dictionary.to_pylist()], np.uint64)
    return coded, hashes[coded.indices.to_numpy()] if len(coded) else hashes


def _scan(shard: DataFrame, reached: Broadcast, scan: int, shards: int, longest: int, bits: int, least: int) -> DataFrame:
    """Count the phrases that are active in this scan; rows of ``low`` (first cell) and ``counts``."""
    step, kind = 1 << min(SLICE_BITS, bits), np.min_scalar_type(least)

    def row(low: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([low], pa.int64()), pa.array([counts.tobytes()], pa.binary())], ["low", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, kind)
        for batch in batches:
            done = 0
            for texts in blocks(batch.column(1), SCAN_BYTES):
                _, groups = _group_hashes(batch.column(0).slice(done, len(texts)))
                done, before = done + len(texts), None
                for hashes, whole in _phrase_hashes(cut_words(texts, TABLE), groups, longest):
                    cells = _cells(hashes, bits)
                    # A phrase is active for one full cycle from when both its shorter parts were frequent.
                    since = np.zeros(len(cells), np.int64) if before is None else np.maximum(before[:-1], before[1:])
                    active = whole & (since <= scan) & (scan < since + shards)
                    cell, n = np.unique(cells[active], return_counts=True)
                    counts[cell] = _sum(counts[cell], n, least)
                    before = np.where(whole, reached.value[cells], NEVER).astype(np.int64)
        for low in range(0, len(counts), step):
            if counts[low : low + step].any():
                yield row(low, counts[low : low + step])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for low, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                new = np.frombuffer(packed.as_buffer(), kind)
                merged[low] = _sum(merged[low], new, least) if low in merged else new.copy()
        for low, counts in merged.items():
            yield row(low, counts)

    schema = "low long, counts binary"
    parts = shard.mapInArrow(count, schema).repartition((1 << bits) // step, "low")
    return parts.mapInArrow(merge, schema)


def _exact_counts(texts: DataFrame, reached: Broadcast, longest: int, bits: int) -> DataFrame:
    """True counts of all phrases that were estimated frequent, and the words of each group.

    Returns ``group``, ``words`` (the length; 0 for the count of all words), ``phrase``, ``f``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["group", "words", "phrase", "f"]
        for batch in batches:
            done = 0
            for texts in blocks(batch.column(1)):
                groups, hashes_of_groups = _group_hashes(batch.column(0).slice(done, len(texts)))
                done += len(texts)
                words = cut_words(texts, TABLE)
                block = with_dictionary(words)
                codes, group_of = block.codes, groups.indices.to_numpy().astype(np.int64)
                totals = np.bincount(group_of, block.counts, len(groups.dictionary)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [groups.dictionary, pa.array([0] * len(totals), pa.int32()), pa.array([""] * len(totals), pa.string()), pa.array(totals)], names
                )
                # ``number`` tells the phrases of one length apart, in this block and for all groups.
                group_of = np.repeat(group_of, block.counts)
                number, before = group_of, None
                for k, (hashes, whole) in enumerate(_phrase_hashes(words, hashes_of_groups, longest)):
                    frequent = whole & (reached.value[_cells(hashes, bits)] != NEVER)
                    if before is not None:
                        frequent &= before[:-1] & before[1:]
                    at = np.flatnonzero(frequent)
                    key = number[at] * len(block.words) + codes[at + k]
                    _, first, same, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                    number, before = np.zeros(len(codes), np.int64), frequent
                    number[at] = same
                    start = at[first]
                    parts = [block.words.take(pa.array(codes[start + i])) for i in range(k + 1)]
                    phrases = pc.binary_join_element_wise(*parts, " ") if k else parts[0]
                    yield pa.RecordBatch.from_arrays(
                        [groups.dictionary.take(pa.array(group_of[start])), pa.array(np.full(len(n), k + 1, np.int32)), phrases, pa.array(n)], names
                    )

    counted = texts.mapInArrow(count, "group string, words int, phrase string, f long")
    return counted.groupBy("group", "words", "phrase").agg(F.sum("f").alias("f"))


def frequent_phrases(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    text_column: str = "text",
    group_column: str = "lang",
    shards: int = 3,
    max_bits: int = 25,
) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more, with true counts.

    The corpus is dealt into ``shards`` that are scanned in turn, again and again. Words are
    counted from the first scan on; a longer phrase joins in as soon as both phrases that it
    consists of but for its last or first word are frequent, and is counted for one full cycle.
    These counts are estimates in a table of up to 2**``max_bits`` cells and are never too low. A
    last scan counts exactly what was estimated frequent; on a large corpus a fuller table sends
    more phrases there and never changes the result.

    Returns ``group``, ``words`` (length), ``phrase`` (joined by one space) and ``f``, and for each
    group a row of length 0 with the number of all its words. A null text is empty, a null
    group is ``und``.
    """
    if not 0 < shards * longest < NEVER:
        raise ValueError("too many scans")
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(docs[group_column].cast("string"), F.lit("und")).alias("group"), F.coalesce(docs[text_column], F.lit("")).alias("text")
    )
    # Whole partitions make up a shard, so that its tasks stay large and add up most repeats themselves.
    texts = stored(texts.withColumn("shard", F.spark_partition_id() % shards), "phrase-shards", "shard")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max_bits, max(16, int(size // 4).bit_length()))
    counter, latest = Counter(bits, least), 0
    for scan in range(shards * longest):
        reached = spark.sparkContext.broadcast(counter.reached)
        part = texts.where(F.col("shard") == scan % shards).select("group", "text")
        found = _scan(part, reached, scan, shards, longest, bits, least).collect()
        reached.destroy()
        if any([counter.add(row["low"], np.frombuffer(row["counts"], counter.counts.dtype), scan) for row in found]):
            latest = scan + 1
        if scan + 1 >= latest + shards:
            break
    reached = spark.sparkContext.broadcast(counter.reached)
    return _exact_counts(texts.select("group", "text"), reached, longest, bits).where((F.col("f") >= least) | (F.col("words") == 0))


def collocations(phrases: DataFrame, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group whose words keep together, from ``frequent_phrases``.

    With counts a of the phrase, l and r of its two parts, a cut scores floor(1000000 a a / (l r));
    the cut with the lowest score counts, the first of equal ones. A phrase is dropped where a
    longer one that holds it occurs ``absorbed_percent`` as often or more. Order: score, a, both
    falling, then the phrase by its bytes.
    """
    counts = phrases.select("group", "phrase", "f")
    longer = phrases.where("words > 1").select("group", "words", "phrase", F.col("f").alias("a"))
    words = F.split("phrase", " ")
    spans = lambda low, n: F.array_join(F.slice(words, low, n), " ")

    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: spans(i, n)))
    )
    held = longer.where("words > 2").select("group", "a", F.explode(inner).alias("phrase"))
    held = held.groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    kept = longer.join(held, ["group", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))
    )

    cut = F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(k.alias("k"), spans(F.lit(1), k).alias("left"), spans(k + 1, F.col("words") - k).alias("right"))))
    cuts = kept.select("group", "phrase", "a", cut.alias("cut")).select("group", "phrase", "a", "cut.*")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("group", F.col("phrase").alias(side), F.col("f").alias(count)), ["group", side])
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    scored = cuts.withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * (wide("a") * wide("a"))).withColumn("under", wide("l") * wide("r"))
    scored = scored.withColumn("score", F.expr("over div under"))
    lowest = scored.groupBy("group", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("best")).select("group", "phrase", "best.*")

    # First among a part of the phrases, so that one task never gets more than a few tops of a group.
    ranked, part = lowest, F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["group", part], ["group"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where("words = 0").select("group", F.col("f").alias("n"))
    return ranked.join(totals, "group").select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, absorbed_percent: int = 50, top: int = 2000, **options) -> DataFrame:
    """``collocations`` of the ``frequent_phrases`` of a corpus; an empty corpus has none.

    Repeated rows count as often as they occur, and columns other than the text and the group
    are ignored. See these two functions for the rules and for nulls and ties.
    """
    found = stored(frequent_phrases(docs, longest, least, **options), "frequent-phrases")
    return collocations(found, absorbed_percent, top)
