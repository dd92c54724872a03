"""SimHash near-duplicate detection with chains of fingerprint segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberstar.llm.components import connected_components
from emberstar.llm.tables import id_and_text, stored

BITS = 64


def simhash(text: str, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; one without words has fingerprint zero. A bit is set if it is
    set in more than half of the shingles' XXH64 values (seed 42).
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    size = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], dtype=np.uint64
    )
    bits = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65536):
        block = hashes[part : part + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprints(
    docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``simhash`` (the fingerprint as a signed long) and ``text_hash`` per row."""

    @F.pandas_udf("long")
    def signed_simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([simhash(text, shingle_words) for text in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return id_and_text(docs, id_column, text_column).select(
        "doc_id", signed_simhash("text").alias("simhash"), F.xxhash64("text").alias("text_hash")
    )


class SegmentRing:
    """The segments of a fingerprint in a ring, and the chains that two near ones must share.

    If two fingerprints differ in at most ``distance`` bits, then some segment starts a
    chain around the ring whose first k segments, for every k, hold no more than
    k * distance / segments of the differing bits. With one segment more than ``distance``
    the first segment of that chain is equal in both.
    """

    def __init__(self, distance: int, chain: int = 2) -> None:
        self.distance, self.segments, self.chain = distance, distance + 1, chain
        edges = [round(i * BITS / self.segments) for i in range(self.segments + 1)]
        self.bits = [range(a, b) for a, b in zip(edges, edges[1:])]

    def budget(self, length: int) -> int:
        return length * self.distance // self.segments

    def mask(self, start: int, length: int) -> int:
        """The bits of ``length`` segments from ``start`` on."""
        return sum(1 << bit for k in range(length) for bit in self.bits[(start + k) % self.segments])

    def differences(self, start: int) -> list[int]:
        """Every way in which the joined part of a chain may differ within its budgets."""
        found = [(0, 0)]
        for k in range(self.chain):
            segment = self.bits[(start + k) % self.segments]
            grown = found
            for _ in range(self.budget(k + 1)):
                grown = list({(n + 1, m | 1 << b) for n, m in grown for b in segment if not m >> b & 1} | set(grown))
            found = [(n, m) for n, m in grown if n <= self.budget(k + 1)]
        return sorted(m for _, m in found)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_pairs(prints: DataFrame, distance: int = 4, chain: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct longs in column ``simhash`` within ``distance`` bits.

    One side of the join holds each chain of segments as it is, the other side with every
    difference that the chain's budgets allow, so the join is on equal values only. Longer
    prefixes of the chain are checked before the full distance. A longer ``chain`` suits more
    fingerprints: fewer candidates meet, at the price of more rows on one side.
    """
    ring = SegmentRing(distance, min(chain, distance + 1))
    value = F.col("simhash")

    def key(start: int, flipped: Column) -> Column:
        mask = F.lit(_signed(ring.mask(start, ring.chain)))
        return F.struct(F.lit(start).alias("start"), flipped.bitwiseAND(mask).alias("part"))

    def varied_keys(start: int) -> Column:
        flips = F.array(*[F.lit(_signed(m)) for m in ring.differences(start)])
        return F.transform(flips, lambda flip: key(start, value.bitwiseXOR(flip)))

    plain = [key(start, value) for start in range(ring.segments)]
    varied = [varied_keys(start) for start in range(ring.segments)]
    left = prints.select(value.alias("a"), F.explode(F.array(*plain)).alias("key")).select("a", "key.*")
    right = prints.select(value.alias("b"), F.explode(F.flatten(F.array(*varied))).alias("key")).select("b", "key.*")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differing) <= distance
    for length in range(ring.segments - 1, ring.chain, -1):
        masks = F.array(*[F.lit(_signed(ring.mask(s, length))) for s in range(ring.segments)])
        part = differing.bitwiseAND(F.get(masks, F.col("start")))
        within = (F.bit_count(part) <= ring.budget(length)) & within
    # Both sides have many rows for each fingerprint, which Spark's estimate leaves out: without the
    # hint it may take one for small and collect it on the driver.
    met = left.join(right.hint("merge"), ["start", "part"])
    return met.where((F.col("a") < F.col("b")) & within).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of few differing bits.

    Returns one row per input row: ``doc_id``, ``simhash`` (long), ``text_hash``,
    ``component_id`` (the smallest id in its group) and ``component`` (a fingerprint naming
    the group). Equal fingerprints are merged before any pairs are formed, so exact copies
    cost one row each however many there are. Texts without words have fingerprint zero and
    are linked like any other. Null ids never become a ``component_id`` unless the whole
    group has none; an empty input gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle_words, id_column, text_column), "simhash")
    classes = stored(rows.groupBy("simhash").agg(F.min("doc_id").alias("low_id")), "simhash-classes")
    linked = connected_components(near_pairs(classes.select("simhash"), distance)).withColumnRenamed("node", "simhash")
    members = linked.join(classes, "simhash")
    lowest = members.groupBy("root").agg(F.min("low_id").alias("component_id"))
    moved = members.join(lowest, "root").select("simhash", "root", "component_id")
    groups = classes.join(moved, "simhash", "left").select(
        "simhash",
        F.coalesce("root", "simhash").alias("component"),
        F.coalesce("component_id", "low_id").alias("component_id"),
    )
    # Written first, so that Spark can split the rows of a fingerprint that very many documents share.
    groups = stored(groups, "simhash-groups")
    return rows.join(groups, "simhash").select("doc_id", "simhash", "text_hash", "component_id", "component")


def keep_one_of_each(
    docs: DataFrame,
    shingle_words: int = 4,
    distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Ties between rows with one id go to the smallest text hash; of fully equal rows one
    stays. Documents without an id stay only where nothing in their group has one.
    """
    groups = near_duplicates(docs, shingle_words, distance, id_column, text_column)
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.struct("doc_id", "text_hash").alias("key"))
    kept = groups.groupBy("component").agg(F.min(order).alias("first")).select("first.key")
    # One struct as key: nulls inside it are equal, and the last step needs no further shuffle.
    text_hash = F.xxhash64(F.coalesce(docs[text_column], F.lit("")))
    keyed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.struct(docs[id_column].alias("doc_id"), text_hash.alias("text_hash")).alias("key"),
    )
    found = keyed.join(kept, "key", "left_semi")
    return found.groupBy("key").agg(F.first("row").alias("row")).select("row.*")
