"""Removal of passages that occur more than once in a corpus, with a count-min prefilter."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstar.llm.tables import id_and_text, stored

GRAM = 8
# Cells that one merged slice of the sketch holds; slices are what tasks exchange.
SLICE_BITS = 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _spans(x: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` folded over every ``size`` consecutive values, in logarithmic steps."""
    done, width, result, taken = x, 1, None, 0
    while True:
        if size & width:
            if result is None:
                result = done
            else:
                n = len(done) - taken
                result = join(result[:n], done[taken:])
            taken += width
        width *= 2
        if width > size:
            return result
        half = width // 2
        done = join(done[:-half], done[half:])


def _rolling_hash(x: np.ndarray, size: int) -> np.ndarray:
    return _spans(x, size, lambda a, b: _mix(a * np.uint64(3) + b))


class Windows:
    """The word windows of one text: a hash of each, and the anchor that stands for it.

    A window's anchor is the smallest hash among its grams of a few words. Equal windows have
    equal anchors, and an anchor is shared by the windows around it, so far fewer anchors than
    windows need counting, and a window occurs no more often than its anchor.
    """

    def __init__(self, words: list[bytes], size: int) -> None:
        gram = min(GRAM, size)
        digest = xxhash.xxh3_64_intdigest
        hashes = np.array([digest(w) for w in words], dtype=np.uint64)
        grams = _rolling_hash(hashes, gram)
        self.hashes = _rolling_hash(hashes, size)
        inside = size - gram + 1
        self.anchors = _spans(grams, inside, np.minimum)
        # A place counts if it is the anchor of any window around it, ties included.
        around = np.concatenate([np.zeros(inside - 1, np.uint64), self.anchors, np.zeros(inside - 1, np.uint64)])
        self.places = grams[grams == _spans(around, inside, np.maximum)]


class Sketch:
    """A count-min sketch that counts to two, as two rows of two bit planes.

    An item's estimate is the smallest of its cells, so it is never below the true count
    (capped at two, which is all the prefilter asks).
    """

    ROWS = 2

    def __init__(self, bits: int) -> None:
        self.bits = bits
        self.once = np.zeros((self.ROWS, 1 << bits >> 3), np.uint8)
        self.twice = np.zeros_like(self.once)

    def cells(self, items: np.ndarray) -> list[np.ndarray]:
        high = np.uint64(64 - self.bits)
        return [(_mix(items + np.uint64(row + 1)) >> high).astype(np.int64) for row in range(self.ROWS)]

    def add(self, items: np.ndarray) -> None:
        for row, cells in enumerate(self.cells(items)):
            cells, counts = np.unique(cells, return_counts=True)
            bit = (1 << (cells & 7)).astype(np.uint8)
            seen = self.once[row][cells >> 3] & bit
            again = (seen != 0) | (counts > 1)
            np.bitwise_or.at(self.twice[row], cells[again] >> 3, bit[again])
            np.bitwise_or.at(self.once[row], cells >> 3, bit)

    @staticmethod
    def repeated(twice: np.ndarray, bits: int, items: np.ndarray) -> np.ndarray:
        """Whether the merged sketch estimates a count of two or more for each item."""
        high, found = np.uint64(64 - bits), np.ones(len(items), bool)
        for row in range(Sketch.ROWS):
            cells = (_mix(items + np.uint64(row + 1)) >> high).astype(np.int64)
            found &= (twice[row][cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
        return found


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column:
        yield text.as_buffer().to_pybytes()


def merged_sketch(texts: DataFrame, window: int, bits: int) -> np.ndarray:
    """The plane of anchor cells counted twice or more over the column ``text``.

    Every task fills one sketch of fixed size and hands out its non-empty slices; each slice
    is merged as its copies stream in. Only the merged plane, 2**bits / 4 bytes, comes back.
    """
    slice_bits = min(SLICE_BITS, bits)
    step, slices = 1 << slice_bits >> 3, 1 << (bits - slice_bits)
    schema = "slice int, planes binary"

    def row(k: int, planes: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k], pa.int32()), pa.array([zlib.compress(planes, 1)], pa.binary())], ["slice", "planes"]
        )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, waiting, n = Sketch(bits), [], 0
        for batch in batches:
            for text in _texts(batch.column(0)):
                words = text.split()
                if len(words) >= window:
                    waiting.append(Windows(words, window).places)
                    n += len(waiting[-1])
                if n > 1 << 20:
                    sketch.add(np.concatenate(waiting))
                    waiting, n = [], 0
        if waiting:
            sketch.add(np.concatenate(waiting))
        for k in range(Sketch.ROWS * slices):
            at = slice(k % slices * step, (k % slices + 1) * step)
            once = sketch.once[k // slices][at]
            if once.any():
                yield row(k, once.tobytes() + sketch.twice[k // slices][at].tobytes())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                new = np.frombuffer(zlib.decompress(packed.as_buffer()), np.uint8).reshape(2, -1)
                if k in merged:
                    once, twice = merged[k]
                    twice |= new[1] | (once & new[0])
                    once |= new[0]
                else:
                    merged[k] = new.copy()
        for k, planes in merged.items():
            yield row(k, planes[1].tobytes())

    parts = texts.select("text").mapInArrow(fill, schema).repartition(min(Sketch.ROWS * slices, 64), "slice")
    twice = np.zeros((Sketch.ROWS, 1 << bits >> 3), np.uint8)
    for k, planes in parts.mapInArrow(merge, schema).toLocalIterator():
        at = k % slices * step
        twice[k // slices][at : at + step] = np.frombuffer(zlib.decompress(planes), np.uint8)
    return twice


# One compared window: its hash and half of its anchor, 96 bits that tell windows apart.
KEY = np.dtype([("window", "<u8"), ("anchor", "<u4")])


class Chunk:
    """The suspected windows of some texts of one task, packed for the exchange."""

    def __init__(self, number: int, buckets: int) -> None:
        self.number, self.buckets = number, buckets
        self.keys: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []
        self.texts: list[str] = []
        self.size = 0

    def add(self, text_key: str, starts: np.ndarray, found: Windows) -> None:
        keys = np.empty(len(starts), KEY)
        keys["window"], keys["anchor"] = found.hashes[starts], found.anchors[starts] >> np.uint64(20)
        self.keys.append(keys)
        self.starts.append(starts.astype(np.int32))
        self.texts.append(text_key)
        self.size += len(starts)

    def rows(self) -> pa.RecordBatch:
        """One row of distinct keys for each bucket, and one (bucket -1) that leads back to the texts."""
        keys = np.concatenate(self.keys)
        order = np.lexsort((keys["anchor"], keys["window"]))
        new = np.ones(len(keys), bool)
        new[1:] = keys[order[1:]] != keys[order[:-1]]
        # High bits of the window hash are the bucket, so a bucket is a stretch of the sorted keys.
        distinct, counts = keys[order[new]], np.diff(np.append(np.flatnonzero(new), len(keys)))
        place = np.empty(len(keys), np.int32)
        place[order] = np.cumsum(new) - 1
        width = (1 << 64) // self.buckets + 1
        edges = np.searchsorted(distinct["window"], np.array([b * width for b in range(self.buckets)], np.uint64))
        edges = np.append(edges, len(distinct)).tolist()
        numbers, payloads, twice = [-1], [pickle.dumps((self.texts, [len(s) for s in self.starts], np.concatenate(self.starts), place, len(distinct)))], [b""]
        for b, (low, high) in enumerate(zip(edges, edges[1:])):
            if low < high:
                numbers.append(b)
                payloads.append(distinct[low:high].tobytes())
                twice.append(np.packbits(counts[low:high] > 1).tobytes())
        return pa.RecordBatch.from_arrays(
            [
                pa.array([self.number] * len(numbers), pa.int64()),
                pa.array(numbers, pa.int32()),
                pa.array(payloads, pa.binary()),
                pa.array(twice, pa.binary()),
            ],
            ["chunk", "bucket", "payload", "twice"],
        )


def _compare(table: pa.Table) -> pa.Table:
    """For one bucket: which keys of each chunk occur twice, in it or with another chunk."""
    parts = [np.frombuffer(x.as_buffer(), KEY) for x in table.column("payload")]
    keys = np.concatenate(parts)
    twice = np.concatenate(
        [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(p)) for x, p in zip(table.column("twice"), parts)]
    ).astype(bool)
    order = np.lexsort((keys["anchor"], keys["window"]))
    same = keys[order[1:]] == keys[order[:-1]]
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return pa.table(
        {
            "chunk": table.column("chunk"),
            "bucket": table.column("bucket"),
            "twice": pa.array([np.packbits(x).tobytes() for x in np.split(twice, cuts)], pa.binary()),
            "n": pa.array([len(p) for p in parts], pa.int32()),
        }
    )


def _covered(starts: np.ndarray, window: int) -> bytes:
    """The word ranges under windows at ``starts`` (ascending), merged, as packed pairs."""
    cut = np.flatnonzero(np.diff(starts) > window)
    first = np.concatenate([starts[:1], starts[cut + 1]])
    last = np.concatenate([starts[cut], starts[-1:]]) + window
    return np.stack([first, last], axis=1).astype("<i4").tobytes()


def repeated_ranges(texts: DataFrame, window: int = 35, max_sketch_bits: int = 29) -> DataFrame:
    """Where each text of ``texts`` is covered by word windows that start twice or more.

    ``texts`` has ``text`` and ``text_key`` (equal for equal texts). Returns ``text_key`` and
    ``ranges`` (packed pairs of 32-bit word positions, end exclusive) for the texts that have
    any. The sketch grows with the texts up to ``max_sketch_bits``; a fuller sketch lets more
    windows through to the exact comparison and never changes the result.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max_sketch_bits, max(SLICE_BITS, int(size // 8).bit_length()))
    buckets = int(size // (24 << 20)) + 1
    plane = spark.sparkContext.broadcast(merged_sketch(texts, window, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        chunk = Chunk(number, buckets)
        for batch in batches:
            for key, text in zip(batch.column(1).to_pylist(), _texts(batch.column(0))):
                words = text.split()
                if len(words) < window:
                    continue
                found = Windows(words, window)
                starts = np.flatnonzero(Sketch.repeated(plane.value, bits, found.anchors))
                if len(starts):
                    chunk.add(key, starts, found)
                if chunk.size > 1 << 20:
                    yield chunk.rows()
                    number += 1
                    chunk = Chunk(number, buckets)
        if chunk.size:
            yield chunk.rows()

    packed = stored(
        texts.select("text", "text_key").mapInArrow(suspects, "chunk long, bucket int, payload binary, twice binary"),
        "suspected-windows",
    )
    answers = (
        packed.where("bucket >= 0")
        .groupBy("bucket")
        .applyInArrow(_compare, "chunk long, bucket int, twice binary, n int")
        .groupBy("chunk")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "twice"))).alias("answers"))
    )

    def lead_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, parts in zip(batch.column(0), batch.column(1).to_pylist()):
                keys, counts, starts, place, _ = pickle.loads(payload.as_buffer())
                twice = np.concatenate([np.unpackbits(np.frombuffer(p["twice"], np.uint8), count=p["n"]) for p in parts])
                hit, ranges = twice[place].astype(bool), []
                for a, n in zip(np.cumsum([0, *counts]).tolist(), counts):
                    own = starts[a : a + n][hit[a : a + n]]
                    ranges.append(_covered(own, window) if len(own) else None)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(ranges, pa.binary())], ["text_key", "ranges"])

    back = packed.where("bucket = -1").select("chunk", "payload").join(answers, "chunk").select("payload", "answers")
    ranges = back.mapInArrow(lead_back, "text_key string, ranges binary").where("ranges is not null")
    return ranges.groupBy("text_key").agg(F.first("ranges").alias("ranges"))


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every word covered by a window of words that also starts somewhere else.

    Words end at ASCII white space and are compared unchanged; a window is ``window``
    consecutive words of one document, and it counts as repeated when the same words start at
    any other place, in the same document too. Windows are judged on the input. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words joined by one
    space) for every input row. Null, empty and short texts lose nothing; of exact copies
    that are long enough every word goes. Repeated rows count as copies.
    """
    texts = id_and_text(docs, id_column, text_column).withColumn("text_key", F.md5("text"))
    ranges = repeated_ranges(texts, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, found in zip(_texts(batch.column(1)), batch.column(2).to_pylist()):
                words = text.split()
                n_words.append(len(words))
                if found:
                    for low, high in np.frombuffer(found, "<i4").reshape(-1, 2)[::-1].tolist():
                        del words[low:high]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = texts.join(ranges, "text_key", "left").select("doc_id", "text", "ranges")
    id_type = joined.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept string")
