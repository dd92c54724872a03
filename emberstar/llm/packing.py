"""Pack tokenized documents into windows of equal length, by multiway differencing."""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from emberstar.llm.bpe import read_tokenizer
from emberstar.llm.tables import id_and_text
from emberstar.llm.word_blocks import blocks, separators, split_words

TABLE = separators(b" \t\n\r", lower=False)
# Letters and digits never share a token with these marks. Apostrophes and characters beyond ASCII may.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS = bytes(1 if chr(b).isalnum() and b < 128 else 2 if b in MARKS else 0 for b in range(256))


class Piece(NamedTuple):
    """The tokens ``start`` to ``end`` of a document."""

    doc_id: object
    ids: np.ndarray
    start: int
    end: int

    @property
    def length(self) -> int:
        return self.end - self.start

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = min(self.start + length, self.end)
        return self._replace(end=at), self._replace(start=at)


@dataclass
class Bin:
    """The pieces of one window, in order, and their total length."""

    length: int = 0
    pieces: list[Piece] = field(default_factory=list)

    def top_up(self, size: int, pieces: list[Piece]) -> None:
        """Take from the end of ``pieces`` until ``size`` is reached, cutting the last one taken."""
        while self.length < size and pieces:
            head, rest = pieces.pop().cut(size - self.length)
            self.pieces.append(head)
            self.length += head.length
            if rest.length:
                pieces.append(rest)


def balance(pieces: Iterable[Piece], ways: int) -> list[Bin]:
    """Deal ``pieces`` into ``ways`` bins of near-equal length, whole, the fullest first.

    Karmarkar and Karp's differencing: every piece starts as a partition of its own whose other
    bins are empty. The two partitions with the largest differences are merged, the fullest bin
    of one with the emptiest of the other, so that their imbalances cancel out.
    """
    order = count()
    heap = [(-p.length, next(order), [Bin(p.length, [p]), *(Bin() for _ in range(ways - 1))]) for p in pieces]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [Bin(x.length + y.length, x.pieces + y.pieces) for x, y in zip(a, reversed(b))]
        merged.sort(key=lambda bin: -bin.length)
        heapq.heappush(heap, (merged[-1].length - merged[0].length, next(order), merged))
    return heap[0][2] if heap else []


def _windows(pieces: list[Piece], size: int, whole: float) -> tuple[list[Bin], list[Piece]]:
    """As many full windows as ``pieces`` give, and what is left, less than a window.

    The first pieces, a share of ``whole``, are dealt out uncut, into one window more for as long
    as any overflows. The others are cut to top up the windows.
    """
    total = sum(piece.length for piece in pieces)
    n, taken = total // size, 0
    uncut = []
    for piece in pieces:
        if taken + piece.length > whole * n * size:
            break
        uncut.append(piece)
        taken += piece.length
    ways = max(n, 1)
    while (bins := balance(uncut, ways)) and bins[0].length > size:
        ways += 1
    bins += [Bin() for _ in range(n - len(bins))]
    left = pieces[len(uncut) :] + [piece for bin in bins[n:] for piece in bin.pieces]
    left.reverse()
    for bin in bins[:n]:
        bin.top_up(size, left)
    return bins[:n], left[::-1]


def pack(pieces: Iterable[Piece], size: int, ways: int = 32, whole: float = 0.85) -> Iterator[list[Piece]]:
    """Windows of exactly ``size`` tokens, made of groups of about ``ways`` windows.

    A piece longer than a window first fills windows by itself. The last tokens, fewer than a
    window, go into windows as long as the binary digits of their number. Only one group of
    pieces is in memory.
    """
    waiting: list[Piece] = []
    total = 0
    for piece in pieces:
        while piece.length >= size:
            head, piece = piece.cut(size)
            yield [head]
        if piece.length:
            waiting.append(piece)
            total += piece.length
        if total >= ways * size:
            bins, waiting = _windows(waiting, size, whole)
            total = sum(piece.length for piece in waiting)
            yield from (bin.pieces for bin in bins)
    bins, waiting = _windows(waiting, size, whole)
    yield from (bin.pieces for bin in bins)
    left = sum(piece.length for piece in waiting)
    waiting.reverse()
    for digit in reversed(range(left.bit_length())):
        if left >> digit & 1:
            short = Bin()
            short.top_up(1 << digit, waiting)
            yield short.pieces


class WordTokenizer:
    """Token ids of texts under a tokenizer that lowers letters and only splits at white space.

    Each distinct word of a block is encoded once; texts with special tokens are encoded whole.
    At most about ``limit`` words stay known between blocks; beyond that only those of the latest
    block do.
    """

    LONGEST_KNOWN, AT_ONCE = 64, 1 << 14

    def __init__(self, source: str, limit: int = 400_000) -> None:
        self.tokenizer, self.limit = Tokenizer.from_str(source), limit
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for low in range(0, len(texts), self.AT_ONCE):
            for found in self.tokenizer.encode_batch_fast(texts[low : low + self.AT_ONCE], add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    def __call__(self, texts: pa.StringArray, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text, ``end_id`` last."""
        whole = np.zeros(len(texts), bool)
        for special in self.special:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        block = split_words(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts, TABLE, KINDS)
        words = [word.lower() if word.isascii() else word for word in block.words.to_pylist()]
        new = list({word: None for word in words if word not in self.known})
        if len(self.known) + len(new) > self.limit:
            self.known = {word: self.known[word] for word in words if word in self.known}
        self.known.update(zip(new, self.encode(new)))
        packed = [self.known[word] for word in words]
        for word in new:
            if len(word) > self.LONGEST_KNOWN:
                del self.known[word]
        table = np.frombuffer(b"".join(packed), "<u4")
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        counts = sizes[block.codes]
        ends = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[block.codes] - (ends - counts)
        ids = table[np.repeat(shift, counts) + np.arange(counts.sum())]
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(block.counts)])]
        for i, (low, high) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            own = np.frombuffer(next(self.encode([texts[i].as_py()])), "<u4") if whole[i] else ids[low:high]
            yield np.append(own, np.uint32(end_id))


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(source: str) -> WordTokenizer:
    """The tokenizer of a JSON text, kept by each worker process with the words it has met."""
    key = hash(source)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(source)
    return _tokenizers[key]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    size: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every whole text and pack the tokens into windows of ``size`` with hardly any padding.

    Each document ends with ``end_id``, so a null or empty text is that token alone; rows with
    equal or null ids are documents of their own. Every task packs its own documents, so
    nothing is shuffled. Windows are full but for the last few of each task, which are as long
    as powers of two. Special tokens are recognised in the text, none are added.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (binary: little-endian unsigned 32-bit integers), ``doc_tokens`` (of
    the whole document), ``sequence_id`` (the window) and ``offset`` (its place there).
    """
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    texts = id_and_text(docs, id_column, text_column)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, arrow_type = _tokenizer(source.value), None

        def documents() -> Iterator[Piece]:
            nonlocal arrow_type
            for batch in batches:
                arrow_type, done = batch.column(0).type, 0
                for part in blocks(batch.column(1)):
                    doc_ids = batch.column(0).slice(done, len(part)).to_pylist()
                    done += len(part)
                    for doc_id, ids in zip(doc_ids, tokenizer(part, end_id)):
                        yield Piece(doc_id, ids, 0, len(ids))

        rows, waiting = [], 0
        number = count(TaskContext.get().partitionId() << 40)
        for window, pieces in zip(number, pack(documents(), size)):
            at = 0
            for p in pieces:
                rows.append((p.doc_id, p.start, p.length, p.ids[p.start : p.end].tobytes(), len(p.ids), window, at))
                at += p.length
            waiting += at
            if waiting > 1 << 20:
                yield _batch(rows, arrow_type)
                rows, waiting = [], 0
        if rows:
            yield _batch(rows, arrow_type)

    return texts.mapInArrow(
        write, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)
