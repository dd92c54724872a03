"""The words of many texts at once: numbered by a dictionary, in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_END, PIECE_END = b" ", b"\n"
BLOCK_BYTES = 1 << 23


class Words(NamedTuple):
    """The words of consecutive texts: their letters in a row, and the length of each.

    ``counts`` has the number of words of each text, and ``opens`` is true for words that begin
    a text or a piece.
    """

    letters: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    opens: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial in its bytes."""
        if not len(self.lengths):
            return np.zeros(0, np.uint64)
        first = np.cumsum(self.lengths) - self.lengths
        powers = np.cumprod(np.full(self.lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
        place = np.arange(len(self.letters)) - np.repeat(first, self.lengths)
        return np.add.reduceat((self.letters + np.uint64(1)) * powers[place], first)


class WordBlock(NamedTuple):
    """``Words`` with a dictionary: ``words`` are the distinct ones, ``codes`` number all in order."""

    words: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray
    opens: np.ndarray


def separators(words: bytes, pieces: bytes = b"", lower: bool = True) -> bytes:
    """A byte table that lowers A-Z and marks the bytes that end words, and those that end pieces."""
    every = bytes(range(256))
    table = bytearray(every.lower() if lower else every)
    for byte in words:
        table[byte] = WORD_END[0]
    for byte in pieces:
        table[byte] = PIECE_END[0]
    return bytes(table)


def blocks(texts: pa.StringArray, size: int = BLOCK_BYTES) -> Iterator[pa.StringArray]:
    """Stretches of ``texts`` of about ``size`` bytes; a longer text is one by itself."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield texts.slice(low, high - low)
        low = high


def cut_words(texts: pa.StringArray, table: bytes, kinds: bytes | None = None) -> Words:
    """Cut texts without nulls into words at the bytes that ``table`` marks.

    Marked bytes are ASCII, which never occurs inside another UTF-8 character. With ``kinds``, a
    table that gives bytes the kinds 1 and 2 (or 0), words are also cut where these two meet.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = b"" if data is None else data[int(offsets[0]) : int(offsets[-1])].to_pybytes().translate(table)
    chars, heads = np.frombuffer(raw, np.uint8), (offsets - offsets[0]).astype(np.int64)
    inside = (chars != WORD_END[0]) & (chars != PIECE_END[0])
    # Edges of words: a change between word and separator, or the start of a text within a word.
    edge = np.ones(len(chars) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    if kinds is not None:
        kind = np.frombuffer(raw.translate(kinds), np.uint8)
        edge[1:-1] |= kind[1:] ^ kind[:-1] == 3
    edge[heads] = True
    edges = np.flatnonzero(edge)
    starts = edges[:-1][inside[edges[:-1]]] if len(chars) else edges[:0]
    ends = edges[1:][inside[edges[:-1]]] if len(chars) else starts
    firsts = np.searchsorted(starts, heads)
    opens = np.zeros(len(starts) + 1, bool)
    opens[firsts] = True
    opens[np.searchsorted(starts, np.flatnonzero(chars == PIECE_END[0]))] = True
    return Words(chars[inside], ends - starts, np.diff(firsts), opens[:-1])


def with_dictionary(words: Words) -> WordBlock:
    """Number the distinct words of a block."""
    ends = np.concatenate([[0], np.cumsum(words.lengths)]).astype(np.int32)
    buffers = pa.py_buffer(ends.tobytes()), pa.py_buffer(words.letters.tobytes())
    coded = pa.StringArray.from_buffers(len(words.lengths), *buffers).dictionary_encode()
    return WordBlock(coded.dictionary, coded.indices.to_numpy().astype(np.int64), words.counts, words.opens)


def split_words(texts: pa.StringArray, table: bytes, kinds: bytes | None = None) -> WordBlock:
    """``cut_words`` with a dictionary."""
    return with_dictionary(cut_words(texts, table, kinds))
