"""Encode texts with byte-level tokenizers, each distinct word once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# How byte-level tokenizers cut a text into words, which are encoded on their own.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A space between two characters outside this class always starts a new word. The class holds
# all that may count as white space.
BLANK = "[\\x00-\x20\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]"
UNSURE = f"^$|^{BLANK}|{BLANK}$"


class PiecewiseEncoder:
    """Token ids of whole texts, for which each distinct word is encoded once.

    ``encode`` gives the ids of words as ``SPLIT`` cuts them. Texts are cut at spaces, the
    distinct pieces of a block of texts are looked up together, and their ids are copied to all
    their places at once. A text in which a space may not start a word, or that holds one of the
    ``special`` strings, is left to ``encode_text``. At most about ``limit`` words stay known
    between blocks; beyond that only those of the latest block do.
    """

    BLOCK_BYTES = 1 << 22
    LONGEST_KNOWN = 64

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        encode_text: Callable[[str], Sequence[int]],
        special: Iterable[str] = (),
        limit: int = 400_000,
    ) -> None:
        self.encode, self.encode_text, self.special, self.limit = encode, encode_text, list(special), limit
        self.words: dict[str, bytes] = {}

    def __call__(self, texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of consecutive texts: the number of ids of each, and all ids in a row."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        low = 0
        while low < len(texts):
            limit = (ends[low - 1] if low else 0) + self.BLOCK_BYTES
            high = max(low + 1, int(np.searchsorted(ends, limit, "right")))
            yield self._block(texts.slice(low, high - low))
            low = high

    def _block(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        # A copy, since the first piece of each text gets an entry of its own.
        entry = coded.indices.to_numpy().astype(np.int64)
        per_text = pc.list_value_length(split).to_numpy()
        first = np.cumsum(per_text) - per_text

        unsure = pc.match_substring_regex(coded.dictionary, UNSURE).to_numpy(zero_copy_only=False)
        whole = np.logical_or.reduceat(unsure[entry], first)
        for special in self.special:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        heads = coded.dictionary.take(pa.array(entry[first])).to_pylist()
        ids = [b"" if odd else b"".join(self._ids(SPLIT.findall(head))) for head, odd in zip(heads, whole.tolist())]
        for i in np.flatnonzero(whole).tolist():
            ids[i] = array("I", self.encode_text(texts[i].as_py())).tobytes()

        # Sizes of the ids of all entries: pieces after a space, first pieces or whole texts, nothing.
        sizes = np.zeros(len(unsure) + len(ids) + 1, np.int64)
        pieces = coded.dictionary.filter(pa.array(~unsure))
        packed = []
        if len(pieces):
            joined = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), " ")[0].as_py()
            words = SPLIT.findall(" " + joined)
            packed = self._ids(words)
            starts = np.flatnonzero(np.fromiter((word[0] == " " for word in words), bool, len(words)))
            sizes[np.flatnonzero(~unsure)] = np.add.reduceat(np.fromiter(map(len, packed), np.int64, len(packed)), starts)
        sizes[len(unsure) : -1] = list(map(len, ids))
        sizes //= 4
        table = np.frombuffer(b"".join([*packed, *ids]), "<u4")

        odd = np.repeat(whole, per_text)
        entry[odd] = len(sizes) - 1
        entry[first] = len(unsure) + np.arange(len(ids))
        counts = sizes[entry]
        ends = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[entry] - (ends - counts)
        return np.add.reduceat(counts, first), table[np.repeat(shift, counts) + np.arange(ends[-1])]

    def _ids(self, words: list[str]) -> list[bytes]:
        new = list(set(words).difference(self.words))
        if new:
            if len(self.words) + len(new) > self.limit:
                self.words = {word: self.words[word] for word in set(words).intersection(self.words)}
            self.words.update((word, array("I", ids).tobytes()) for word, ids in zip(new, self.encode(new)))
        found = list(map(self.words.__getitem__, words))
        for word in new:
            if len(word) > self.LONGEST_KNOWN:
                del self.words[word]
        return found
