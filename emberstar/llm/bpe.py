"""Byte-pair encoding with a deterministic automaton over tokens, and decoding."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from emberstar.llm.chunks import SPLIT, PiecewiseEncoder
from emberstar.llm.tables import id_and_text

# Encoding and decoding in one stage run in two worker processes a core, so each keeps few words.
KNOWN_WORDS = 120_000
DECODED_ROWS = 1000


def byte_of_letter() -> dict[str, int]:
    """The letters in which byte-level vocabularies write bytes.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from
    code point 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """A deterministic automaton that accepts exactly the token sequences that merging yields.

    It starts as one state that every byte leads back to. Each merge (u, v) -> w then adds a
    gadget: the state reached by u loses its arc v, and an arc w bypasses both wherever u
    could be read, leading to a state with the arcs that v's state had. A state is named by
    the token that leads to it, and keeps the arcs it has lost rather than those it has.

    An arc lost by a state is also missing for every later token that begins with it. Tokens
    are therefore numbered so that a token and its later extensions are neighbours: each
    loss is one range, and an arc is looked up in a sorted table of ranges.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]) -> None:
        self.ids = {token: i for token, i in vocabulary.items() if len(token) == 1}
        extensions: dict[int, list[int]] = {i: [] for i in self.ids.values()}
        rules = []
        for left, right in merges:
            whole = left + right
            if whole in self.ids:
                raise ValueError(f"two merges make the token {whole!r}")
            u, v, w = self.ids[left], self.ids[right], vocabulary[whole]
            self.ids[whole] = w
            extensions[u].append(w)
            extensions[w] = []
            rules.append((u, v, w))
        self.longest = max(map(len, self.ids), default=0)
        self.special = special
        self.stops = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.labels = [b""] * (max([*self.ids.values(), *special.values()], default=-1) + 1)
        for token, i in self.ids.items():
            self.labels[i] = token
        for text, i in special.items():
            self.labels[i] = text.encode()
        self.label_table = np.array([*self.labels, b""], object)[:-1]
        self.place = self._numbered(extensions)
        self.lost = self._built(rules)
        self.cuts: dict[int, np.ndarray] = {}

    def _numbered(self, extensions: dict[int, list[int]]) -> list[int]:
        """Preorder over extensions, latest first; ``end`` is where a token's extensions end."""
        place, self.end, count = [0] * len(self.labels), [0] * len(self.labels), 0
        stack = [(i, False) for i in range(len(self.labels)) if i in extensions and len(self.labels[i]) == 1]
        while stack:
            token, done = stack.pop()
            if done:
                self.end[token] = count
                continue
            place[token], count = count, count + 1
            stack.append((token, True))
            stack.extend((x, False) for x in extensions[token])  # the last one is popped first
        return place

    def _built(self, rules: list[tuple[int, int, int]]) -> dict[int, tuple]:
        """Apply the merge gadgets in order; each state's losses as a chain of (range, rest)."""
        lost: dict[int, tuple | None] = {}
        later = list(self.end)
        for u, v, w in rules:
            lost[w] = lost.get(v)
            lost[u] = (self.place[v], later[v], lost.get(u))
            later[u] = self.place[w]
        return lost

    def _table(self, state: int) -> tuple[list[int], list[int]]:
        """The lost ranges of a state, sorted and without nested ones."""
        ranges, rest = [], self.lost.get(state)
        while rest:
            ranges.append(rest[:2])
            rest = rest[2]
        lows, highs = [], []
        for low, high in sorted(ranges, key=lambda r: (r[0], -r[1])):
            if highs and low < highs[-1]:
                highs[-1] = max(highs[-1], high)
            else:
                lows.append(low)
                highs.append(high)
        return lows, highs

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that led to ``state``."""
        table = self.cuts.get(state)
        if table is None:
            table = self.cuts[state] = self._table(state)
        at = bisect_right(table[0], self.place[token]) - 1
        return at < 0 or self.place[token] >= table[1][at]

    def encode_word(self, word: bytes) -> list[int]:
        """The one path through the automaton that spells ``word``.

        Longer arcs are tried first. Only one path leads to any place in the word, so a place
        from which the end can't be reached is left for good, and the search is linear.
        """
        ids, has_arc, n = self.ids, self.has_arc, len(word)
        if word in ids:
            return [ids[word]]
        path, at, end, dead = [], 0, min(n, self.longest), set()
        while at < n:
            while end > at:
                token = ids.get(word[at:end])
                if token is not None and end not in dead and (not path or has_arc(path[-1], token)):
                    break
                end -= 1
            if end > at:
                path.append(token)
                at, end = end, min(n, end + self.longest)
            else:
                dead.add(at)
                end = at - 1
                at -= len(self.labels[path.pop()])
        return path

    def split(self, text: str) -> list[str]:
        """The words and special tokens of ``text``, which are encoded on their own."""
        if not any(stop in text for stop in self.special):
            return SPLIT.findall(text)
        parts = self.stops.split(text)
        return list(chain.from_iterable([part] if part in self.special else SPLIT.findall(part) for part in parts))

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each of the words that ``split`` gives."""
        special = self.special
        return [[special[w]] if w in special else self.encode_word(w.encode("utf-8", "replace")) for w in words]

    def encode_text(self, text: str) -> list[int]:
        """The ids of a whole text."""
        return list(chain.from_iterable(self.encode(self.split(text))))

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs along ``ids``, joined; broken UTF-8 becomes U+FFFD."""
        return b"".join(self.label_table[ids].tolist()).decode("utf-8", "replace")

    @classmethod
    def from_json(cls, text: str) -> TokenAutomaton:
        """From the JSON file of a byte-level BPE tokenizer."""
        model, byte = json.loads(text), byte_of_letter()
        special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        raw = lambda token: bytes(byte[c] for c in token)
        vocabulary = {raw(t): i for t, i in model["model"]["vocab"].items() if t not in special}
        return cls(vocabulary, [(raw(a), raw(b)) for a, b in pairs], special)


_loaded: dict[int, tuple[TokenAutomaton, PiecewiseEncoder]] = {}


def _automaton(source) -> tuple[TokenAutomaton, PiecewiseEncoder]:
    """The automaton of a broadcast tokenizer file, compiled once per worker process."""
    text = source.value
    key = hash(text)
    if key not in _loaded:
        automaton = TokenAutomaton.from_json(text)
        _loaded.clear()
        _loaded[key] = automaton, PiecewiseEncoder(automaton.encode, automaton.encode_text, automaton.special, KNOWN_WORDS)
    return _loaded[key]


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer's JSON file, read where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text.

    The tokenizer is a byte-level BPE file; its special tokens are recognised in the text,
    none are added. A null or empty text has no ids. Repeated rows are encoded like any other.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    texts = id_and_text(docs, id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = _automaton(source)
        for batch in batches:
            done = 0
            for counts, ids in encoder(batch.column(1)):
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(counts)), lists], ["doc_id", "ids"])
                done += len(counts)

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the text that its ids spell, as ``decoded``."""
    source = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, _ = _automaton(source)
        for rows in batches:
            for batch in (rows.slice(i, DECODED_ROWS) for i in range(0, rows.num_rows, DECODED_ROWS)):
                lists = batch.column(1)
                counts, ids = pc.list_value_length(lists).fill_null(0).to_numpy(), lists.flatten().to_numpy()
                ends = np.cumsum(counts, dtype=np.int64)
                texts = [automaton.decode(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded string")
