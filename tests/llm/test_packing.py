"""Packing: exact round trips, full windows, and differencing on its own."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from emberstar.llm.packing import Piece, WordTokenizer, balance, pack, pack_documents

END = 1


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pieces(lengths: list[int]) -> list[Piece]:
    return [Piece(i, np.arange(n, dtype=np.uint32), 0, n) for i, n in enumerate(lengths)]


def test_differencing_balances_whole_pieces():
    bins = balance(pieces([8, 7, 6, 5, 4]), 2)
    assert sorted(bin.length for bin in bins) == [14, 16]
    rng = random.Random(2)
    lengths = [rng.randint(1, 400) for _ in range(300)]
    bins = balance(pieces(lengths), 20)
    assert sorted(p.doc_id for bin in bins for p in bin.pieces) == list(range(300))
    assert max(bin.length for bin in bins) - min(bin.length for bin in bins) <= 5


@pytest.mark.parametrize("lengths", [[], [1], [64], [63, 1], [200, 1, 1], [33] * 50, [60] * 40 + [5], list(range(1, 190))])
def test_windows_hold_every_token_once(lengths):
    size, found = 64, list(pack(pieces(lengths), 64, ways=4))
    places = sorted((p.doc_id, p.start, p.end) for window in found for p in window)
    ends = {}
    for doc_id, start, end in places:
        assert start == ends.get(doc_id, 0) < end
        ends[doc_id] = end
    assert ends == dict(enumerate(lengths))
    totals = [sum(p.length for p in window) for window in found]
    short = [n for n in totals if n < size]
    assert max(totals, default=0) <= size and sum(short) < size and all(n & n - 1 == 0 for n in short)


def test_words_encode_as_whole_texts():
    """Texts made up of what tokenizers treat in a special way, in random order."""
    rng = random.Random(9)
    parts = ["It's", "we'LL", " ", "  ", "\n", "\t", "\r", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", " ", "é", "́", "É", "ΑΣ", "Σ", "12", "½",
             "a.b", "...", "!?", "日本語", "🙂", "<|endoftext|>", "<|ENDOFTEXT|>", "<|start", "oftext|>", "x" * 70, "-", "'", "s", "İ", "ß", "\x00", "fi"]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(4000))]
    own = WordTokenizer(open(path(), encoding="utf-8").read(), limit=500)
    tokenizer = Tokenizer.from_file(path())
    for low in range(0, len(texts), 900):
        part = texts[low : low + 900]
        wanted = [e.ids + [END] for e in tokenizer.encode_batch(part, add_special_tokens=False)]
        assert [ids.tolist() for ids in own(pa.array(part, pa.string()), END)] == wanted


def test_documents_come_back_from_their_windows(odd_docs, odd_rows):
    rows = pack_documents(odd_docs, path(), END, size=256).collect()
    windows = defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] > 0
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in windows.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        total = sum(n for _, n in places)
        assert total == 256 or (total < 256 and total & total - 1 == 0)
    tokenizer, ids = Tokenizer.from_file(path()), {r[0] for r in odd_rows}
    once = [i for i in ids if i is not None and sum(r[0] == i for r in odd_rows) == 1]
    for doc_id, text in [(r[0], r[1]) for r in odd_rows if r[0] in once]:
        own = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == doc_id)
        found = np.frombuffer(b"".join(x for _, x in own), "<u4").tolist()
        assert found == tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        assert {r["doc_tokens"] for r in rows if r["doc_id"] == doc_id} == {len(found)}
    total = sum(len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in odd_rows)
    assert sum(r["length"] for r in rows) == total


def test_no_documents(no_docs):
    assert pack_documents(no_docs, path(), END).count() == 0
