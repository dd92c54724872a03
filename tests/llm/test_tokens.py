"""Encoding, decoding and token files against the tokenizers library."""

from __future__ import annotations

import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from emberstar.llm import bpe, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPECIAL = "a <|endoftext|> b<|endoftext|><|endoftext|>  c"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def automaton():
    return bpe.TokenAutomaton.from_json(bpe.read_tokenizer(PATH))


def test_words_of_random_letters(tokenizer, automaton):
    rng = random.Random(4)
    letters = ["etaoin", "abcdefghijklmnopqrstuvwxyz", "aab", "=-_.", "éßñ日🙂́"]
    for _ in range(3000):
        word = "".join(rng.choices(rng.choice(letters), k=rng.randint(1, 40)))
        ids = [i for part in automaton.encode(automaton.split(word)) for i in part]
        assert ids == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_small_merges_by_hand():
    vocabulary = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4}
    automaton = bpe.TokenAutomaton(vocabulary, [(b"a", b"a"), (b"a", b"b"), (b"aa", b"b")], {})
    # The leftmost pair of equal letters merges first; "ab" can then only start after "aa".
    assert automaton.encode([b.decode() for b in (b"aaa", b"aab", b"aaab", b"bab")]) == [[2, 0], [4], [2, 3], [1, 3]]


@pytest.mark.parametrize("limit", [50, 400_000])
def test_blocks_of_texts_with_any_white_space(tokenizer, automaton, limit):
    # Made-up texts: words, marks, white space of several kinds and a special token in any order.
    rng = random.Random(5)
    parts = ["a", "b'", "'s", "I'll", " ", " ", " the", "  ", "\n", "\t", "\x1c", "\x85", " ", "‍", ".", "1", "é", "漢", "x" * 70]
    texts = ["".join(rng.choices([*parts, "<|endoftext|>"], k=rng.randint(0, 25))) for _ in range(3000)]
    encoder = bpe.PiecewiseEncoder(automaton.encode, automaton.encode_text, automaton.special, limit)
    encoder.BLOCK_BYTES = 5000
    found = []
    for counts, ids in encoder(pa.array(texts)):
        found += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_round_trip_of_odd_rows(spark, odd_docs, odd_rows, no_docs, tokenizer):
    more = [(900, SPECIAL), (901, "  lead, trail  "), (902, "\x1c a b ​ c\r\n\n d 's 'S"), (903, " " * 500 + "x" * 3000)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    found = bpe.decode(bpe.encode(docs, PATH), PATH).collect()
    wanted = []
    for doc_id, text in [*((r[0], r[1]) for r in odd_rows), *more]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        wanted.append((doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)))
    assert Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in found) == Counter(wanted)
    assert bpe.encode(no_docs, PATH).count() == 0


def test_files_hold_all_ids_in_order(spark, odd_docs, odd_rows, no_docs, tokenizer, tmp_path):
    folder = str(tmp_path / "ids")
    files = token_files.write_token_files(odd_docs, PATH, folder, end_id=2)
    found = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r["start"])
    start, ordered = 0, sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert len(found) == len(ordered)
    for row, (doc_id, text, *_) in zip(found, ordered):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(no_docs, PATH, folder, 2), folder).count() == 0


def test_blocks_of_every_byte_length():
    rng = np.random.default_rng(2)
    numbers = np.concatenate([rng.integers(0, 1 << bits, 501) for bits in (4, 9, 17, 32)]).astype(np.uint32)
    assert (token_files.unpack(*token_files.pack(numbers), len(numbers)) == numbers).all()
    ids = np.array([5, 5, 70_000, 5, 9], np.uint32)
    file = io.BytesIO()
    token_files.write_block(file, pa.array([1, None]), np.array([2, 3]), ids)
    token_files.write_block(file, pa.array([7]), np.array([0]), ids[:0])
    first, second = token_files.read_blocks(io.BytesIO(file.getvalue()))
    assert first[0].to_pylist() == [1, None] and first[1].tolist() == [2, 3] and first[2].tolist() == ids.tolist()
    assert second[0].to_pylist() == [7] and second[2].tolist() == []
    with pytest.raises(ValueError):
        next(token_files.read_blocks(io.BytesIO(b"x" * 40)))
