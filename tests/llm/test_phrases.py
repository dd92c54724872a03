"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from emberstar.llm.phrases import TABLE, mine_phrases
from emberstar.llm.word_blocks import split_words


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute(rows: list[tuple], longest: int, least: int, absorbed: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered(text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [p for p, n in f.items() if n >= least and len(p) > len(phrase) and 100 * n >= absorbed * a]
            if any(p[i : i + len(phrase)] == phrase for p in longer for i in range(len(p))):
                continue
            cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 5, 2000), (4, 3, 7), (2, 2, 50)])
def test_matches_a_plain_count(spark, odd_docs, odd_rows, longest, least, top):
    found = mine_phrases(odd_docs, longest, least, top=top).collect()
    wanted = brute([(r[1], r[2]) for r in odd_rows], longest, least, 50, top)
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted) > 0


@pytest.mark.parametrize("bits", [4, 22])
def test_phrases_that_grow_frequent_late(spark, bits):
    """Made-up rows in which most words get frequent only when nearly all rows were read.

    With few cells nearly every phrase is estimated frequent, which must not change the result.
    """
    rng = random.Random(3)
    rows = [(" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("xyz") for _ in range(9)), "en") for _ in range(300)]
    rows += [("New York, new  york\tCity! NEW YORK city", "en")] * 6
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    assert {tuple(r) for r in mine_phrases(docs, least=6, max_bits=bits).collect()} == brute(rows, 3, 6, 50, 2000)


def test_no_documents(no_docs):
    assert mine_phrases(no_docs).count() == 0


def test_words_of_slices_and_texts_that_touch():
    texts = pa.array(["gone", "One two", "three.four", "", "  ", "five"]).slice(1)
    block = split_words(texts, TABLE)
    assert block.words.take(pa.array(block.codes)).to_pylist() == ["one", "two", "three", "four", "five"]
    assert block.counts.tolist() == [2, 2, 0, 0, 1]
    assert block.opens.tolist() == [True, False, True, True, True]
    assert np.array_equal(split_words(pa.array([], pa.string()), TABLE).codes, [])
