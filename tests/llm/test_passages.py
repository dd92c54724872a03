"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from emberstar.llm.repeated_passages import Sketch, remove_repeated_passages


def brute(texts: list[str | None], size: int) -> list[tuple[int, int, str]]:
    words = [(text or "").encode().split() for text in texts]
    windows = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if windows[tuple(w[i : i + size])] > 1 for k in range(size)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("size", [3, 35])
def test_matches_a_plain_count(odd_docs, odd_rows, size):
    found = remove_repeated_passages(odd_docs, window=size).collect()
    wanted = [(row[0], *result) for row, result in zip(odd_rows, brute([r[1] for r in odd_rows], size))]
    assert Counter(map(tuple, found)) == Counter(wanted)
    assert sum(r["n_removed"] for r in found) > 100


def test_nothing_to_remove(spark, no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
    one = spark.createDataFrame([(1, "a few words")], "doc_id long, text string")
    assert tuple(remove_repeated_passages(one).first()) == (1, 3, 0, "a few words")


def test_sketch_never_misses_a_repeat():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 1 << 62, 200_000).astype(np.uint64)
    sketch = Sketch(16)  # far too small, so most cells are shared
    for part in np.split(np.concatenate([items, items[:500]]), [7, 90_000]):
        sketch.add(part)
    assert Sketch.repeated(sketch.twice, 16, items[:500]).all()
