"""Small made-up documents that the corpus tests share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Rows with nulls, empty and long texts, repeats, ties and an extra column."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", "to", *("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400))]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = sentence(60)
    texts = [None, "", " \t\n", "one", "two words", "ÄÖ ñandú 日本語 🙂 — x", "same same " * 40, sentence(6000)]
    texts += [sentence(rng.randint(15, 120)) for _ in range(30)]
    texts += [texts[10], texts[10] + " more", texts[11].replace("the", "a", 1), texts[11].upper()]
    texts += [f"{sentence(10)}\n{passage} {sentence(12)}", f"{passage}", f"{sentence(5)}  {passage}\r\n{sentence(3)}"]
    rows = [
        (i * 3, text, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "b", None]), None if text is None else len(text), "x")
        for i, text in enumerate(texts)
    ]
    return [*rows, rows[12], (None, texts[12], None, None, None, None), (None, "no id here", "en", "b", 10, "y")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
