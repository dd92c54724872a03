"""Language identification by comparing ranks of frequent letter sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberstar.llm.tables import id_and_text

UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.uint64)
    points[[not chr(i).isalpha() for i in range(0x110000)]] = 0
    return points


def letter_sequences(text: str) -> np.ndarray:
    """All sequences of one to three letters in ``text``, each as one number.

    Letters are lower-cased; anything between words counts as one mark, written 0.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = _letters()[points]
    points = np.concatenate([[0], points, [0]]).astype(np.uint64)
    marks = points == 0
    points = points[~(marks & np.concatenate([[False], marks[:-1]]))]
    pairs = points[:-1] << np.uint64(21) | points[1:]
    triples = pairs[:-1] << np.uint64(21) | points[2:]
    return np.concatenate([points[points > 0], pairs, triples])


def _ranked(sequences: np.ndarray, size: int) -> np.ndarray:
    """The most frequent sequences, most frequent first and equal ones by number."""
    values, counts = np.unique(sequences, return_counts=True)
    if len(values) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.argsort(-counts, kind="stable")][:size]


def learn_profiles(
    labelled: DataFrame, size: int = 300, language_column: str = "lang", text_column: str = "text"
) -> dict[str, np.ndarray]:
    """The ``size`` most frequent letter sequences of each language, over all ``labelled`` texts.

    Rows without a language or text are left out. Counts are summed per task first. What comes
    back is bounded by ``size`` times the number of languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)

        def summed(language: str) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(waiting.pop(language)), return_counts=True)
            sizes.pop(language)
            return pa.RecordBatch.from_arrays(
                [pa.array([language] * len(values)), pa.array(values.view(np.int64)), pa.array(counts)],
                ["lang", "sequence", "n"],
            )

        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = letter_sequences(text)
                waiting[language].append(found)
                sizes[language] += len(found)
                if sizes[language] > 1 << 22:
                    yield summed(language)
        for language in list(waiting):
            yield summed(language)

    rows = labelled.select(labelled[language_column].alias("lang"), labelled[text_column].alias("text")).dropna()
    counts = rows.mapInArrow(count, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "sequence")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list] = defaultdict(list)
    for language, sequence, _, _ in sorted(top.collect(), key=lambda row: (row["lang"], row["rank"])):
        profiles[language].append(sequence)
    return {language: np.array(found, np.int64).view(np.uint64) for language, found in profiles.items()}


class Comparison:
    """The learned profiles, sorted for looking up where a sequence ranks in each."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int) -> None:
        self.size, self.languages = size, sorted(profiles)
        self.known = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.uint64)]))
        # One more column for sequences that no profile has; a missing rank is -1.
        self.ranks = np.full((len(self.languages), len(self.known) + 1), -1, np.int64)
        for i, language in enumerate(self.languages):
            self.ranks[i, np.searchsorted(self.known, profiles[language])] = np.arange(len(profiles[language]))

    def closest(self, text: str) -> tuple[str, float]:
        """The language with the smallest sum of rank differences, and the likeness to it."""
        sequences = letter_sequences(text)
        if not len(self.languages) or sequences.max(initial=0) == 0:
            return UNDETERMINED, 0.0
        own = _ranked(sequences, self.size)
        at = np.searchsorted(self.known, own)
        at[at < len(self.known)] = np.where(self.known[at[at < len(self.known)]] == own[at < len(self.known)], at[at < len(self.known)], len(self.known))
        ranks = self.ranks[:, at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(apart))
        return self.languages[best], 1.0 - float(apart[best]) / (self.size * len(own))


def identify_languages(
    docs: DataFrame,
    profiles: dict[str, np.ndarray],
    size: int = 300,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there are
    no profiles. Of equally close languages the first by name is taken.
    """
    compared = Comparison(profiles, size)
    texts = id_and_text(docs, id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [compared.closest(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
