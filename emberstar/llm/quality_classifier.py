"""Document quality classifier, co-trained on a text view and a metadata view."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberstar.llm.quality_rules import STOP_WORDS
from emberstar.llm.tables import stored

STOPS = frozenset(word.encode() for word in STOP_WORDS)
BUCKETS = 16
TEXT_FEATURES = 5


def _bytes(pattern: str) -> np.ndarray:
    found = np.zeros(256)
    found[list(pattern.encode("latin-1"))] = 1
    return found


UPPER, LOWER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("abcdefghijklmnopqrstuvwxyz")
MARKS = [_bytes(x) for x in ("#*$%&", "|<>{}[]\\", "!?", ".,;:", "0123456789", "\n", " \t")]


def text_view(text: bytes, counts: np.ndarray) -> list[float]:
    """What the words themselves tell: function words, variety, repeats, case and length."""
    words = text.split()
    n = max(1, len(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    upper, lower = counts @ UPPER, counts @ LOWER
    return [
        sum(map(STOPS.__contains__, words)) / n,
        len(set(words)) / n**0.9,
        repeats / n,
        upper / max(1.0, upper + lower),
        (upper + lower) / n / 10,
    ]


def metadata_view(counts: np.ndarray, fields: tuple) -> list[float]:
    """What describes the page: its fields, its length, and how it is laid out and marked up."""
    n = max(1.0, counts.sum())
    buckets = [0.0] * BUCKETS
    for i, field in enumerate(fields):
        buckets[zlib.crc32(f"{i}={field}".encode()) % BUCKETS] += 1.0
    return [np.log1p(n) / 10, *(np.sqrt(counts @ mark / n) for mark in MARKS), *buckets]


def views(texts: pd.Series, fields: list[pd.Series]) -> tuple[np.ndarray, np.ndarray]:
    """Both views of whole texts, one row per text."""
    text_rows, metadata_rows = [], []
    for text, *own in zip(texts, *fields):
        raw = (text or "").encode("utf-8", "replace")
        counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        text_rows.append(text_view(raw, counts))
        metadata_rows.append(metadata_view(counts, tuple(own)))
    width = len(MARKS) + 1 + BUCKETS
    return np.array(text_rows).reshape(-1, TEXT_FEATURES), np.array(metadata_rows).reshape(-1, width)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _wide(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, x**2])


def _moments(x: np.ndarray) -> np.ndarray:
    """Number of rows, then sums and sums of squares of the features and their squares."""
    wide = _wide(x)
    return np.concatenate([[len(x)], wide.sum(axis=0), (wide**2).sum(axis=0)])


@dataclass
class Logistic:
    """Logistic regression on standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, moments: np.ndarray) -> Logistic:
        """A model without an opinion, for features with these ``_moments``."""
        mean, squares = np.split(moments[1:] / moments[0], 2)
        return cls(mean, np.sqrt(np.maximum(squares - mean**2, 0)) + 1e-6, np.zeros(len(mean) + 1))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Logistic:
        model = cls.untrained(_moments(x))
        design = model.design(x)
        return _fitted([model], lambda models: [newton_sums(design, y, models[0].weights)])[0]

    def design(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.clip((_wide(x) - self.mean) / self.scale, -8, 8), np.ones((len(x), 1))])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self.design(x) @ self.weights


def newton_sums(design: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope (first column) and curvature of the negative log-likelihood; those of parts add up."""
    p = _sigmoid(design @ weights)
    return np.column_stack([design.T @ (p - y), (design * (p * (1 - p))[:, None]).T @ design])


def _fitted(
    models: list[Logistic], sums: Callable[[list[Logistic]], list[np.ndarray]], penalty: float = 1.0
) -> list[Logistic]:
    """Newton steps on the penalised likelihoods of all models together, from zero weights."""
    models = [replace(model, weights=np.zeros_like(model.weights)) for model in models]
    for _ in range(25):
        longest, better = 0.0, []
        for model, found in zip(models, sums(models)):
            ridge = np.diag([penalty] * len(model.mean) + [1e-3])
            step = np.linalg.solve(found[:, 1:] + ridge, found[:, 0] + ridge @ model.weights)
            size = np.abs(step).max()
            better.append(replace(model, weights=model.weights - step * min(1.0, 5 / (size + 1e-9))))
            longest = max(longest, size)
        models = better
        if longest < 1e-4:
            break
    return models


@dataclass
class CoTrained:
    """One classifier per view, with a calibration of each."""

    models: tuple[Logistic, Logistic]
    calibrations: tuple[Logistic, Logistic]

    def scores(self, both: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Columns: probability by text, by metadata, and by both together."""
        logits = [c.logit(m.logit(x)[:, None]) for m, c, x in zip(self.models, self.calibrations, both)]
        return np.stack([*map(_sigmoid, logits), _sigmoid((logits[0] + logits[1]) / 2)], axis=1)


Views = tuple[np.ndarray, np.ndarray]
# Sums what a function makes of both views of all unlabelled documents, given to it in parts.
Pool = Callable[[Callable[[Views], np.ndarray]], np.ndarray]
STEPS, STEP = 1024, 0.02


@dataclass
class Lesson:
    """Labels that one view gives: good from logit ``high`` on, bad up to ``low``."""

    weights: np.ndarray
    low: float
    high: float


def taught(design: np.ndarray, lessons: list[Lesson]) -> np.ndarray:
    """For each row the label of the first lesson that has one, otherwise NaN."""
    labels = np.full(len(design), np.nan)
    for lesson in lessons:
        logit = design @ lesson.weights
        labels[np.isnan(labels) & (logit >= lesson.high)] = 1.0
        labels[np.isnan(labels) & (logit <= lesson.low)] = 0.0
    return labels


def co_train(
    labelled: Views, y: np.ndarray, pool: Pool, rounds: int = 5, confidence: float = 0.98, share: float = 0.1
) -> CoTrained | None:
    """Let two views teach each other.

    A fifth of the labelled rows is set aside for calibration. In every round each view labels
    the documents of the pool it is most confident about (at least ``confidence``, about
    ``share`` of the pool and all that are as sure, in the proportion of the known classes) for
    the *other* view, which is then fitted again. Labels taught in this way weigh together at
    most as much as the known ones, so a large pool does not drown them. Without two rows of each
    class for fitting and calibration there is no model.
    """
    aside = np.arange(len(y)) % 5 == 0
    for part in (aside, ~aside):
        if min((y[part] == 0).sum(), (y[part] == 1).sum()) < 2:
            return None
    known, known_y = [x[~aside] for x in labelled], y[~aside]
    moments = [_moments(x) for x in known]
    found = pool(lambda both: np.concatenate([_moments(x) for x in both]))
    size = int(found[0]) if len(found) else 0
    if size:
        moments = [a + b for a, b in zip(moments, np.split(found, [len(moments[0])]))]
    models = [Logistic.untrained(m) for m in moments]
    designs = [m.design(x) for m, x in zip(models, known)]
    lessons: tuple[list[Lesson], list[Lesson]] = ([], [])

    def sums(models: list[Logistic]) -> list[np.ndarray]:
        own = [newton_sums(design, known_y, m.weights) for design, m in zip(designs, models)]
        if not lessons[0]:
            return own
        more = np.split(pool(lambda both: _taught_sums(models, lessons, both)), [own[0].size + 1])
        return [a + b[1:].reshape(a.shape) * min(1.0, len(known_y) / max(1.0, b[0])) for a, b in zip(own, more)]

    models = _fitted(models, sums)
    least, good = float(np.log(confidence / (1 - confidence))), known_y.mean()
    for _ in range(rounds if size else 0):
        counts = pool(lambda both: _sure_rows(models, least, both)).reshape(2, 2, STEPS)
        for view in (0, 1):
            high, low = (
                _cut(counts[view, i], int(size * share * part) + 1, least) for i, part in enumerate((good, 1 - good))
            )
            lessons[view].append(Lesson(models[view].weights, -low, high))
        models = _fitted(models, sums)
    calibrations = [Logistic.fit(m.logit(x[aside])[:, None], y[aside]) for m, x in zip(models, labelled)]
    return CoTrained(tuple(models), tuple(calibrations))


def _taught_sums(models: list[Logistic], lessons: tuple[list[Lesson], list[Lesson]], both: Views) -> np.ndarray:
    """For each view the number of rows that the other one labels, and their ``newton_sums``."""
    designs, found = [m.design(x) for m, x in zip(models, both)], []
    for view in (0, 1):
        labels = taught(designs[1 - view], lessons[1 - view])
        has = ~np.isnan(labels)
        found += [[has.sum()], newton_sums(designs[view][has], labels[has], models[view].weights).ravel()]
    return np.concatenate(found)


def _sure_rows(models: list[Logistic], least: float, both: Views) -> np.ndarray:
    """How many rows each view takes for good, then for bad, by steps of its logit from ``least``."""
    found = []
    for model, x in zip(models, both):
        logit = model.logit(x)
        for sure in (logit, -logit):
            steps = np.minimum((sure[sure >= least] - least) / STEP, STEPS - 1)
            found.append(np.bincount(steps.astype(int), minlength=STEPS))
    return np.concatenate(found).astype(float)


def _cut(counts: np.ndarray, wanted: int, least: float) -> float:
    """The highest logit from which on there are ``wanted`` rows, or ``least`` if there are fewer."""
    enough = np.flatnonzero(np.cumsum(counts[::-1])[::-1] >= wanted)
    return least + STEP * (int(enough[-1]) if len(enough) else 0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 5_000,
    label_column: str = "quality",
    fields: tuple[str, ...] = ("source", "lang"),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> CoTrained | None:
    """Co-train on at most ``max_labelled`` labelled documents and on all others.

    The labelled ones are those with the smallest hashes of their ids, so they are the same on
    every run, and their features come to the driver. Features of all other documents are stored
    once; each step of the training reads them and returns only sums. A label is 1 for good and 0
    for bad; null ids and labels are left out, and of contradicting labels the lower one counts.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(3), F.col("id"))
    known = labels.select(labels[id_column].alias("id"), labels[label_column].cast("double").alias("y")).dropna()
    known = known.groupBy("id").agg(F.min("y").alias("y")).orderBy(order).limit(max_labelled)
    sample = spark.createDataFrame(known.collect(), known.schema)

    @F.pandas_udf("binary")
    def packed(text: pd.Series, columns: pd.DataFrame) -> pd.Series:
        both = np.hstack(views(text, [columns[c] for c in columns])).astype(np.float32)
        return pd.Series([row.tobytes() for row in both])

    # The sample has a fixed bound, so it is sent to the documents.
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), _fields(docs, fields).alias("fields"))
    rows = rows.join(F.broadcast(sample), "id", "left")
    features = stored(rows.select("id", "y", packed("text", "fields").alias("x")), "quality-features")
    found = features.where("y is not null").groupBy("id", "y").agg(F.min("x").alias("x")).orderBy("id").collect()
    if not found:
        return None
    others = features.where("y is null").select("x")

    def pool(part: Callable[[Views], np.ndarray]) -> np.ndarray:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(part(_unpacked(batch.column(0).to_pylist())) for batch in batches if batch.num_rows)
            if np.ndim(total):
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "total": total})

        # Executors add up the sums of all tasks, so what comes back does not grow with their number.
        totals = others.mapInArrow(summed, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
        return np.array([row["total"] for row in sorted(totals.collect())])

    return co_train(_unpacked([r["x"] for r in found]), np.array([float(r["y"] > 0.5) for r in found]), pool)


def _unpacked(rows: list[bytes]) -> Views:
    both = np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1).astype(float)
    return both[:, :TEXT_FEATURES], both[:, TEXT_FEATURES:]


def _fields(docs: DataFrame, fields: tuple[str, ...]) -> Column:
    return F.struct(F.lit(0).alias("first"), *[docs[c].cast("string").alias(f"field{i}") for i, c in enumerate(fields)])


def quality_scores(
    docs: DataFrame, model: CoTrained | None, fields: tuple[str, ...] = ("source", "lang"), text_column: str = "text"
) -> Column:
    """A struct of ``text``, ``metadata`` and ``score`` for every row of ``docs``.

    Scores are probabilities of good quality. Without a model all are 1, so nothing is rejected.
    """
    if model is None:
        return F.struct(*[F.lit(1.0).alias(c) for c in ("text", "metadata", "score")])

    @F.pandas_udf("struct<text:double,metadata:double,score:double>")
    def scored(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for text, columns in batches:
            found = model.scores(views(text, [columns[c] for c in columns]))
            yield pd.DataFrame(found, columns=["text", "metadata", "score"])

    return scored(docs[text_column], _fields(docs, fields))
