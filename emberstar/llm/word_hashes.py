"""Word hashes of texts as column expressions, for operators without user functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space, the only characters that end a word.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of ``text``: whatever stands between ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def hashed(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def window_hashes(df: DataFrame, hashes: str, size: int, name: str) -> DataFrame:
    """Add ``name``: a hash of every ``size`` consecutive values of the array ``hashes``."""
    starts = F.sequence(F.lit(0), F.size(hashes) - size)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col(hashes), i + k) for k in range(size)]))
    return df.withColumn(name, F.when(F.size(hashes) >= size, windows).otherwise(F.array().cast("array<bigint>")))
