"""Rule-based quality filter: a table of thresholds compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberstar.llm.tables import id_and_text
from emberstar.llm.word_hashes import WHITE_SPACE, hashed, window_hashes, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words by language. Texts in other languages are not judged by such words.
STOP_WORDS_BY_LANGUAGE = {
    "en": "the of and to in is that it for was on are as with be by this at from or an a",
    "fr": "le la les de des du et un une en que qui dans pour par sur au avec est pas",
    "de": "der die das und von zu mit den dem ein eine ist nicht auf für im sich auch",
    "es": "el los las del y una se no por con para su al lo como más",
}
STOP_WORDS = " ".join(STOP_WORDS_BY_LANGUAGE.values()).split()


@dataclass(frozen=True)
class Threshold:
    """A document fails if ``value``, a SQL expression over its counts, is outside the bounds.

    A null value fails no rule. Ratios are written with ``try_divide``, as texts may have no words.
    """

    name: str
    value: str
    least: float | None = None
    most: float | None = None

    def failed(self) -> Column:
        value = F.expr(self.value)
        low = F.lit(False) if self.least is None else value < self.least
        high = F.lit(False) if self.most is None else value > self.most
        return F.coalesce(low | high, F.lit(False))


BASE = (
    Threshold("too_few_words", "n_words", least=20),
    Threshold("repeated_words", "100 * n_repeat_words - 30 * n_words", most=0),
)
THRESHOLDS = (
    Threshold("word_length", "try_divide(word_chars, n_words)", least=2, most=14),
    Threshold("symbols", "try_divide(n_symbols, n_words)", most=0.5),
    Threshold("stop_words", "CASE WHEN stop_words_known THEN try_divide(n_stop_words, n_words) END", least=0.02),
    Threshold("repeated_lines", "try_divide(n_dup_lines, n_lines)", most=0.5),
)


def stop_words_known(docs: DataFrame, lang_column: str) -> Column:
    """Whether there is a list for the language, such as ``en`` or ``en-GB``, that a row names."""
    if lang_column not in docs.columns:
        return F.lit(False)
    language = F.lower(F.regexp_extract(docs[lang_column].cast("string"), "^[A-Za-z]+", 0))
    return F.coalesce(language.isin(*STOP_WORDS_BY_LANGUAGE), F.lit(False))


def with_counts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """``doc_id`` and the counts that thresholds may use, for every whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_stop_words``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (words under eight-word windows that occur twice or more in the text).
    ``stop_words_known`` is false for texts whose language is not named or has no list.
    """
    text = F.col("text")
    inked = F.translate(text, WHITE_SPACE, "")
    # Each step reads the arrays of the one before several times, so they stay apart in the plan.
    known = stop_words_known(docs, lang_column).alias("stop_words_known")
    df = id_and_text(docs, id_column, text_column, known).select(
        "doc_id",
        "stop_words_known",
        words(text).alias("words"),
        F.length(inked).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "").alias("lines"),
    )
    df = df.select(
        "doc_id",
        "stop_words_known",
        "word_chars",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        hashed(F.col("words")).alias("hashes"),
    )
    stops = [F.xxhash64(F.lit(form)) for word in STOP_WORDS for form in {word, word.capitalize(), word.upper()}]
    df = df.withColumn("n_stop_words", F.size(F.filter("hashes", lambda h: h.isin(*stops))).cast("long"))
    df = window_hashes(df, "hashes", WINDOW, "windows").drop("hashes")
    # Few texts repeat a window at all; only those are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    df = df.withColumn("ordered", F.when(repeats, F.sort_array(placed))).drop("windows")
    twice = F.filter(
        "ordered",
        lambda x, i: (F.get("ordered", i - 1)["hash"] == x["hash"]) | (F.get("ordered", i + 1)["hash"] == x["hash"]),
    )
    places = F.sort_array(F.transform(twice, lambda x: x["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, at: F.struct(
            (at + WINDOW).alias("end"), (done["n"] + at + WINDOW - F.greatest(at, done["end"])).alias("n")
        ),
        lambda done: done["n"].cast("long"),
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("ordered")


def judge_quality(
    docs: DataFrame,
    base: tuple[Threshold, ...] = BASE,
    thresholds: tuple[Threshold, ...] = THRESHOLDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The counts of every document, the names of the rules it fails, and the verdict.

    ``base_failed`` tells whether a rule of ``base`` fails, ``failed`` lists all failing rules,
    and ``kept`` is true if there are none. A null or empty text has no words and fails. A ratio
    over nothing fails no rule. The share of stop words counts only where ``stop_words_known``, so
    ordinary texts in other languages are kept.
    """

    def names(rules: tuple[Threshold, ...]) -> Column:
        found = [F.when(rule.failed(), F.lit(rule.name)) for rule in rules]
        return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")

    counts = with_counts(docs, id_column, text_column, lang_column)
    judged = counts.select("*", names(base).alias("base_names"), names(thresholds).alias("names"))
    return judged.select(
        *counts.columns,
        (F.size("base_names") > 0).alias("base_failed"),
        F.concat("base_names", "names").alias("failed"),
        (F.size("base_names") + F.size("names") == 0).alias("kept"),
    )
