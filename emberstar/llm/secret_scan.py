"""Scan texts for secrets once per distinct content, with a ledger of what was scanned."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.llm.tables import stored, unused_name


@dataclass(frozen=True)
class Rule:
    """One kind of secret. A new ``version`` of a rule scans everything again for that rule.

    Matches are leftmost and do not overlap; those in which ``group`` is shorter than
    ``least`` characters are dropped afterwards. ``needles`` are lower-case strings of which
    any matching text has one; without needles every text is searched. A finding is the whole
    match, or its group ``secret`` if the pattern names one.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False
    needles: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    def spans(self, text: str, lower: str) -> list[tuple[str, int, int]]:
        """``kind``, first and one past the last code point of every match."""
        if self.needles and not any(needle in lower for needle in self.needles):
            return []
        found = self.compiled.finditer(text)
        part = "secret" if "secret" in self.compiled.groupindex else 0
        return [(self.kind, *m.span(part)) for m in found if m.end(self.group) - m.start(self.group) >= self.least]


ASSIGN = Rule(
    "assign",
    1,
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=6,
    any_case=True,
    needles=("passw", "secret", "token", "api"),
)
ACCESS = Rule("access", 1, r"AKIA[A-Z0-9]+", least=20, needles=("akia",))
# Shorter runs can't pass, and a longer run is matched whole either way.
HEX = Rule("hex", 1, r"[0-9a-f]{24,}", least=24)
# A key is its BEGIN line, then header lines, long runs of key characters and at most two short ones,
# then its END line; a key that was cut off ends with the text. Anything else, such as a sentence that
# names both lines, is no part of it. Lines may be escaped, quoted or indented, as in JSON or in code.
_END = r"-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_GAP = r"""(?:[\s"'>#*,;]|\\[nrt]|\\(?=\s)|\+(?=\s))++"""
PRIVATE_KEY = Rule(
    "private_key",
    3,
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"(?:{_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash):(?:(?!-----END )[^\r\n\\])*+)*+"
    rf"(?:(?:{_GAP}[A-Za-z0-9+/=]{{24,}}+)++(?:(?:{_GAP}[A-Za-z0-9+/=]{{1,23}}+){{1,2}}(?=(?:{_GAP})?(?:{_END}|\Z)))?+)?+"
    rf"(?:(?:{_GAP})?{_END})?",
    needles=("private key",),
)
# Both of these start at most once in each run of characters that they may begin with, so that the
# time they take grows with the length of the text only.
WEB_TOKEN = Rule(
    "web_token",
    2,
    r"(?<![\w-])(?=[\w-]++\.eyJ[\w-]{10,}+\.[\w-]{10})[\w-]*?\b(?P<secret>eyJ[\w-]{10,}+\.eyJ[\w-]{10,}+\.[\w-]{10,}+)",
    needles=("eyj",),
)
URL_LOGIN = Rule(
    "url_login",
    2,
    r"(?<![a-zA-Z0-9+.-])[0-9+.-]*+(?P<secret>[a-zA-Z][a-zA-Z0-9+.-]*+://[^\s/:@]++:[^\s/:@]++@[^\s/@]++)",
    needles=("://",),
)
RULES = (
    ASSIGN,
    ACCESS,
    HEX,
    PRIVATE_KEY,
    Rule("hosted_token", 1, r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})", needles=("gh", "xox")),
    WEB_TOKEN,
    URL_LOGIN,
)


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


FINDINGS = "array<struct<kind:string,start:int,end:int,rule:string>>"
LEDGER = f"blob_id string, rules array<string>, findings {FINDINGS}"


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> None:
    """Scan the contents of ``docs`` that the ledger lacks, and record them there.

    A content is named by its SHA-256 (null counts as empty), so every version of a text and
    every copy is scanned once for each rule version. The ledger is a folder of Parquet files
    with one row per content and run: the rules applied and all findings. Files are added in
    one commit at the end of a run, so a run that fails leaves nothing half recorded.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs[text_column], F.lit(""))
    wanted = F.array(*[F.lit(rule.name) for rule in rules])
    blobs = docs.select(F.sha2(text, 256).alias("blob_id"), text.alias("text")).dropDuplicates(["blob_id"])
    if _exists(spark, ledger):
        done = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob_id")
        done = done.agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
        blobs = blobs.join(done, "blob_id", "left")
        wanted = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
    blobs = blobs.select("blob_id", "text", wanted.alias("rules")).where(F.size("rules") > 0)
    by_name = {rule.name: rule for rule in rules}

    @F.pandas_udf(FINDINGS)
    def scan(texts: pd.Series, names: pd.Series) -> pd.Series:
        found = []
        for text, own in zip(texts, names):
            lower = text.lower()
            found.append(
                [
                    {"kind": kind, "start": start, "end": end, "rule": name}
                    for name in own
                    for kind, start, end in by_name[name].spans(text, lower)
                ]
            )
        return pd.Series(found)

    blobs.select("blob_id", "rules", scan("text", "rules").alias("findings")).write.mode("append").parquet(ledger)


def findings_by_document(
    docs: DataFrame,
    ledger: str,
    rules: tuple[Rule, ...] = RULES,
    text_column: str = "text",
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """``docs`` with its ``columns`` (all by default) in a struct ``row``, its ``blob_id`` and ``findings``.

    Findings come from the ledger, for the given rule versions only, ordered by start and then
    by the order of ``rules``. Every row with the same content gets the same findings.
    """
    spark = docs.sparkSession
    names = F.array(*[F.lit(rule.name) for rule in rules])
    order = F.struct(
        F.col("finding.start").alias("start"),
        F.array_position(names, F.col("finding.rule")).alias("place"),
        F.col("finding").alias("finding"),
    )
    found = (
        spark.read.schema(LEDGER).parquet(ledger)
        .select("blob_id", F.explode("findings").alias("finding"))
        .where(F.array_contains(names, F.col("finding.rule")))
        .groupBy("blob_id")
        .agg(F.transform(F.sort_array(F.collect_list(order)), lambda x: x["finding"]).alias("findings"))
    )
    text = F.coalesce(docs[text_column], F.lit(""))
    carried = [docs[c] for c in docs.columns if columns is None or c in columns]
    rows = docs.select(F.struct(*carried).alias("row"), F.sha2(text, 256).alias("blob_id"))
    nothing = F.array().cast(FINDINGS)
    return rows.join(stored(found, "secret-findings"), "blob_id", "left").withColumn("findings", F.coalesce("findings", nothing))


def redact(
    docs: DataFrame,
    ledger: str,
    rules: tuple[Rule, ...] = RULES,
    text_column: str = "text",
    length_column: str | None = "n_chars",
    mark: str = "[REDACTED]",
) -> DataFrame:
    """``docs`` with every found secret in its text replaced by ``mark``; all rows stay.

    Overlapping findings are replaced together. ``length_column``, if ``docs`` has it, is set to
    the new length where a text changed.
    """

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, findings: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, findings):
            parts, at = [], 0
            for start, end in sorted((f["start"], f["end"]) for f in found):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out)

    found = findings_by_document(docs, ledger, rules, text_column)
    clean = unused_name(docs.columns, "clean_text")
    changed = F.size("findings") > 0
    text = F.col(f"row.`{text_column}`")
    found = found.select("row", F.when(changed, replaced(F.coalesce(text, F.lit("")), "findings")).alias(clean))
    values = {c: F.col(f"row.`{c}`") for c in docs.columns}
    values[text_column] = F.coalesce(F.col(clean), text)
    if length_column in values:
        length = F.length(clean).cast(docs.schema[length_column].dataType)
        values[length_column] = F.coalesce(length, values[length_column])
    return found.select(*[value.alias(c) for c, value in values.items()])
