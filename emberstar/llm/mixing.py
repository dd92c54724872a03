"""Mix the sources of a corpus to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberstar.llm.tables import stored, unused_name


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... for a mean of ``rate``.

    Terms are kept as logarithms, so large means do not underflow. The array ends where what
    is left is smaller than a double can tell from one.
    """
    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))

    def add(done: Column, k: Column) -> Column:
        log = done["log"] + F.ln(rate) - F.ln(k)
        return F.struct(log.alias("log"), F.concat(done["steps"], F.array(F.element_at(done["steps"], -1) + F.exp(log))).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), most), start, add, lambda done: done["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def source_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """How often a document of each source should occur on average: ``source`` and ``rate``.

    Shares are measured in characters. ``weights`` gives the target weight of each source, and
    sources that it leaves out get none; without it a source weighs its characters to the power
    ``exponent``, which lifts small sources. The mixture has ``epochs`` times the characters of
    the input. Sources without characters keep rate 1 times ``epochs``.
    """
    sizes = docs.groupBy(docs[source_column].alias("source")).agg(
        F.sum(F.length(F.coalesce(docs[text_column], F.lit("")))).cast("double").alias("chars")
    )
    if weights is None:
        weight = F.pow("chars", F.lit(exponent))
    else:
        pairs = [F.lit(x) for source, w in weights.items() for x in (source, float(w))]
        weight = F.coalesce(F.element_at(F.create_map(*pairs), F.col("source")) if pairs else F.lit(None), F.lit(0.0))
    sizes = stored(sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0)), "source-sizes")
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    rate = F.when(F.col("chars") > 0, share * F.lit((total["chars"] or 0.0) * epochs) / F.col("chars"))
    return sizes.select("source", F.coalesce(rate, F.lit(float(epochs))).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 7,
    copy_column: str = "copy",
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, and shuffle.

    Each document occurs as often as a Poisson variable with its source's rate (see
    ``source_rates``), found by inverting the distribution at a hash of the seed, its id and its
    text. The result depends on nothing else: it is the same on any cluster and after any
    restart, and equal rows occur equally often. All columns stay, and ``copy_column`` numbers
    the copies of a row from 1 (a column of that name is replaced). A null source is a source of
    its own. Rows are spread over partitions, and ordered within them, by another hash.
    """
    rates = source_rates(docs, weights, exponent, epochs, source_column, text_column)
    rates = stored(rates.select("source", poisson_steps(F.col("rate")).alias("steps")), "source-rates")
    taken = docs.columns + ["source", "steps"]
    draw, order, copy = (unused_name(taken, name) for name in ("draw", "order", "copy_number"))
    seeded = F.xxhash64(F.lit(seed), docs[id_column], docs[text_column])
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), seeded.alias(draw))
    joined = rows.join(rates, F.col(f"row.`{source_column}`").eqNullSafe(rates["source"]))
    uniform = F.col(draw).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    times = F.size(F.filter("steps", lambda step: step <= uniform))
    copies = joined.select("row", draw, F.explode(F.when(times > 0, F.sequence(F.lit(1), times))).alias(copy))
    mixed = copies.withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(draw), F.col(copy)))
    mixed = mixed.repartition(order).sortWithinPartitions(order)
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() != copy_column.lower()]
    return mixed.select(*kept, F.col(copy).alias(copy_column))
