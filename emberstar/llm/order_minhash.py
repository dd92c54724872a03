"""Order MinHash fingerprints, which tell how much of a text's word order another one shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberstar.llm.tables import unused_name
from emberstar.llm.word_hashes import hashed, window_hashes, words

# A selected word sequence is one number: the high bits of its hash, then its place in the text.
PLACE_BITS = 24
CELL_BITS = 6


def with_fingerprint(df: DataFrame, text: Column, name: str, k: int = 5) -> DataFrame:
    """Add ``name``: the Order MinHash sketch of ``text`` as an array of numbers.

    Every sequence of ``k`` words is numbered by its occurrence in the text, so repeats count.
    Hashes deal the numbered sequences out to 64 cells; in each cell the two smallest are
    selected, put back into text order, and hashed as a pair. A number of the sketch is the cell
    and that hash. Moving, inserting or removing words changes pairs, and so does a change of
    order alone. A text with fewer than ``k`` words is one sequence, one without words has an
    empty sketch. Places beyond 16 million words count as one.
    """
    cols = df.columns
    h, s, o, c = (unused_name(cols, x) for x in ("word_hashes", "sequences", "ordered", "codes"))
    df = df.withColumn(h, hashed(words(F.coalesce(text, F.lit("")))))
    df = window_hashes(df, h, k, s)
    short = F.when(F.size(h) > 0, F.array(F.xxhash64(F.col(h)))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn(s, F.when(F.size(h) < k, short).otherwise(F.col(s))).drop(h)
    # Only texts that repeat a sequence need sorting to number the occurrences.
    repeats = F.size(F.array_distinct(s)) < F.size(s)
    placed = F.sort_array(F.transform(s, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    df = df.withColumn(o, F.when(repeats, placed))
    last = F.size(o)
    first = F.filter(
        F.sequence(F.lit(0), last - 1), lambda i: (i == 0) | (F.get(o, i)["hash"] != F.get(o, i - 1)["hash"])
    )
    f = unused_name([*cols, s, o], "firsts")
    df = df.withColumn(f, F.when(F.col(o).isNotNull(), F.concat(first, F.array(last))))
    runs = F.transform(
        F.sequence(F.lit(0), F.size(f) - 2),
        lambda i: F.sequence(F.lit(0), F.get(f, i + 1) - F.get(f, i) - 1),
    )
    numbered = F.zip_with(
        o, F.flatten(runs), lambda x, n: _code(F.when(n == 0, x["hash"]).otherwise(F.xxhash64(x["hash"], n)), x["at"])
    )
    single = F.transform(s, lambda x, i: _code(x, i))
    never_null = F.transform(numbered, lambda x: F.coalesce(x, F.lit(0).cast("bigint")))  # sorts faster
    df = df.withColumn(c, F.when(F.col(o).isNull(), single).otherwise(never_null)).drop(s, o, f)
    df = df.withColumn(c, F.sort_array(c))
    cell = lambda x: F.shiftright(x, 64 - CELL_BITS)
    starts = F.filter(
        F.sequence(F.lit(0), F.size(c) - 1), lambda i: (i == 0) | (cell(F.get(c, i)) != cell(F.get(c, i - 1)))
    )

    def pair(i: Column) -> Column:
        one, two = F.get(c, i), F.get(c, i + 1)
        other = F.when(cell(one) == cell(two), two)
        swapped = _place(two) < _place(one)
        ordered = F.when(other.isNull(), F.xxhash64(_sequence(one))).when(
            swapped, F.xxhash64(_sequence(two), _sequence(one))
        ).otherwise(F.xxhash64(_sequence(one), _sequence(two)))
        low = ordered.bitwiseAND(F.lit(0xFFFFFFFF))
        return F.shiftleft(cell(one) + (1 << CELL_BITS - 1), 32).bitwiseOR(low)

    sketch = F.when(F.size(c) > 0, F.transform(starts, pair)).otherwise(F.array().cast("array<bigint>"))
    return df.withColumn(name, sketch).drop(c)


def _code(hash_: Column, at: Column) -> Column:
    return _sequence(hash_).bitwiseOR(F.least(at, F.lit((1 << PLACE_BITS) - 1)).cast("bigint"))


def _sequence(code: Column) -> Column:
    return code.bitwiseAND(F.lit(-(1 << PLACE_BITS)))


def _place(code: Column) -> Column:
    return code.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def likeness(a: str, b: str) -> Column:
    """The share of cells, filled in either sketch, that hold the same pair in both (0 to 1)."""
    cells = lambda sketch: F.transform(sketch, lambda x: F.shiftright(x, 32))
    filled = F.size(F.array_union(cells(a), cells(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_text(sketch: str) -> Column:
    """A sketch as one string of hexadecimal digits, ten for each cell."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")


def with_next(df: DataFrame, id_column: str, tie: Column, carried: dict[str, str]) -> DataFrame:
    """Add columns of the next row in descending order of ``id_column``; after the last, the first.

    ``carried`` maps columns to the names under which the next row's values appear. Rows with
    equal ids are ordered by ``tie``, null ids come last. Rows are dealt into ranges of ids, each
    ordered on its own; the first row of a range also visits the range before it, so no range
    needs to see another. Ids are expected to be nearly unique.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [(i + 1) / ranges for i in range(ranges)]
    found = df.agg(
        F.percentile_approx(id_column, F.array(*map(F.lit, steps)), 100 * ranges).alias("cuts"),
        F.max(id_column).alias("top"),
    ).first()
    top, cuts = found["top"], sorted({x for x in found["cuts"] or [] if x != found["top"]})
    names = [unused_name(df.columns, x) for x in ("range", "visits", "tie")]
    range_, visits, tie_ = names
    own = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(id_column))) if cuts else F.lit(0)
    own = F.coalesce(own, F.lit(0)) if cuts else own
    own = F.when(F.col(id_column).isNull(), 0).otherwise(own)
    visit = lambda at, kind: F.struct(at.cast("int").alias("range"), F.lit(kind).alias("visits"))
    # Kind 1 visits from the next lower range, kind 2 closes the circle behind the last row.
    places = F.array_compact(
        F.array(
            visit(own, 0),
            F.when(F.col(id_column).isin(cuts), visit(own + 1, 1)) if cuts else F.lit(None),
            F.when(F.col(id_column).eqNullSafe(F.lit(top)), visit(F.lit(0), 2)),
        )
    )
    placed = df.withColumn(tie_, tie).withColumn(range_, F.explode(places))
    placed = placed.withColumn(visits, F.col(range_)["visits"]).withColumn(range_, F.col(range_)["range"])
    order = Window.partitionBy(range_).orderBy(visits, F.col(id_column).desc_nulls_last(), tie_)
    for column, name in carried.items():
        placed = placed.withColumn(name, F.lead(column).over(order))
    return placed.where(F.col(visits) == 0).drop(*names)
