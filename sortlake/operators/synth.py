"""Repeatable synthetic tables of any size, generated inside Spark.

Every value is a function of ``(seed, table, column, row number)`` through
``xxhash64``, never of a random generator's state, so a table comes out
the same whatever the partitioning or cluster size. Rows come from
``spark.range(n)``, so generation is spread over all tasks and nothing is
built on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TWO_53 = float(2 ** 53)


def h(seed: int, table: str, column: str, *extra: Column) -> Column:
    """A 64-bit hash of the row number (column ``id`` of ``spark.range``)."""
    return F.xxhash64(F.lit(seed), F.lit(table), F.lit(column), F.col("id"), *extra)


def uniform(seed: int, table: str, column: str, *extra: Column) -> Column:
    """A double in [0, 1)."""
    return F.pmod(h(seed, table, column, *extra), F.lit(2 ** 53)).cast("double") / F.lit(TWO_53)


def int_between(seed: int, table: str, column: str, lo: int, hi: int) -> Column:
    """An integer in [lo, hi], each value equally likely."""
    return (F.lit(lo) + F.pmod(h(seed, table, column), F.lit(hi - lo + 1))).cast("bigint")


def double_between(seed: int, table: str, column: str, lo: float, hi: float) -> Column:
    return F.lit(lo) + uniform(seed, table, column) * F.lit(hi - lo)


def boolean(seed: int, table: str, column: str) -> Column:
    return F.pmod(h(seed, table, column), F.lit(2)) == 0


def choice(seed: int, table: str, column: str, values: list) -> Column:
    """One of ``values``, each equally likely."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(h(seed, table, column), F.lit(len(values))) + 1).cast("int"))


def choice_given(seed: int, table: str, column: str, parent: Column, options: dict[str, list]) -> Column:
    """A value drawn uniformly from the list ``options[parent]``."""
    m = F.create_map(*[x for k, vs in options.items() for x in (F.lit(k), F.array(*[F.lit(v) for v in vs]))])
    arr = F.element_at(m, parent)
    return F.element_at(arr, (F.pmod(h(seed, table, column), F.size(arr)) + 1).cast("int"))


def uuid4(seed: int, table: str, column: str, row: Column | None = None) -> Column:
    """A version-4 UUID text (lower-case hex, 8-4-4-4-12) from the row's hash."""
    r = row if row is not None else F.col("id")
    hexs = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(table), F.lit(column), r.cast("string")))
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]),
                           (F.conv(F.substring(hexs, 17, 1), 16, 10).cast("int") % 4 + 1))
    return F.concat_ws("-", F.substring(hexs, 1, 8), F.substring(hexs, 9, 4),
                       F.concat(F.lit("4"), F.substring(hexs, 14, 3)),
                       F.concat(variant, F.substring(hexs, 18, 3)), F.substring(hexs, 21, 12))


def words(seed: int, table: str, column: str, vocabulary: list[str], lo: int, hi: int) -> Column:
    """``lo`` to ``hi`` words drawn from ``vocabulary``, joined by spaces."""
    vocab = F.array(*[F.lit(w) for w in vocabulary])
    n = F.lit(lo) + F.pmod(h(seed, table, column + "#n"), F.lit(hi - lo + 1))
    picks = F.transform(F.sequence(F.lit(1), n.cast("int")), lambda i: F.element_at(
        vocab, (F.pmod(h(seed, table, column, i), F.lit(len(vocabulary))) + 1).cast("int")))
    return F.array_join(picks, " ")


def sentence(seed: int, table: str, column: str, vocabulary: list[str], lo: int = 4, hi: int = 9) -> Column:
    """A capitalised sentence ending in a full stop."""
    w = words(seed, table, column, vocabulary, lo, hi)
    return F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 10_000), F.lit("."))


def text(seed: int, table: str, column: str, vocabulary: list[str], max_chars: int) -> Column:
    """Two to five sentences, cut to at most ``max_chars`` characters."""
    parts = [sentence(seed, table, f"{column}#{i}", vocabulary) for i in range(5)]
    n = F.lit(2) + F.pmod(h(seed, table, column + "#k"), F.lit(4))
    joined = F.array_join(F.slice(F.array(*parts), 1, n.cast("int")), " ")
    return F.substring(joined, 1, max_chars)


def timestamp_between(seed: int, table: str, column: str, lo: dt.datetime, hi: dt.datetime) -> Column:
    """A ``timestamp_ntz`` in [lo, hi] to the second."""
    span = int((hi - lo).total_seconds())
    offset = F.pmod(h(seed, table, column), F.lit(span + 1))
    start = F.lit(lo.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", offset, start)


def date_between(seed: int, table: str, column: str, lo: dt.date, hi: dt.date) -> Column:
    days = (hi - lo).days
    return F.date_add(F.lit(lo.isoformat()).cast("date"), F.pmod(h(seed, table, column), F.lit(days + 1)).cast("int"))


def rows(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Row numbers 0..n-1, the base of every generated table."""
    return spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)


def sample_index(seed: int, table: str, column: str, n_rows: Column | int) -> Column:
    """A row number of a table with ``n_rows`` rows, each equally likely, with replacement."""
    n = F.lit(n_rows) if isinstance(n_rows, int) else n_rows
    return F.pmod(h(seed, table, column), n)
