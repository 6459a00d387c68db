"""Equal-width histograms over the observed range, empty bins kept.

Edges follow the usual plotting convention: ``lo`` and ``hi`` are the least
and greatest value (widened by 0.5 each way when they are equal, [0, 1]
with no values); inner edge ``i`` is ``lo + i * ((hi - lo) / bins)``; a
value falls in the bin counted by the inner edges at or below it, so the
greatest value lands in the last bin. The range is one aggregate row that
is joined to the values, and bins come from ``range(bins)``, so every bin
appears even when it is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _edge(lo: Column, width: Column, i: int) -> Column:
    return lo + F.lit(float(i)) * width


def histogram(spark: SparkSession, values: DataFrame, column: str, bins: int = 5) -> DataFrame:
    """``bin, lo, hi, n`` over the non-null values of ``column``.

    The input is reduced once to ``value, count`` (a partial aggregate);
    the range and the bins are both computed from that reduced table,
    whose shuffle Spark reuses, so the input is read a single time.
    """
    v = values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    stats = counts.agg(F.min("v").alias("mn"), F.max("v").alias("mx")).select(
        F.when(F.col("mn").isNull(), F.lit(0.0))
        .when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5)
        .otherwise(F.col("mn")).alias("L"),
        F.when(F.col("mx").isNull(), F.lit(1.0))
        .when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5)
        .otherwise(F.col("mx")).alias("H"),
    ).select("L", "H", ((F.col("H") - F.col("L")) / F.lit(float(bins))).alias("W"))
    # ``stats`` is a single aggregate row, so joining it cannot grow the data.
    joined = counts.crossJoin(F.broadcast(stats))
    inner = [(F.col("v") >= _edge(F.col("L"), F.col("W"), i)).cast("int") for i in range(1, bins)]
    bin_of = sum(inner[1:], inner[0]) if inner else F.lit(0)
    binned = joined.groupBy(bin_of.alias("bin")).agg(F.sum("c").alias("n"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    return (
        frame.join(binned, "bin", "left")
        .select(
            F.col("bin"),
            F.when(F.col("bin") == 0, F.col("L"))
            .otherwise(F.col("L") + F.col("bin").cast("double") * F.col("W")).alias("lo"),
            F.when(F.col("bin") == bins - 1, F.col("H"))
            .otherwise(F.col("L") + (F.col("bin") + 1).cast("double") * F.col("W")).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin")
    )


def fixed_edges_histogram(spark: SparkSession, values: DataFrame, column: str,
                          edges: list[float]) -> DataFrame:
    """Histogram with given edges ``e_0 < ... < e_k``; the top edge is in the last bin."""
    bins = len(edges) - 1
    v = values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    inner = [(F.col("v") >= F.lit(float(e))).cast("int") for e in edges[1:-1]]
    bin_of = sum(inner[1:], inner[0]) if inner else F.lit(0)
    counts = v.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(bins)], "bin int, lo double, hi double"
    )
    return (
        frame.join(counts, "bin", "left")
        .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        .orderBy("bin")
    )
