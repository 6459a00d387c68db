"""Data-quality profiles that return DataFrames instead of printing.

Each profile scans every table once and stacks the per-table results with
``unionByName``, so the whole report is one Spark job whose stages run
side by side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType
from pyspark.sql.window import Window


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _is_missing(df: DataFrame, column: str):
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, null_count`` for every column; NaN counts."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            *[F.count_if(_is_missing(df, c)).cast("bigint").alias(c) for c in df.columns]
        )
        stacked = counts.unpivot([], df.columns, "column_name", "null_count")
        frames.append(stacked.select(F.lit(name).alias("table_name"), "column_name", "null_count"))
    return _union(frames)


def schema_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: position, name, type, non-null count, row count."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
        counts = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
                F.col(f"__nn{i}").alias("non_null"),
            )
            for i, c in enumerate(df.columns)
        ]
        frames.append(
            counts.select(F.col("__rows").alias("row_count"), F.explode(F.array(*entries)).alias("e"))
            .select(
                F.lit(name).alias("table_name"),
                F.col("e.ordinal").cast("int").alias("ordinal"),
                F.col("e.column_name").alias("column_name"),
                F.col("e.dtype").alias("dtype"),
                F.col("e.non_null").cast("bigint").alias("non_null"),
                F.col("row_count").cast("bigint").alias("row_count"),
            )
        )
    return _union(frames)


def preview(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The ``n`` smallest first-column values of each table, as text.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of ``n`` rows per partition, never a full sort.
    """
    frames = []
    for name, df in tables.items():
        first = df.columns[0]
        top = df.select(F.col(first).alias("v")).orderBy(F.col("v").asc_nulls_last()).limit(n)
        w = Window.orderBy(F.col("v").asc_nulls_last())
        frames.append(
            top.select(
                F.lit(name).alias("table_name"),
                F.row_number().over(w).cast("int").alias("rank"),
                F.col("v").cast("string").alias("first_value"),
            )
        )
    return _union(frames)


def duplicate_counts(name: str, before: DataFrame) -> DataFrame:
    """``rows_before, rows_after, removed`` of whole-row deduplication.

    One grouping over all columns gives both numbers: the sum of group sizes
    is the row count before and the number of groups the count after.
    """
    groups = before.groupBy(*before.columns).count()
    return groups.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    ).select(
        F.lit(name).alias("table_name"),
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("removed"),
    )


def duplicate_report(before: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_counts(n, df) for n, df in before.items()])
