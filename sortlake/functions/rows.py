"""Fingerprints of whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def row_hashes(df: DataFrame, columns: list[str] | None = None) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the named columns (all by default).

    Rows that are equal, nulls and NaN included, have equal hashes. A null
    leaves Spark's hash as it was, so which columns are null is hashed too.
    """
    names = columns or df.columns
    real = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    # Adding zero gives both zeros one sign.
    values = [F.col(c) + F.lit(0.0) if c in real else F.col(c) for c in names]
    nulls = [F.col(c).isNull() for c in names]
    return F.xxhash64(*values, *nulls), F.xxhash64(F.lit(1), *nulls, *values)
