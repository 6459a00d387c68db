"""Keep the current version of every key.

The current version is the row with the greatest order column (null
lowest); ties go to the row whose columns, compared in table order, are
greatest. Taking ``max`` of one struct per key is an ordinary aggregate,
so Spark reduces versions inside each partition before the shuffle and a
key with millions of versions costs one row per partition. The rule is a
pure function of the set of versions, so merging batches in any split or
order, or merging one batch twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.sources.files import checkpointed, path_exists


def latest_versions(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per non-null ``key``: its latest version."""
    cols = df.columns
    best = F.max(F.struct(F.col(order_by).alias("__order"), *[F.col(c) for c in cols]))
    return (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key"))
            .agg(best.alias("__b")).select(*[F.col(f"__b.{c}").alias(c) for c in cols]))


def merge_latest(spark: SparkSession, batch: DataFrame, target: str, key: str, order_by: str) -> DataFrame:
    """Merge ``batch`` into the Parquet table at ``target``; returns the new table.

    Each merge writes the merged table twice: first to ``<target>.next``,
    then over ``target``. Because keeping the latest version is idempotent
    and order-free, every merge reads both copies together with the batch,
    so a stop while either copy is being written loses nothing: the other
    copy still holds the previous state. The merged result is checkpointed
    into ``spark.checkpoint.dir`` first, so no write reads the files it
    replaces.
    """
    parts = [batch]
    for path in (target, target + ".next"):
        if path_exists(spark, path):
            parts.append(spark.read.schema(batch.schema).parquet(path))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    merged = checkpointed(latest_versions(combined, key, order_by))
    merged.write.mode("overwrite").parquet(target + ".next")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(batch.schema).parquet(target)
