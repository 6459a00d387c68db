"""Check the keys of the built warehouse before it is released."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.plans.refresh import build_warehouse
from sortlake.plans.sql_parts import FACT_SQL
from sortlake.plans.sql_parts import staged as staged_sql
from sortlake.plans.warehouse import FACTS
from sortlake.sources.files import lake_for, read_table

#: The key columns of each fact and the dimensions that they refer to.
FACT_KEYS = {
    fact: {"id": parent, "user_id": "users", next(name for side, column, name in columns if (side, column) == ("c", "id")): child}
    for fact, (parent, child, _, _, columns) in FACTS.items()
}


def key_faults(fact: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """One row: ``n_rows, n_null, n_missing, n_repeated`` of one key of a fact.

    Both sides are counted by key before they meet, so a key with many rows
    is one row of the join.
    """
    keys = fact.groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n"))
    ids = dimension.where("id IS NOT NULL").groupBy(F.col("id").alias("known")).agg(F.count("*").alias("ids"))
    rows = lambda condition, name: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("bigint")).alias(name)
    return (keys.join(ids, F.col("key") == F.col("known"), "left")
            .agg(rows(F.lit(True), "n_rows"), rows(F.col("key").isNull(), "n_null"),
                 rows(F.col("key").isNotNull() & F.col("ids").isNull(), "n_missing"), rows(F.col("ids") > 1, "n_repeated")))


def warehouse_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse and count, for each key of each fact, the rows whose key is null, unknown or ambiguous."""
    build_warehouse(spark, source_dir)
    lake = lake_for(spark, source_dir)
    table = lambda name: read_table(spark, lake.warehouse(name))
    return reduce(DataFrame.unionByName, (
        key_faults(table(fact), column, table(dimension))
        .select(F.lit(fact).alias("fact_name"), F.lit(column).alias("key_column"), F.lit(dimension).alias("dimension"), "*")
        for fact, keys in FACT_KEYS.items() for column, dimension in keys.items()))


WAREHOUSE_KEY_CHECK_SQL = " UNION ALL ".join(f"""
SELECT '{fact}' AS fact_name, '{column}' AS key_column, '{dimension}' AS dimension, count(*)::BIGINT AS n_rows,
       count(*) FILTER (f.{column} IS NULL)::BIGINT AS n_null,
       count(*) FILTER (f.{column} IS NOT NULL AND d.n IS NULL)::BIGINT AS n_missing, count(*) FILTER (d.n > 1)::BIGINT AS n_repeated
FROM ({FACT_SQL[fact]}) f LEFT JOIN (SELECT id, count(*) AS n FROM {staged_sql(dimension)} GROUP BY id) d ON d.id = f.{column}"""
                                             for fact, keys in FACT_KEYS.items() for column, dimension in keys.items())
