"""What changed between two states of a table.

Each id stands for the set of its different rows. A set is summed up in two
64-bit numbers that do not depend on the order of its rows, so neither state
has to be sorted or joined: both are counted in one pass by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortlake.functions.rows import row_hashes


def count_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """One row: how many keys were ``added``, ``removed``, ``changed`` and left ``unchanged``.

    Rows compare over the columns of both states, in any order; a column that
    one state lacks is null there. Repeated rows count once. A null key is a
    key of its own.
    """
    columns = sorted({*old.columns, *new.columns})

    def rows(df: DataFrame, is_new: int) -> DataFrame:
        whole = df.select("*", *(F.lit(None).alias(c) for c in columns if c not in df.columns))
        high, low = row_hashes(whole, columns)
        return whole.select(F.lit(is_new).alias("side"), F.col(key).alias("key"), high.alias("high"), low.alias("low"))

    both = rows(old, 0).unionByName(rows(new, 1)).distinct()
    side = lambda n: F.struct(*(F.bit_xor(F.when(F.col("side") == n, F.col(c))).alias(c) for c in ("high", "low")),
                              F.count_if(F.col("side") == n).alias("rows"))
    states = both.groupBy("key").agg(side(0).alias("old"), side(1).alias("new"))
    was, is_now = F.col("old.rows") > 0, F.col("new.rows") > 0
    same = F.col("old").eqNullSafe(F.col("new"))
    count = lambda condition, name: F.count_if(condition).alias(name)
    return states.agg(count(~was, "added"), count(~is_now, "removed"), count(was & is_now & ~same, "changed"), count(same, "unchanged"))
