"""Star-schema joins.

A fact row is one pair of a parent row and a child row with equal keys
(inner join, pairs as a bag). The join is left to Spark: adaptive query
execution turns it into a broadcast join when the parent turns out small
at run time, and splits a skewed key (one video with a tenth of all
comments) across several tasks when it stays a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_fact(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
               columns: list[tuple[str, str, str]], null_safe: bool = False,
               hot_keys: list | None = None, salt_buckets: int = 16) -> DataFrame:
    """Inner one-to-many join projected to ``columns``.

    ``columns`` lists ``(side, column, output_name)`` with side ``"p"`` for
    the parent or ``"c"`` for the child, in output order. Null keys never
    match unless ``null_safe`` is set.

    ``hot_keys`` (see ``hot_keys``) salts those keys: their child rows are
    spread over ``salt_buckets`` salts by a hash of the row, and their
    parent rows are repeated once per salt, so one key's rows are joined by
    many tasks. Other keys join unchanged; the result is the same bag.
    """
    p_cols = sorted({c for s, c, _ in columns if s == "p"} | {parent_key})
    c_cols = sorted({c for s, c, _ in columns if s == "c"} | {child_key})
    p = parent.select(*[F.col(c).alias(f"p__{c}") for c in p_cols])
    c = child.select(*[F.col(x).alias(f"c__{x}") for x in c_cols])
    pk, ck = F.col(f"p__{parent_key}"), F.col(f"c__{child_key}")
    cond = pk.eqNullSafe(ck) if null_safe else pk == ck
    if hot_keys:
        hot_p = pk.isin(list(hot_keys))
        hot_c = ck.isin(list(hot_keys))
        p = p.withColumn("__salt", F.explode(F.when(hot_p, F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                                             .otherwise(F.array(F.lit(0)))))
        c = c.withColumn("__salt", F.when(hot_c, F.pmod(F.xxhash64(*[F.col(f"c__{x}") for x in c_cols]),
                                                        F.lit(salt_buckets))).otherwise(F.lit(0)))
        cond = cond & (p["__salt"] == c["__salt"])
    joined = p.join(c, cond, "inner")
    return joined.select(*[F.col(f"{s}__{col}").alias(out) for s, col, out in columns])


def hot_keys(df: DataFrame, column: str, share: float = 0.01, tracked: int = 4096) -> list:
    """Keys holding at least ``share`` of the rows, found in one pass.

    A frequent-items sketch is merged across partitions; at most
    ``1 / share`` keys can qualify, so the list is small by construction.
    """
    k = int(1 / share) + 1
    row = df.agg(F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("top"),
                 F.count(F.lit(1)).alias("n")).collect()[0]
    if not row["n"]:
        return []
    return [e["item"] for e in (row["top"] or []) if e["item"] is not None and e["count"] >= share * row["n"]]


def dimension(staged: DataFrame, columns: list[str]) -> DataFrame:
    """A dimension is a plain ordered projection of a staged table."""
    return staged.select(*columns)
