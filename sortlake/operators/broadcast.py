"""Small sides of joins, and the one place a small table reaches the driver.

Dictionary tables (material codes, badge URLs, word lists) are small by
design, but nothing in a plan proves it. Joins against them carry no
broadcast hint: Catalyst broadcasts a side only when its size estimate
from file statistics is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution re-checks the actual size of every shuffled side at
run time, so a dictionary that grows by accident turns into a sort-merge
join instead of exhausting executor memory.

``collect_bounded`` is for the rare table that must become a literal in the
plan (the sentiment lexicon map); it refuses tables over a row bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows a table may have and still be collected into a literal.
MAX_COLLECT_ROWS = 1_000_000


def collect_bounded(df: DataFrame, max_rows: int = MAX_COLLECT_ROWS) -> list | None:
    """The rows of a small table, or None when it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None
