"""The timestamp rule of the staging layer.

The source database prints audit times as text, in seconds or with a
fraction (``2024-01-05 10:00:00`` and ``2024-01-05 10:00:00.000`` in one
column), and sometimes as junk such as ``0000-00-00 00:00:00`` or ``-``.
Staging parses each value on its own: text of the exact form
``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` with a real calendar date and a year from
1677 to 2262 becomes a ``timestamp_ntz``; everything else becomes null.
The year range is the one a nanosecond timestamp can hold, so values stay
comparable with pandas-based consumers of the warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
MIN_YEAR = 1677
MAX_YEAR = 2262


def parse_timestamp(text: Column | str) -> Column:
    """Parse time text by the staging rule; anything that fails is null.

    ``try_cast`` rejects impossible dates and clock times (``2024-02-30``,
    ``24:00:00``) without raising under ANSI mode; the regular expression
    rejects every other layout the cast would otherwise accept.
    """
    if isinstance(text, str):
        # One SQL expression instead of a dozen Column objects: same rule,
        # a single call into the JVM when plans are built.
        name = "`" + text.replace("`", "``") + "`"
        pattern = TIMESTAMP_TEXT.replace("\\", "\\\\")
        parsed = f"CASE WHEN {name} RLIKE '{pattern}' THEN try_cast({name} AS TIMESTAMP_NTZ) END"
        return F.expr(f"CASE WHEN year({parsed}) BETWEEN {MIN_YEAR} AND {MAX_YEAR} THEN {parsed} END")
    parsed = F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
    return F.when(F.year(parsed).between(MIN_YEAR, MAX_YEAR), parsed)


def format_date(ts: Column | str) -> Column:
    """The date part of a timestamp as ``yyyy-MM-dd`` text; null stays null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd")
