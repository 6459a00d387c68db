"""Bring the warehouse up to date from new and changed source rows only.

A load stages the source and keeps the rows that no earlier load staged. It
knows them by a 128-bit fingerprint of each staged row, so a copy adds
nothing, however late it comes or in whatever style its times are written.
Every warehouse table then gains what the new rows add to it:

* a dimension gains their projection;
* a fact gains the pairs of new parents with all children, and those of old
  parents with new children, so a comment that came before its video joins it
  when the video comes.

The tables then equal a full rebuild over all rows loaded so far. A load that
stops is not recorded, and the next one does its work again.

Codes are decoded while staging. If a dictionary has new rows, the tables
decoded through it are staged and modelled again as a whole, for which the
source must still hold all of their rows.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortlake.functions.rows import row_hashes
from sortlake.operators.clean import stage
from sortlake.operators.star import build_fact, dimension
from sortlake.plans.staging import DICTIONARIES, RULES
from sortlake.plans.warehouse import DIMENSIONS, FACTS, WAREHOUSE_TABLES, warehouse_from
from sortlake.sources.files import run_parallel
from sortlake.sources.loads import Load, LoadedTables
from sortlake.sources.schemas import APP_TABLES, raw_schema

#: The fingerprint is stored with each staged row, so later loads read two numbers for it and not the row.
_KEY = ["__high", "__low"]


def _staged(raw: DataFrame, table: str, dictionaries: dict[str, DataFrame]) -> DataFrame:
    staged = stage(raw, RULES[table], dictionaries)
    return staged.withColumns(dict(zip(_KEY, row_hashes(staged), strict=True)))


@cache
def _schemas(spark: SparkSession) -> dict[str, StructType]:
    """The schemas of all stored tables, from plans over no rows."""
    empty = {t: spark.createDataFrame([], raw_schema(t)) for t in APP_TABLES}
    staged = {t: _staged(empty[t], t, empty) for t in APP_TABLES}
    return ({f"staged/{t}": df.schema for t, df in staged.items()}
            | {f"warehouse/{w}": df.schema for w, df in warehouse_from(staged).items()})


def _stored(spark: SparkSession, tables: LoadedTables, table: str) -> DataFrame:
    """The staged rows of all recorded loads, with their fingerprints."""
    return tables.read(f"staged/{table}", _schemas(spark)[f"staged/{table}"])


def staged_rows(spark: SparkSession, tables: LoadedTables, table: str) -> DataFrame:
    """A staged table as the recorded loads left it."""
    return _stored(spark, tables, table).drop(*_KEY)


def warehouse_rows(spark: SparkSession, tables: LoadedTables, table: str) -> DataFrame:
    """A warehouse table as the recorded loads left it."""
    return tables.read(f"warehouse/{table}", _schemas(spark)[f"warehouse/{table}"])


def _stage_new(spark: SparkSession, tables: LoadedTables, load: Load, raw: dict[str, DataFrame],
               dictionaries: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], set[str]]:
    """Write the staged rows that are new. Returns them, and the names of tables that are staged again as a whole."""

    def write(names: list[str], whole: bool) -> dict[str, DataFrame]:
        rows = {t: _staged(raw[t], t, dictionaries) for t in names}
        if not whole:
            rows = {t: df.join(_stored(spark, tables, t).select(*_KEY), _KEY, "left_anti").select(*df.columns) for t, df in rows.items()}
        written = tables.write(load, {f"staged/{t}": df for t, df in rows.items()}, replace=whole)
        return {t: written[f"staged/{t}"].drop(*_KEY) for t in names}

    new = write([t for t in raw if t not in DICTIONARIES], whole=False)
    decoded = [t for t in raw if t in DICTIONARIES]
    again = {t for t in decoded if any(d in new and not new[d].isEmpty() for d in DICTIONARIES[t])}
    return new | write([t for t in decoded if t not in again], whole=False) | write(sorted(again), whole=True), again


def _new_pairs(spark: SparkSession, tables: LoadedTables, new: dict[str, DataFrame], again: set[str], fact: str) -> DataFrame:
    """The rows that a fact gains from new parents and new children."""
    parent, child, *keys = FACTS[fact]
    before = {t: staged_rows(spark, tables, t).where(F.lit(t not in again)) for t in (parent, child)}
    children = before[child].unionByName(new[child]) if child in new else before[child]
    parts = [build_fact(new[parent], children, *keys)] if parent in new else []
    parts += [build_fact(before[parent], new[child], *keys)] if child in new else []
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]


def load_changes(spark: SparkSession, tables: LoadedTables, raw: dict[str, DataFrame],
                 dictionaries: dict[str, DataFrame] | None = None) -> None:
    """Load what is new in ``raw``, frames of app tables by name, into the staged and warehouse tables.

    Tables left out of ``raw`` gain nothing. ``dictionaries`` decode codes;
    by default they are taken from ``raw``.
    """
    load = Load()
    new, again = _stage_new(spark, tables, load, raw, dictionaries or raw)
    gained = {f: _new_pairs(spark, tables, new, again, f) for f in FACTS if FACTS[f][0] in new or FACTS[f][1] in new}
    gained |= {d: dimension(new[d], DIMENSIONS[d]) for d in DIMENSIONS if d in new}
    whole = {w for w in gained if again & ({w} if w in DIMENSIONS else set(FACTS[w][:2]))}
    for replace in (False, True):
        tables.write(load, {f"warehouse/{w}": df for w, df in gained.items() if (w in whole) == replace}, replace)
    tables.record(load)


def warehouse_counts(spark: SparkSession, tables: LoadedTables) -> dict[str, int]:
    """How many rows each warehouse table has."""
    return run_parallel({w: warehouse_rows(spark, tables, w).count for w in WAREHOUSE_TABLES})
