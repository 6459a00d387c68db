"""Tables that grow by whole loads.

A load writes its rows of each table into folders of their own and is then
recorded with one small file. Readers take only recorded folders, so they see
a load in all its tables or in none, and what a stopped load left behind is
never read. One writer at a time may load into one root.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from sortlake.sources.files import path_exists, run_parallel

_RECORD = "table_name string, part string, load bigint, replaces boolean"


@dataclass
class Load:
    """The parts that one load has written so far: folders by table, and the tables it replaces."""

    parts: dict[str, str] = field(default_factory=dict)
    replaced: set[str] = field(default_factory=set)


class LoadedTables:
    """The tables below one root folder, with the loads that were recorded when it was first read or last written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @cached_property
    def _records(self) -> list[Row]:
        path = f"{self.root}/loads"
        found = self.spark.read.schema(_RECORD).parquet(path).collect() if path_exists(self.spark, path) else []
        return sorted(found, key=lambda r: r.load)

    def _parts(self, table: str) -> list[str]:
        """The recorded folders of a table, without those of loads that a later one replaced."""
        parts: list[str] = []
        for row in self._records:
            if row.table_name == table:
                parts = [*([] if row.replaces else parts), row.part]
        return parts

    def read(self, table: str, schema: StructType) -> DataFrame:
        """All recorded rows of a table; none if nothing is loaded."""
        parts = self._parts(table)
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def write(self, load: Load, frames: dict[str, DataFrame], replace: bool = False) -> dict[str, DataFrame]:
        """Write rows of several tables for a load, and read them back. They are not part of the tables yet.

        With ``replace`` they will take the place of all earlier rows.
        """
        if not frames:
            return {}
        paths = {t: f"{self.root}/{t}/{uuid.uuid4().hex}" for t in frames}
        run_parallel({t: (lambda t=t: frames[t].write.parquet(paths[t])) for t in frames})
        load.parts.update(paths)
        if replace:
            load.replaced.update(frames)
        return {t: self.spark.read.schema(frames[t].schema).parquet(paths[t]) for t in frames}

    def record(self, load: Load) -> None:
        """Make all that the load has written part of the tables, at once."""
        number = self._records[-1].load + 1 if self._records else 1
        rows = [(t, p, number, t in load.replaced) for t, p in load.parts.items()]
        self.spark.createDataFrame(rows, _RECORD).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
        del self._records
