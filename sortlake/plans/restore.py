"""Going back to an archived date, and comparing archived dates."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.operators.changes import count_changes
from sortlake.plans.staging import stage_frames
from sortlake.plans.warehouse import warehouse_from
from sortlake.sources.archive import is_archived, read_snapshot, snapshot_path
from sortlake.sources.files import Lake, read_app_table, read_table, write_tables
from sortlake.sources.publish import relocate
from sortlake.sources.schemas import APP_TABLES


def restore_archived(spark: SparkSession, lake: Lake, database: str, snapshot_date: dt.date) -> dict[str, int]:
    """Publish the warehouse of an archived date again; returns the row counts of its tables.

    All tables are first staged, modelled and written to a new folder. Only
    then do the published tables change to it, so an error before that leaves
    them as they were. A date that is not archived in full is refused. The
    archive, the raw and the staged layer stay as they are.
    """
    root = lake.path("archive")
    missing = [t for t in APP_TABLES if not is_archived(spark, root, t, snapshot_date)]
    if missing:
        raise ValueError(f"{snapshot_date} is not archived for {', '.join(missing)}")
    folder = lake.path("restored", f"{snapshot_date}-{uuid.uuid4().hex}")
    staged = stage_frames({t: read_app_table(spark, snapshot_path(root, t, snapshot_date), t) for t in APP_TABLES})
    write_tables(staged, {t: f"{folder}/staged/{t}" for t in staged})
    tables = warehouse_from({t: read_table(spark, f"{folder}/staged/{t}", df.schema) for t, df in staged.items()})
    paths = {t: f"{folder}/warehouse/{t}" for t in tables}
    counts = write_tables(tables, paths)
    relocate(spark, database, paths)
    return counts


def compare_archived(spark: SparkSession, root: str, older: dt.date, newer: dt.date) -> DataFrame:
    """``table_name, added, removed, changed, unchanged``: how many ids of each app table changed between two archived dates."""
    snapshot = lambda t, date: read_snapshot(spark, root, t, date).drop("snapshot_date")
    return reduce(DataFrame.unionByName, (
        count_changes(snapshot(t, older), snapshot(t, newer)).select(F.lit(t).alias("table_name"), "*") for t in APP_TABLES))
