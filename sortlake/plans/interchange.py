"""CSV interchange and incremental extraction of comments."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.functions.timestamps import parse_timestamp
from sortlake.sources.csv import read_csv, read_csv_inferred, write_csv
from sortlake.sources.files import Lake, lake_for, path_exists, read_source_table, read_table, run_parallel, write_table
from sortlake.sources.schemas import APP_TABLES, raw_schema


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw comments written as header CSV and read back with their declared schema."""
    lake = lake_for(spark, source_dir)
    path = lake.path("interchange", "comments_csv")
    write_csv(read_source_table(spark, source_dir, "comments"), path)
    return read_csv(spark, path, raw_schema("comments"))


def csv_import_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export all app tables as header CSV, import them with types inferred from their values, and describe the result.

    The imported tables land in the ``imported`` folder of the lake.
    """
    lake = lake_for(spark, source_dir)

    def land(table: str) -> list[tuple]:
        path = lake.path("interchange", f"{table}_csv_export")
        write_csv(read_source_table(spark, source_dir, table), path)
        write_table(read_csv_inferred(spark, path), lake.path("imported", table))
        landed = read_table(spark, lake.path("imported", table))
        counts = landed.agg(F.count("*"), *(F.count(f"`{c}`") for c in landed.columns)).collect()[0]
        return [(table, i, c, dtype, counts[i], counts[0]) for i, (c, dtype) in enumerate(landed.dtypes, 1)]

    described = run_parallel({t: partial(land, t) for t in APP_TABLES})
    return spark.createDataFrame([row for t in APP_TABLES for row in described[t]],
                                 "table_name string, ordinal int, column_name string, dtype string, non_null bigint, row_count bigint")


EPOCH = dt.datetime(1970, 1, 1)


def _watermark_path(lake: Lake, name: str) -> str:
    return lake.state(f"watermark_{name}")


def stored_watermark(spark: SparkSession, lake: Lake, name: str) -> dt.datetime | None:
    """The last stored watermark of an incremental extract, or None."""
    path = _watermark_path(lake, name)
    rows = spark.read.schema("watermark timestamp_ntz").parquet(path).collect() if path_exists(spark, path) else []
    return rows[0][0] if rows else None


def store_watermark(spark: SparkSession, lake: Lake, name: str, value: dt.datetime) -> None:
    spark.createDataFrame([(value,)], "watermark timestamp_ntz").coalesce(1).write.mode(
        "overwrite").parquet(_watermark_path(lake, name))


def extract_changed(spark: SparkSession, rows: DataFrame, lake: Lake, name: str,
                    start: dt.datetime, until: dt.datetime | None = None) -> dt.datetime:
    """Append rows whose parsed ``updated_at`` is after the watermark; store the new one.

    Rows go to a batch folder named by the watermark they start from, and
    that folder is overwritten, so a run that stopped before storing its
    watermark is simply redone from the same watermark: rows are never
    doubled or lost. The watermark is stored only after the rows are
    written. Returns the new watermark.
    """
    current = stored_watermark(spark, lake, name) or start
    t = parse_timestamp("updated_at")
    cond = t > F.lit(current)
    if until is not None:
        cond = cond & (t <= F.lit(until))
    batch = rows.filter(cond)
    folder = lake.raw(f"{name}_changes") + "/from=" + current.strftime("%Y%m%dT%H%M%S%f")
    batch.write.mode("overwrite").parquet(folder)
    written = read_table(spark, folder, rows.schema)
    newest = written.agg(F.max(parse_timestamp("updated_at"))).collect()[0][0]
    new_mark = newest or current
    store_watermark(spark, lake, name, new_mark)
    return new_mark


def changed_rows(spark: SparkSession, lake: Lake, name: str, schema) -> DataFrame:
    """Every row the incremental extract has landed so far."""
    return spark.read.schema(schema).option("basePath", lake.raw(f"{name}_changes")).parquet(
        lake.raw(f"{name}_changes")).select(*schema.fieldNames())


def incremental_extract_comments(spark: SparkSession, source_dir: str,
                                 start: dt.datetime = EPOCH) -> DataFrame:
    """Comment rows changed after ``start``, extracted incrementally with a stored watermark.

    Each ``start`` has its own watermark and landed rows. A further call
    extracts only what changed since the last one; the result is every row
    landed for that ``start``, raw columns unchanged.
    """
    lake = lake_for(spark, source_dir)
    name = f"comments_since_{start:%Y%m%dT%H%M%S%f}"
    comments = read_source_table(spark, source_dir, "comments")
    extract_changed(spark, comments, lake, name, start)
    return changed_rows(spark, lake, name, comments.schema)
