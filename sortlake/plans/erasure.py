"""Erase users, with all they wrote, from every layer of a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.operators.clean import apply_rules
from sortlake.operators.latest import latest_versions
from sortlake.plans.refresh import publish_staged, read_raw
from sortlake.plans.staging import RULES
from sortlake.plans.warehouse import WAREHOUSE_TABLES
from sortlake.sources.archive import archived_dates, snapshot_path
from sortlake.sources.files import Lake, path_exists, read_table, run_parallel, write_table
from sortlake.sources.publish import read_published
from sortlake.sources.schemas import APP_TABLES

#: The column of each table that names the user whose row it is.
USER_KEYS = {"reports": "author_id", "user_task_challenges": "user_id", "comments": "user_id", "article_comments": "user_id",
             "users": "id"}
#: Marks a table whose files are being moved to it.
_FILLING = "_FILLING"


def deleted_users(users: DataFrame) -> DataFrame:
    """``id`` of the cleaned users whose latest version is deleted."""
    return latest_versions(users, "id", "updated_at").where("deleted_at IS NOT NULL").select("id")


def _move(spark: SparkSession, old: str, new: str) -> None:
    there = spark._jvm.org.apache.hadoop.fs.Path
    if not there(old).getFileSystem(spark._jsc.hadoopConfiguration()).rename(there(old), there(new)):
        raise OSError(f"could not move {old} to {new}")


def _fill(spark: SparkSession, path: str, spare: str) -> None:
    """Move the files of ``spare`` that are still there to ``path``, which counts as complete from then on."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(spare)
    for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder):
        name = f.getPath().getName()
        if name.startswith("part-"):
            _move(spark, f"{spare}/{name}", f"{path}/{name}")
    _move(spark, f"{path}/{_FILLING}", f"{path}/_SUCCESS")


def _replace(spark: SparkSession, path: str, spare: str) -> None:
    """Replace the table at ``path`` by the one in ``spare``.

    The mark of a complete table goes ahead of the files, so a stop at any
    point shows what is left to do.
    """
    empty = spark.createDataFrame([], spark.read.parquet(spare).schema)
    empty.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    _move(spark, f"{spare}/_SUCCESS", f"{path}/{_FILLING}")
    _fill(spark, path, spare)


def _mend(spark: SparkSession, path: str, spare: str) -> None:
    """Go on where an earlier run stopped while it replaced the table at ``path``."""
    if path_exists(spark, f"{path}/{_FILLING}"):
        _fill(spark, path, spare)
    elif path_exists(spark, f"{spare}/_SUCCESS") and not path_exists(spark, f"{path}/_SUCCESS"):
        _replace(spark, path, spare)


def erase_rows(spark: SparkSession, path: str, spare: str, key: str, gone: DataFrame) -> tuple[int, int]:
    """Rewrite the table at ``path`` without the rows whose ``key`` is an ``id`` of ``gone``; row counts before and after.

    The remaining rows are written to ``spare`` once, and their files then
    take the place of the table's. If the job stops in between, the next run
    goes on from there. In the end ``spare`` holds no files.
    """
    _mend(spark, path, spare)
    rows = spark.read.parquet(path)
    before = rows.count()
    kept = rows.join(gone.withColumnRenamed("id", "__gone"), F.col(key) == F.col("__gone"), "left_anti")
    write_table(kept, spare)
    _replace(spark, path, spare)
    return before, spark.read.schema(rows.schema).parquet(path).count()


def erase_deleted(spark: SparkSession, lake: Lake, database: str) -> DataFrame:
    """Erase the users whose latest raw version is deleted; ``layer, table_name, rows_before, row_count`` of every stored table.

    Rows with the key of such a user leave the raw and staged tables and all
    archived dates; the warehouse is published anew from what remains. The raw
    users go last, so a run after a stop still knows whom to erase. Folders
    that ``restore_archived`` made are not searched.
    """
    counts = {("warehouse", t): [read_published(spark, database, t).count()] for t in WAREHOUSE_TABLES}
    _mend(spark, lake.raw("users"), lake.path("erasing", "raw", "users"))
    raw = read_raw(spark, lake)
    gone = deleted_users(apply_rules(raw["users"], RULES["users"], raw))
    write_table(gone, lake.path("erasing", "ids"))
    gone = read_table(spark, lake.path("erasing", "ids"), gone.schema)

    archive = lake.path("archive")
    dates = archived_dates(spark, archive, "waste_materials")
    folders = {("archive", t, str(d)): snapshot_path(archive, t, d) for t in APP_TABLES for d in dates}
    folders |= {(layer, t, ""): path(t) for t in APP_TABLES for layer, path in (("staged", lake.staged), ("raw", lake.raw))}
    last = ("raw", "users", "")

    def one(name: tuple[str, str, str]) -> tuple[int, int]:
        if name[1] not in USER_KEYS:
            n = spark.read.parquet(folders[name]).count()
            return n, n
        return erase_rows(spark, folders[name], lake.path("erasing", *filter(None, name)), USER_KEYS[name[1]], gone)

    done = run_parallel({n: (lambda n=n: one(n)) for n in folders if n != last})
    done[last] = one(last)
    write_table(spark.createDataFrame([], gone.schema), lake.path("erasing", "ids"))
    now = publish_staged(spark, lake, database, {t: read_table(spark, lake.staged(t)) for t in APP_TABLES})
    rows = [(layer, t, *(sum(done[n][i] for n in done if n[:2] == (layer, t)) for i in (0, 1)))
            for layer in ("raw", "staged", "archive") for t in APP_TABLES]
    rows += [("warehouse", t, counts["warehouse", t][0], now[t]) for t in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, row_count bigint")
