import datetime as dt
import os
import tempfile
import uuid

import duckdb
from pyspark.sql import functions as F

from sortlake.functions.timestamps import parse_timestamp
from sortlake.plans import staging
from sortlake.plans.interchange import incremental_extract_comments
from sortlake.sources.schemas import APP_TABLES
from tests.helpers import data_dir


def _copy_of_source(spark, **changed):
    """A small source folder in which some tables are changed."""
    src = tempfile.mkdtemp(prefix="changed-source-")
    for t in APP_TABLES:
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{t}.parquet"))
        changed.get(t, lambda same: same)(df).write.parquet(os.path.join(src, f"{t}.parquet"))
    return src


def test_absent_and_typed_columns_of_the_source(spark):
    src = _copy_of_source(
        spark, reports=lambda df: df.drop("title"),
        videos=lambda df: df.withColumn("created_at", F.lit("2024-01-05 10:00:00").cast("timestamp_ntz")))
    reports = staging.staged_plan(spark, src, "reports")
    assert "title" not in reports.columns
    assert reports.count() == spark.read.parquet(f"{src}/reports.parquet").distinct().count()
    times = staging.staged_plan(spark, src, "videos").select("created_at").distinct().collect()
    assert [r.created_at for r in times] == [dt.datetime(2024, 1, 5, 10)]


def test_incremental_extract_of_two_starts_and_a_second_call(spark):
    src = _copy_of_source(spark)
    raw = spark.read.parquet(f"{src}/comments.parquet").withColumn("t", parse_timestamp("updated_at"))
    for start in (dt.datetime(1970, 1, 1), dt.datetime(2024, 5, 1), dt.datetime(1970, 1, 1)):
        assert incremental_extract_comments(spark, src, start).count() == raw.where(F.col("t") > F.lit(start)).count()
    # A comment made up for the test, newer than all others.
    newer = raw.drop("t").limit(1).withColumn("updated_at", F.lit("2200-01-01 00:00:00"))
    newer.write.mode("append").parquet(f"{src}/comments.parquet")
    n = raw.where("t IS NOT NULL").count()
    assert incremental_extract_comments(spark, src).count() == n + 1
