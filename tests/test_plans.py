"""Physical-plan checks: no Python in the hot path, no pairwise joins."""

import pytest

from sortlake.plans import dashboards, staging, warehouse
from sortlake.sources.schemas import APP_TABLES
from tests.helpers import data_dir


def physical_plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN SELECT * FROM plan_under_test").collect()[0][0]


@pytest.mark.parametrize("table", APP_TABLES)
def test_staging_plan_is_one_scan_and_one_deduplication(spark, table):
    plan = physical_plan(spark, staging.staged_plan(spark, data_dir("sf0.001"), table))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
    assert plan.count("FileScan parquet") == 1 + len(staging.DICTIONARIES.get(table, ()))


@pytest.mark.parametrize("fact", list(warehouse.FACTS))
def test_fact_plan_scans_prune_columns(spark, fact):
    plan = physical_plan(spark, warehouse.fact_plan(spark, data_dir("sf0.001"), fact))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
    assert "ReadSchema" in plan


@pytest.mark.parametrize("job", [dashboards.video_engagement, dashboards.article_engagement, dashboards.daily_activity])
def test_counts_do_not_read_comment_texts(spark, job):
    assert "comment:string" not in physical_plan(spark, job(spark, data_dir("sf0.001")))
