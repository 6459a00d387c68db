"""Lists for the people who review reports and watch the app's users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.operators.latest import latest_versions
from sortlake.operators.nearest import nearest_earlier
from sortlake.plans.sql_parts import staged as staged_sql
from sortlake.plans.staging import staged_plan
from sortlake.sources.files import checkpointed

#: A report may repeat one that was made at most so long before and so near.
REPEAT_DAYS, REPEAT_KM = 30, 1.0


def repeat_report_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports that may be about the same waste as an earlier one nearby, with the nearest such report."""
    current = latest_versions(staged_plan(spark, source_dir, "reports"), "id", "updated_at")
    placed = current.where(F.col("created_at").isNotNull() & F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
    events = placed.select("id", F.col("report_type").alias("kind"), "latitude", "longitude", F.col("created_at").alias("time"))
    return (nearest_earlier(events.where("kind IS NOT NULL"), REPEAT_KM, REPEAT_DAYS)
            .select(F.col("id").alias("report_id"), "earlier_id", "distance_km"))


def user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each month of first creation, the share of its users who were active in each later month.

    A user is active in a month with a report, a challenge attempt or a
    comment of theirs.
    """
    month = lambda c: F.trunc(F.to_date(c), "month")
    staged = lambda t: staged_plan(spark, source_dir, t)
    users = (staged("users").where("id IS NOT NULL").groupBy("id").agg(F.min("created_at").alias("first"))
             .where("first IS NOT NULL").select("id", month("first").alias("cohort_month")))
    acts = reduce(DataFrame.unionByName, (
        staged(t).where("created_at IS NOT NULL").select(F.col(key).alias("id"), month("created_at").alias("active_month")).distinct()
        for t, key in (("reports", "author_id"), ("user_task_challenges", "user_id"), ("comments", "user_id"), ("article_comments", "user_id"))))
    active = checkpointed(acts.distinct().join(users, "id").groupBy("cohort_month", "active_month").agg(F.count("*").alias("active_users")))
    sizes = users.groupBy("cohort_month").agg(F.count("*").alias("users"))
    months = active.select("active_month").distinct()
    return (sizes.join(months, F.col("active_month") > F.col("cohort_month"))
            .join(active, ["cohort_month", "active_month"], "left")
            .select("cohort_month", "active_month", "users", F.coalesce("active_users", F.lit(0).cast("bigint")).alias("active_users"))
            .withColumn("share", F.col("active_users") / F.col("users")))


USER_RETENTION_COHORTS_SQL = f"""
WITH u AS (SELECT id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month FROM {staged_sql('users')}
           WHERE created_at IS NOT NULL AND id IS NOT NULL GROUP BY id),
 acts AS (SELECT author_id AS id, created_at FROM {staged_sql('reports')} UNION ALL
          SELECT user_id, created_at FROM {staged_sql('user_task_challenges')} UNION ALL
          SELECT user_id, created_at FROM {staged_sql('comments')} UNION ALL
          SELECT user_id, created_at FROM {staged_sql('article_comments')}),
 a AS (SELECT DISTINCT u.id, cohort_month, CAST(date_trunc('month', created_at) AS DATE) AS active_month
       FROM acts JOIN u USING (id) WHERE created_at IS NOT NULL),
 s AS (SELECT cohort_month, count(*) AS users FROM u GROUP BY 1),
 m AS (SELECT DISTINCT active_month FROM a),
 n AS (SELECT cohort_month, active_month, count(*) AS active_users FROM a GROUP BY 1, 2)
SELECT s.cohort_month, m.active_month, s.users, coalesce(n.active_users, 0)::BIGINT AS active_users,
       coalesce(n.active_users, 0) / s.users AS share
FROM s JOIN m ON m.active_month > s.cohort_month
LEFT JOIN n ON n.cohort_month = s.cohort_month AND n.active_month = m.active_month"""
