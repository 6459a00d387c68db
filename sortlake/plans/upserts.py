"""Current-row tables: one row per id, the version with the latest update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortlake.operators.latest import merge_latest
from sortlake.plans.sql_parts import staged
from sortlake.plans.staging import staged_plan
from sortlake.sources.files import lake_for


def upsert_latest(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    lake = lake_for(spark, source_dir)
    return merge_latest(spark, staged_plan(spark, source_dir, table), lake.path("current", table),
                        "id", "updated_at")


def upsert_latest_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge staged report versions into the current-reports table."""
    return upsert_latest(spark, source_dir, "reports")


def upsert_latest_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge staged user versions into the current-users table."""
    return upsert_latest(spark, source_dir, "users")


def _latest_sql(table: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    return f"""
SELECT {', '.join(columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, {order}) AS rn
  FROM {staged(table)} WHERE id IS NOT NULL) WHERE rn = 1"""


LATEST_REPORTS_SQL = _latest_sql("reports", [
    "id", "author_id", "report_type", "title", "description", "waste_type", "latitude", "longitude",
    "address", "city", "province", "status", "reason", "created_at", "updated_at", "deleted_at"])
LATEST_USERS_SQL = _latest_sql("users", [
    "id", "name", "email", "password", "point", "gender", "birth_date", "address", "picture_url", "otp",
    "is_verified", "badge", "created_at", "updated_at", "deleted_at"])
