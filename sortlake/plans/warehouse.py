"""The warehouse model: four facts and nine dimensions over the staged layer.

Facts join a staged parent to its staged children (inner join, pairs as a
bag) and keep the parent key, the child key, the user and one attribute.
Dimensions are ordered projections of staged tables; ``dim_users`` leaves
out the password, one-time code, picture and verification columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortlake.operators.star import build_fact, dimension, hot_keys
from sortlake.plans.staging import staged_plan
from sortlake.sources.files import lake_for, read_table, write_table

AUDIT = ["created_at", "updated_at", "deleted_at"]

# Dimension name -> ordered columns of the staged table of the same name.
DIMENSIONS: dict[str, list[str]] = {
    "users": ["id", "name", "email", "point", "gender", "birth_date", "address", "badge", *AUDIT],
    "reports": ["id", "report_type", "title", "description", "waste_type", "latitude", "longitude",
                "address", "city", "province", "status", "reason", *AUDIT],
    "report_waste_materials": ["id", "waste_material", *AUDIT],
    "user_task_challenges": ["id", "status_progress", "status_accept", "point", "reason",
                             "accepted_at", *AUDIT],
    "task_challenges": ["id", "title", "description", "start_date", "end_date", "point", "status",
                        *AUDIT],
    "videos": ["id", "title", "description", "link", "viewer", *AUDIT],
    "comments": ["id", "comment", *AUDIT],
    "articles": ["id", "title", "description", *AUDIT],
    "article_comments": ["id", "comment", *AUDIT],
}

# Fact name -> (parent table, child table, parent key, child key, columns).
FACTS: dict[str, tuple[str, str, str, str, list[tuple[str, str, str]]]] = {
    "fact_reporting": (
        "reports", "report_waste_materials", "id", "report_id",
        [("p", "id", "id"), ("c", "id", "report_waste_materials_id"),
         ("p", "author_id", "user_id"), ("p", "report_type", "report_type")],
    ),
    "fact_challange": (
        "task_challenges", "user_task_challenges", "id", "task_challenge_id",
        [("p", "id", "id"), ("c", "id", "user_task_challenges_id"),
         ("c", "user_id", "user_id"), ("c", "status_accept", "status_accept")],
    ),
    "fact_videos_comment": (
        "videos", "comments", "id", "video_id",
        [("p", "id", "id"), ("c", "user_id", "user_id"), ("c", "id", "videos_comments_id"),
         ("c", "comment", "comment")],
    ),
    "fact_articles_comment": (
        "articles", "article_comments", "id", "article_id",
        [("p", "id", "id"), ("c", "user_id", "user_id"), ("c", "id", "article_comments_id"),
         ("c", "comment", "comment")],
    ),
}

WAREHOUSE_TABLES: tuple[str, ...] = (*FACTS, *DIMENSIONS)


# Session setting that salts keys holding at least 1% of a fact's child rows.
SALT_HOT_KEYS = "spark.sortlake.salt.hotKeys"


def fact_from(staged: dict[str, DataFrame], fact: str) -> DataFrame:
    """One fact from staged frames.

    Skewed keys are split at run time by adaptive execution. With
    ``spark.sortlake.salt.hotKeys=true`` the job also finds keys that hold
    at least 1% of the child rows (one sketch pass) and salts them.
    """
    parent, child, pk, ck, cols = FACTS[fact]
    p, c = staged[parent], staged[child]
    salt = c.sparkSession.conf.get(SALT_HOT_KEYS, "false").lower() == "true"
    hot = hot_keys(c, ck, 0.01) if salt else None
    return build_fact(p, c, pk, ck, cols, hot_keys=hot)


def dimension_from(staged: dict[str, DataFrame], dim: str) -> DataFrame:
    return dimension(staged[dim], DIMENSIONS[dim])


def warehouse_from(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All thirteen warehouse plans from staged frames."""
    out = {f: fact_from(staged, f) for f in FACTS}
    out.update({d: dimension_from(staged, d) for d in DIMENSIONS})
    return out


def fact_plan(spark: SparkSession, source_dir: str, fact: str) -> DataFrame:
    parent, child, *_ = FACTS[fact]
    staged = {parent: staged_plan(spark, source_dir, parent), child: staged_plan(spark, source_dir, child)}
    return fact_from(staged, fact)


def dimension_plan(spark: SparkSession, source_dir: str, dim: str) -> DataFrame:
    return dimension_from({dim: staged_plan(spark, source_dir, dim)}, dim)


def _write_warehouse(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    lake = lake_for(spark, source_dir)
    write_table(df, lake.warehouse(name))
    return read_table(spark, lake.warehouse(name))


def fact_reporting(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per material on a staged report, with its author and report type."""
    return _write_warehouse(spark, source_dir, "fact_reporting", fact_plan(spark, source_dir, "fact_reporting"))


def fact_challange(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per attempt at a staged challenge, with its acceptance status."""
    return _write_warehouse(spark, source_dir, "fact_challange", fact_plan(spark, source_dir, "fact_challange"))


def fact_videos_comment(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per staged comment on a staged video, with the commenter and text."""
    return _write_warehouse(spark, source_dir, "fact_videos_comment",
                            fact_plan(spark, source_dir, "fact_videos_comment"))


def fact_articles_comment(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per staged comment on a staged article, with the commenter and text."""
    return _write_warehouse(spark, source_dir, "fact_articles_comment",
                            fact_plan(spark, source_dir, "fact_articles_comment"))


def _dim_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _write_warehouse(spark, source_dir, name, dimension_plan(spark, source_dir, name))

    job.__name__ = f"dim_{name}"
    job.__doc__ = f"The {name} dimension: columns {', '.join(DIMENSIONS[name])} of the staged table."
    return job


dim_users = _dim_job("users")
dim_reports = _dim_job("reports")
dim_report_waste_materials = _dim_job("report_waste_materials")
dim_user_task_challenges = _dim_job("user_task_challenges")
dim_task_challenges = _dim_job("task_challenges")
dim_videos = _dim_job("videos")
dim_comments = _dim_job("comments")
dim_articles = _dim_job("articles")
dim_article_comments = _dim_job("article_comments")


# Reference SQL (DuckDB) of each warehouse table, over the raw tables.
def _fact_sql(name: str) -> str:
    from sortlake.plans.sql_parts import FACT_SQL

    return FACT_SQL[name]


def _dim_sql(name: str) -> str:
    from sortlake.plans.sql_parts import staged

    return f"SELECT {', '.join(DIMENSIONS[name])} FROM {staged(name)}"


FACT_REPORTING_SQL = _fact_sql("fact_reporting")
FACT_CHALLANGE_SQL = _fact_sql("fact_challange")
FACT_VIDEOS_COMMENT_SQL = _fact_sql("fact_videos_comment")
FACT_ARTICLES_COMMENT_SQL = _fact_sql("fact_articles_comment")
DIM_USERS_SQL = _dim_sql("users")
DIM_REPORTS_SQL = _dim_sql("reports")
DIM_REPORT_WASTE_MATERIALS_SQL = _dim_sql("report_waste_materials")
DIM_USER_TASK_CHALLENGES_SQL = _dim_sql("user_task_challenges")
DIM_TASK_CHALLENGES_SQL = _dim_sql("task_challenges")
DIM_VIDEOS_SQL = _dim_sql("videos")
DIM_COMMENTS_SQL = _dim_sql("comments")
DIM_ARTICLES_SQL = _dim_sql("articles")
DIM_ARTICLE_COMMENTS_SQL = _dim_sql("article_comments")
