"""Staging: the cleaning rules of every app table, and the staging jobs.

Rules, applied in this order per table:

* every table: audit times parsed by the timestamp rule;
* ``reports``: a space after every comma of ``waste_type``; null ``reason``
  becomes ``No reason provided`` and null ``title`` ``Unknown``; titles of
  fewer than 4 words drop (so ``Unknown`` titles drop);
* ``articles``: null ``title`` becomes ``Unknown``; titles of fewer than 4
  words drop;
* ``task_challenges``: ``start_date`` and ``end_date`` parsed; descriptions
  of fewer than 3 words drop, and so do null descriptions;
* ``user_task_challenges``: ``accepted_at`` parsed; ``_`` becomes a space in
  both status columns; defaults for ``description_image`` and ``reason``;
* ``users``: ``birth_date`` reduced to its date text; ``badge`` URLs decoded
  to the lower-cased achievement level (unknown URLs kept); defaults for
  gender, birth date, address and picture;
* ``about_us_images``, ``article_sections`` and ``task_steps``, which not
  every source has: null ``name`` and ``title`` become ``Unknown``; titles of
  fewer than 4 and descriptions of fewer than 3 words drop;
* ``report_waste_materials``: material codes decoded to names in place of
  ``waste_material_id`` (unknown codes become null).

Last, rows equal in every column keep one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortlake.operators.clean import Decode, MinWords, TableRules, apply_rules, stage
from sortlake.sources.files import lake_for, read_source_table, read_table, write_table
from sortlake.sources.schemas import APP_TABLES

RULES: dict[str, TableRules] = {
    "users": TableRules(
        dates=("birth_date",),
        decodes=(Decode("badge", "achievements", "badge_url_user", "level", on_miss="keep", lower=True),),
        defaults={"gender": "tidak diketahui", "birth_date": "-", "address": "-", "picture_url": "-"},
    ),
    "reports": TableRules(
        replacements=(("waste_type", ",", ", "),),
        defaults={"reason": "No reason provided", "title": "Unknown"},
        min_words=(MinWords("title", 4),),
    ),
    "report_waste_materials": TableRules(
        decodes=(Decode("waste_material_id", "waste_materials", "id", "type", rename="waste_material"),),
    ),
    "task_challenges": TableRules(
        timestamps=("start_date", "end_date", "created_at", "updated_at", "deleted_at"),
        min_words=(MinWords("description", 3),),
    ),
    "user_task_challenges": TableRules(
        timestamps=("accepted_at", "created_at", "updated_at", "deleted_at"),
        replacements=(("status_progress", "_", " "), ("status_accept", "_", " ")),
        defaults={"description_image": "No description provided", "reason": "No reason provided"},
    ),
    "videos": TableRules(),
    "comments": TableRules(),
    "articles": TableRules(
        defaults={"title": "Unknown"},
        min_words=(MinWords("title", 4),),
    ),
    "article_comments": TableRules(),
    "about_us_images": TableRules(defaults={"name": "Unknown"}),
    "article_sections": TableRules(
        defaults={"title": "Unknown"},
        min_words=(MinWords("title", 4),),
    ),
    "task_steps": TableRules(
        min_words=(MinWords("description", 3),),
    ),
    "waste_materials": TableRules(),
    "achievements": TableRules(),
}

# Dictionary tables each staged table decodes through.
DICTIONARIES: dict[str, tuple[str, ...]] = {
    "users": ("achievements",),
    "report_waste_materials": ("waste_materials",),
}


def _dictionaries(spark: SparkSession, source_dir: str, table: str) -> dict[str, DataFrame]:
    return {d: read_source_table(spark, source_dir, d) for d in DICTIONARIES.get(table, ())}


def staged_plan(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The lazy staging plan of one table, read from the raw source."""
    raw = read_source_table(spark, source_dir, table)
    return stage(raw, RULES[table], _dictionaries(spark, source_dir, table))


def cleaned_plan(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Staging without the final deduplication (what reaches that step)."""
    raw = read_source_table(spark, source_dir, table)
    return apply_rules(raw, RULES[table], _dictionaries(spark, source_dir, table))


def staged_plans(spark: SparkSession, source_dir: str, tables=APP_TABLES) -> dict[str, DataFrame]:
    return {t: staged_plan(spark, source_dir, t) for t in tables}


def stage_and_write(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Write the staged table, replacing the previous one, and read it back."""
    lake = lake_for(spark, source_dir)
    write_table(staged_plan(spark, source_dir, table), lake.staged(table))
    return read_table(spark, lake.staged(table))


def stage_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reports: typed times, spaced waste types, defaults, 4+ word titles."""
    return stage_and_write(spark, source_dir, "reports")


def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged users: typed times, date-only birth dates, decoded badges, defaults."""
    return stage_and_write(spark, source_dir, "users")


def stage_report_waste_materials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged report materials with codes decoded to material names."""
    return stage_and_write(spark, source_dir, "report_waste_materials")


def stage_task_challenges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged challenges: typed times and schedule, 3+ word descriptions."""
    return stage_and_write(spark, source_dir, "task_challenges")


def stage_user_task_challenges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged attempts: typed times, readable status labels, default texts."""
    return stage_and_write(spark, source_dir, "user_task_challenges")


def stage_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged articles: typed times, default titles, 4+ word titles."""
    return stage_and_write(spark, source_dir, "articles")


def stage_videos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged videos: typed times, no repeats; short titles and deleted rows stay."""
    return stage_and_write(spark, source_dir, "videos")


def stage_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged video comments: typed times, no repeats; text passes byte for byte."""
    return stage_and_write(spark, source_dir, "comments")


def stage_article_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged article comments: typed times, no repeats; text passes byte for byte."""
    return stage_and_write(spark, source_dir, "article_comments")


# Reference SQL (DuckDB) of each staged table, over the raw tables.
def _staged_sql(table: str) -> str:
    from sortlake.plans.sql_parts import staged

    return f"SELECT * FROM {staged(table)}"


STAGED_REPORTS_SQL = _staged_sql("reports")
STAGED_USERS_SQL = _staged_sql("users")
STAGED_REPORT_WASTE_MATERIALS_SQL = _staged_sql("report_waste_materials")
STAGED_TASK_CHALLENGES_SQL = _staged_sql("task_challenges")
STAGED_USER_TASK_CHALLENGES_SQL = _staged_sql("user_task_challenges")
STAGED_ARTICLES_SQL = _staged_sql("articles")
STAGED_VIDEOS_SQL = _staged_sql("videos")
STAGED_COMMENTS_SQL = _staged_sql("comments")
STAGED_ARTICLE_COMMENTS_SQL = _staged_sql("article_comments")


def stage_frames(raw: dict[str, DataFrame], dictionaries: dict[str, DataFrame] | None = None
                 ) -> dict[str, DataFrame]:
    """Staging plans of every given raw frame; tables without rules get typed audit times and keep one copy of each row.

    Dictionary tables come from ``dictionaries`` when given, else from ``raw``.
    """
    dictionaries = dictionaries or raw
    out = {}
    for t, df in raw.items():
        dicts = {d: dictionaries[d] for d in DICTIONARIES.get(t, ())}
        out[t] = stage(df, RULES.get(t, TableRules()), dicts)
    return out
