"""DuckDB SQL fragments that state the staging rules declaratively.

The reference SQL of each job (a module constant ending in ``_SQL`` beside
the job) is built from these fragments. It runs in DuckDB over the raw
tables registered as views under their own names, and the tests compare
every job with it.
"""

from __future__ import annotations

TS_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
# Characters with the Unicode White_Space property, in RE2 syntax.
NOT_SPACE_RUN = r"[^\s\p{Z}\x{0B}\x{85}]+"
# Token patterns with the apostrophe doubled for SQL string literals.
TOKEN_RE = r"[\p{L}\p{N}_][\p{L}\p{N}_'']*"
SENTIMENT_WORD_RE = r"[\p{L}\p{N}_'']+"


def ts(col: str) -> str:
    """The timestamp rule."""
    cast = f"try_cast({col} AS TIMESTAMP)"
    return (f"(CASE WHEN regexp_full_match({col}, '{TS_TEXT}') "
            f"AND year({cast}) BETWEEN 1677 AND 2262 THEN {cast} END)")


def words(col: str) -> str:
    """Word count; null stays null."""
    return f"(CASE WHEN {col} IS NULL THEN NULL ELSE len(regexp_extract_all({col}, '{NOT_SPACE_RUN}')) END)"


AUDIT = "created_at, updated_at, deleted_at"
AUDIT_TS = f"{ts('created_at')} AS created_at, {ts('updated_at')} AS updated_at, {ts('deleted_at')} AS deleted_at"

_CLEANED = {
    "users": f"""
        SELECT u.id, u.name, u.email, u.password, u.point,
               coalesce(u.gender, 'tidak diketahui') AS gender,
               coalesce(strftime({ts('u.birth_date')}, '%Y-%m-%d'), '-') AS birth_date,
               coalesce(u.address, '-') AS address, coalesce(u.picture_url, '-') AS picture_url,
               u.otp, u.is_verified,
               CASE WHEN b.k IS NULL THEN u.badge ELSE b.v END AS badge,
               {ts('u.created_at')} AS created_at, {ts('u.updated_at')} AS updated_at,
               {ts('u.deleted_at')} AS deleted_at
        FROM users u LEFT JOIN (SELECT badge_url_user AS k, min(lower(level)) AS v FROM achievements
                                WHERE badge_url_user IS NOT NULL GROUP BY 1) b ON u.badge = b.k""",
    "reports": f"""
        SELECT id, author_id, report_type, coalesce(title, 'Unknown') AS title, description,
               replace(waste_type, ',', ', ') AS waste_type, latitude, longitude, address, city,
               province, status, coalesce(reason, 'No reason provided') AS reason, {AUDIT_TS}
        FROM reports WHERE {words("coalesce(title, 'Unknown')")} >= 4""",
    "report_waste_materials": f"""
        SELECT r.id, r.report_id, m.v AS waste_material,
               {ts('r.created_at')} AS created_at, {ts('r.updated_at')} AS updated_at,
               {ts('r.deleted_at')} AS deleted_at
        FROM report_waste_materials r LEFT JOIN (SELECT id AS k, min(type) AS v FROM waste_materials
                                                 WHERE id IS NOT NULL GROUP BY 1) m
             ON r.waste_material_id = m.k""",
    "task_challenges": f"""
        SELECT id, title, description, thumbnail, {ts('start_date')} AS start_date,
               {ts('end_date')} AS end_date, point, status, admin_id, {AUDIT_TS}
        FROM task_challenges WHERE {words('description')} >= 3""",
    "user_task_challenges": f"""
        SELECT id, user_id, task_challenge_id, replace(status_progress, '_', ' ') AS status_progress,
               replace(status_accept, '_', ' ') AS status_accept,
               coalesce(description_image, 'No description provided') AS description_image, point,
               coalesce(reason, 'No reason provided') AS reason, {ts('accepted_at')} AS accepted_at,
               {AUDIT_TS}
        FROM user_task_challenges""",
    "videos": f"SELECT id, title, description, thumbnail, link, viewer, {AUDIT_TS} FROM videos",
    "comments": f"SELECT id, video_id, user_id, comment, {AUDIT_TS} FROM comments",
    "articles": f"""
        SELECT id, coalesce(title, 'Unknown') AS title, description, thumbnail_url, author_id, {AUDIT_TS}
        FROM articles WHERE {words("coalesce(title, 'Unknown')")} >= 4""",
    "article_comments": f"SELECT id, article_id, user_id, comment, {AUDIT_TS} FROM article_comments",
    "waste_materials": f"SELECT id, type, {AUDIT_TS} FROM waste_materials",
    "achievements": f"SELECT id, level, target_point, badge_url, badge_url_user, {AUDIT_TS} FROM achievements",
}


def cleaned(table: str) -> str:
    """Rows of a table after the staging rules, before deduplication."""
    return f"({_CLEANED[table]})"


def staged(table: str) -> str:
    """The staged table: cleaned rows, each distinct row once."""
    return f"(SELECT DISTINCT * FROM {cleaned(table)})"


FACT_SQL = {
    "fact_reporting": f"""
        SELECT p.id, c.id AS report_waste_materials_id, p.author_id AS user_id, p.report_type
        FROM {staged('reports')} p JOIN {staged('report_waste_materials')} c ON p.id = c.report_id""",
    "fact_challange": f"""
        SELECT p.id, c.id AS user_task_challenges_id, c.user_id, c.status_accept
        FROM {staged('task_challenges')} p JOIN {staged('user_task_challenges')} c
             ON p.id = c.task_challenge_id""",
    "fact_videos_comment": f"""
        SELECT p.id, c.user_id, c.id AS videos_comments_id, c.comment
        FROM {staged('videos')} p JOIN {staged('comments')} c ON p.id = c.video_id""",
    "fact_articles_comment": f"""
        SELECT p.id, c.user_id, c.id AS article_comments_id, c.comment
        FROM {staged('articles')} p JOIN {staged('article_comments')} c ON p.id = c.article_id""",
}


def fact(name: str) -> str:
    return f"({FACT_SQL[name]})"
