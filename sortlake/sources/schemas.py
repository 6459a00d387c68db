"""Declared schemas of the app's source tables, as the raw layer stores them.

Audit times (``created_at``, ``updated_at``, ``deleted_at``) and the other
time columns are text in the raw layer, exactly as the source database
prints them; staging parses them. Every column is nullable and no key is
declared, because the extract keeps repeated rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
}

AUDIT = "created_at string, updated_at string, deleted_at string"

RAW_SCHEMAS: dict[str, str] = {
    "users": (
        "id string, name string, email string, password string, point bigint, gender string, "
        "birth_date string, address string, picture_url string, otp bigint, is_verified int, "
        f"badge string, {AUDIT}"
    ),
    "reports": (
        "id string, author_id string, report_type string, title string, description string, "
        "waste_type string, latitude double, longitude double, address string, city string, "
        f"province string, status string, reason string, {AUDIT}"
    ),
    "report_waste_materials": f"id string, report_id string, waste_material_id string, {AUDIT}",
    "task_challenges": (
        "id string, title string, description string, thumbnail string, start_date string, "
        f"end_date string, point bigint, status int, admin_id string, {AUDIT}"
    ),
    "user_task_challenges": (
        "id string, user_id string, task_challenge_id string, status_progress string, "
        "status_accept string, description_image string, point bigint, reason string, "
        f"accepted_at string, {AUDIT}"
    ),
    "videos": (
        "id bigint, title string, description string, thumbnail string, link string, "
        f"viewer bigint, {AUDIT}"
    ),
    "comments": f"id bigint, video_id bigint, user_id string, comment string, {AUDIT}",
    "articles": (
        "id string, title string, description string, thumbnail_url string, author_id string, "
        f"{AUDIT}"
    ),
    "article_comments": f"id bigint, article_id string, user_id string, comment string, {AUDIT}",
    "waste_materials": f"id string, type string, {AUDIT}",
    "achievements": (
        "id bigint, level string, target_point bigint, badge_url string, badge_url_user string, "
        f"{AUDIT}"
    ),
    "text_lexicon": "word string, kind string, polarity double, intensity double",
}

# The eleven tables of the app's operational database (the lexicon is a
# word list maintained next to it, not an app table).
APP_TABLES: tuple[str, ...] = (
    "users",
    "reports",
    "report_waste_materials",
    "task_challenges",
    "user_task_challenges",
    "videos",
    "comments",
    "articles",
    "article_comments",
    "waste_materials",
    "achievements",
)

# Columns that hold time text in the raw layer.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    t: ("created_at", "updated_at", "deleted_at") for t in APP_TABLES
}
TIME_COLUMNS["users"] = ("birth_date", "created_at", "updated_at", "deleted_at")
TIME_COLUMNS["task_challenges"] = ("start_date", "end_date", "created_at", "updated_at", "deleted_at")
TIME_COLUMNS["user_task_challenges"] = ("accepted_at", "created_at", "updated_at", "deleted_at")


def raw_schema(table: str) -> StructType:
    """The declared raw schema of an app table (every column nullable)."""
    fields = []
    for part in RAW_SCHEMAS[table].split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)
