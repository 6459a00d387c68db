"""Data-quality reports of the raw and staged layers.

These replace eyeballing ``head()``/``info()`` output: each report is a
small DataFrame that a dashboard or an alert can read. Every report scans
each table once; per-table results are stacked into one plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.functions.text import word_count
from sortlake.functions.timestamps import parse_timestamp
from sortlake.operators.profile import duplicate_report as _duplicate_report
from sortlake.operators.profile import null_profile, preview, schema_profile
from sortlake.plans.sql_parts import cleaned, staged, ts, words
from sortlake.plans.staging import cleaned_plan, staged_plans
from sortlake.sources.files import read_source_table, read_source_tables, read_stored_tables
from sortlake.sources.schemas import APP_TABLES, RAW_SCHEMAS, TIME_COLUMNS, raw_schema


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows removed per table by the last staging step, whole-row deduplication."""
    return _duplicate_report({t: cleaned_plan(spark, source_dir, t) for t in APP_TABLES})


DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {cleaned(t)})::BIGINT AS rows_before, "
    f"(SELECT count(*) FROM {staged(t)})::BIGINT AS rows_after, "
    f"((SELECT count(*) FROM {cleaned(t)}) - (SELECT count(*) FROM {staged(t)}))::BIGINT AS removed"
    for t in APP_TABLES
)


def null_profile_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls (and NaN doubles) per column of every raw app table."""
    return null_profile(read_stored_tables(spark, source_dir, APP_TABLES))


def null_profile_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of every staged table, to check fills and parses."""
    return null_profile(staged_plans(spark, source_dir))


def _null_sql(table_sql: dict[str, str], columns: dict[str, list[tuple[str, str]]]) -> str:
    parts = []
    for t, src in table_sql.items():
        for c, typ in columns[t]:
            cond = f"{c} IS NULL" + (f" OR isnan({c})" if typ == "double" else "")
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {cond})::BIGINT AS null_count FROM {src}")
    return " UNION ALL ".join(parts)


def _raw_columns(t: str) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in raw_schema(t).fields]


NULL_PROFILE_RAW_SQL = _null_sql({t: t for t in APP_TABLES}, {t: _raw_columns(t) for t in APP_TABLES})


def _staged_columns(t: str) -> list[tuple[str, str]]:
    cols = _raw_columns(t)
    if t == "report_waste_materials":
        cols = [("waste_material", "string") if c == "waste_material_id" else (c, ty) for c, ty in cols]
    return cols


NULL_PROFILE_STAGED_SQL = _null_sql({t: staged(t) for t in APP_TABLES},
                                    {t: _staged_columns(t) for t in APP_TABLES})

PROFILED_TABLES = (*APP_TABLES, "text_lexicon")


def schema_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, name, stored type, non-null and row count of every column."""
    return schema_profile(read_stored_tables(spark, source_dir, PROFILED_TABLES))


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({i + 1} AS INTEGER) AS ordinal, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS dtype, count({f.name})::BIGINT AS non_null, count(*)::BIGINT AS row_count "
    f"FROM {t}"
    for t in PROFILED_TABLES for i, f in enumerate(raw_schema(t).fields)
)


def preview_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five smallest first-column values of each raw app table, as text."""
    return preview(read_source_tables(spark, source_dir, APP_TABLES), 5)


PREVIEW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, CAST(row_number() OVER (ORDER BY {raw_schema(t).fields[0].name}) "
    f"AS INTEGER) AS rank, CAST({raw_schema(t).fields[0].name} AS VARCHAR) AS first_value FROM {t} "
    f"ORDER BY {raw_schema(t).fields[0].name} LIMIT 5)"
    for t in APP_TABLES
)


def timestamp_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct time texts that staging cannot parse, per table and column, with counts."""
    frames = []
    for t in APP_TABLES:
        cols = [c for c in TIME_COLUMNS[t] if c in RAW_SCHEMAS[t]]
        raw = read_source_table(spark, source_dir, t)
        stacked = raw.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols
        ])).alias("e")).select("e.column_name", "e.raw_value")
        bad = stacked.filter(F.col("raw_value").isNotNull() & parse_timestamp("raw_value").isNull())
        frames.append(bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit(t).alias("table_name"), "column_name", "raw_value", "n"))
    return _union(frames)


TIMESTAMP_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, count(*)::BIGINT AS n FROM {t} "
    f"WHERE {c} IS NOT NULL AND {ts(c)} IS NULL GROUP BY {c}"
    for t in APP_TABLES for c in TIME_COLUMNS[t]
)


def unknown_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw material codes and badge URLs their dictionaries do not know."""
    rwm = read_source_table(spark, source_dir, "report_waste_materials")
    mats = read_source_table(spark, source_dir, "waste_materials").select(F.col("id").alias("k")).distinct()
    users = read_source_table(spark, source_dir, "users")
    badges = read_source_table(spark, source_dir, "achievements").select(
        F.col("badge_url_user").alias("k")).distinct()

    def unknown(values: DataFrame, column: str, known: DataFrame, name: str) -> DataFrame:
        v = values.select(F.col(column).alias("raw_value")).filter(F.col("raw_value").isNotNull())
        missing = v.join(known, v.raw_value == known.k, "left_anti")
        return missing.groupBy("raw_value").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("dictionary"), "raw_value", "n")

    return unknown(rwm, "waste_material_id", mats, "material").unionByName(
        unknown(users, "badge", badges, "badge"))


UNKNOWN_CODES_SQL = """
SELECT 'material' AS dictionary, waste_material_id AS raw_value, count(*)::BIGINT AS n
FROM report_waste_materials WHERE waste_material_id IS NOT NULL
  AND waste_material_id NOT IN (SELECT id FROM waste_materials WHERE id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'badge', badge, count(*)::BIGINT FROM users WHERE badge IS NOT NULL
  AND badge NOT IN (SELECT badge_url_user FROM achievements WHERE badge_url_user IS NOT NULL) GROUP BY 2"""


def staging_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the staging word filters remove, with reason and word count."""
    def titles(table: str) -> DataFrame:
        raw = read_source_table(spark, source_dir, table)
        text = F.coalesce(F.col("title"), F.lit("Unknown"))
        return raw.select(F.lit(table).alias("table_name"), "id", F.lit("short_title").alias("reason"),
                          text.alias("text"), word_count(text).cast("int").alias("words")) \
            .filter(F.col("words") < 4)

    tc = read_source_table(spark, source_dir, "task_challenges").select(
        F.lit("task_challenges").alias("table_name"), "id", F.lit("short_description").alias("reason"),
        F.col("description").alias("text"), word_count("description").cast("int").alias("words"),
    ).filter(F.col("words").isNull() | (F.col("words") < 3))
    rows = titles("reports").unionByName(titles("articles")).unionByName(tc)
    return rows.groupBy("table_name", "id", "text").agg(
        F.first("reason").alias("reason"), F.first("words").alias("words"), F.count(F.lit(1)).alias("n")
    ).select("table_name", "id", "reason", "text", "words", "n")


STAGING_REJECTS_SQL = f"""
SELECT table_name, id, reason, text, CAST(words AS INTEGER) AS words, count(*)::BIGINT AS n FROM (
  SELECT 'reports' AS table_name, id, 'short_title' AS reason, coalesce(title, 'Unknown') AS text,
         {words("coalesce(title, 'Unknown')")} AS words FROM reports
  UNION ALL SELECT 'articles', id, 'short_title', coalesce(title, 'Unknown'),
         {words("coalesce(title, 'Unknown')")} FROM articles
  UNION ALL SELECT 'task_challenges', id, 'short_description', description, {words('description')}
         FROM task_challenges) r
WHERE (reason = 'short_title' AND words < 4) OR (reason = 'short_description' AND (words IS NULL OR words < 3))
GROUP BY table_name, id, reason, text, words"""

ORPHAN_LINKS = (
    ("fact_reporting", "reports", "report_waste_materials", "report_id"),
    ("fact_challange", "task_challenges", "user_task_challenges", "task_challenge_id"),
    ("fact_videos_comment", "videos", "comments", "video_id"),
    ("fact_articles_comment", "articles", "article_comments", "article_id"),
)


def orphan_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged child rows each fact drops, split into 'filtered' and 'missing' parents."""
    from sortlake.plans.staging import staged_plan

    frames = []
    for fact_name, parent, child, key in ORPHAN_LINKS:
        staged_parent = staged_plan(spark, source_dir, parent).select(F.col("id").alias("pk")).distinct()
        raw_parent = read_source_table(spark, source_dir, parent).select(F.col("id").alias("rk")).distinct()
        kids = staged_plan(spark, source_dir, child).select(F.col(key).alias("k"))
        orphans = kids.join(staged_parent, kids.k == staged_parent.pk, "left_anti")
        marked = orphans.join(raw_parent, orphans.k == raw_parent.rk, "left").select(
            "k", F.when(F.col("rk").isNotNull(), "filtered").otherwise("missing").alias("cause"))
        frames.append(marked.groupBy("cause").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("k").alias("n_keys"))
            .select(F.lit(fact_name).alias("fact_name"), "cause", "n_rows", "n_keys"))
    return _union(frames)


ORPHAN_CHILDREN_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS fact_name, CASE WHEN c.{k} IN (SELECT id FROM {p} WHERE id IS NOT NULL) THEN 'filtered'
        ELSE 'missing' END AS cause, count(*)::BIGINT AS n_rows, count(DISTINCT c.{k})::BIGINT AS n_keys
        FROM {staged(ch)} c WHERE c.{k} IS NULL OR c.{k} NOT IN (SELECT id FROM {staged(p)} WHERE id IS NOT NULL)
        GROUP BY 2"""
    for f, p, ch, k in ORPHAN_LINKS
)
