"""Dashboard aggregates over the staged layer and the warehouse.

Every count of "reports", "users" or "attempts" counts distinct ids, since
one id can have several staged versions. Spark plans each distinct count
as a two-level aggregation: rows are first reduced to distinct
``(group, id)`` pairs inside each partition and shuffled on both columns,
so a hot group (one video with a tenth of all comments, one challenge with
8% of attempts) never lands whole on one task. Repeated rows do not change
such counts, so they start from the cleaned rows and read only the columns
they count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sortlake.operators.histogram import histogram
from sortlake.plans.sql_parts import fact, staged
from sortlake.plans.staging import cleaned_plan, staged_plan
from sortlake.plans.warehouse import dimension_plan, fact_plan


def _distinct(c: str, alias: str):
    return F.count_distinct(F.col(c)).cast("bigint").alias(alias)


def reports_by_region_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct staged reports per province, city, report type and status."""
    dim = dimension_plan(spark, source_dir, "reports")
    return dim.groupBy("province", "city", "report_type", "status").agg(_distinct("id", "n_reports"))


REPORTS_BY_REGION_STATUS_SQL = f"""
SELECT province, city, report_type, status, count(DISTINCT id)::BIGINT AS n_reports
FROM {staged('reports')} GROUP BY ALL"""


def waste_material_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Material rows and distinct reports per decoded material name (null included).

    The fact and the dimension are both reduced to distinct pairs before
    they are joined on the material row id, so repeated versions do not
    multiply join output.
    """
    facts = fact_plan(spark, source_dir, "fact_reporting").select(
        F.col("report_waste_materials_id").alias("mid"), F.col("id").alias("rid")).distinct()
    dim = dimension_plan(spark, source_dir, "report_waste_materials").select(
        F.col("id").alias("mid"), "waste_material").distinct()
    return (
        facts.join(dim, "mid")
        .groupBy("waste_material")
        .agg(_distinct("mid", "n_materials"), _distinct("rid", "n_reports"))
    )


WASTE_MATERIAL_TOTALS_SQL = f"""
SELECT d.waste_material, count(DISTINCT f.report_waste_materials_id)::BIGINT AS n_materials,
       count(DISTINCT f.id)::BIGINT AS n_reports
FROM {fact('fact_reporting')} f JOIN {staged('report_waste_materials')} d
     ON f.report_waste_materials_id = d.id
GROUP BY d.waste_material"""


def challenge_acceptance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per challenge of the challenge fact: attempts, users and attempts per status."""
    f = fact_plan(spark, source_dir, "fact_challange").withColumnsRenamed(
        {"id": "challenge_id", "user_task_challenges_id": "attempt"})
    statuses = {"accepted": "accept", "rejected": "reject", "pending": "need rivew"}
    attempts = (f.where("attempt IS NOT NULL").groupBy("challenge_id", "attempt")
                .agg(*[F.max(F.col("status_accept") == s).alias(name) for name, s in statuses.items()])
                .groupBy("challenge_id")
                .agg(F.count("attempt").alias("attempts"), *[F.count_if(F.col(name)).alias(name) for name in statuses]))
    users = f.groupBy("challenge_id").agg(_distinct("user_id", "users"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return users.join(attempts, "challenge_id", "left").select(
        "challenge_id", zero("attempts"), "users", *[zero(name) for name in statuses])


CHALLENGE_ACCEPTANCE_SUMMARY_SQL = f"""
SELECT id AS challenge_id, count(DISTINCT user_task_challenges_id)::BIGINT AS attempts,
       count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT CASE WHEN status_accept = 'accept' THEN user_task_challenges_id END)::BIGINT AS accepted,
       count(DISTINCT CASE WHEN status_accept = 'reject' THEN user_task_challenges_id END)::BIGINT AS rejected,
       count(DISTINCT CASE WHEN status_accept = 'need rivew' THEN user_task_challenges_id END)::BIGINT AS pending
FROM {fact('fact_challange')} GROUP BY id"""


def badge_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per decoded badge and gender."""
    dim = dimension_plan(spark, source_dir, "users")
    return dim.groupBy("badge", "gender").agg(_distinct("id", "n_users"))


BADGE_DISTRIBUTION_SQL = f"""
SELECT badge, gender, count(DISTINCT id)::BIGINT AS n_users FROM {staged('users')} GROUP BY ALL"""


def top_users_by_points(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most points (ties by id), ranked from 1.

    ``orderBy(...).limit(k)`` keeps a top-k per partition and merges k rows
    per partition, so no full sort happens.
    """
    dim = dimension_plan(spark, source_dir, "users")
    best = dim.groupBy(F.col("id").alias("user_id")).agg(F.max("point").alias("point"))
    top = best.orderBy(F.col("point").desc_nulls_last(), F.col("user_id").asc()).limit(k)
    order = Window.orderBy(F.col("point").desc_nulls_last(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "user_id", "point")


TOP_USERS_BY_POINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY point DESC NULLS LAST, user_id) AS INTEGER) AS rank, user_id, point
FROM (SELECT id AS user_id, max(point) AS point FROM {staged('users')} GROUP BY id)
ORDER BY point DESC NULLS LAST, user_id LIMIT 10"""


def video_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged video: greatest view count, comments and distinct commenters."""
    videos = cleaned_plan(spark, source_dir, "videos").groupBy(F.col("id").alias("video_id")).agg(
        F.max("viewer").alias("viewer"))
    comments = cleaned_plan(spark, source_dir, "comments").groupBy("video_id").agg(
        _distinct("id", "n_comments"), _distinct("user_id", "n_commenters"))
    return videos.join(comments, "video_id", "left").select(
        "video_id", "viewer",
        F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
        F.coalesce("n_commenters", F.lit(0)).cast("bigint").alias("n_commenters"),
    )


VIDEO_ENGAGEMENT_SQL = f"""
WITH v AS (SELECT id AS video_id, max(viewer) AS viewer FROM {staged('videos')} GROUP BY id),
     c AS (SELECT id AS video_id, count(DISTINCT videos_comments_id) AS n_comments,
                  count(DISTINCT user_id) AS n_commenters FROM {fact('fact_videos_comment')} GROUP BY id)
SELECT v.video_id, v.viewer, coalesce(c.n_comments, 0)::BIGINT AS n_comments,
       coalesce(c.n_commenters, 0)::BIGINT AS n_commenters
FROM v LEFT JOIN c USING (video_id)"""


def article_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged article: comments and distinct commenters, zero when none."""
    articles = cleaned_plan(spark, source_dir, "articles").select(F.col("id").alias("article_id")).distinct()
    comments = cleaned_plan(spark, source_dir, "article_comments").groupBy("article_id").agg(
        _distinct("id", "n_comments"), _distinct("user_id", "n_commenters"))
    return articles.join(comments, "article_id", "left").select(
        "article_id",
        F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
        F.coalesce("n_commenters", F.lit(0)).cast("bigint").alias("n_commenters"),
    )


ARTICLE_ENGAGEMENT_SQL = f"""
WITH a AS (SELECT DISTINCT id AS article_id FROM {staged('articles')}),
     c AS (SELECT id AS article_id, count(DISTINCT article_comments_id) AS n_comments,
                  count(DISTINCT user_id) AS n_commenters FROM {fact('fact_articles_comment')} GROUP BY id)
SELECT a.article_id, coalesce(c.n_comments, 0)::BIGINT AS n_comments,
       coalesce(c.n_commenters, 0)::BIGINT AS n_commenters
FROM a LEFT JOIN c USING (article_id)"""

ACTIVITY_SOURCES = (
    ("reports", "n_reports"),
    ("user_task_challenges", "n_attempts"),
    ("comments", "n_video_comments"),
    ("article_comments", "n_article_comments"),
)


def daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct new reports, attempts, video and article comments per creation day."""
    parts = [
        cleaned_plan(spark, source_dir, t).filter(F.col("created_at").isNotNull()).select(
            F.to_date("created_at").alias("day"), F.lit(name).alias("kind"),
            F.col("id").cast("string").alias("id"))
        for t, name in ACTIVITY_SOURCES
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy("day", "kind").agg(F.count_distinct("id").alias("n"))
    names = [n for _, n in ACTIVITY_SOURCES]
    wide = counts.groupBy("day").pivot("kind", names).agg(F.first("n"))
    return wide.select("day", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


DAILY_ACTIVITY_SQL = f"""
WITH s AS (
  SELECT CAST(created_at AS DATE) AS day, 'n_reports' AS kind, id::VARCHAR AS id FROM {staged('reports')} WHERE created_at IS NOT NULL
  UNION ALL SELECT CAST(created_at AS DATE), 'n_attempts', id::VARCHAR FROM {staged('user_task_challenges')} WHERE created_at IS NOT NULL
  UNION ALL SELECT CAST(created_at AS DATE), 'n_video_comments', id::VARCHAR FROM {staged('comments')} WHERE created_at IS NOT NULL
  UNION ALL SELECT CAST(created_at AS DATE), 'n_article_comments', id::VARCHAR FROM {staged('article_comments')} WHERE created_at IS NOT NULL)
SELECT day,
  count(DISTINCT CASE WHEN kind = 'n_reports' THEN id END)::BIGINT AS n_reports,
  count(DISTINCT CASE WHEN kind = 'n_attempts' THEN id END)::BIGINT AS n_attempts,
  count(DISTINCT CASE WHEN kind = 'n_video_comments' THEN id END)::BIGINT AS n_video_comments,
  count(DISTINCT CASE WHEN kind = 'n_article_comments' THEN id END)::BIGINT AS n_article_comments
FROM s GROUP BY day"""


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user: points and distinct reports, attempts and comments.

    Activity is aggregated per user key before it is joined to the users,
    so the hot user's rows are reduced inside each partition first.
    """
    users = staged_plan(spark, source_dir, "users").groupBy(F.col("id").alias("user_id")).agg(
        F.max("point").alias("point"))
    out = users
    keys = (("reports", "author_id", "n_reports"), ("user_task_challenges", "user_id", "n_attempts"),
            ("comments", "user_id", "n_video_comments"),
            ("article_comments", "user_id", "n_article_comments"))
    for table, key, name in keys:
        counts = staged_plan(spark, source_dir, table).groupBy(F.col(key).alias("user_id")).agg(
            _distinct("id", name))
        out = out.join(counts, "user_id", "left")
    return out.select("user_id", "point",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for _, _, n in keys])


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH u AS (SELECT id AS user_id, max(point) AS point FROM {staged('users')} GROUP BY id),
 r AS (SELECT author_id AS user_id, count(DISTINCT id) AS n FROM {staged('reports')} GROUP BY 1),
 a AS (SELECT user_id, count(DISTINCT id) AS n FROM {staged('user_task_challenges')} GROUP BY 1),
 c AS (SELECT user_id, count(DISTINCT id) AS n FROM {staged('comments')} GROUP BY 1),
 ac AS (SELECT user_id, count(DISTINCT id) AS n FROM {staged('article_comments')} GROUP BY 1)
SELECT u.user_id, u.point, coalesce(r.n, 0)::BIGINT AS n_reports, coalesce(a.n, 0)::BIGINT AS n_attempts,
       coalesce(c.n, 0)::BIGINT AS n_video_comments, coalesce(ac.n, 0)::BIGINT AS n_article_comments
FROM u LEFT JOIN r USING (user_id) LEFT JOIN a USING (user_id) LEFT JOIN c USING (user_id)
     LEFT JOIN ac USING (user_id)"""


def monthly_new_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """New users per month of their earliest recorded creation time."""
    first = staged_plan(spark, source_dir, "users").groupBy("id").agg(F.min("created_at").alias("t"))
    return (
        first.filter(F.col("t").isNotNull())
        .groupBy(F.trunc(F.to_date("t"), "month").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_users"))
    )


MONTHLY_NEW_USERS_SQL = f"""
SELECT CAST(date_trunc('month', t) AS DATE) AS month, count(*)::BIGINT AS new_users
FROM (SELECT id, min(created_at) AS t FROM {staged('users')} GROUP BY id) WHERE t IS NOT NULL GROUP BY 1"""


def report_geo_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct reports per one-degree cell; out-of-range or null coordinates left out."""
    dim = dimension_plan(spark, source_dir, "reports")
    valid = dim.filter(F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
    return valid.groupBy(
        F.floor("latitude").cast("int").alias("lat_cell"), F.floor("longitude").cast("int").alias("lon_cell")
    ).agg(_distinct("id", "n_reports"))


REPORT_GEO_GRID_SQL = f"""
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       count(DISTINCT id)::BIGINT AS n_reports
FROM {staged('reports')}
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY 1, 2"""


def video_viewer_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five equal-width bins of staged view counts over their observed range."""
    return histogram(spark, staged_plan(spark, source_dir, "videos"), "viewer", bins=5)


def histogram_sql(values_sql: str, bins: int = 5) -> str:
    """Reference SQL of the histogram rule over a one-column query ``v``."""
    return f"""
WITH v AS (SELECT CAST(v AS DOUBLE) AS v FROM ({values_sql}) WHERE v IS NOT NULL),
 s AS (SELECT CASE WHEN min(v) IS NULL THEN 0.0 WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS L,
              CASE WHEN max(v) IS NULL THEN 1.0 WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS H FROM v),
 e AS (SELECT L, H, (H - L) / {float(bins)} AS W FROM s),
 b AS (SELECT {' + '.join(f'(CASE WHEN v.v >= e.L + {float(i)} * e.W THEN 1 ELSE 0 END)' for i in range(1, bins))} AS bin
       FROM v, e),
 c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(r.i AS INTEGER) AS bin,
       CASE WHEN r.i = 0 THEN e.L ELSE e.L + CAST(r.i AS DOUBLE) * e.W END AS lo,
       CASE WHEN r.i = {bins - 1} THEN e.H ELSE e.L + CAST(r.i + 1 AS DOUBLE) * e.W END AS hi,
       coalesce(c.n, 0)::BIGINT AS n
FROM range({bins}) r(i) CROSS JOIN e LEFT JOIN c ON c.bin = r.i"""


VIDEO_VIEWER_HISTOGRAM_SQL = histogram_sql(f"SELECT viewer AS v FROM {staged('videos')}")


def material_mix_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each decoded material among the material rows of each city's reports.

    Built from the reporting fact joined to the report and material
    dimensions; a city's shares sum to 1. Unknown materials and cities stay
    as null groups.
    """
    f = fact_plan(spark, source_dir, "fact_reporting").select(
        F.col("id").alias("rid"), F.col("report_waste_materials_id").alias("mid"))
    cities = dimension_plan(spark, source_dir, "reports").select(F.col("id").alias("rid"), "city")
    mats = dimension_plan(spark, source_dir, "report_waste_materials").select(
        F.col("id").alias("mid"), "waste_material")
    rows = f.join(cities, "rid").join(mats, "mid")
    # Re-extracted versions of a report or material repeat in the joins: each material row counts once.
    counts = rows.groupBy("city", "waste_material").agg(F.count_distinct("mid").alias("n_rows"))
    total = Window.partitionBy("city")
    return counts.select("city", "waste_material", F.col("n_rows").cast("bigint").alias("n_rows"),
                         (F.col("n_rows") / F.sum("n_rows").over(total)).alias("share"))


MATERIAL_MIX_BY_CITY_SQL = f"""
WITH r AS (SELECT r.city, m.waste_material, m.id FROM {fact('fact_reporting')} f
           JOIN {staged('reports')} r ON f.id = r.id
           JOIN {staged('report_waste_materials')} m ON f.report_waste_materials_id = m.id),
 c AS (SELECT city, waste_material, count(DISTINCT id) AS n_rows FROM r GROUP BY ALL)
SELECT city, waste_material, n_rows::BIGINT AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY city) AS share
FROM c"""


def report_review_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from a report's creation to its first review decision, per province and type.

    For each report id: ``created`` is its earliest creation time over all
    staged versions and ``decided`` the earliest update time of a version
    whose status is ``approve`` or ``reject``; province and report type come
    from the deciding version (the greatest pair when several versions share
    that time). Reports never decided, or decided before their recorded
    creation, are left out. One row per (province, report_type): decided
    reports, mean and greatest latency in hours. Every step is keyed by the
    report id, so no group is larger than one report's versions until the
    final small aggregate.
    """
    reports = staged_plan(spark, source_dir, "reports")
    deciding = reports.filter(F.col("status").isin("approve", "reject") & F.col("updated_at").isNotNull())
    first = deciding.groupBy("id").agg(F.min("updated_at").alias("decided"))
    at_first = (deciding.join(first, "id").filter(F.col("updated_at") == F.col("decided"))
                .groupBy("id", "decided").agg(F.max(F.struct("province", "report_type")).alias("pt")))
    created = reports.groupBy("id").agg(F.min("created_at").alias("created"))
    timed = at_first.join(created, "id").filter(F.col("decided") >= F.col("created")).select(
        F.col("pt.province").alias("province"), F.col("pt.report_type").alias("report_type"),
        (F.timestamp_diff("MICROSECOND", F.col("created"), F.col("decided")) / F.lit(3.6e9)).alias("hours"))
    return timed.groupBy("province", "report_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_decided"),
        F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"))


REPORT_REVIEW_LATENCY_SQL = f"""
WITH s AS {staged('reports')},
 d AS (SELECT id, min(updated_at) AS decided FROM s
       WHERE status IN ('approve', 'reject') AND updated_at IS NOT NULL GROUP BY id),
 f AS (SELECT s.id, d.decided, arg_max(s.province, (s.province, s.report_type)) AS province,
              arg_max(s.report_type, (s.province, s.report_type)) AS report_type
       FROM s JOIN d ON s.id = d.id AND s.updated_at = d.decided
       WHERE s.status IN ('approve', 'reject') GROUP BY s.id, d.decided),
 c AS (SELECT id, min(created_at) AS created FROM s GROUP BY id),
 t AS (SELECT f.province, f.report_type, date_diff('microsecond', c.created, f.decided) / 3600000000.0 AS h
       FROM f JOIN c ON f.id = c.id WHERE f.decided >= c.created)
SELECT province, report_type, count(*)::BIGINT AS n_decided, avg(h) AS mean_hours, max(h) AS max_hours
FROM t GROUP BY province, report_type"""


def challenge_completion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged challenge: where its attempts stand now.

    Each attempt counts once, in its latest staged version (greatest update
    time, ties by the greater row); only attempts on challenges that are
    staged count. One row per challenge, with zeros if nobody tried it:
    attempts, in progress, done, accepted, rejected and awaiting review.
    """
    from sortlake.operators.latest import latest_versions

    attempts = latest_versions(staged_plan(spark, source_dir, "user_task_challenges"), "id", "updated_at")
    challenges = staged_plan(spark, source_dir, "task_challenges").select(
        F.col("id").alias("task_challenge_id")).where("task_challenge_id IS NOT NULL").distinct()
    a = challenges.join(attempts, "task_challenge_id", "left")

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return a.groupBy(F.col("task_challenge_id").alias("challenge_id")).agg(
        F.count("id").cast("bigint").alias("attempts"),
        n(F.col("status_progress") == "in progress").alias("in_progress"),
        n(F.col("status_progress") == "done").alias("done"),
        n(F.col("status_accept") == "accept").alias("accepted"),
        n(F.col("status_accept") == "reject").alias("rejected"),
        n(F.col("status_accept") == "need rivew").alias("pending"))


_ATTEMPT_COLUMNS = ["id", "user_id", "task_challenge_id", "status_progress", "status_accept",
                    "description_image", "point", "reason", "accepted_at", "created_at", "updated_at", "deleted_at"]

CHALLENGE_COMPLETION_FUNNEL_SQL = f"""
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
             {', '.join(c + ' DESC NULLS LAST' for c in _ATTEMPT_COLUMNS)}) AS rn
           FROM {staged('user_task_challenges')} WHERE id IS NOT NULL) WHERE rn = 1),
 c AS (SELECT DISTINCT id FROM {staged('task_challenges')} WHERE id IS NOT NULL)
SELECT c.id AS challenge_id, count(a.id)::BIGINT AS attempts,
       count(*) FILTER (WHERE status_progress = 'in progress')::BIGINT AS in_progress,
       count(*) FILTER (WHERE status_progress = 'done')::BIGINT AS done,
       count(*) FILTER (WHERE status_accept = 'accept')::BIGINT AS accepted,
       count(*) FILTER (WHERE status_accept = 'reject')::BIGINT AS rejected,
       count(*) FILTER (WHERE status_accept = 'need rivew')::BIGINT AS pending
FROM c LEFT JOIN a ON a.task_challenge_id = c.id GROUP BY c.id"""
