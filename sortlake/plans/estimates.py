"""Estimates from mergeable sketches, for questions asked of very large tables.

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use the Greenwald-Khanna summary of ``percentile_approx``;
* heavy hitters use a frequent-items sketch (``approx_top_k``).

Each sketch is built per partition and merged, so the work is one pass
with no shuffle of the raw values and no group ever lands whole on one
task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.functions.text import is_digits, lexicon_words, strip_possessive, tokens
from sortlake.functions.timestamps import parse_timestamp
from sortlake.plans.comments import _polarity
from sortlake.plans.sql_parts import TOKEN_RE, ts
from sortlake.sources.files import read_source_table

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_commenters_per_video(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct commenters per video id of the raw comments (2% standard error)."""
    c = read_source_table(spark, source_dir, "comments")
    return c.groupBy("video_id").agg(
        F.approx_count_distinct("user_id", 0.02).cast("double").alias("approx_commenters"))


APPROX_COMMENTERS_EXACT_SQL = """
SELECT video_id, count(DISTINCT user_id)::DOUBLE AS approx_commenters FROM comments GROUP BY video_id"""


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active users per creation day over reports, attempts and comments."""
    keys = (("reports", "author_id"), ("user_task_challenges", "user_id"),
            ("comments", "user_id"), ("article_comments", "user_id"))
    parts = [read_source_table(spark, source_dir, t).select(
        F.to_date(parse_timestamp("created_at")).alias("day"), F.col(k).alias("user"))
        for t, k in keys]
    acts = reduce(lambda a, b: a.unionByName(b), parts).filter(F.col("day").isNotNull())
    return acts.groupBy("day").agg(F.approx_count_distinct("user", 0.01).cast("double").alias("approx_users"))


def approx_polarity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantiles of video comment polarity with rank error at most N/10000."""
    pol = _polarity(spark, source_dir)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = pol.agg(F.percentile_approx("polarity", qs, 10000).alias("v"))
    values = F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast("double"), len(QUANTILES)))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), values.alias("value"))).alias("e")).select(
        F.col("e.q").cast("double").alias("q"), F.col("e.value").cast("double").alias("value"))


# Share of all tokens above which a word must be reported, and below which
# it must not be.
HEAVY_SHARE = 0.005
LIGHT_SHARE = 0.004
# Items the frequent-items sketch tracks; its count error is a few
# thousandths of a percent of all tokens at this size.
TRACKED_ITEMS = 65536


def approx_top_comment_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of raw video comments above half a percent of all tokens, with estimated counts."""
    c = read_source_table(spark, source_dir, "comments").filter(F.col("comment").isNotNull())
    lex = read_source_table(spark, source_dir, "text_lexicon")
    toks = c.select(F.explode(tokens("comment")).alias("raw")).select(
        strip_possessive("raw").alias("t")).filter(~is_digits("t")).select(F.lower("t").alias("term"))
    stop = lexicon_words(lex, "stopword")
    toks = toks.join(stop, toks.term == stop.word, "left_anti")
    k = int(1 / LIGHT_SHARE) + 1
    sk = toks.agg(F.expr(f"approx_top_k(term, {k}, {TRACKED_ITEMS})").alias("top"),
                  F.count(F.lit(1)).alias("n_all"))
    cut = (HEAVY_SHARE + LIGHT_SHARE) / 2
    return sk.select(F.explode("top").alias("e"), "n_all").select(
        F.col("e.item").alias("term"), F.col("e.count").cast("double").alias("approx_n"), "n_all"
    ).filter(F.col("approx_n") >= F.col("n_all") * cut).select("term", "approx_n")


# Exact answers (DuckDB) that the estimates are checked against.
DAILY_ACTIVE_USERS_EXACT_SQL = f"""
SELECT CAST(t AS DATE) AS day, count(DISTINCT u)::DOUBLE AS approx_users FROM (
  SELECT {ts('created_at')} AS t, author_id AS u FROM reports
  UNION ALL SELECT {ts('created_at')}, user_id FROM user_task_challenges
  UNION ALL SELECT {ts('created_at')}, user_id FROM comments
  UNION ALL SELECT {ts('created_at')}, user_id FROM article_comments) WHERE t IS NOT NULL GROUP BY 1"""

RAW_TERM_COUNTS_EXACT_SQL = f"""
WITH t AS (SELECT unnest(regexp_extract_all(comment, '{TOKEN_RE}')) AS raw FROM comments WHERE comment IS NOT NULL),
 s AS (SELECT lower(CASE WHEN regexp_matches(raw, '''[sS]$') THEN left(raw, length(raw) - 2) ELSE raw END) AS term
       FROM t)
SELECT term, count(*)::DOUBLE AS approx_n FROM s
WHERE NOT regexp_full_match(term, '\\p{{Nd}}+')
  AND term NOT IN (SELECT lower(word) FROM text_lexicon WHERE kind = 'stopword') GROUP BY term"""
