"""Streaming versions of comment staging, the comment fact and live counters.

Raw rows arrive as Parquet files in a landing folder. Every query keeps
its progress in a checkpoint folder, so a stopped query resumes where it
stopped, and writes through an exactly-once path:

* append-only outputs (staged comments, fact rows) use the file sink,
  whose commit log makes readers see each micro-batch once;
* running counters use ``foreachBatch`` and write each micro-batch's
  updated counts into a folder named after the batch id; a replayed batch
  overwrites its own folder, and readers take the newest count per key.

Queries run with the ``availableNow`` trigger: they process everything that
has landed, in as many micro-batches as the source limits allow, and stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.functions.text import is_digits, lexicon_words, strip_possessive, tokens
from sortlake.functions.timestamps import parse_timestamp
from sortlake.operators.clean import apply_rules
from sortlake.operators.text import with_polarity
from sortlake.plans.staging import RULES, stage_and_write
from sortlake.sources.files import Lake, lake_for, read_source_table
from sortlake.sources.schemas import raw_schema

# Largest static video table (ids only) broadcast to the streaming fact join.
MAX_BROADCAST_VIDEOS = 5_000_000
# Fixed polarity bins of the live sentiment chart.
POLARITY_EDGES = [-1.0, -0.6, -0.2, 0.2, 0.6, 1.0]


def raw_stream(spark: SparkSession, landing_dir: str, table: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of ``table`` from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(raw_schema(table)).option("pathGlobFilter", file_glob or f"{table}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _paths(lake: Lake, name: str) -> tuple[str, str]:
    return lake.path("stream", name, "data"), lake.path("stream", name, "checkpoint")


def row_fingerprint(df: DataFrame) -> Column:
    """A 256-bit fingerprint of a whole row; nulls and empty strings differ."""
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), exact), 256)


def staged_comment_stream(raw: DataFrame) -> DataFrame:
    """Staged comments from a raw stream, each distinct row once over the whole stream.

    Copies may arrive in any batch and any order, so deduplication keeps
    one fingerprint per distinct row in the state store instead of the row.
    """
    cleaned = apply_rules(raw, RULES["comments"], {})
    return cleaned.withColumn("__fp", row_fingerprint(cleaned)).dropDuplicates(["__fp"]).drop("__fp")


PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stateful(spark: SparkSession, start):
    """Start a stateful query on the RocksDB state store.

    Deduplication state grows with the stream, so it must live on local
    disk rather than executor memory. When the session still uses the
    in-memory default, RocksDB is set for this query's start only (a query
    copies its settings when it starts, and a restarted query keeps the
    provider recorded in its checkpoint).
    """
    current = spark.conf.get(PROVIDER_KEY, MEMORY_PROVIDER)
    if current != MEMORY_PROVIDER:
        return start()
    spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return start()
    finally:
        spark.conf.set(PROVIDER_KEY, current)


def run_append(df: DataFrame, out: str, checkpoint: str) -> None:
    q = start_stateful(df.sparkSession, lambda: (
        df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(out)))
    q.awaitTermination()


def stream_stage_comments_from(spark: SparkSession, landing_dir: str, lake: Lake,
                               file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(lake, "staged_comments")
    raw = raw_stream(spark, landing_dir, "comments", file_glob, max_files_per_trigger)
    staged = staged_comment_stream(raw)
    run_append(staged, out, ckpt)
    return spark.read.schema(staged.schema).parquet(out)


def stream_stage_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage comments continuously from the source's comment files."""
    return stream_stage_comments_from(spark, source_dir, lake_for(spark, source_dir))


def stream_fact_from(spark: SparkSession, landing_dir: str, videos: DataFrame, lake: Lake,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(lake, "fact_videos_comment")
    staged = staged_comment_stream(raw_stream(spark, landing_dir, "comments", file_glob, max_files_per_trigger))
    v = videos.select(F.col("id").alias("vid"))
    # Adaptive execution does not run in micro-batches, so the static side is
    # broadcast explicitly when its checked size allows; a hot video then
    # never concentrates in one task.
    if v.limit(MAX_BROADCAST_VIDEOS + 1).count() <= MAX_BROADCAST_VIDEOS:
        v = F.broadcast(v)
    facts = staged.join(v, staged.video_id == v.vid, "inner").select(
        F.col("vid").alias("id"), "user_id", F.col("id").alias("videos_comments_id"), "comment")
    run_append(facts, out, ckpt)
    return spark.read.schema(facts.schema).parquet(out)


def stream_fact_videos_comment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the video comment fact current as comments stream in (staged videos as a fixed table)."""
    videos = stage_and_write(spark, source_dir, "videos")
    return stream_fact_from(spark, source_dir, videos, lake_for(spark, source_dir))


def run_counter(updates: DataFrame, out: str, checkpoint: str, mode: str = "update") -> None:
    """Write each micro-batch's updated counts under ``out/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = start_stateful(updates.sparkSession, lambda: (
        updates.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()))
    q.awaitTermination()


def latest_counts(spark: SparkSession, out: str, keys: list[str], value: str, schema: str) -> DataFrame:
    """The newest value per key over all batch folders of a counter."""
    try:
        df = spark.read.schema(f"{schema}, batch bigint").parquet(out)
        newest = F.max(F.struct(F.col("batch"), F.col(value).alias("v")))
        return df.groupBy(*keys).agg(newest.alias("b")).select(*keys, F.col("b.v").alias(value))
    except Exception as e:  # nothing counted yet
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def hourly_report_counts_from(spark: SparkSession, landing_dir: str, lake: Lake, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(lake, "hourly_report_counts")
    raw = raw_stream(spark, landing_dir, "reports", file_glob, max_files_per_trigger)
    # No watermark: one report with a date far ahead would make all later rows count as late.
    hours = (raw.select("id", parse_timestamp("created_at").alias("t")).filter(F.col("t").isNotNull())
             .select("id", F.date_trunc("hour", "t").cast("timestamp_ntz").alias("hour"))
             .dropDuplicates(["id", "hour"]))
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("n_reports"))
    run_counter(counts, out, ckpt, "update")
    latest = latest_counts(spark, out, ["hour"], "n_reports", "hour timestamp_ntz, n_reports bigint")
    return latest.select(F.col("hour").alias("window_start"),
                         F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("window_end"),
                         F.col("n_reports").cast("bigint").alias("n_reports"))


def stream_hourly_report_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly new-report counts from a stream of raw reports, however late they come."""
    return hourly_report_counts_from(spark, source_dir, lake_for(spark, source_dir))


def _bin(col: Column, edges: list[float]) -> Column:
    inner = [(col >= F.lit(e)).cast("int") for e in edges[1:-1]]
    return sum(inner[1:], inner[0])


def sentiment_counts_from(spark: SparkSession, landing_dir: str, lexicon: DataFrame, lake: Lake,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(lake, "comment_sentiment_counts")
    raw = raw_stream(spark, landing_dir, "comments", file_glob, max_files_per_trigger)
    scored = with_polarity(raw.select("comment").filter(F.col("comment").isNotNull()), "comment", lexicon)
    counts = scored.groupBy(_bin(F.col("polarity"), POLARITY_EDGES).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    run_counter(counts, out, ckpt, "update")
    latest = latest_counts(spark, out, ["bin"], "n", "bin int, n bigint")
    frame = spark.createDataFrame([(i, POLARITY_EDGES[i], POLARITY_EDGES[i + 1]) for i in range(5)],
                                  "bin int, lo double, hi double")
    return frame.join(latest, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def stream_comment_sentiment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running counts of comment polarity in five fixed bins from a comment stream."""
    lexicon = read_source_table(spark, source_dir, "text_lexicon")
    return sentiment_counts_from(spark, source_dir, lexicon, lake_for(spark, source_dir))


def term_counts_from(spark: SparkSession, landing_dir: str, lexicon: DataFrame, lake: Lake,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    out, ckpt = _paths(lake, "comment_term_counts")
    raw = raw_stream(spark, landing_dir, "comments", file_glob, max_files_per_trigger)
    toks = (raw.filter(F.col("comment").isNotNull())
            .select(F.explode(tokens("comment")).alias("raw"))
            .select(strip_possessive("raw").alias("t")).filter(~is_digits("t"))
            .select(F.lower("t").alias("term")))
    stop = lexicon_words(lexicon, "stopword")
    kept = toks.join(stop, toks.term == stop.word, "left_anti")
    run_counter(kept.groupBy("term").agg(F.count(F.lit(1)).alias("n")), out, ckpt, "update")
    return latest_counts(spark, out, ["term"], "n", "term string, n bigint")


def stream_comment_term_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running word frequencies of a comment stream, for a live word cloud."""
    lexicon = read_source_table(spark, source_dir, "text_lexicon")
    return term_counts_from(spark, source_dir, lexicon, lake_for(spark, source_dir))


# Reference SQL (DuckDB) of the final result of each counter, over the whole raw table.
def _reference_sql():
    from sortlake.plans.comments import polarity_sql_over
    from sortlake.plans.sql_parts import TOKEN_RE, ts

    hourly = f"""
SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT id)::BIGINT AS n_reports
FROM (SELECT id, {ts('created_at')} AS t FROM reports) WHERE t IS NOT NULL GROUP BY 1, 2"""
    terms = f"""
WITH t AS (SELECT unnest(regexp_extract_all(comment, '{TOKEN_RE}')) AS raw FROM comments WHERE comment IS NOT NULL),
 s AS (SELECT lower(CASE WHEN regexp_matches(raw, '''[sS]$') THEN left(raw, length(raw) - 2) ELSE raw END) AS term
       FROM t)
SELECT term, count(*)::BIGINT AS n FROM s
WHERE NOT regexp_full_match(term, '\\p{{Nd}}+')
  AND term NOT IN (SELECT lower(word) FROM text_lexicon WHERE kind = 'stopword') GROUP BY term"""
    scored = polarity_sql_over("(SELECT id, video_id, comment FROM comments)", "video_id")
    edges = POLARITY_EDGES
    bins = " + ".join(f"(CASE WHEN polarity >= {e} THEN 1 ELSE 0 END)" for e in edges[1:-1])
    values = ", ".join(f"({i}, {edges[i]}::DOUBLE, {edges[i + 1]}::DOUBLE)" for i in range(len(edges) - 1))
    sentiment = f"""
WITH c AS (SELECT {bins} AS bin, count(*) AS n FROM ({scored}) GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, b.lo, b.hi, coalesce(c.n, 0)::BIGINT AS n
FROM (VALUES {values}) b(bin, lo, hi) LEFT JOIN c USING (bin)"""
    return hourly, terms, sentiment


HOURLY_REPORT_COUNTS_SQL, COMMENT_TERM_COUNTS_SQL, COMMENT_SENTIMENT_COUNTS_SQL = _reference_sql()
