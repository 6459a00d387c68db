import os
import tempfile

import pytest

from sortlake.operators.clean import stage
from sortlake.plans.staging import RULES
from sortlake.sources.files import Lake
from sortlake.sources.schemas import raw_schema
from sortlake.streaming import jobs


@pytest.fixture()
def lake():
    return Lake(tempfile.mkdtemp(prefix="sortlake-stream-"))


def land(spark, folder, name, rows, table):
    """Drop one Parquet file into the landing folder, as an upstream writer would."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    fields = raw_schema(table).fields
    types = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    schema = pa.schema([(f.name, types[f.dataType.simpleString()]) for f in fields])
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    pq.write_table(pa.table([list(c) for c in columns], schema=schema), os.path.join(folder, name + ".parquet"))


def comment(i, video, text, t="2024-01-01 10:00:00", u="2024-01-02 10:00:00"):
    return (i, video, f"USR{i % 3:09d}", text, t, u, None)


def test_staging_stream_dedups_across_batches_and_resumes(spark, lake):
    landing = tempfile.mkdtemp(prefix="landing-")
    # Made-up comments; copies land in different files, one copy differs only in '.000'.
    a = [comment(1, 1, "good"), comment(2, 1, None), comment(3, 2, "  ")]
    b = [comment(1, 1, "good"), comment(4, 9, "bad"), comment(2, 1, None, u="2024-01-02 10:00:00.000")]
    land(spark, landing, "part-a", a, "comments")
    land(spark, landing, "part-b", b, "comments")
    out = jobs.stream_stage_comments_from(spark, landing, lake, "*.parquet", max_files_per_trigger=1)
    batch = stage(spark.createDataFrame(a + b, raw_schema("comments")), RULES["comments"], {})
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))
    land(spark, landing, "part-c", [comment(5, 1, "new"), comment(4, 9, "bad")], "comments")
    again = jobs.stream_stage_comments_from(spark, landing, lake, "*.parquet", max_files_per_trigger=1)
    assert sorted(r.id for r in again.collect()) == [1, 2, 3, 4, 5]


def test_fact_stream_joins_fixed_videos(spark, lake):
    landing = tempfile.mkdtemp(prefix="landing-")
    land(spark, landing, "part-a", [comment(1, 1, "x"), comment(2, 7, "y"), comment(3, 1, "z")], "comments")
    videos = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    out = jobs.stream_fact_from(spark, landing, videos, lake, "*.parquet")
    assert sorted((r.id, r.videos_comments_id) for r in out.collect()) == [(1, 1), (1, 1), (1, 3), (1, 3)]


def test_hourly_counts_keep_late_rows(spark, lake):
    landing = tempfile.mkdtemp(prefix="landing-")

    def report(rid, t):
        return (rid, "U", "rubbish", "a b c d", "d", "organik", 0.0, 0.0, "a", "c", "p", "approve", None, t, t, None)

    land(spark, landing, "part-a", [report("R1", "2024-03-25 10:15:00"), report("R2", "2024-03-25 10:45:00"),
                                    report("R1", "2024-03-25 10:50:00"), report("R3", "bad")], "reports")
    # Made-up reports for the test; this one is twenty days late and lands in a later file.
    land(spark, landing, "part-b", [report("R4", "2024-03-05 08:00:00"), report("R5", "2024-03-25 11:00:00")],
         "reports")
    out = jobs.hourly_report_counts_from(spark, landing, lake, "*.parquet", max_files_per_trigger=1)
    got = sorted((r.window_start.isoformat(), r.n_reports) for r in out.collect())
    assert got == [("2024-03-05T08:00:00", 1), ("2024-03-25T10:00:00", 2), ("2024-03-25T11:00:00", 1)]


def test_counter_streams_equal_batch_counts(spark, lake):
    landing = tempfile.mkdtemp(prefix="landing-")
    lex = spark.createDataFrame([("good", "sentiment", 0.7, None), ("bad", "sentiment", -0.7, None),
                                 ("the", "stopword", None, None), ("not", "negation", None, None)],
                                "word string, kind string, polarity double, intensity double")
    land(spark, landing, "part-a", [comment(1, 1, "the good Good"), comment(2, 1, "not good")], "comments")
    land(spark, landing, "part-b", [comment(3, 1, "bad bad 42"), comment(4, 1, None)], "comments")
    terms = jobs.term_counts_from(spark, landing, lex, lake, "*.parquet", max_files_per_trigger=1)
    assert {r.term: r.n for r in terms.collect()} == {"good": 3, "not": 1, "bad": 2}
    bins = jobs.sentiment_counts_from(spark, landing, lex, lake, "*.parquet", max_files_per_trigger=1)
    assert [r.n for r in bins.orderBy("bin").collect()] == [1, 1, 0, 0, 1]


def test_a_report_dated_far_ahead_makes_no_later_row_late(spark, tmp_path):
    # Reports made up for the test: one with a wrong year lands before the others.
    for i, created in enumerate(["2124-01-01 10:00:00", "2024-01-05 10:10:00", "2024-01-05 10:20:00"]):
        row = spark.range(1).selectExpr(f"'RPT{i}' AS id", f"'{created}' AS created_at")
        row.coalesce(1).write.parquet(str(tmp_path / "made" / str(i)))
        part = next((tmp_path / "made" / str(i)).glob("part-*.parquet"))
        (tmp_path / "landing").mkdir(exist_ok=True)
        (tmp_path / "landing" / f"reports-{i}.parquet").write_bytes(part.read_bytes())
    counts = jobs.hourly_report_counts_from(spark, str(tmp_path / "landing"), Lake(str(tmp_path / "lake")), "reports-*.parquet", 1)
    assert sorted(r.n_reports for r in counts.collect()) == [1, 2]


def test_rows_a_microsecond_apart_have_their_own_fingerprint(spark):
    times = spark.sql("SELECT explode(array(timestamp_ntz'2024-01-05 10:00:00.000001', timestamp_ntz'2024-01-05 10:00:00.000002')) AS t")
    assert times.select(jobs.row_fingerprint(times)).distinct().count() == 2
