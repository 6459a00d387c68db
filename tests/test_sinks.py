import datetime as dt
import os
import tempfile

import pytest

from sortlake.operators.latest import latest_versions, merge_latest
from sortlake.plans.interchange import extract_changed, stored_watermark
from sortlake.sources.csv import NA_TOKENS, read_csv, write_csv
from sortlake.sources.files import Lake
from sortlake.sources.schemas import raw_schema


def scratch():
    return tempfile.mkdtemp(prefix="sortlake-test-")


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up comment rows with the text shapes the interchange must survive.
    texts = ["\nleading newline", 'a "quoted" word', "comma, inside", "  padded  ", "nbsp here",
             "emoji ♻️👍", "multi\nline\ntext", "back\\slash", "", None, "NA", "null", "plain"]
    rows = [(i, 1, f"USR{i:09d}", t, "2024-01-01 10:00:00", "2024-01-01 10:00:00.000", None)
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, raw_schema("comments"))
    path = os.path.join(scratch(), "csv")
    write_csv(df, path)
    back = {r.id: r for r in read_csv(spark, path, raw_schema("comments")).collect()}
    assert len(back) == len(texts)
    for i, t in enumerate(texts):
        expected = None if t is None or t in NA_TOKENS else t
        assert back[i].comment == expected, (i, t, back[i].comment)
        assert back[i].updated_at == "2024-01-01 10:00:00.000"


def test_latest_versions_tie_rules(spark):
    rows = [("a", 1, "x"), ("a", 2, "x"), ("a", 2, "y"), ("b", None, "z"), ("b", None, "q"), (None, 9, "n")]
    df = spark.createDataFrame(rows, "id string, updated_at int, v string")
    got = {r.id: (r.updated_at, r.v) for r in latest_versions(df, "id", "updated_at").collect()}
    assert got == {"a": (2, "y"), "b": (None, "z")}


def test_merge_latest_is_order_independent(spark):
    target_a, target_b = os.path.join(scratch(), "a"), os.path.join(scratch(), "b")
    b1 = spark.createDataFrame([("a", 1, "old"), ("b", 5, "keep")], "id string, updated_at int, v string")
    b2 = spark.createDataFrame([("a", 3, "new"), ("b", 2, "stale")], "id string, updated_at int, v string")
    for first, second, target in ((b1, b2, target_a), (b2, b1, target_b)):
        merge_latest(spark, first, target, "id", "updated_at")
        merge_latest(spark, second, target, "id", "updated_at")
        merge_latest(spark, second, target, "id", "updated_at")
    a = sorted(tuple(r) for r in spark.read.parquet(target_a).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(target_b).collect())
    assert a == b == [("a", 3, "new"), ("b", 5, "keep")]


def test_incremental_extract_resumes_without_doubles(spark):
    lake = Lake(scratch())
    times = ["2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-03 00:00:00.500", "-", None,
             "2024-01-03 00:00:00.500"]
    rows = [(i, 1, "U", f"c{i}", t, t, None) for i, t in enumerate(times)]
    src = spark.createDataFrame(rows, raw_schema("comments"))
    start = dt.datetime(2024, 1, 1, 12)
    # A run split in two, with the first part repeated as if it stopped before storing its mark.
    extract_changed(spark, src, lake, "c", start, until=dt.datetime(2024, 1, 2, 12))
    from sortlake.plans.interchange import store_watermark
    store_watermark(spark, lake, "c", start)
    extract_changed(spark, src, lake, "c", start, until=dt.datetime(2024, 1, 2, 12))
    mark = extract_changed(spark, src, lake, "c", start)
    from sortlake.plans.interchange import changed_rows
    got = sorted(r.id for r in changed_rows(spark, lake, "c", raw_schema("comments")).collect())
    assert got == [1, 2, 5]
    assert mark == dt.datetime(2024, 1, 3, 0, 0, 0, 500000) == stored_watermark(spark, lake, "c")


def test_csv_round_trip_of_raw_comments(spark):
    from collections import Counter

    from sortlake.plans.interchange import csv_round_trip
    from tests.helpers import data_dir

    src = data_dir("sf0.01")
    back = Counter(tuple(r) for r in csv_round_trip(spark, src).collect())
    raw = spark.read.parquet(os.path.join(src, "comments.parquet")).collect()
    want = Counter(tuple(None if isinstance(v, str) and v in NA_TOKENS else v for v in r) for r in raw)
    assert back == want


def test_merge_latest_survives_a_lost_target(spark):
    target = os.path.join(scratch(), "t")
    b1 = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "id string, updated_at int, v string")
    merge_latest(spark, b1, target, "id", "updated_at")
    # A stop while the target was being replaced leaves it empty.
    b1.limit(0).write.mode("overwrite").parquet(target)
    b2 = spark.createDataFrame([("a", 2, "z")], "id string, updated_at int, v string")
    out = merge_latest(spark, b2, target, "id", "updated_at")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 2, "z"), ("b", 1, "y")]


def test_csv_round_trip_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list('ab ,"\\\n\r\t;') + ["é", "👍", " ", "'"])

    @settings(max_examples=12, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.text(alphabet=alphabet, max_size=15)), min_size=1, max_size=20))
    def check(texts):
        rows = [(i, 1, "U", t, "2024-01-01 00:00:00", None, None) for i, t in enumerate(texts)]
        path = os.path.join(scratch(), "csv")
        write_csv(spark.createDataFrame(rows, raw_schema("comments")), path)
        back = {r.id: r.comment for r in read_csv(spark, path, raw_schema("comments")).collect()}
        for i, t in enumerate(texts):
            assert back[i] == (None if t is None or t in NA_TOKENS else t), (t, back[i])

    check()
