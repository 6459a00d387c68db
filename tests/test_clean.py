import datetime as dt

from pyspark.sql import functions as F

from sortlake.operators.clean import Decode, deduplicate, decode, fill_defaults, filter_min_words, replace_text
from sortlake.operators.clean import stage
from sortlake.plans.staging import RULES


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_decode_null_and_keep(spark):
    data = spark.createDataFrame([(1, "MTR01"), (2, "mtr01"), (3, None), (4, "MTR99")], "k int, code string")
    dictionary = spark.createDataFrame([("MTR01", "plastik"), ("MTR02", "kaca")], "id string, type string")
    as_null = decode(data, Decode("code", "d", "id", "type", rename="name"), dictionary)
    assert as_null.columns == ["k", "name"]
    assert rows(as_null, ["k"]) == [(1, "plastik"), (2, None), (3, None), (4, None)]
    kept = decode(data, Decode("code", "d", "id", "type", on_miss="keep"), dictionary)
    assert rows(kept, ["k"]) == [(1, "plastik"), (2, "mtr01"), (3, None), (4, "MTR99")]


def test_decode_never_multiplies_rows(spark):
    data = spark.createDataFrame([("a",), ("b",)], "code string")
    dictionary = spark.createDataFrame([("a", "x"), ("a", "y")], "id string, v string")
    out = decode(data, Decode("code", "d", "id", "v"), dictionary)
    assert out.count() == 2


def test_replace_fill_filter(spark):
    df = spark.createDataFrame([("a,b", None), ("a, b", "two words here now"), (None, "x")], "w string, t string")
    spaced = replace_text(df, "w", ",", ", ")
    assert [r[0] for r in spaced.collect()] == ["a, b", "a,  b", None]
    filled = fill_defaults(df, {"t": "Unknown", "missing_column": "z"})
    assert [r[1] for r in filled.collect()] == ["Unknown", "two words here now", "x"]
    assert filter_min_words(filled, "t", 4).count() == 1
    assert filter_min_words(df, "t", 1).count() == 2


def test_deduplicate_treats_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (2, "x")], "id int, v string")
    assert rows(deduplicate(df), ["id", "v"]) == [(1, None), (1, "x"), (2, "x")]


def test_stage_reports_rules(spark):
    # Made-up report rows for the test.
    schema = ("id string, author_id string, report_type string, title string, description string, "
              "waste_type string, latitude double, longitude double, address string, city string, "
              "province string, status string, reason string, created_at string, updated_at string, "
              "deleted_at string")
    base = ("R1", "U1", "rubbish", "four words in title", "d", "sampah basah,sampah kering", 1.0, 2.0,
            "a", "c", "p", "approve", None, "2024-01-01 10:00:00", "2024-01-02 10:00:00", None)
    same_after_parse = base[:14] + ("2024-01-02 10:00:00.000", None)
    short = ("R2",) + base[1:3] + ("too short",) + base[4:]
    null_title = ("R3",) + base[1:3] + (None,) + base[4:]
    junk_time = ("R4",) + base[1:13] + ("0000-00-00 00:00:00", "-", "2024-03-01 00:00:00")
    df = spark.createDataFrame([base, same_after_parse, short, null_title, junk_time], schema)
    out = stage(df, RULES["reports"], {}).orderBy("id")
    got = out.collect()
    assert [r.id for r in got] == ["R1", "R4"]
    r1, r4 = got
    assert r1.waste_type == "sampah basah, sampah kering"
    assert r1.reason == "No reason provided"
    assert r1.updated_at == dt.datetime(2024, 1, 2, 10)
    assert r4.created_at is None and r4.updated_at is None
    assert r4.deleted_at == dt.datetime(2024, 3, 1)
    assert out.columns == df.columns


def test_stage_users_rules(spark):
    # Made-up user rows for the test; the password and code values are invented.
    schema = ("id string, name string, email string, password string, point bigint, gender string, "
              "birth_date string, address string, picture_url string, otp bigint, is_verified int, "
              "badge string, created_at string, updated_at string, deleted_at string")
    audit = ("2024-01-01 00:00:00", "2024-01-01 00:00:00", None)
    users = spark.createDataFrame([
        ("U1", "n", "e", "hash", 10, None, "1990-05-17 08:30:00", None, None, None, 1, "https://b/gold.png", *audit),
        ("U2", "n", "e", "hash", 10, "-", "bad", "addr", "pic", 123, 0, "https://b/unknown.png", *audit),
        ("U3", "n", "e", "hash", 10, "perempuan", None, "addr", "pic", None, 0, None, *audit),
    ], schema)
    achievements = spark.createDataFrame([(3, "Gold", 100, "u", "https://b/gold.png", *audit)],
                                         "id bigint, level string, target_point bigint, badge_url string, "
                                         "badge_url_user string, created_at string, updated_at string, deleted_at string")
    got = {r.id: r for r in stage(users, RULES["users"], {"achievements": achievements}).collect()}
    assert got["U1"].badge == "gold" and got["U1"].gender == "tidak diketahui"
    assert got["U1"].birth_date == "1990-05-17" and got["U1"].address == "-" and got["U1"].picture_url == "-"
    assert got["U2"].badge == "https://b/unknown.png" and got["U2"].gender == "-" and got["U2"].birth_date == "-"
    assert got["U3"].badge is None and got["U3"].birth_date == "-"
    assert got["U2"].password == "hash" and got["U2"].otp == 123


def test_column_rules_skip_missing_columns(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",)], "created_at string")
    out = stage(df, RULES["reports"], {})
    assert out.columns == ["created_at"]
    assert out.select(F.col("created_at").isNotNull()).collect()[0][0]


def test_rename_project_drop_nulls(spark):
    import pytest

    from sortlake.operators.clean import drop_nulls, project, rename

    df = spark.createDataFrame([(1, "a", None), (2, None, "x")], "id int, v string, w string")
    assert rename(df, {"v": "value"}).columns == ["id", "value", "w"]
    with pytest.raises(ValueError):
        rename(df, {"v": "w"})
    with pytest.raises(ValueError):
        project(df, ["id", "nope"])
    assert project(df, ["w", "id"]).columns == ["w", "id"]
    assert drop_nulls(df, ["v"]).count() == 1 and drop_nulls(df, ["v", "w"]).count() == 0
