"""Loads of new rows only, archived dates and the review lists, on rows made up for these tests."""

import datetime as dt
import math
import random
import tempfile

import pytest

from sortlake.operators.changes import count_changes
from sortlake.operators.nearest import nearest_earlier
from sortlake.plans.incremental import load_changes, staged_rows, warehouse_rows
from sortlake.plans.keys import WAREHOUSE_KEY_CHECK_SQL, key_faults, warehouse_key_check
from sortlake.plans.reviews import USER_RETENTION_COHORTS_SQL, repeat_report_candidates, user_retention_cohorts
from sortlake.plans.staging import stage_frames
from sortlake.plans.warehouse import WAREHOUSE_TABLES, warehouse_from
from sortlake.sources.csv import read_csv_inferred, write_csv
from sortlake.sources.files import read_source_tables
from sortlake.sources.loads import LoadedTables
from sortlake.sources.schemas import APP_TABLES, raw_schema
from tests.helpers import assert_same_bag, data_dir, duck


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_loads_in_any_order_equal_a_full_rebuild(spark):
    source = read_source_tables(spark, data_dir("sf0.001"), APP_TABLES)
    tables = LoadedTables(spark, tempfile.mkdtemp(prefix="loads-"))
    first = {t: df.where("pmod(xxhash64(id), 3) = 0") for t, df in source.items() if t not in ("videos", "waste_materials", "users")}
    load_changes(spark, tables, first, dictionaries=source)
    assert warehouse_rows(spark, tables, "fact_videos_comment").isEmpty()
    # A load that stops before it is recorded leaves nothing that readers see.
    spark.range(3).write.parquet(f"{tables.root}/staged/comments/stopped")
    load_changes(spark, tables, source)
    load_changes(spark, tables, source)
    staged = stage_frames(source)
    rebuilt = warehouse_from(staged)
    assert all(same_rows(staged_rows(spark, tables, t), staged[t]) for t in ("comments", "report_waste_materials", "users"))
    assert all(same_rows(warehouse_rows(spark, tables, t), rebuilt[t]) for t in WAREHOUSE_TABLES)


def test_a_new_dictionary_entry_decodes_old_rows_too(spark):
    source = read_source_tables(spark, data_dir("sf0.001"), ("report_waste_materials", "waste_materials", "reports"))
    tables = LoadedTables(spark, tempfile.mkdtemp(prefix="loads-"))
    load_changes(spark, tables, source | {"waste_materials": source["waste_materials"].where("id != 'MTR01'")})
    load_changes(spark, tables, source)
    staged = stage_frames(source)
    assert same_rows(staged_rows(spark, tables, "report_waste_materials"), staged["report_waste_materials"])


def test_changes_between_two_states(spark):
    rows = "id long, a string, b double"
    old = spark.createDataFrame([(1, "x", None), (1, "x", None), (1, "y", 0.0), (2, "a", 1.0), (3, None, float("nan")), (None, "n", 1.0), (5, None, 1.0)], rows)
    new = spark.createDataFrame([(1, "y", -0.0), (1, "x", None), (2, "A", 1.0), (3, None, float("nan")), (4, "z", 1.0), (None, "n", 1.0)], rows)
    assert tuple(count_changes(old, new).collect()[0]) == (1, 1, 1, 3)
    assert tuple(count_changes(new, old).collect()[0]) == (1, 1, 1, 3)
    assert tuple(count_changes(old.drop("b"), old).collect()[0]) == (0, 0, 5, 0)
    assert tuple(count_changes(old.limit(0), new.limit(0)).collect()[0]) == (0, 0, 0, 0)


def events_frame(spark, rows):
    return spark.createDataFrame(rows, "id string, kind string, latitude double, longitude double, time timestamp_ntz")


def test_nearest_earlier_equals_comparing_all_pairs(spark):
    rng, start = random.Random(1), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(500):
        lat, lon = rng.choice([(0.0, 179.99999), (0.0, -180.0), (0.0, 180.0), (89.9999, 0.0), (-6.2, 106.8), (-6.2, 106.8)])
        spread = rng.choice((0, 1e-7, 1e-4, 5e-3))
        lon = rng.uniform(-180, 180) if lat > 89 else lon + rng.gauss(0, spread)
        lon = lon - 360 if lon > 180 else lon + 360 if lon < -180 else lon
        rows.append((f"r{i:03}", rng.choice("ab"), min(90.0, lat + rng.gauss(0, spread)), lon, start + dt.timedelta(hours=rng.randint(0, 1500))))

    def km(a, b):
        p, q, turn = math.radians(a[2]), math.radians(b[2]), math.radians(a[3] - b[3])
        return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(turn / 2) ** 2)))

    expected = {}
    for a in rows:
        near = [(round(km(a, b), 8), start - b[4], b[0]) for b in rows
                if b[1] == a[1] and dt.timedelta(0) < a[4] - b[4] <= dt.timedelta(days=30) and km(a, b) <= 1]
        if near:
            expected[a[0]] = (min(near)[2], min(near)[0])
    found = {r.id: (r.earlier_id, round(r.distance_km, 8)) for r in nearest_earlier(events_frame(spark, rows), 1.0, 30).collect()}
    assert found == expected and len(found) > 300


def test_reports_read_from_files_find_their_repeats(spark, tmp_path):
    report = lambda key, lat, day: {"id": key, "author_id": "u", "report_type": "rubbish", "title": "Rubbish at the river bank", "description": "-",
                                    "latitude": lat, "longitude": 106.8, "created_at": f"2024-05-{day} 08:00:00", "updated_at": f"2024-05-{day} 08:00:00"}
    reports = [report("a", -6.2, "01"), report("b", -6.2, "02"), report("c", -6.201, "03"), report("d", -7.2, "04")]
    schema = raw_schema("reports")
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in reports], schema).write.parquet(str(tmp_path / "reports.parquet"))
    found = {r.report_id: (r.earlier_id, round(r.distance_km, 3)) for r in repeat_report_candidates(spark, str(tmp_path)).collect()}
    assert found == {"b": ("a", 0.0), "c": ("b", 0.111)}


def test_faulty_keys_are_counted(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), ("B",), (None,)], "user_id string")
    users = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    assert tuple(key_faults(fact, "user_id", users).collect()[0]) == (5, 1, 1, 2)
    assert tuple(key_faults(fact.limit(0), "user_id", users).collect()[0]) == (0, 0, 0, 0)


@pytest.mark.parametrize("job, sql", [(warehouse_key_check, WAREHOUSE_KEY_CHECK_SQL), (user_retention_cohorts, USER_RETENTION_COHORTS_SQL)])
def test_job_equals_its_sql(spark, job, sql):
    assert_same_bag(job(spark, data_dir("sf0.001")), duck(data_dir("sf0.001")), sql)


def test_types_inferred_from_csv(spark):
    rows = [("1", "1.5", "7", "x, \"y\"\nz", None, "9223372036854775808")] * 50 + [("-02", "2e3", "7.", "", "NaN", "1"), (None, None, "late", "1", None, None)]
    df = spark.createDataFrame(rows, "whole string, real string, mixed string, `a.text` string, missing string, large string")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df, path)
    back = read_csv_inferred(spark, path)
    assert dict(back.dtypes) == {"whole": "bigint", "real": "double", "mixed": "string", "a.text": "string", "missing": "string", "large": "double"}
    assert back.count() == 52 and back.agg({"whole": "sum"}).collect()[0][0] == 48


def test_tables_that_not_every_source_has(spark):
    frames = {
        "about_us_images": spark.createDataFrame([("1", None), ("2", "Logo")], "id string, name string"),
        "article_sections": spark.createDataFrame([("1", None), ("2", "one two three"), ("3", "one two three four")], "id string, title string"),
        "task_steps": spark.createDataFrame([(1, "one two"), (2, "one two three"), (3, None)], "id long, description string"),
        "user_task_steps": spark.createDataFrame([(1, 0), (1, 0)], "id long, completed int"),
    }
    staged = {t: sorted(map(tuple, df.collect())) for t, df in stage_frames(frames).items()}
    assert staged == {"about_us_images": [("1", "Unknown"), ("2", "Logo")], "article_sections": [("3", "one two three four")],
                      "task_steps": [(2, "one two three")], "user_task_steps": [(1, 0)]}
