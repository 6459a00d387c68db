from collections import Counter

from sortlake.operators.star import build_fact, hot_keys


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: key 1 is hot on the child side, key 2 has two parent versions.
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, "c"), (None, "n")], "id int, t string")
    child = spark.createDataFrame([(i, 1 if i % 3 else (i % 5) + 1, f"x{i % 4}") for i in range(300)]
                                  + [(999, None, "n")], "cid int, pid int, v string")
    cols = [("p", "id", "id"), ("c", "cid", "child_id"), ("p", "t", "t"), ("c", "v", "v")]
    plain = Counter(map(tuple, build_fact(parent, child, "id", "pid", cols).collect()))
    keys = hot_keys(child, "pid", 0.2)
    assert keys == [1]
    salted = Counter(map(tuple, build_fact(parent, child, "id", "pid", cols, hot_keys=keys, salt_buckets=8).collect()))
    assert salted == plain
    assert sum(plain.values()) == sum(1 for i in range(300) if (1 if i % 3 else (i % 5) + 1) in (1, 3)) + \
        2 * sum(1 for i in range(300) if (1 if i % 3 else (i % 5) + 1) == 2)


def test_warehouse_fact_with_salting_matches(spark):
    from sortlake.plans.warehouse import SALT_HOT_KEYS, fact_plan
    from tests.helpers import data_dir

    src = data_dir("sf0.01")
    plain = Counter(map(tuple, fact_plan(spark, src, "fact_videos_comment").collect()))
    spark.conf.set(SALT_HOT_KEYS, "true")
    try:
        salted = Counter(map(tuple, fact_plan(spark, src, "fact_videos_comment").collect()))
    finally:
        spark.conf.unset(SALT_HOT_KEYS)
    assert salted == plain
