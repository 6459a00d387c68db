import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sortlake.plans import synthetic as S
from sortlake.sources.files import lake_for
from tests.helpers import data_dir

AS_OF = dt.datetime(2024, 7, 6, 12, 0, 0)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("table", S.DIMENSIONS)
def test_dimension_ignores_partitioning(spark, table):
    one = S.dimension(spark, table, 200, 7, AS_OF, partitions=1)
    three = S.dimension(spark, table, 200, 7, AS_OF, partitions=3)
    assert rows(one) == rows(three)
    assert one.count() == 200 and one.select("id").distinct().count() == 200


def test_value_domains(spark):
    reports = S.dimension(spark, "reports", 500, 1, AS_OF).collect()
    uuid = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    for r in reports:
        assert uuid.match(r.id)
        assert r.waste_type in S.WASTE_TYPES[r.report_type]
        assert r.status in S.STATUSES and r.title.endswith(".") and 0 < len(r.reason) <= 200
        assert dt.datetime(1970, 1, 1) <= r.created_at <= AS_OF
        assert dt.datetime(2024, 1, 1) <= r.deleted_at <= AS_OF
    users = S.dimension(spark, "users", 500, 1, AS_OF).collect()
    for u in users:
        assert u.email.count("@") == 1 and "." in u.email.split("@")[1]
        assert 10 ** 15 <= u.phone_number < 10 ** 16 and 0 <= u.point <= 1000
        assert u.badge in S.BADGES and u.gender in S.GENDERS
    locs = S.dimension(spark, "location_reports", 500, 1, AS_OF).collect()
    assert all(-180 <= r.longtitude <= 180 and -90 <= r.langtitude <= 90 for r in locs)


def test_fact_keys_resolve(spark):
    n = 300
    dims = {t: S.dimension(spark, t, n if t != "waste_materials" else 10, 3, AS_OF) for t in S.DIMENSIONS}
    sizes = {t: df.count() for t, df in dims.items()}
    for name, (keys, measure) in S.FACT_KEYS.items():
        f = S.fact(spark, name, 1000, sizes, 3)
        assert f.count() == 1000 and f.select("id").distinct().count() == 1000
        assert f.filter((F.col(measure) < 1) | (F.col(measure) > 100)).count() == 0
        for col, dim in keys:
            orphans = f.join(dims[dim], f[col] == dims[dim]["id"], "left_anti").count()
            assert orphans == 0, (name, col)
    same = S.fact(spark, "fact_reporting", 100, sizes, 3, partitions=1)
    assert rows(same) == rows(S.fact(spark, "fact_reporting", 100, sizes, 3, partitions=4))


def test_fact_sampling_is_uniform(spark):
    sizes = {t: 4 for t in S.DIMENSIONS}
    f = S.fact(spark, "fact_conten", 40000, sizes, 11)
    counts = [r["count"] for r in f.groupBy("admins_id").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) < 800


def test_fact_jobs_draw_keys_of_the_written_dimensions(spark):
    src = data_dir("sf0.001")
    S.synth_warehouse(spark, src)
    root = lake_for(spark, src).path("synthetic")
    for name, (keys, _) in S.FACT_KEYS.items():
        rows = getattr(S, f"synth_{name}")(spark, src)
        for key, dimension in keys:
            ids = spark.read.parquet(f"{root}/{dimension}").select(F.col("id").alias(key))
            assert rows.join(ids, key, "left_anti").isEmpty(), (name, key)
