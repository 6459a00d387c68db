import numpy as np
import pytest

from sortlake.operators.histogram import fixed_edges_histogram, histogram
from sortlake.operators.profile import duplicate_counts, null_profile, preview, schema_profile


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [-1, -0.6, -0.2, 0, 0.2, 0.6, 1]], "v double")
    got = histogram(spark, df, "v").collect()
    assert [r.n for r in got] == [1, 2, 2, 1, 1]
    assert got[0].lo == -1.0 and got[-1].hi == 1.0


def test_histogram_constant_and_empty(spark):
    const = histogram(spark, spark.createDataFrame([(0.0,), (0.0,)], "v double"), "v").collect()
    assert [r.n for r in const] == [0, 0, 2, 0, 0]
    assert const[0].lo == -0.5 and const[-1].hi == 0.5
    empty = histogram(spark, spark.createDataFrame([(None,)], "v double"), "v").collect()
    assert [r.n for r in empty] == [0] * 5 and empty[0].lo == 0.0 and empty[-1].hi == 1.0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_histogram_matches_numpy(spark, seed):
    values = np.random.default_rng(seed).normal(size=200).round(3).tolist()
    got = histogram(spark, spark.createDataFrame([(v,) for v in values], "v double"), "v").collect()
    counts, edges = np.histogram(values, bins=5)
    assert [r.n for r in got] == counts.tolist()
    assert np.allclose([r.lo for r in got], edges[:-1])


def test_fixed_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, -0.6, 0.19, 0.2, 1.0, None]], "v double")
    got = fixed_edges_histogram(spark, df, "v", [-1.0, -0.6, -0.2, 0.2, 0.6, 1.0]).collect()
    assert [r.n for r in got] == [1, 1, 1, 1, 1]


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (None, 1.0, "")], "a int, b double, c string")
    got = {(r.table_name, r.column_name): r.null_count for r in null_profile({"t": df}).collect()}
    assert got == {("t", "a"): 1, ("t", "b"): 1, ("t", "c"): 1}


def test_schema_profile_and_preview(spark):
    df = spark.createDataFrame([(3, "x"), (1, None), (2, "y"), (1, "z")], "id bigint, v string")
    prof = schema_profile({"t": df}).orderBy("ordinal").collect()
    assert [(r.ordinal, r.column_name, r.dtype, r.non_null, r.row_count) for r in prof] == [
        (1, "id", "bigint", 4, 4), (2, "v", "string", 3, 4)]
    prev = preview({"t": df}, 3).orderBy("rank").collect()
    assert [(r.rank, r.first_value) for r in prev] == [(1, "1"), (2, "1"), (3, "2")]


def test_duplicate_counts(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "y")], "id int, v string")
    r = duplicate_counts("t", df).collect()[0]
    assert (r.rows_before, r.rows_after, r.removed) == (4, 3, 1)
