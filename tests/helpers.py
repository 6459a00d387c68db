"""Shared test helpers: DuckDB over the raw tables and bag comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

APP_AND_LEXICON = (
    "users", "reports", "report_waste_materials", "task_challenges", "user_task_challenges",
    "videos", "comments", "articles", "article_comments", "waste_materials", "achievements",
    "text_lexicon",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in APP_AND_LEXICON:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_bag(spark_df, con, sql: str, digits: int = 9) -> None:
    cols, expected = duck_rows(con, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = bag([tuple(r) for r in spark_df.collect()], digits)
    want = bag(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
