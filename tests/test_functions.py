import pytest

from sortlake.functions.text import strip_possessive, tokens, word_count
from sortlake.functions.timestamps import format_date, parse_timestamp


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05 10:00:00", "2024-01-05 10:00:00"),
    ("2024-01-05 10:00:00.123", "2024-01-05 10:00:00.123000"),
    ("2024-01-05 10:00:00.123456", "2024-01-05 10:00:00.123456"),
    ("0000-00-00 00:00:00", None),
    ("-", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("2024-02-30 10:00:00", None),
    ("2024-01-05 24:00:00", None),
    ("0001-01-01 00:00:00", None),
    ("1677-06-01 00:00:00", "1677-06-01 00:00:00"),
    ("2263-01-01 00:00:00", None),
    ("2024-01-05T10:00:00", None),
    (" 2024-01-05 10:00:00", None),
    ("2024-01-05 10:00:00.1234567", None),
    ("2024-01-05", None),
])
def test_timestamp_rule(spark, text, expected):
    got = one(spark, parse_timestamp("v"), text)
    assert (got.isoformat(sep=" ") if got else None) == expected


def test_format_date_keeps_null(spark):
    assert one(spark, format_date(parse_timestamp("v")), "1990-05-17 08:30:00") == "1990-05-17"
    assert one(spark, format_date(parse_timestamp("v")), None) is None


@pytest.mark.parametrize("text,n", [
    ("", 0), ("    ", 0), ("\nhello world", 2), ("a b", 2), ("a\tb\r\nc", 3),
    ("one two three four", 4), ("  padded  words ", 2), (None, None), ("café   x", 2),
])
def test_word_count(spark, text, n):
    assert one(spark, word_count("v"), text) == n


def test_word_count_matches_python_split(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("ab é") + ["\n", "\t", " ", " ", "　", "\x0b", "\x0c"])

    @settings(max_examples=40, deadline=None)
    @given(st.lists(st.text(alphabet=alphabet, max_size=12), min_size=1, max_size=8))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "v string")
        got = [r[0] for r in df.select(word_count("v")).collect()]
        assert got == [len(t.split()) for t in texts]

    check()


def test_tokens_and_possessive(spark):
    # Made-up comment text for the test.
    text = "Friend's café can't 2024 ♻️recycle_bins!! ADMIN'S"
    toks = one(spark, tokens("v"), text)
    assert toks == ["Friend's", "café", "can't", "2024", "recycle_bins", "ADMIN'S"]
    stripped = spark.createDataFrame([(t,) for t in toks], "v string").select(strip_possessive("v")).collect()
    assert [r[0] for r in stripped] == ["Friend", "café", "can't", "2024", "recycle_bins", "ADMIN"]


def test_time_text_with_a_line_end_is_no_time(spark):
    times = spark.createDataFrame([("2024-01-05 10:00:00",), ("2024-01-05 10:00:00\n",), ("2024-01-05 10:00:00\r\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_timestamp("t")).collect()] == [False, True, True]
