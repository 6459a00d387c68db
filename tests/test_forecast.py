import datetime as dt

import pytest

from sortlake.operators.forecast import AHEAD, BASELINE, WEIGHTS, best_weights, forecast_errors, weekly_counts, weighted_mean

MONDAY = dt.date(2024, 7, 1)


def events(spark, counts: dict) -> list:
    """One row for each event; ``counts`` gives the numbers of the weeks before the Monday, the latest first."""
    rows = [(city, dt.datetime(2024, 7, 1) - dt.timedelta(weeks=back, seconds=1 + i))
            for city, weeks in counts.items() for back, n in enumerate(weeks) for i in range(n)]
    rows += [("a", dt.datetime(2024, 7, 1)), ("never", dt.datetime(2024, 8, 1)), ("never", None)]
    return spark.createDataFrame(rows, "city string, time timestamp_ntz")


def test_weekly_counts_and_errors_equal_plain_ones(spark):
    given = {"a": [3, 0, 1, 2, 4, 4, 0, 1, 1, 5, 2, 2, 2, 1], None: [0, 0, 7], "": [1] * 30}
    counts = weekly_counts(events(spark, given), ["city"], "time", MONDAY).cache()
    rows = {r.city: r for r in counts.collect()}
    assert set(rows) == set(given)
    for city, weeks in given.items():
        assert rows[city].counts[: len(weeks)] == weeks and sum(rows[city].counts) == sum(weeks)
        assert rows[city].oldest == len(weeks) - 1

    errors = forecast_errors(counts)
    for name, weights in WEIGHTS.items():
        wrong = []
        for weeks in (r.counts for r in rows.values() if r.oldest >= AHEAD):
            mean = sum(n * w for n, w in zip(weeks[AHEAD:], weights))
            wrong.append(sum(abs(n - mean) for n in weeks[:AHEAD]) / AHEAD)
        assert errors[name, AHEAD] == pytest.approx(sum(wrong) / len(wrong))


def test_a_rise_prefers_recent_weeks(spark):
    rising = [max(0, 40 - 2 * i) for i in range(20)]
    counts = weekly_counts(events(spark, {"a": rising}), ["city"], "time", MONDAY)
    chosen = best_weights(forecast_errors(counts), 0)
    assert chosen == "half-life of 2 weeks"
    assert counts.select(weighted_mean(WEIGHTS[chosen])).collect()[0][0] > 30
    assert best_weights({}, 0) == BASELINE


def test_forecasts_start_on_a_monday(spark):
    with pytest.raises(ValueError):
        weekly_counts(events(spark, {}), ["city"], "time", dt.date(2024, 7, 2))
